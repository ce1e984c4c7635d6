"""Bundles, take-up paths and name variants against trying everything."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from cadenza.operators.variants import near_pairs, plain
from cadenza.plans import patterns
from cadenza.sources.store import Store

from compare import folder


@pytest.fixture(scope="module")
def store(spark):
    return Store(spark, folder("odd"))


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_pairs_misses_none(spark):
    rng = random.Random(5)
    names = {"", "a", "ab", "abcd", "abcde", "abcdf"}
    for _ in range(60):
        name = "".join(rng.choices("abcdé ", k=rng.randint(3, 32)))
        names.add(name)
        for _ in range(4):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "é"]) + name[at + rng.randint(0, 1):]
            names.add(name)
    got = near_pairs(spark.createDataFrame([(x,) for x in names], "name string")).collect()
    near = {(frozenset((a, b)), d) for a, b in combinations(names, 2) if (d := edit_distance(a, b)) * 5 <= max(len(a), len(b))}
    assert len(got) == len(near) > 100
    assert {(frozenset((r.a, r.b)), r.edits) for r in got} == near


def test_artist_name_variants(store):
    assert plain("  ÉMILE \t  Ñú ") == "emile nu"
    artists = [(r.artist_id, r.name, plain(r.name)) for r in store.artist.collect() if r.name and plain(r.name)]
    want = {(*sorted((a[0], b[0])), d) for a, b in combinations(artists, 2) if (d := edit_distance(a[2], b[2])) * 5 <= max(len(a[2]), len(b[2]))}
    got = patterns.artist_name_variants(store).collect()
    names = {i: name for i, name, _ in artists}
    assert {(r.artist_id_1, r.artist_id_2, r.edits) for r in got} == want and len(got) == len(want)
    assert all((r.name_1, r.name_2) == (names[r.artist_id_1], names[r.artist_id_2]) for r in got)


def test_album_bundles(store):
    album = {r.track_id: r.album_id for r in store.track.collect()}
    baskets = defaultdict(set)
    for r in store.invoice_line.select("invoice_id", "track_id").collect():
        if album.get(r.track_id) is not None:
            baskets[r.invoice_id].add(album[r.track_id])
    held = Counter(s for b in baskets.values() for k in (1, 2, 3, 4, 5) for s in combinations(sorted(b), k))
    n = len(baskets)
    want = {",".join(map(str, s)): (len(s), c, c / n / math.prod(held[a,] / n for a in s)) for s, c in held.items() if len(s) > 1 and c >= 20}
    got = {r.album_ids: (r.albums, r.baskets, pytest.approx(r.lift)) for r in patterns.album_bundles(store).collect()}
    assert got == want and max(v[0] for v in want.values()) < 5


def test_frequent_sets_of_any_size():
    rng = random.Random(3)
    baskets = [(sorted(rng.sample(range(9), rng.randint(0, 6))), rng.randint(1, 4)) for _ in range(300)]
    want = Counter()
    for items, n in baskets:
        for k in range(1, 7):
            for s in combinations(items, k):
                want[s] += n
    got = dict(patterns.frequent_sets((), baskets, 20))
    assert got == {s: n for s, n in want.items() if n >= 20} and max(map(len, got)) > 2


@pytest.mark.parametrize("share", [0.05, 0.2])
def test_genre_take_up_paths(store, share):
    day = {r.invoice_id: (r.customer_id, r.invoice_date.date()) for r in store.invoice.collect() if r.customer_id is not None}
    genre = {r.track_id: r.genre_id for r in store.track.collect()}
    first = defaultdict(dict)
    for r in store.invoice_line.select("invoice_id", "track_id").distinct().collect():
        g = genre.get(r.track_id)
        if g is not None and r.invoice_id in day:
            customer, d = day[r.invoice_id]
            first[customer][g] = min(d, first[customer].get(g, d))
    count = lambda path: sum(all(g in f for g in path) and all(f[a] < f[b] for a, b in zip(path, path[1:])) for f in first.values())
    got = {tuple(map(int, r.genre_ids.split(","))): r for r in patterns.genre_take_up_paths(store, share).collect()}
    # Every listed path, and every way to make one longer, counted one by one.
    genres = {g for f in first.values() for g in f}
    paths = list(got) if share > 0.1 else random.Random(1).sample(list(got), 150)
    for path in paths:
        n = count(path)
        assert (got[path].customers, got[path].genres) == (n, len(path)) and n >= share * len(first)
        assert got[path].follow_rate == pytest.approx(n / count(path[:-1]))
    starts = [(g,) for g in genres] + list(got)
    longer = [(*p, g) for p in starts for g in genres - set(p)]
    for path in longer if share > 0.1 else random.Random(2).sample(longer, 400):
        assert (path in got) == (count(path) >= share * len(first))
