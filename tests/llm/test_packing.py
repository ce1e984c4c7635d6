"""Packing plans against exhaustive search, and places of real pieces."""

import random
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from cadenza.llm.packing import best_fit, complete, least_sequences, pack
from cadenza.llm.tokens import tokenizer_path


def fewest(lengths, room):
    """The least number of sequences, by trying every place for every piece."""

    @cache
    def place(rest, free):
        if not rest:
            return 0
        tries = [place(rest[1:], tuple(sorted((*free[:i], f - rest[0], *free[i + 1:]))))
                 for i, f in enumerate(free) if f >= rest[0]]
        return min([*tries, 1 + place(rest[1:], tuple(sorted((*free, room - rest[0]))))])

    return place(tuple(sorted(lengths, reverse=True)), ())


def test_plans_are_whole_and_as_short_as_possible():
    rng = random.Random(4)
    for _ in range(150):
        room = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, room) for _ in range(rng.randint(1, 9))]
        counts = np.bincount(lengths, minlength=room + 1)
        for plan in (best_fit(counts), complete(counts)):
            assert all(sum(x) <= room for _, x in plan)
            assert sorted(y for n, x in plan for y in x * n) == sorted(lengths)
        used = sum(n for n, _ in complete(counts))
        assert least_sequences(counts) <= used == fewest(lengths, room)


def test_plans_of_repeated_lengths_are_as_short_as_possible():
    rng = random.Random(5)
    for _ in range(150):
        room = rng.choice([10, 17, 30, 41])
        kinds = [rng.randint(1, room * 2 // 3) for _ in range(rng.randint(1, 5))]
        lengths = rng.choices(kinds, k=rng.randint(1, 11))
        plan = complete(np.bincount(lengths, minlength=room + 1))
        assert sorted(y for n, x in plan for y in x * n) == sorted(lengths) and all(sum(x) <= room for _, x in plan)
        assert sum(n for n, _ in plan) == fewest(lengths, room)


def test_sequences_hold_as_many_pieces_as_fit():
    for groups, want in (({700: 1000, 337: 4000}, 1000),  # 700 + 4 x 337 = 2,048
                         ({501: 300, 221: 2100}, 300),  # 501 + 7 x 221 = 2,048
                         ({900: 400, 574: 800, 501: 300, 221: 2100}, 700)):  # 900 + 2 x 574 = 2,048 too
        counts = np.zeros(2049, np.int64)
        counts[list(groups)] = list(groups.values())
        plan = complete(counts)
        got = np.zeros(2049, np.int64)
        for n, filling in plan:
            np.add.at(got, list(filling), n)
        assert (got == counts).all() and all(sum(x) <= 2048 for _, x in plan)
        assert sum(n for n, _ in plan) == want


def test_plans_of_many_lengths_are_close_to_the_bound():
    rng = random.Random(6)
    for n in (3, 40, 900, 20_000):
        for low in (1, 300, 700):
            lengths = [min(2048, low + int(rng.expovariate(1 / 600))) for _ in range(n)]
            counts = np.bincount(lengths, minlength=2049)
            plan = complete(counts)
            assert sorted(y for k, x in plan for y in x * k) == sorted(lengths) and all(sum(x) <= 2048 for _, x in plan)
            used = sum(k for k, _ in plan)
            assert least_sequences(counts) <= used <= sum(k for k, _ in best_fit(counts))


def test_every_token_has_one_place(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices(["one", "Two,", "häuser", "qzx"], k=rng.choice([0, 3, 40, 300])))) for i in range(120)]
    rows += [(200, None), (201, ""), (202, "long " * 3000), (203, rows[0][1]), (203, rows[0][1]), (None, "x")]
    documents = spark.createDataFrame([(*r, 2) for r in rows], "doc_id long, text string, length int").repartition(4)
    path = tokenizer_path("byte_bpe_50k.json")
    got, room = pack(documents, path, 256).collect(), 256
    tokenizer = Tokenizer.from_file(path)
    want = []
    for doc, text in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want.append((str(doc), len(ids), zlib.crc32(ids[-room:] if len(ids) > room else ids)))
    last = defaultdict(lambda: (-1, 0, 0))
    for r in got:
        if r.doc_id not in (203, None):
            last[r.doc_id] = max(last[r.doc_id], (r.piece, r.start + r.length, r.ids_crc32))
    assert {(str(k), n, crc) for k, (_, n, crc) in last.items()} == {x for x in want if x[0] not in ("203", "None")}
    assert sum(r.length for r in got) == sum(x[1] for x in want)
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for row in places.values():
        ends = [0, *(a + b for a, b in sorted(row))]
        assert [a for a, _ in sorted(row)] == ends[:-1] and ends[-1] <= room


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string"), tokenizer_path("byte_bpe_50k.json")).collect() == []
