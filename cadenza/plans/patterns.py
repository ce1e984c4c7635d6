"""What belongs together: albums sold as bundles, the order in which genres are taken up, and variants of artist names."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.variants import near_pairs, plain
from cadenza.plans.common import join_tracks
from cadenza.sources.store import Store


def joined_ids(ids: str) -> F.Column:
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), ",")


def album_bundles(store: Store, min_baskets: int = 20) -> DataFrame:
    """Sets of two or more albums that at least ``min_baskets`` invoices hold together.

    Each set is found at its least sold album, from what else the invoices with
    that album hold that sells better.  So a hit album meets only the few
    albums above it, equal invoices count as one row, and sets that are too
    rare are never formed.  ``lift`` compares the set with albums sold
    independently.
    """
    lines = store.invoice_line.select("invoice_id", "track_id")
    albums = store.track.filter("album_id is not null").select("track_id", "album_id")
    sales = lines.groupBy("track_id").count().join(albums, "track_id").groupBy("album_id").agg(F.sum("count").alias("sales"))
    ordered = albums.join(sales, "album_id").select("track_id", F.struct("sales", "album_id").alias("album"))
    baskets = (join_tracks(store, lines, ordered).groupBy("invoice_id")
               .agg(F.array_sort(F.collect_set("album"))["album_id"].alias("items")).select("items").checkpoint())
    n = baskets.count()
    single = baskets.select(F.explode("items").alias("album")).groupBy("album").agg(F.count(F.lit(1)).alias("sold"))
    above = (baskets.select("items", F.posexplode("items").alias("i", "album")).filter("i < size(items) - 1")
             .groupBy("album", F.expr("slice(items, i + 2, size(items))").alias("others")).agg(F.count(F.lit(1)).alias("baskets")))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for album, held in groupby(rows, itemgetter(0)):
            if found := list(frequent_sets((album,), [x[1:] for x in held], min_baskets)):
                yield pa.record_batch([pa.array([sorted(ids) for ids, _ in found]), pa.array([times for _, times in found])], ["ids", "freq"])

    found = above.repartition("album").sortWithinPartitions("album").mapInArrow(sets, "ids array<long>, freq long").checkpoint()
    share = F.product(F.col("sold") / n)
    return (found.withColumn("album", F.explode("ids")).join(single, "album").groupBy("ids", "freq").agg(share.alias("chance"))
            .select(joined_ids("ids").alias("album_ids"), F.size("ids").alias("albums"), F.col("freq").alias("baskets"),
                    (F.col("freq") / n / F.col("chance")).alias("lift")))


def frequent_sets(ids: tuple[int, ...], held: list[tuple[list[int], int]], least: int) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets that add to ``ids`` items held together at least ``least`` times, each with that number.

    ``held`` has the items that follow ``ids``, always in the same order, and how often they occur so.
    """
    times, rest = Counter(), defaultdict(list)
    for items, n in held:
        for item in items:
            times[item] += n
    for items, n in held:
        for i, item in enumerate(items[:-1], 1):
            if times[item] >= least:
                rest[item].append((items[i:], n))
    for item, n in times.items():
        if n >= least:
            yield (*ids, item), n
            yield from frequent_sets((*ids, item), rest[item], least)


def genre_take_up_paths(store: Store, min_share: float = 0.05) -> DataFrame:
    """Orders of two or more genres that at least ``min_share`` of the customers follow.

    A customer takes up a genre on the first day they buy it, and follows a
    path if each of its genres came on a later day than the one before.  Paths
    grow by one genre at a time from those that are frequent; each round counts
    all candidates in one pass over one row per customer.
    """
    days = store.invoice.filter("customer_id is not null").select("invoice_id", "customer_id", F.to_date("invoice_date").alias("day"))
    first = (store.invoice_line.select("invoice_id", "track_id").join(days, "invoice_id")
             .groupBy("customer_id", "track_id").agg(F.min("day").alias("day")))
    genres = store.track.filter("genre_id is not null").select("track_id", "genre_id")
    taken = join_tracks(store, first, genres).groupBy("customer_id", "genre_id").agg(F.min(F.unix_date("day")).alias("day")).checkpoint()
    counts = {(r.genre_id,): r["count"] for r in taken.groupBy("genre_id").count().collect()}  # the store's genres are few
    people = taken.groupBy("customer_id").agg(F.map_from_entries(F.collect_list(F.struct("genre_id", "day"))).alias("days"))
    ids = sorted(g for g, in counts)
    people = people.select(F.array(*[F.coalesce(F.col("days")[g], F.lit(-1)) for g in ids]).alias("days")).checkpoint()
    least = min_share * people.count() - 1e-9
    last = {p for p, n in counts.items() if n >= least}
    rows = []
    while last:
        following = defaultdict(list)
        for path in last:
            following[path[:-1]].append(path[-1])
        # All but the first genre of a frequent path form a frequent path, too.
        wanted = {p: sorted(g for g in following[p[1:]] if g not in p) for p in sorted(last)}
        found = {p: n for p, n in _followers(people, ids, wanted).items() if n >= least}
        rows += [(",".join(map(str, p)), len(p), n, n / counts[p[:-1]]) for p, n in found.items()]
        counts |= found
        last = set(found)
    return store.spark.createDataFrame(rows, "genre_ids string, genres int, customers long, follow_rate double")


def _followers(people: DataFrame, ids: list[int], wanted: dict[tuple, list[int]]) -> dict[tuple, int]:
    """How many customers follow each path in ``wanted`` on to each of its next genres."""
    place = {g: i for i, g in enumerate(ids)}
    paths = [([place[g] for g in p], [place[g] for g in more]) for p, more in wanted.items() if more]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(sum(len(more) for _, more in paths), np.int64)
        for batch in batches:
            days = batch.column(0).flatten().to_numpy().reshape(-1, len(ids)).T
            # For every two genres, a bit for each customer who took up the first before the second.
            before = np.packbits((days[:, None] < days[None]) & (days[:, None] >= 0), axis=2)
            at = 0
            for path, more in paths:
                here = np.bitwise_and.reduce(before[path[:-1], path[1:]], axis=0) if len(path) > 1 else np.uint8(255)
                total[at:at + len(more)] += np.bitwise_count(before[path[-1], more] & here).sum(axis=1, dtype=np.int64)
                at += len(more)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["i", "n"])

    names = [(*p, g) for p, more in wanted.items() for g in more]
    found = people.mapInArrow(count, "i long, n long").groupBy("i").agg(F.sum("n").alias("n")).collect() if names else []
    return {names[r.i]: r.n for r in found}


def artist_name_variants(store: Store, per_edit: int = 5) -> DataFrame:
    """Pairs of artists whose names are equal or differ by at most one edit for every ``per_edit`` characters.

    Names are compared in lower case, without accents and extra white space.
    Distinct names are compared once, however many artists share them.
    """
    clean = F.pandas_udf(lambda names: names.map(plain, na_action="ignore"), "string")
    artists = (store.artist.filter("name is not null").select("artist_id", "name", clean("name").alias("clean"))
               .filter("clean != ''").checkpoint())
    near = near_pairs(artists.select(F.col("clean").alias("name")).distinct(), per_edit)
    x = artists.select(F.col("artist_id").alias("x_id"), F.col("name").alias("x_name"), F.col("clean").alias("a"))
    y = artists.select(F.col("artist_id").alias("y_id"), F.col("name").alias("y_name"), F.col("clean").alias("b"))
    same = x.join(y, (F.col("a") == F.col("b")) & (F.col("x_id") < F.col("y_id"))).withColumn("edits", F.lit(0))
    pairs = near.join(x, "a").join(y, "b").unionByName(same)
    swapped = F.col("x_id") > F.col("y_id")
    pick = lambda one, other: F.when(swapped, F.col(other)).otherwise(F.col(one))
    return pairs.select(pick("x_id", "y_id").alias("artist_id_1"), pick("y_id", "x_id").alias("artist_id_2"),
                        pick("x_name", "y_name").alias("name_1"), pick("y_name", "x_name").alias("name_2"), "edits")
