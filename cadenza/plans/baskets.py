"""Basket analysis: what is bought together.

Pairs are formed only inside one basket, and only from items that can still
reach the support threshold.  A customer holds at most one entry per genre,
so genre pairs per customer are bounded by the genre list; an invoice is
usually a handful of lines, and an unusually large one is split into blocks
of tracks whose pairs are formed in separate tasks.  Pair counts are summed with partial aggregation, which
absorbs the hit tracks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import bounded_broadcast, hot_keys, one_row
from cadenza.plans.common import join_tracks
from cadenza.sources.store import Store


def track_copurchase_pairs(store: Store, min_baskets: int = 5, hot_share: float = 1e-3,
                           hot_sample: float = 0.01, blocks: int = 64) -> DataFrame:
    """Track pairs bought together on at least ``min_baskets`` invoices, with
    support, both confidences and lift.

    Pairs are formed inside each invoice.  An invoice holding more than
    ``hot_share`` of all lines (estimated from a ``hot_sample`` of them) is
    split: its tracks are hashed into ``blocks`` groups and every pair of
    groups meets in its own join cell, so one very large invoice spreads its
    pairs over many tasks instead of forming them all in one.  An invoice
    the sample misses is paired unsplit; the counts are exact either way.
    """
    baskets = store.invoice_line.select("invoice_id", "track_id").distinct()
    n = one_row(baskets.agg(F.countDistinct("invoice_id").alias("n")))
    item_count = baskets.groupBy("track_id").agg(F.count(F.lit(1)).alias("cnt"))
    # A pair is never more frequent than either of its items (a-priori).
    frequent = item_count.filter(F.col("cnt") >= min_baskets)
    kept = baskets.join(frequent.select("track_id"), "track_id")
    # At most 1 / hot_share invoices can be hot, so the list is broadcast.
    hot = F.broadcast(hot_keys(store.invoice_line, "invoice_id", share=hot_share, sample=hot_sample)
                      .withColumn("blocks", F.lit(blocks)))
    tagged = kept.join(hot, "invoice_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    # A track of block h sits in the cells {h, j} for every block j, so two
    # tracks share exactly the cell {their blocks} (and, in one block, every
    # cell of that block; only the cell {h, h} counts them).  Both sides of
    # the self-join are the same rows, so they share one shuffle.
    cells = (tagged.withColumn("h", F.pmod(F.xxhash64("track_id"), F.col("blocks")).cast("int"))
             .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("invoice_id", "track_id", "h",
                     F.least("h", "j").alias("lo"), F.greatest("h", "j").alias("hi")))
    x, y = cells.alias("x"), cells.alias("y")
    same_cell = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("invoice_id", "lo", "hi")]
    owned = ((F.col("x.lo") == F.least("x.h", "y.h")) & (F.col("x.hi") == F.greatest("x.h", "y.h")))
    pairs = (x.join(y, same_cell[0] & same_cell[1] & same_cell[2])
             .filter((F.col("x.track_id") < F.col("y.track_id")) & owned)
             .select(F.col("x.track_id").alias("track_a"), F.col("y.track_id").alias("track_b"))
             .groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("together"))
             .filter(F.col("together") >= min_baskets))
    ca = frequent.select(F.col("track_id").alias("track_a"), F.col("cnt").alias("cnt_a"))
    cb = frequent.select(F.col("track_id").alias("track_b"), F.col("cnt").alias("cnt_b"))
    t = F.col("together").cast("double")
    return (pairs.join(ca, "track_a").join(cb, "track_b").crossJoin(n)
            .select("track_a", "track_b", "together",
                    (t / F.col("n")).alias("support"),
                    (t / F.col("cnt_a")).alias("confidence_ab"),
                    (t / F.col("cnt_b")).alias("confidence_ba"),
                    (t * F.col("n") / (F.col("cnt_a").cast("double") * F.col("cnt_b"))).alias("lift")))


def customer_genres(store: Store) -> DataFrame:
    """Distinct (customer_id, genre_id) bought, genres present in ``genre`` only."""
    inv = store.invoice.filter(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id")
    per_track = (store.invoice_line.select("invoice_id", "track_id").join(inv, "invoice_id")
                 .select("customer_id", "track_id").distinct())
    t = store.track.select("track_id", "genre_id")
    g = bounded_broadcast(store.genre.select("genre_id"))
    return join_tracks(store, per_track, t).join(g, "genre_id").select("customer_id", "genre_id").distinct()


def genre_copurchase_affinity(store: Store) -> DataFrame:
    """Genre pairs held by the same customers, with the number of such customers and lift."""
    cg = customer_genres(store)
    n = one_row(cg.agg(F.countDistinct("customer_id").alias("n")))
    cnt = cg.groupBy("genre_id").agg(F.count(F.lit(1)).alias("cnt"))
    a = cg.select("customer_id", F.col("genre_id").alias("genre_id_1"))
    b = cg.select("customer_id", F.col("genre_id").alias("genre_id_2"))
    pairs = (a.join(b, "customer_id").filter(F.col("genre_id_1") < F.col("genre_id_2"))
             .groupBy("genre_id_1", "genre_id_2").agg(F.count(F.lit(1)).alias("customers")))
    g = bounded_broadcast(store.genre.select("genre_id", "name"))
    c1 = cnt.select(F.col("genre_id").alias("genre_id_1"), F.col("cnt").alias("c1"))
    c2 = cnt.select(F.col("genre_id").alias("genre_id_2"), F.col("cnt").alias("c2"))
    g1 = g.select(F.col("genre_id").alias("genre_id_1"), F.col("name").alias("genre_1"))
    g2 = g.select(F.col("genre_id").alias("genre_id_2"), F.col("name").alias("genre_2"))
    return (pairs.join(c1, "genre_id_1").join(c2, "genre_id_2").join(g1, "genre_id_1").join(g2, "genre_id_2")
            .crossJoin(n)
            .select("genre_id_1", "genre_id_2", "genre_1", "genre_2", "customers",
                    (F.col("customers").cast("double") * F.col("n")
                     / (F.col("c1").cast("double") * F.col("c2"))).alias("lift")))
