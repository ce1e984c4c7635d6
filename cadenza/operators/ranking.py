"""Ranking and top-k over aggregated groups.

A global ``rank()`` over an unpartitioned window pulls every group into one
task.  A rank depends only on the rows before it, so the first k rows by the
ranking order carry exactly the ranks they would have in the full ranking.
``ranked_top_k`` therefore cuts first (``TakeOrderedAndProject`` keeps a
k-row heap per partition) and ranks only the k survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import bounded_broadcast


def ranked_top_k(df: DataFrame, measure: str, k: int, tie_keys: Sequence[str],
                 rank_col: str, method: str = "rank") -> DataFrame:
    """First k rows by ``measure`` descending (NULL last), ties at the cut broken
    by ``tie_keys`` ascending with NULL first, then ranked among themselves.

    ``method`` is ``rank`` (ties share a rank) or ``row_number``.
    """
    order = [F.col(measure).desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in tie_keys]
    top = df.orderBy(*order).limit(k)
    if method == "rank":
        fn = F.rank()
        w = Window.orderBy(F.col(measure).desc_nulls_last())
    elif method == "row_number":
        fn = F.row_number()
        w = Window.orderBy(*order)
    else:
        raise ValueError(method)
    return top.withColumn(rank_col, fn.over(w))


def rank_within(keys: Sequence[str], measure: str, method: str = "rank") -> Column:
    """Rank by ``measure`` descending (NULL last) within each ``keys`` group."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_last())
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    return fn().over(w)


def rank_all(measure: str, method: str = "rank") -> Column:
    """Rank over the whole input.

    Only for inputs that are already small (one row per genre, per artist, per
    country ...): an unpartitioned window runs in a single task.
    """
    w = Window.orderBy(F.col(measure).desc_nulls_last())
    fn = {"rank": F.rank, "dense_rank": F.dense_rank, "row_number": F.row_number}[method]
    return fn().over(w)


def global_rank(df: DataFrame, measure: str, descending: bool = False, out: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (ties share the lowest rank, gaps follow) over all rows of ``df``
    without gathering them into one task.

    The rank of a value is one plus the number of rows ordered before it.
    Rows are first counted per distinct value; the distinct values are range
    partitioned in rank order, each partition sums its counts, and a running
    sum over the (few) partition totals gives each partition's offset.
    Within a partition a running sum adds the rows before each value.  NULL
    values rank last.
    """
    spark = df.sparkSession
    p = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Computed once: the histogram and the final join both read it.
    df = df.checkpoint(eager=True)
    m = F.col(measure)
    order = m.desc_nulls_last() if descending else m.asc_nulls_last()
    hist = df.groupBy(measure).agg(F.count(F.lit(1)).alias("_c"))
    ranged = hist.repartitionByRange(p, order).withColumn("_pid", F.spark_partition_id())
    # Pin the partition ids: later stages must see the same assignment.
    ranged = ranged.checkpoint(eager=True)
    totals = ranged.groupBy("_pid").agg(F.sum("_c").alias("_pc"))
    offsets = totals.select("_pid", F.coalesce(
        F.sum("_pc").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_off"))
    within = ranged.withColumn("_before", F.coalesce(
        F.sum("_c").over(Window.partitionBy("_pid").orderBy(order)
                         .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (within.join(F.broadcast(offsets), "_pid")
             .select(F.col(measure).alias("_v"), (F.lit(1) + F.col("_off") + F.col("_before"))
                     .alias(out)))
    # A value that many rows share means few values, which are then broadcast.
    return df.join(bounded_broadcast(ranks), df[measure].eqNullSafe(ranks["_v"])).drop("_v")
