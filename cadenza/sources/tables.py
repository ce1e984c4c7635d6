"""Keyed Parquet tables that are updated in place by rewriting only the
partitions a batch touches.

A table is a folder of Parquet files partitioned by one column.  Merging a
batch reads just the touched partitions, combines them with the batch, pins
the result with ``checkpoint()`` (so the rewrite never reads the files it is
replacing) and swaps those partitions in with Spark's dynamic partition
overwrite.  Rewriting a batch twice gives the same files, so a replayed
micro-batch changes nothing.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.store import path_exists


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the partitions present in ``df``; leave all others.

    The rebalance hint groups each partition's rows into few tasks (adaptive
    execution splits a large partition and packs small ones), so a partition
    gets a few well-sized files rather than one per upstream task.
    """
    (df.hint("rebalance", partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def touched(path: str, spark: SparkSession, updates: DataFrame, partition_col: str) -> DataFrame:
    """Rows already stored in the partitions that ``updates`` touches."""
    if not path_exists(spark, path):
        return None
    # Partition values come back from folder names; the schema gives them the batch's type.
    stored = spark.read.schema(updates.drop("_from_batch").schema).parquet(path)
    # As literals, the values prune the scan to the partitions' own files.
    keys = [r[0] for r in updates.select(partition_col).distinct().collect()]
    known = F.col(partition_col).isin([k for k in keys if k is not None])
    return stored.filter(known | F.col(partition_col).isNull() if None in keys else known)


def merge_partitions(spark: SparkSession, path: str, updates: DataFrame, partition_col: str,
                     combine: Callable[[DataFrame], DataFrame]) -> int:
    """Merge ``updates`` into the table at ``path`` and return their number.

    The updates are computed once, however often they are read here.

    ``combine`` receives the union of the stored rows of the touched
    partitions and the updates (with ``_from_batch`` = true on update rows)
    and returns the final rows of those partitions, with ``partition_col``.

    The number of touched partitions is bounded by the partitioning (days,
    id ranges, buckets), so their list is short.
    """
    updates = updates.withColumn("_from_batch", F.lit(True)).checkpoint(eager=True)
    old = touched(path, spark, updates, partition_col)
    both = updates if old is None else old.withColumn("_from_batch", F.lit(False)).unionByName(updates)
    merged = combine(both).drop("_from_batch").checkpoint(eager=True)
    overwrite_partitions(merged, path, partition_col)
    return updates.count()


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (compared left to right).

    An aggregate ``max`` over a struct, so the choice is made with partial
    aggregation rather than a sort of each key's rows.
    """
    cols = [c for c in df.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                          *[F.col(c) for c in cols])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def record_batch(spark: SparkSession, path: str, batch_id: int, rows: int) -> None:
    """Record a committed batch under ``<path>/_batches`` (idempotent per batch id)."""
    marker = spark.createDataFrame([(batch_id, rows)], "batch_id long, rows long")
    marker.write.mode("overwrite").parquet(os.path.join(path, "_batches", f"batch={batch_id:012d}"))


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The highest batch id recorded under ``<path>/_batches``, or None."""
    log = os.path.join(path, "_batches")
    if not path_exists(spark, log):
        return None
    return spark.read.parquet(log).agg(F.max("batch_id")).first()[0]
