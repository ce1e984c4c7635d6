"""Sessionization of event rows by an inactivity gap, safe for very active keys.

A plain window over each key's events sorts all of one key's rows in one
task; a key holding a third of all rows would stall the job.  Here events are
first split into (key, time bucket) partitions, where the gaps inside a
bucket are found with ordinary windows.  Only one summary row per (key,
bucket) then crosses bucket borders: it links a bucket to the last event of
the key's previous non-empty bucket and carries session starts forward.  The
per-key windows over these summaries hold at most one row per bucket of the
time span, whatever the key's event count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def session_starts(df: DataFrame, key: str, ts: str, gap_seconds: int,
                   bucket_seconds: int = 86_400) -> DataFrame:
    """Add ``session_start``: the timestamp of the first event of each row's session.

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the key's previous event; events at most the gap
    apart (equal timestamps included) share a session.
    """
    gap_us = gap_seconds * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    us = F.timestamp_diff("MICROSECOND", epoch, F.col(ts))
    b = F.floor(us / F.lit(bucket_seconds * 1_000_000))
    ev = df.withColumn("_bucket", b)

    # Inside each (key, bucket): previous event and whether a session starts here.
    inner = Window.partitionBy(key, "_bucket").orderBy(ts)
    ev = ev.withColumn("_prev", F.lag(ts).over(inner))

    # One summary row per (key, bucket), linked to the previous non-empty bucket.
    summary = ev.groupBy(key, "_bucket").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.withColumn("_prev_last", F.lag("_last").over(across))
    ev = ev.join(summary.select(key, "_bucket", "_prev_last"), [key, "_bucket"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_last"))
    gap = F.timestamp_diff("MICROSECOND", prev, F.col(ts))
    ev = ev.withColumn("_starts", prev.isNull() | (gap > F.lit(gap_us)))

    # Latest session start at or before each event within the bucket, events of
    # the same time included ...
    upto = inner.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("_start_here", F.max(F.when(F.col("_starts"), F.col(ts))).over(upto))
    # ... and, for events before the bucket's first start, the latest start of
    # any earlier bucket of the key.
    starts = ev.groupBy(key, "_bucket").agg(F.max(F.when(F.col("_starts"), F.col(ts))).alias("_bucket_start"))
    carried = starts.withColumn("_carried", F.max("_bucket_start").over(
        across.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(carried.select(key, "_bucket", "_carried"), [key, "_bucket"])
    return (ev.withColumn("session_start", F.coalesce(F.col("_start_here"), F.col("_carried")))
            .drop("_bucket", "_prev", "_prev_last", "_starts", "_start_here", "_carried"))
