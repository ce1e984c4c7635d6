"""The latest earlier row of the same key, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.joins import hot_keys


def latest_before(rows: DataFrame, key: str, time: str, order: str, value: str, name: str, keys: Sequence | None = None) -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the latest row of the same ``key`` at an earlier ``time``.

    Rows at the same time don't see each other; of several at the latest
    earlier time, the one with the largest ``order`` counts.  The new column is
    NULL for a key's first rows.  Rows without a key or time have no place in
    any order and are left out.

    A hit track has a large share of all rows, so the timeline of each hot key
    is cut into days.  A row looks back within its day, and takes the outcome of
    the latest earlier day if that is empty.  The window over a whole hot key
    sees one row for each of its days.  Other keys are one piece.  ``keys`` names
    the hot keys where they are known; otherwise a sample of ``rows`` gives them.
    """
    hot = keys if keys is not None else [r[0] for r in hot_keys(rows, key).collect()]
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    piece = F.when(F.col(key).isin([k for k in hot if k is not None]), F.to_date(time)).otherwise(F.to_date(epoch))
    # Dealt out once for both the latest row of each piece and the look back within it.
    timed = (rows.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_piece", piece)
             .repartition(key, "_piece").withColumn("_at", F.timestamp_diff("MICROSECOND", epoch, F.col(time))))
    latest = F.max(F.struct("_at", order, value))

    pieces = timed.groupBy(key, "_piece").agg(latest.alias("_latest"))
    earlier = pieces.select(key, "_piece", F.lag("_latest").over(Window.partitionBy(key).orderBy("_piece")).alias("_earlier"))
    within = Window.partitionBy(key, "_piece").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    seen = timed.withColumn("_within", latest.over(within)).join(earlier, [key, "_piece"], "left")
    return seen.select(*rows.columns, F.coalesce("_within", "_earlier")[value].alias(name))
