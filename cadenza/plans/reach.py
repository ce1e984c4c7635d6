"""Distinct buyers over any range of days, from small summaries of each day.

Distinct counts of days can't be added up, because customers come back.
Sketches of them can be merged, so each day is read once, and every later
question costs the days that it covers and not their invoices.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.sources.store import Store

SKETCH_BITS = 12  # up to 4 KB a sketch; the standard error is about 1.6 %


def write_buyer_sketches(store: Store, target: str) -> DataFrame:
    """Write one sketch of the buyers of each day and billing country to ``target``, and read it back."""
    days = (store.invoice.filter("customer_id is not null")
            .groupBy("billing_country", F.to_date("invoice_date").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers")))
    days.write.parquet(target)
    return read_buyer_sketches(store.spark, target)


def read_buyer_sketches(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("billing_country string, day date, buyers binary").parquet(path)


def buyers_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct buyers of each billing country from ``first`` to ``last``, both included."""
    return (sketches.filter(F.col("day").between(F.lit(first), F.lit(last))).groupBy("billing_country")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))


def buyers_by_date_range(store: Store, target: str, spans: Sequence[int] = (30, 90, 365)) -> DataFrame:
    """Distinct buyers of each billing country in the last 30, 90 and 365 days of every month's end.

    Months run to the latest with a sale anywhere.  A country without a buyer
    in a span has no row for it.
    """
    sketches = write_buyer_sketches(store, target)
    span = F.explode(F.array(*[F.lit(n) for n in spans])).alias("days")
    # A day counts for each month's end less than ``days`` days after it.
    ends = F.sequence(F.last_day("day"), F.last_day(F.date_add("day", F.col("days") - 1)), F.expr("interval 1 month"))
    reached = (sketches.select("billing_country", "day", "buyers", span)
               .withColumn("until", F.explode(F.transform(ends, lambda x: F.last_day(x))))
               .filter(F.datediff("until", "day") < F.col("days")))
    final = F.broadcast(sketches.agg(F.last_day(F.max("day")).alias("final")))
    return (reached.crossJoin(final).filter("until <= final").groupBy("billing_country", "until", "days")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers")))
