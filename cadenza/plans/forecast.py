"""What each country will sell in the coming months, from what is on record at a cutoff."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY
from cadenza.operators.joins import one_row
from cadenza.sources.store import Store

TREND_MONTHS = 12  # the store's growth is fitted over these: each season counts once
LEVEL_MONTHS = 6  # a country's size is measured over these


def month_number(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def monthly_sums(store: Store, cutoff: dt.date) -> DataFrame:
    """Invoice revenue per billing country, ``age`` and ``delay``, both in calendar months.

    ``age`` runs from the order's month to the cutoff's, ``delay`` to the month
    in which the order was recorded.  What was on record at the cutoff has a
    delay below its age, and an age above 0.
    """
    placed = month_number("invoice_date")
    return (store.invoice.groupBy("billing_country", (F.lit(cutoff.year * 12 + cutoff.month) - placed).alias("age"),
                                  (month_number("recorded_at") - placed).alias("delay"))
            .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))


def reported_shares(known: DataFrame) -> DataFrame:
    """Per age up to a year, the share of a month's revenue that is on record by then, from months older than that."""
    by_delay = known.filter(F.col("age") > TREND_MONTHS).groupBy("delay").agg(F.sum("revenue").cast("double").alias("revenue"))
    ages = F.explode(F.sequence(F.lit(1), F.lit(TREND_MONTHS)))
    in_time = F.sum(F.when(F.col("delay") < F.col("age"), F.col("revenue")))
    return by_delay.withColumn("age", ages).groupBy("age").agg(F.try_divide(in_time, F.sum("revenue")).alias("share"))


def revenue_forecast(store: Store, cutoff: dt.date = dt.date(2025, 7, 1), months: int = 6) -> DataFrame:
    """Expected revenue of every billing country in each of the ``months`` from ``cutoff`` on, beside the actual one.

    A country keeps its recent size and grows as the whole store does: single
    countries are too small for a trend of their own.  Recent months are first
    scaled up by what usually is recorded late.  Only invoices placed and
    recorded before ``cutoff``, the first day of a month, shape the forecast.

    All steps after the first sum see a few rows for each country and month.
    A country without recent orders gets 0; without two months of revenue no
    growth is assumed.
    """
    if cutoff.day != 1:
        raise ValueError(f"cutoff must be the first day of a month, not {cutoff}")
    sums = monthly_sums(store, cutoff)
    on_record = (F.col("age") > 0) & (F.col("delay") < F.col("age"))
    shares = reported_shares(sums.filter(on_record))
    whole = F.col("revenue").cast("double") / F.when(F.col("share") > 0, F.col("share")).otherwise(1.0)
    sums = sums.join(F.broadcast(shares), "age", "left").withColumn("whole", F.when(on_record, whole))

    store_months = (sums.filter(F.col("age").between(1, TREND_MONTHS)).groupBy("age")
                    .agg(F.sum("whole").alias("whole")).filter("whole > 0"))
    growth = one_row(store_months.agg(F.coalesce(F.regr_slope(F.log("whole"), -F.col("age")), F.lit(0.0)).alias("growth")))
    actual = [F.coalesce(F.sum(F.when(F.col("age") == -i, F.col("revenue"))), F.lit(0)).cast(SUM_MONEY) for i in range(months)]
    countries = sums.groupBy("billing_country").agg(
        F.count("whole").alias("known"), F.array(*actual).alias("actual"),
        F.coalesce(F.sum(F.when(F.col("age") <= LEVEL_MONTHS, F.col("whole"))), F.lit(0.0)).alias("level"))

    # The level is the sum of a growing series, whose last month has age 1.
    grown = sum(F.exp(-F.col("growth") * age) for age in range(1, LEVEL_MONTHS + 1))
    return (countries.filter("known > 0").crossJoin(growth)
            .select("billing_country", "level", "growth", F.posexplode("actual").alias("ahead", "actual"))
            .select("billing_country", F.add_months(F.lit(cutoff), F.col("ahead")).alias("month"),
                    F.greatest(F.col("level") / grown * F.exp(F.col("growth") * F.col("ahead")), F.lit(0.0)).alias("forecast"), "actual"))
