"""How customers come, stay and go: revenue movement between years, and the time until they buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY
from cadenza.sources.store import Store

GROUPS = ("new", "returned", "kept", "lost")


def revenue_change_by_customer_movement(store: Store) -> DataFrame:
    """Each country's yearly revenue and its change, explained by new, returned, kept and lost customers.

    Invoices are summed per customer and year first, so whatever follows sees
    at most one row for each year of a customer.  A year without a purchase
    after one with some gives one more row, which counts the customer as lost.
    """
    spend = (store.invoice.filter("customer_id is not null").groupBy("customer_id", F.year("invoice_date").alias("year"))
             .agg(F.coalesce(F.sum("total"), F.lit(0)).cast(SUM_MONEY).alias("spent"))
             .join(store.store_customer.select("customer_id", "country"), "customer_id"))
    years = Window.partitionBy("customer_id").orderBy("year")
    nothing = F.lit(0).cast(SUM_MONEY)
    before, after = F.lag("year").over(years), F.lead("year").over(years)
    moved = spend.select(
        "country", "year", "spent", F.lag("spent").over(years).alias("earlier"),
        F.when(before.isNull(), "new").when(before == F.col("year") - 1, "kept").otherwise("returned").alias("moved"),
        (F.coalesce(after, F.lit(0)) != F.col("year") + 1).alias("leaves"))
    latest = spend.agg(F.max("year")).first()[0]
    stays = moved.select("country", "year", "moved", F.col("spent").alias("now"),
                         F.when(F.col("moved") == "kept", F.col("earlier")).otherwise(nothing).alias("then"))
    leaves = (moved.filter(F.col("leaves") & (F.col("year") < F.lit(latest)))
              .select("country", (F.col("year") + 1).alias("year"), F.lit("lost").alias("moved"), nothing.alias("now"), F.col("spent").alias("then")))
    total = lambda c, group=None: F.sum(F.when(F.col("moved") == group, F.col(c)).otherwise(nothing) if group else F.col(c)).cast(SUM_MONEY)
    return stays.unionByName(leaves).groupBy("country", "year").agg(
        total("now").alias("revenue"), (total("now") - total("then")).cast(SUM_MONEY).alias("revenue_change"),
        total("now", "new").alias("new_revenue"), total("now", "returned").alias("returned_revenue"),
        (total("now", "kept") - total("then", "kept")).cast(SUM_MONEY).alias("kept_change"), total("then", "lost").alias("lost_revenue"),
        *[F.count_if(F.col("moved") == group).alias(f"{group}_customers") for group in GROUPS])


def repurchase_curve(store: Store, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Per home country, the chance that a customer has bought again some days after a purchase day.

    The Kaplan-Meier estimate: a customer who hasn't returned by ``as_of`` is
    at risk for as long as they were watched, and never counts as returned.
    Waits are counted per country and length first, which leaves a row for each
    day of the sales period at most.
    """
    days = (store.invoice.filter(F.col("invoice_date") < F.lit(as_of).cast("timestamp_ntz"))
            .select("customer_id", F.to_date("invoice_date").alias("day")).distinct())
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    waits = (days.select("customer_id", "day", following.alias("next"))
             .join(store.store_customer.select("customer_id", "country"), "customer_id")
             .groupBy("country", F.datediff(F.coalesce("next", F.lit(as_of)), "day").alias("days"))
             .agg(F.count(F.lit(1)).alias("waits"), F.count("next").alias("returned")))
    longer = Window.partitionBy("country").orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum("waits").over(longer)).filter("returned > 0")
    # ln(0) is NULL and skipped; it can only come last, where everybody at risk returns.
    staying = F.exp(F.sum(F.log(1 - F.col("returned") / F.col("at_risk"))).over(Window.partitionBy("country").orderBy("days")))
    chance = F.when(F.col("returned") == F.col("at_risk"), 1.0).otherwise(1 - staying)
    return at_risk.select("country", "days", "at_risk", "returned", chance.alias("return_probability"))
