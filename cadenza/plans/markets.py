"""Market reports: where the customers live, where invoices are billed, what each
country spends.

Invoices are first collapsed per customer_id (partial aggregation absorbs the
very active customers map-side) and only then joined to ``store_customer``,
which has one row per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import SUM_MONEY, full_name, line_revenue, money_sum, ratio_double, rounded_quotient
from cadenza.plans.common import distinct_lines
from cadenza.operators.ranking import rank_within
from cadenza.sources.store import Store


def customer_geography(store: Store) -> DataFrame:
    """Customers per (country, state, city) of stored text; a NULL state reads 'Unknown'."""
    c = store.store_customer
    return (c.groupBy("city", "state", "country").agg(F.count(F.lit(1)).alias("customer_count"))
            .select("city", F.coalesce("state", F.lit("Unknown")).alias("state"), "country",
                    "customer_count")
            .orderBy(F.col("country").asc_nulls_first()))


def revenue_by_geography(store: Store) -> DataFrame:
    """Invoice count and revenue per billing (country, state, city), no subtotals."""
    i = store.invoice
    return (i.groupBy(F.col("billing_country").alias("country"), F.col("billing_state").alias("state"),
                      F.col("billing_city").alias("city"))
            .agg(F.count(F.lit(1)).alias("no_of_invoices"), money_sum("total").alias("total_revenue"))
            .orderBy(F.col("no_of_invoices").desc(), F.col("total_revenue").desc_nulls_last()))


def spend_per_customer(store: Store) -> DataFrame:
    """One row per invoice customer_id: invoice count and spend (NULL totals skipped)."""
    return store.invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spent"))


def top_customers_by_country(store: Store, k: int = 5) -> DataFrame:
    """Top k customer names by revenue within each home country; ties can add rows.

    Namesakes in one country merge into one name, as name-keyed reports do.
    """
    spend = spend_per_customer(store)
    c = store.store_customer.select("customer_id", "country", "first_name", "last_name")
    groups = (spend.join(c, "customer_id")
              .groupBy("country", "first_name", "last_name")
              .agg(F.sum("spent").cast(SUM_MONEY).alias("total_revenue")))
    # Filtering directly on the rank lets Spark keep only the top k per
    # country on each side of the shuffle (WindowGroupLimit).
    ranked = groups.withColumn("countrywiserank", rank_within(["country"], "total_revenue"))
    return (ranked.filter(F.col("countrywiserank") <= k)
            .select("country", full_name().alias("customer"), "total_revenue", "countrywiserank")
            .orderBy(F.col("country").asc_nulls_first(), F.col("total_revenue").desc_nulls_last()))


def country_spend_summary(store: Store) -> DataFrame:
    """Per home country, over invoices with lines: mean lines per invoice, spend,
    buyers and spend per buyer.  Quantity plays no part in the line count."""
    per_invoice = store.invoice_line.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("lines"))
    inv = store.invoice.select("invoice_id", "customer_id", "total").join(per_invoice, "invoice_id")
    c = store.store_customer.select("customer_id", "country")
    per_cust = inv.groupBy("customer_id").agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("invoices"), F.sum("total").alias("spent"))
    g = (per_cust.join(c, "customer_id").groupBy("country").agg(
        F.sum("lines").cast(T.DecimalType(38, 0)).alias("lines"),
        F.sum("invoices").alias("invoices"),
        F.sum("spent").cast(SUM_MONEY).alias("total_spent"),
        F.count(F.lit(1)).alias("no_of_customers")))
    return (g.select(
        "country",
        rounded_quotient(F.col("lines"), F.col("invoices").cast(T.DecimalType(20, 0)), 0).cast(T.DecimalType(38, 0))
        .alias("average_tracks_per_customer"),
        "total_spent",
        "no_of_customers",
        rounded_quotient(F.col("total_spent"), F.col("no_of_customers").cast(T.DecimalType(20, 0))).cast(SUM_MONEY)
        .alias("avg_total_spent"))
        .orderBy(F.col("avg_total_spent").desc_nulls_last()))


def cross_border_sales(store: Store) -> DataFrame:
    """Invoices and revenue per (home country, billing country) pair."""
    per = store.invoice.groupBy("customer_id", "billing_country").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total").alias("s"))
    c = store.store_customer.select("customer_id", F.col("country").alias("home_country"))
    g = per.join(c, "customer_id").groupBy("home_country", "billing_country").agg(
        F.sum("n").alias("invoices"), F.sum("s").cast(SUM_MONEY).alias("revenue"))
    return g.withColumn("abroad", F.col("home_country") != F.col("billing_country"))


def monthly_sales_trend(store: Store) -> DataFrame:
    """Invoice revenue, count and buyers per calendar month, empty months included,
    with the change from the month before."""
    month = F.trunc(F.to_date("invoice_date"), "month")
    per = store.invoice.groupBy(month.alias("month")).agg(
        F.sum("total").alias("revenue"), F.count(F.lit(1)).alias("invoices"),
        F.countDistinct("customer_id").alias("buyers"))
    # The calendar between the first and last month: one row per month.
    span = per.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = months.join(per, "month", "left").select(
        "month",
        F.coalesce(F.col("revenue"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        F.coalesce(F.col("invoices"), F.lit(0)).alias("invoices"),
        F.coalesce(F.col("buyers"), F.lit(0)).alias("buyers"))
    # One row per month of a fixed calendar span: a single ordered window is small.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return full.select(
        "month", "revenue", "invoices", "buyers",
        (F.col("revenue") - prev).cast(SUM_MONEY).alias("revenue_change"),
        F.try_divide((F.col("revenue") - prev).cast("double") * 100.0, prev.cast("double")).alias("change_pct"))


def media_type_by_country(store: Store) -> DataFrame:
    """Line revenue, units and lines per billing country and media type, with
    the media type's share (percent) of the country's line revenue.

    Distinct lines are summed per (country, track) first, so the dominant
    country and the hit tracks are absorbed by partial aggregation before the
    track join.  Lines of an unknown track fall under a NULL media type rather
    than being dropped; the country's total is taken over a few rows per
    country after aggregation.
    """
    inv = store.invoice.select("invoice_id", "billing_country")
    per_track = (distinct_lines(store).select("invoice_id", "track_id", "unit_price", "quantity")
                 .join(inv, "invoice_id")
                 .groupBy("billing_country", "track_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                      F.sum(line_revenue()).alias("revenue")))
    t = store.track.select("track_id", "media_type_id")
    per = (per_track.join(t, "track_id", "left")
           .groupBy("billing_country", "media_type_id")
           .agg(F.sum("lines").alias("lines"), F.sum("units").cast("bigint").alias("units"),
                F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    m = store.media_type.select("media_type_id", F.col("name").alias("media_type"))
    country_total = F.sum("revenue").over(Window.partitionBy("billing_country"))
    return per.join(m, "media_type_id", "left").select(
        "billing_country", "media_type_id", "media_type", "lines", "units", "revenue",
        (ratio_double(F.col("revenue"), country_total) * 100.0).alias("revenue_share_pct"))
