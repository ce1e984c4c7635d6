"""Customer reports: what each customer buys, how often, and what they are worth.

Invoices and lines are collapsed to one row per customer (or per customer and
track) before any join to ``store_customer`` or the catalogue, so a very
active customer or a hit track is absorbed by partial aggregation and never
reaches a join or a window as one huge key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import SUM_MONEY, full_name, line_revenue, rounded_quotient
from cadenza.operators.joins import bounded_broadcast
from cadenza.operators.ranking import global_rank
from cadenza.plans.common import HEADER, catalogue, distinct_lines, join_customers, join_tracks, line_amount
from cadenza.sources.store import Store


def _invoice_lines_left(store: Store) -> DataFrame:
    """Every invoice with its lines (repeats kept); an invoice without lines keeps
    one row whose line columns are NULL."""
    lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    inv = store.invoice.select("invoice_id", "customer_id", "total")
    return inv.join(lines, "invoice_id", "left")


def customer_track_sales(store: Store, measure: str = HEADER) -> DataFrame:
    """Quantity and sales per (customer full name, track name), every customer included."""
    per = (_invoice_lines_left(store).filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id", "track_id")
           .agg(F.sum("quantity").alias("q"), F.sum(line_amount(measure)).alias("s")))
    t = store.track.select("track_id", F.col("name").alias("track_name"))
    named = join_tracks(store, per, t, "left").drop("track_id")
    c = store.store_customer.select("customer_id", full_name().alias("full_name"))
    return (c.join(named, "customer_id", "left")
            .groupBy("full_name", "track_name")
            .agg(F.sum("q").cast("bigint").alias("total_quantity"),
                 F.sum("s").cast(SUM_MONEY).alias("total_sales"))
            # Most quantities are 1; the names let the sort deal those rows over many tasks.
            .orderBy(F.col("total_quantity").desc_nulls_last(), "full_name", "track_name"))


def purchase_patterns(store: Store) -> DataFrame:
    """Per buying customer: orders, mean days between orders, and order value figures.

    The gaps between consecutive orders telescope, so their mean is the span
    from first to last order day divided by the number of gaps.
    """
    per = store.invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.datediff(F.max("invoice_date"), F.min("invoice_date")).alias("span_days"),
        F.sum("total").cast(SUM_MONEY).alias("total_spent"),
        F.avg("total").alias("avg_total"),
        F.max("total").alias("max_order_value"),
        F.min("total").alias("min_order_value"))
    c = store.store_customer.select("customer_id", full_name().alias("customer_name"))
    gaps = F.col("total_purchases") - 1
    avg_days = F.when(gaps > 0, F.round(F.col("span_days").cast(T.DecimalType(20, 0)) / gaps, 4))
    return (per.join(c, "customer_id")
            .filter(F.col("total_spent") > 0)
            .select("customer_id", "customer_name", "total_purchases",
                    avg_days.cast(T.DecimalType(24, 4)).alias("avg_days_between_purchases"),
                    "total_spent",
                    F.round("avg_total", 6).cast(T.DecimalType(24, 6)).alias("avg_order_value"),
                    "max_order_value", "min_order_value")
            .orderBy(F.col("avg_days_between_purchases").asc_nulls_first(),
                     F.col("total_spent").desc_nulls_last(), F.col("total_purchases").desc()))


def multi_genre_customers(store: Store, min_genres: int = 3) -> DataFrame:
    """Customers who bought tracks from at least ``min_genres`` distinct genres."""
    inv = store.invoice.select("invoice_id", "customer_id")
    pairs = (store.invoice_line.select("invoice_id", "track_id").join(inv, "invoice_id")
             .select("customer_id", "track_id").distinct())
    t = store.track.select("track_id", "genre_id")
    g = bounded_broadcast(store.genre.select("genre_id"))
    per = (join_tracks(store, pairs, t).join(g, "genre_id")
           .groupBy("customer_id")
           .agg(F.countDistinct("genre_id").alias("genre_count"),
                F.count(F.lit(1)).alias("track_count")))
    c = store.store_customer.select("customer_id", full_name().alias("customer"))
    return (per.filter(F.col("genre_count") >= min_genres).join(c, "customer_id")
            .select("customer_id", "customer", "genre_count", "track_count")
            .orderBy(F.col("genre_count").desc()))


def customer_affinity(store: Store, measure: str = HEADER) -> DataFrame:
    """Quantity and sales per (customer, artist name, genre name), every invoice included.

    Each name of an artist or genre is stood for by the smallest id that has it,
    and names are added once the lines are summed, so that lines carry only numbers.
    """
    c = store.store_customer.select("customer_id", "first_name", "last_name")
    known = c.select("customer_id", F.col("customer_id").alias("cid"))
    inv = join_customers(store, store.invoice.select("invoice_id", "customer_id", "total"), known)
    lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    sold = inv.join(lines, "invoice_id", "left").select(
        F.col("cid").alias("customer_id"), "track_id", "quantity", line_amount(measure).alias("s"))
    artists = store.artist.groupBy(F.col("name").alias("artist_name")).agg(F.min("artist_id").alias("artist"))
    genres = store.genre.groupBy(F.col("name").alias("genre_name")).agg(F.min("genre_id").alias("genre"))
    cat = (catalogue(store, album="left", artist="left", genre="left")
           .join(artists, "artist_name", "left").join(genres, "genre_name", "left").select("track_id", "artist", "genre"))
    summed = join_tracks(store, sold, cat, "left").groupBy("customer_id", "artist", "genre").agg(
        F.sum("quantity").cast("bigint").alias("total_quantity"), F.sum("s").cast(SUM_MONEY).alias("total_sales"))
    return (summed.join(c, "customer_id", "left").join(artists, "artist", "left").join(genres, "genre", "left")
            .select("customer_id", "first_name", "last_name", "artist_name", "genre_name", "total_quantity", "total_sales")
            .orderBy(F.col("customer_id").asc_nulls_first(), F.col("total_quantity").desc_nulls_last()))


def customer_spend_history(store: Store) -> DataFrame:
    """Spend and order count per (customer, billing country, exact invoice timestamp)."""
    per = store.invoice.groupBy("customer_id", "billing_country", "invoice_date").agg(
        F.sum("total").cast(SUM_MONEY).alias("total_spending"),
        F.count(F.lit(1)).alias("num_of_orders"))
    c = store.store_customer.select(F.col("customer_id").alias("cid"), full_name().alias("name"))
    return (per.join(c, per["customer_id"] == c["cid"], "left")
            .select("customer_id", "name", "billing_country", "invoice_date", "total_spending",
                    "num_of_orders")
            .orderBy(F.col("name").asc_nulls_first()))


def customer_lifetime_value(store: Store, as_of: dt.date | None = dt.date(2026, 1, 1)) -> DataFrame:
    """Per buying customer: tenure in days, orders, spend, mean order value and
    days since the last order, counted to ``as_of`` (today when None)."""
    today = F.current_date() if as_of is None else F.lit(as_of)
    per = store.invoice.groupBy("customer_id").agg(
        F.datediff(F.max("invoice_date"), F.min("invoice_date")).alias("tenure_days"),
        F.count(F.lit(1)).alias("purchase_frequency"),
        F.sum("total").cast(SUM_MONEY).alias("total_spent"),
        F.max(F.to_date("invoice_date")).alias("last_day"))
    c = store.store_customer.select("customer_id", full_name().alias("customer"))
    return (per.join(c, "customer_id")
            .select("customer_id", "customer", "tenure_days", "purchase_frequency", "total_spent",
                    rounded_quotient(F.col("total_spent"), F.col("purchase_frequency").cast(T.DecimalType(20, 0)))
                    .cast(SUM_MONEY).alias("avg_order_value"),
                    F.datediff(today, F.col("last_day")).alias("days_since_last_purchase"))
            .orderBy(F.col("days_since_last_purchase").desc_nulls_last()))


def top_track_per_customer(store: Store) -> DataFrame:
    """Each customer's most bought track by quantity; ties go to the smaller track id."""
    inv = store.invoice.select("invoice_id", "customer_id")
    c = store.store_customer.select("customer_id")
    per = (distinct_lines(store).select("invoice_id", "track_id", "unit_price", "quantity")
           .join(inv, "invoice_id")
           .groupBy("customer_id", "track_id")
           .agg(F.sum("quantity").alias("quantity"),
                F.sum(line_revenue()).cast(SUM_MONEY).alias("line_revenue")))
    t = store.track.select("track_id", F.col("name").alias("track_name"))
    known = join_tracks(store, per.join(c, "customer_id"), t)
    # max over (quantity, -track_id) picks the top track without a window.
    best = known.groupBy("customer_id").agg(F.max(F.struct(
        F.col("quantity"), (-F.col("track_id")).alias("neg_id"), F.col("track_id"),
        F.col("track_name"), F.col("line_revenue"))).alias("b"))
    return best.select("customer_id", F.col("b.track_id").alias("track_id"),
                       F.col("b.track_name").alias("track_name"),
                       F.col("b.quantity").cast("bigint").alias("quantity"),
                       F.col("b.line_revenue").alias("line_revenue"))


def rfm_segments(store: Store, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """Recency, frequency and spend of each buying customer, each scored 1 to 5.

    For each measure customers are ordered so the best come last and ranked
    (ties share the lowest rank); with n customers the score is
    1 + floor(5 (rank - 1) / n).  Ranks are computed without gathering all
    customers into one task (``global_rank``).
    """
    c = store.store_customer.select("customer_id")
    per = (store.invoice.groupBy("customer_id").agg(
        F.max(F.to_date("invoice_date")).alias("last_day"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("total").alias("spent"))
        .join(c, "customer_id")
        .select("customer_id",
                F.datediff(F.lit(as_of), F.col("last_day")).alias("recency_days"),
                "frequency",
                F.coalesce(F.col("spent"), F.lit(0)).cast(SUM_MONEY).alias("monetary")))
    per = per.checkpoint(eager=True)
    n = per.count()
    ranked = global_rank(per, "recency_days", descending=True, out="r_rank")
    ranked = global_rank(ranked, "frequency", out="f_rank")
    ranked = global_rank(ranked, "monetary", out="m_rank")

    def score(r: str):
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(r) - 1) / F.lit(n))).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "frequency", "monetary",
        score("r_rank").alias("r_score"), score("f_rank").alias("f_score"),
        score("m_rank").alias("m_score")).withColumn(
        "rfm", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                        F.col("m_score").cast("string")))
