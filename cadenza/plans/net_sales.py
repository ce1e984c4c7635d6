"""Sales after returns, sales from every angle, and how sign-ups turn into sales."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY, line_revenue, month_start, ratio_double
from cadenza.plans import customers, products, retention
from cadenza.plans.common import LINE, distinct_lines, join_tracks
from cadenza.sources.store import Store, table_path

CUBE = ["year", "country", "genre", "media_type"]


def net_sales_after_refunds(store: Store) -> DataFrame:
    """Gross revenue, refunds and net revenue per month of sale and genre.

    A refund counts in the month in which its line was sold.  Refunds of
    unknown lines fall under no month and no genre.  Lines are summed per month
    and track before the catalogue is joined.
    """
    back = store.refund.groupBy("invoice_line_id").agg(F.sum("amount").alias("refunded"), F.sum("quantity").alias("back"))
    inv = store.invoice.select("invoice_id", month_start("invoice_date").alias("month"))
    lines = (distinct_lines(store).select("invoice_line_id", "invoice_id", "track_id", "quantity",
                                          line_revenue().alias("gross"))
             .join(inv, "invoice_id", "left").join(back, "invoice_line_id", "full"))
    sums = ["gross", "quantity", "refunded", "back"]
    per_track = lines.groupBy("month", "track_id").agg(*[F.sum(c).alias(c) for c in sums])
    tracks = store.track.select("track_id", "genre_id").join(
        store.genre.select("genre_id", F.col("name").alias("genre")), "genre_id")
    total = (per_track.join(tracks, "track_id", "left").groupBy("month", "genre")
             .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums]))
    return total.select(
        "month", "genre", F.col("gross").cast(SUM_MONEY).alias("gross_revenue"), F.col("quantity").cast("bigint").alias("units"),
        F.col("refunded").cast(SUM_MONEY).alias("refunded"), F.col("back").cast("bigint").alias("units_refunded"),
        (F.col("gross") - F.col("refunded")).cast(SUM_MONEY).alias("net_revenue"),
        (ratio_double(F.col("refunded"), F.col("gross")) * 100.0).alias("refund_rate"))


def sales_cube(store: Store, target: str) -> DataFrame:
    """Revenue, units and buyers for every combination of year, country, genre and media type, subtotals included.

    ``dims`` names the dimensions that a row is broken down by.  Lines are
    first summed per customer.  All rows of a customer then meet in one task,
    which adds them up for each of the 16 breakdowns, so distinct buyers are
    exact and only sums are shuffled after that.  The cube is written
    to ``target`` and read back.
    """
    inv = store.invoice.select("invoice_id", "customer_id", F.year("invoice_date").alias("year"),
                               F.col("billing_country").alias("country"))
    tracks = (store.track.select("track_id", "genre_id", "media_type_id")
              .join(store.genre.select("genre_id", F.col("name").alias("genre")), "genre_id", "left")
              .join(store.media_type.select("media_type_id", F.col("name").alias("media_type")), "media_type_id", "left")
              .select("track_id", "genre", "media_type"))
    sold = distinct_lines(store).join(inv, "invoice_id").select(
        "year", "country", "customer_id", "track_id", "quantity", line_revenue().alias("revenue"))
    per_customer = (join_tracks(store, sold, tracks, "left").groupBy(*CUBE, "customer_id")
                    .agg(F.sum("revenue").alias("revenue"), F.sum("quantity").alias("units")))
    parts = per_customer.repartition("customer_id").mapInArrow(
        _breakdowns, "dims string, year int, country string, genre string, media_type string, revenue decimal(38,2), units long, buyers long")
    cube = parts.groupBy("dims", *CUBE).agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"), F.sum("units").alias("units"), F.sum("buyers").alias("buyers"))
    cube.select("dims", *CUBE, "revenue", "units", "buyers").write.parquet(target)
    return store.spark.read.parquet(target)


def _breakdowns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Revenue, units and buyers in each breakdown of rows that hold all sales of their customers."""
    held = list(batches)
    if not held:
        return
    sums = [("revenue", "sum"), ("units", "sum")]
    done = {frozenset(CUBE): pa.Table.from_batches(held)}
    for n in range(len(CUBE), -1, -1):
        for kept in combinations(CUBE, n):
            # The fewest rows that still have every dimension of this breakdown.
            rows = min((t for dims, t in done.items() if dims >= set(kept)), key=len)
            per = rows.group_by([*kept, "customer_id"]).aggregate(sums)
            per = done[frozenset(kept)] = per.rename_columns([c.removesuffix("_sum") for c in per.column_names])
            total = per.group_by([*kept]).aggregate([*sums, ("customer_id", "count")])
            yield from pa.table({
                "dims": pa.array([",".join(kept)] * len(total), pa.string()),
                **{c: total[c] if c in kept else pa.nulls(len(total), held[0].schema.field(c).type) for c in CUBE},
                "revenue": total["revenue_sum"], "units": total["units_sum"], "buyers": total["customer_id_count"]}).to_batches()


def signup_conversion(store: Store, window_days: int = 180) -> DataFrame:
    """Per month and channel of sign-up: who became a buyer, how soon, what they spent and how long they stayed.

    ``converted`` buyers first bought at most ``window_days`` days after they
    signed up; ``guests`` bought before.
    """
    day = F.to_date("invoice_date")
    bought = store.invoice.groupBy("customer_id").agg(F.min(day).alias("first"), F.max(day).alias("last"),
                                                      F.sum("total").alias("spent"))
    joined = (store.customer_signup.select("customer_id", "channel", F.to_date("signed_up_at").alias("signed"))
              .join(bought, "customer_id", "left"))
    stay = F.datediff(F.greatest("signed", "last"), F.least("signed", "first"))
    return joined.groupBy(F.trunc("signed", "month").alias("signup_month"), "channel").agg(
        F.count(F.lit(1)).alias("signups"), F.count("first").alias("buyers"),
        F.count_if(F.datediff("first", "signed") <= window_days).alias("converted"),
        F.count_if(F.col("first") < F.col("signed")).alias("guests"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        F.avg(F.when(F.col("first").isNotNull(), stay)).alias("avg_tenure_days"))


def line_sales_reports(store: Store, target: str) -> DataFrame:
    """The seven header-total reports rerun on each line's own revenue, each written below ``target``.

    Returns rows, sum and greatest value of the sales column of each report.
    """
    reports = {
        "top_tracks": (products.top_tracks, "total_sales"),
        "top_genre_artist_share": (products.top_genre_artist_share, "genre_sales"),
        "genre_sales_rank": (products.genre_sales_rank, "total_sales"),
        "top_albums": (products.top_albums, "total_sales"),
        "customer_track_sales": (customers.customer_track_sales, "total_sales"),
        "tenure_segments": (retention.tenure_segments, "total_spending"),
        "customer_affinity": (customers.customer_affinity, "total_sales"),
    }
    summary = None
    for name, (report, sales) in reports.items():
        report(store, measure=LINE).write.parquet(table_path(target, name))
        row = store.spark.read.parquet(table_path(target, name)).agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(sales).cast(SUM_MONEY).alias("line_sales"), F.max(sales).cast(SUM_MONEY).alias("top_sales"))
        summary = row if summary is None else summary.unionByName(row)
    return summary
