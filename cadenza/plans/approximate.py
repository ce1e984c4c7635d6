"""Approximate and sampled reports for audits and dashboards.

Sketch aggregates (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) merge partial results map-side, so each group costs a fixed amount
of memory however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import month_start
from cadenza.operators.joins import one_row
from cadenza.sources.store import Store

# HyperLogLog++ relative standard deviation: 5% error is about four of these.
HLL_RSD = 0.01
# Below this estimate the distinct count is recounted exactly, so small
# groups (where a sketch's relative error bites) are exact.
EXACT_BELOW = 1000


def approx_buyers_by_country(store: Store) -> DataFrame:
    """Estimated distinct buying customers per (billing country, month).

    Groups whose estimate is small are recounted exactly: their distinct
    (group, customer) pairs are few by definition.
    """
    inv = store.invoice.select("billing_country", month_start("invoice_date").alias("month"), "customer_id")
    est = inv.groupBy("billing_country", "month").agg(
        F.approx_count_distinct("customer_id", HLL_RSD).alias("est"))
    small = est.filter(F.col("est") < EXACT_BELOW).select("billing_country", "month")
    exact = (inv.join(small, [inv["billing_country"].eqNullSafe(small["billing_country"]),
                              inv["month"] == small["month"]], "left_semi")
             .groupBy("billing_country", "month").agg(F.countDistinct("customer_id").alias("exact")))
    out = est.join(exact, [est["billing_country"].eqNullSafe(exact["billing_country"]),
                           est["month"] == exact["month"]], "left")
    return out.select(est["billing_country"], est["month"],
                      F.coalesce(F.col("exact"), F.col("est")).cast("bigint").alias("buyers"))


def approx_order_value_quantiles(store: Store, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice total per billing country.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / ``accuracy``.
    """
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    g = store.invoice.groupBy("billing_country").agg(F.count("total").alias("invoices"), q.alias("q"))
    return g.select("billing_country", "invoices",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_top_tracks(store: Store, share: float = 1 / 1500) -> DataFrame:
    """Tracks on more than ``share`` of all invoice line rows, with their line counts.

    Counting lines per track is a single partially-aggregated pass, as cheap
    as a frequency sketch in Spark, so the counts returned are exact.
    """
    counts = store.invoice_line.groupBy("track_id").agg(F.count(F.lit(1)).alias("lines"))
    n = one_row(store.invoice_line.agg(F.count(F.lit(1)).alias("n")))
    return (counts.crossJoin(n).filter(F.col("lines") > F.col("n") * share)
            .select("track_id", "lines"))


def stratified_invoice_sample(store: Store, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each invoice independently with probability ``fraction``, the same in
    every billing country.

    The draw is a hash of (seed, invoice_id), so a rerun, a retried task or a
    different partitioning keeps exactly the same rows.
    """
    u = (F.xxhash64(F.lit(seed), F.col("invoice_id")) % F.lit(1 << 30)).cast("double")
    u = F.when(u < 0, u + float(1 << 30)).otherwise(u) / float(1 << 30)
    return store.invoice.filter(u < F.lit(fraction))
