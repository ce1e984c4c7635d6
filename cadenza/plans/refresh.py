"""The nightly run: load, audit and repair a snapshot, then refresh every report.

Each job's rows are written to its own folder under one run folder, in a
fixed order; the first job that fails stops the run, so no later report is
written from a half-checked snapshot.  Reports read the raw (ingested)
snapshot, not the repaired one, so their figures describe the data as
delivered.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import customers, markets, products, quality, retention
from cadenza.sources.store import Store

AS_OF = dt.date(2026, 1, 1)


def _reports(raw: Store) -> list[tuple[str, DataFrame]]:
    return [
        ("top_tracks", products.top_tracks(raw)),
        ("customer_geography", markets.customer_geography(raw)),
        ("revenue_by_geography", markets.revenue_by_geography(raw)),
        ("top_customers_by_country", markets.top_customers_by_country(raw)),
        ("purchase_patterns", customers.purchase_patterns(raw)),
        ("churn_rate", retention.churn_rate(raw)),
        ("top_genre_artist_share", products.top_genre_artist_share(raw)),
        ("multi_genre_customers", customers.multi_genre_customers(raw)),
        ("genre_sales_rank", products.genre_sales_rank(raw)),
        ("quiet_before_last_purchase", retention.quiet_before_last_purchase(raw)),
        ("top_albums", products.top_albums(raw)),
        ("genre_sales_outside", products.genre_sales_outside(raw)),
        ("tenure_segments", retention.tenure_segments(raw)),
        ("churn_rate_by_country", retention.churn_rate_by_country(raw)),
        ("customer_lifetime_value", customers.customer_lifetime_value(raw, as_of=AS_OF)),
        ("country_spend_summary", markets.country_spend_summary(raw)),
    ]


def nightly_report_refresh(spark: SparkSession, source: str, run_folder: str) -> DataFrame:
    """Run the whole refresh into ``run_folder`` (which must be new) and return
    (job_name, row_count) for every job, counted from the rows it wrote."""
    snapshot = os.path.join(run_folder, "snapshot")
    out = os.path.join(run_folder, "jobs")
    counts: list[tuple[str, int]] = []

    def save(name: str, df: DataFrame) -> None:
        path = os.path.join(out, name)
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))

    save("ingest_store_snapshot", quality.ingest_store_snapshot(spark, source, snapshot))
    raw = Store(spark, snapshot)
    save("duplicate_audit", quality.duplicate_audit(raw))
    save("null_profile", quality.null_profile(raw))
    save("referential_integrity_audit", quality.referential_integrity_audit(raw))
    save("repair_defaults_snapshot",
         quality.repair_defaults_snapshot(raw, os.path.join(run_folder, "repaired")))
    for name, df in _reports(raw):
        save(name, df)
    return spark.createDataFrame(counts, "job_name string, row_count bigint")
