"""Run any report straight from a folder of store tables.

Each function takes a SparkSession and the folder holding
``<table>.parquet`` for the eleven store tables, and returns the report as a
lazy DataFrame with the report's default parameters (override them by
keyword).  The functions in ``cadenza.plans`` take a ``Store`` instead, so
several reports can share one set of table reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import (
    approximate,
    baskets,
    catalogue,
    customers,
    facts,
    forecast,
    markets,
    models,
    movement,
    net_sales,
    network,
    patterns,
    people,
    prices,
    products,
    quality,
    reach,
    refresh,
    retention,
    sessions,
    similarity,
    staff,
)
from cadenza.sources.store import Store, checkpoint_base, new_run_folder
from cadenza.streaming import runs


def top_tracks(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.top_tracks(Store(spark, folder), **kw)


def top_genre_artist_share(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.top_genre_artist_share(Store(spark, folder), **kw)


def genre_sales_rank(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.genre_sales_rank(Store(spark, folder), **kw)


def top_albums(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.top_albums(Store(spark, folder), **kw)


def genre_sales_outside(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.genre_sales_outside(Store(spark, folder), **kw)


def customer_geography(spark: SparkSession, folder: str) -> DataFrame:
    return markets.customer_geography(Store(spark, folder))


def revenue_by_geography(spark: SparkSession, folder: str) -> DataFrame:
    return markets.revenue_by_geography(Store(spark, folder))


def top_customers_by_country(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return markets.top_customers_by_country(Store(spark, folder), **kw)


def country_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return markets.country_spend_summary(Store(spark, folder))


def cross_border_sales(spark: SparkSession, folder: str) -> DataFrame:
    return markets.cross_border_sales(Store(spark, folder))


def customer_track_sales(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return customers.customer_track_sales(Store(spark, folder), **kw)


def purchase_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return customers.purchase_patterns(Store(spark, folder))


def multi_genre_customers(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return customers.multi_genre_customers(Store(spark, folder), **kw)


def customer_affinity(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return customers.customer_affinity(Store(spark, folder), **kw)


def customer_spend_history(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_spend_history(Store(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return customers.customer_lifetime_value(Store(spark, folder), **kw)


def top_track_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    return customers.top_track_per_customer(Store(spark, folder))


def churn_rate(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return retention.churn_rate(Store(spark, folder), **kw)


def churn_rate_by_country(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return retention.churn_rate_by_country(Store(spark, folder), **kw)


def quiet_before_last_purchase(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return retention.quiet_before_last_purchase(Store(spark, folder), **kw)


def tenure_segments(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return retention.tenure_segments(Store(spark, folder), **kw)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(Store(spark, folder))


def inactive_customers(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return retention.inactive_customers(Store(spark, folder), **kw)


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return markets.monthly_sales_trend(Store(spark, folder))


def rfm_segments(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return customers.rfm_segments(Store(spark, folder), **kw)


# Audits and data jobs.  Jobs that write take ``target``; by default a new
# folder under the cluster's shared ``spark.checkpoint.dir``.

def _target(spark: SparkSession, target: str | None, prefix: str) -> str:
    return target or new_run_folder(checkpoint_base(spark), prefix)


def ingest_store_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return quality.ingest_store_snapshot(spark, folder, _target(spark, target, "snapshot"))


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_audit(Store(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(Store(spark, folder))


def repair_defaults_snapshot(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return quality.repair_defaults_snapshot(Store(spark, folder), _target(spark, target, "repaired"))


def referential_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.referential_integrity_audit(Store(spark, folder))


def invoice_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invoice_total_reconciliation(Store(spark, folder))


def deduplicate_invoice_lines(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return quality.deduplicate_invoice_lines(Store(spark, folder), _target(spark, target, "invoice_line"))


def namesake_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namesake_audit(Store(spark, folder))


def price_deviation_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.price_deviation_audit(Store(spark, folder))


def padded_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.padded_text_audit(Store(spark, folder))


def genre_catalogue_profile(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.genre_catalogue_profile(Store(spark, folder))


def media_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.media_type_performance(Store(spark, folder))


def artist_revenue_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.artist_revenue_ranking(Store(spark, folder))


def catalogue_unsold_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.catalogue_unsold_tracks(Store(spark, folder))


def playlist_summary(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.playlist_summary(Store(spark, folder))


def genre_trend_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.genre_trend_by_year(Store(spark, folder))


def genre_share_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.genre_share_by_country(Store(spark, folder))


def employee_reporting_chain(spark: SparkSession, folder: str) -> DataFrame:
    return staff.employee_reporting_chain(Store(spark, folder))


def revenue_rollup_by_manager(spark: SparkSession, folder: str) -> DataFrame:
    return staff.revenue_rollup_by_manager(Store(spark, folder))


def support_rep_performance(spark: SparkSession, folder: str) -> DataFrame:
    return staff.support_rep_performance(Store(spark, folder))


def playlist_track_communities(spark: SparkSession, folder: str) -> DataFrame:
    return network.playlist_track_communities(Store(spark, folder))


def playlist_track_rank(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return network.playlist_track_rank(Store(spark, folder), **kw)


def track_copurchase_pairs(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return baskets.track_copurchase_pairs(Store(spark, folder), **kw)


def genre_copurchase_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.genre_copurchase_affinity(Store(spark, folder))


def approx_buyers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_buyers_by_country(Store(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_order_value_quantiles(Store(spark, folder))


def approx_top_tracks(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_top_tracks(Store(spark, folder))


def stratified_invoice_sample(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return approximate.stratified_invoice_sample(Store(spark, folder), **kw)


def sales_fact_build(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return facts.sales_fact_build(Store(spark, folder), _target(spark, target, "sales_fact"))


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    return facts.customer_360(Store(spark, folder))


def country_market_report(spark: SparkSession, folder: str) -> DataFrame:
    return facts.country_market_report(Store(spark, folder))


def purchase_sessions(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return sessions.purchase_sessions(Store(spark, folder), **kw)


# Streaming and incremental jobs, run over the table as a feed (see
# ``cadenza.streaming.runs`` for the checkpointed, resumable form).

def streaming_invoice_line_dedup(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.streaming_invoice_line_dedup(spark, folder, **kw)


def streaming_track_sales_totals(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.streaming_track_sales_totals(spark, folder, **kw)


def streaming_revenue_by_country_hour(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.streaming_revenue_by_country_hour(spark, folder, **kw)


def late_invoice_quarantine(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.late_invoice_quarantine(spark, folder, **kw)


def daily_sales_partitions(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.daily_sales_partitions(spark, folder, **kw)


def incremental_invoice_upsert(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.incremental_invoice_upsert(spark, folder, **kw)


def refund_check_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.refund_check_stream(spark, folder, **kw)


def churn_alerts_stream(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return runs.churn_alerts_stream(spark, folder, **kw)


def nightly_report_refresh(spark: SparkSession, folder: str, run_folder: str | None = None) -> DataFrame:
    return refresh.nightly_report_refresh(spark, folder, _target(spark, run_folder, "nightly"))


# Models and similarity search.

def similar_customers_by_genre(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return similarity.similar_customers_by_genre(Store(spark, folder), **kw)


def churn_prediction(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return models.churn_prediction(Store(spark, folder), **kw).select(
        "customer_id", "churn_probability", "in_holdout")


def customer_spend_forecast(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return models.customer_spend_forecast(Store(spark, folder), **kw)


def customer_clusters(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return models.customer_clusters(Store(spark, folder), **kw).drop("features")


def track_recommendations(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return models.track_recommendations(Store(spark, folder), **kw)


def artist_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return catalogue.artist_monthly_trend(Store(spark, folder))


def media_type_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return markets.media_type_by_country(Store(spark, folder))


def repeat_purchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return retention.repeat_purchase_interval(Store(spark, folder))


def churn_risk_by_segment(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return facts.churn_risk_by_segment(Store(spark, folder), **kw)


def artist_rank_within_genre(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return products.artist_rank_within_genre(Store(spark, folder), **kw)


def net_sales_after_refunds(spark: SparkSession, folder: str) -> DataFrame:
    return net_sales.net_sales_after_refunds(Store(spark, folder))


def signup_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return net_sales.signup_conversion(Store(spark, folder))


def sales_cube(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return net_sales.sales_cube(Store(spark, folder), target or new_run_folder(checkpoint_base(spark), "sales-cube"))


def line_sales_reports(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    return net_sales.line_sales_reports(Store(spark, folder), target or new_run_folder(checkpoint_base(spark), "line-sales"))


# People and how they move.

def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    return people.customer_identity_groups(Store(spark, folder))


def erase_inactive_customers(spark: SparkSession, folder: str, target: str | None = None, **kw) -> DataFrame:
    return people.erase_inactive_customers(Store(spark, folder), _target(spark, target, "erased"), **kw)


def revenue_change_by_customer_movement(spark: SparkSession, folder: str) -> DataFrame:
    return movement.revenue_change_by_customer_movement(Store(spark, folder))


def repurchase_curve(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return movement.repurchase_curve(Store(spark, folder), **kw)


def revenue_forecast(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return forecast.revenue_forecast(Store(spark, folder), **kw)


def buyers_by_date_range(spark: SparkSession, folder: str, target: str | None = None, **kw) -> DataFrame:
    return reach.buyers_by_date_range(Store(spark, folder), _target(spark, target, "buyer-sketches"), **kw)


def price_before_sale(spark: SparkSession, folder: str) -> DataFrame:
    return prices.price_before_sale(Store(spark, folder))


# Patterns.

def album_bundles(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return patterns.album_bundles(Store(spark, folder), **kw)


def genre_take_up_paths(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return patterns.genre_take_up_paths(Store(spark, folder), **kw)


def artist_name_variants(spark: SparkSession, folder: str, **kw) -> DataFrame:
    return patterns.artist_name_variants(Store(spark, folder), **kw)
