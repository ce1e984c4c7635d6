"""Reports without a plain-SQL statement of their result: bounds, laws and brute force."""

import math
import os

import pytest
from pyspark.sql import functions as F

from cadenza import reports
from cadenza.plans import quality
from cadenza.sources.store import SchemaMismatch, Store, TABLES

from compare import duck, folder


@pytest.fixture(scope="module")
def sf():
    return folder("sf0.01")


@pytest.fixture(scope="module")
def con(sf):
    return duck(sf)


def test_approx_buyers_within_error(spark, sf, con):
    got = {(r.billing_country, r.month): r.buyers for r in reports.approx_buyers_by_country(spark, sf).collect()}
    exact = {(c, m): n for c, m, n in con.execute(
        "SELECT billing_country, CAST(date_trunc('month', invoice_date) AS DATE), COUNT(DISTINCT customer_id) "
        "FROM invoice GROUP BY 1, 2").fetchall()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_error(spark, sf, con):
    rows = reports.approx_order_value_quantiles(spark, sf).collect()
    totals = {}
    for c, t in con.execute("SELECT billing_country, total FROM invoice WHERE total IS NOT NULL").fetchall():
        totals.setdefault(c, []).append(t)
    assert len(rows) == len(con.execute("SELECT DISTINCT billing_country FROM invoice").fetchall())
    for r in rows:
        vals = sorted(totals.get(r.billing_country, []))
        n = len(vals)
        assert r.invoices == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if n == 0:
                assert v is None
                continue
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_approx_top_tracks_thresholds(spark, sf, con):
    got = {r.track_id: r.lines for r in reports.approx_top_tracks(spark, sf).collect()}
    n = con.execute("SELECT COUNT(*) FROM invoice_line").fetchone()[0]
    counts = dict(con.execute("SELECT track_id, COUNT(*) FROM invoice_line GROUP BY 1").fetchall())
    for t, c in counts.items():
        if c > n / 1000:
            assert t in got
        if c < n / 2000:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= n / 10000


def test_stratified_sample_bounds_and_rerun(spark, sf, con):
    df = reports.stratified_invoice_sample(spark, sf)
    rows = df.collect()
    assert len({r.invoice_id for r in rows}) == len(rows)
    kept = {}
    for r in rows:
        kept[r.billing_country] = kept.get(r.billing_country, 0) + 1
    for c, n in con.execute("SELECT billing_country, COUNT(*) FROM invoice GROUP BY 1").fetchall():
        f = 0.01
        assert abs(kept.get(c, 0) - f * n) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    again = {r.invoice_id for r in reports.stratified_invoice_sample(spark, sf).collect()}
    assert again == {r.invoice_id for r in rows}


def test_communities_are_closed_under_playlists(spark, sf, con):
    got = {r.track_id: (r.community_id, r.community_size) for r in
           reports.playlist_track_communities(spark, sf).collect()}
    pairs = con.execute("SELECT DISTINCT playlist_id, track_id FROM playlist_track").fetchall()
    assert set(got) == {t for _, t in pairs}
    by_playlist = {}
    for p, t in pairs:
        by_playlist.setdefault(p, set()).add(got[t][0])
    assert all(len(v) == 1 for v in by_playlist.values())
    sizes = {}
    for cid, _ in got.values():
        sizes[cid] = sizes.get(cid, 0) + 1
    assert all(size == sizes[cid] for cid, size in got.values())
    assert all(cid == min(t for t, (c, _) in got.items() if c == cid) for cid in sizes)


def test_churn_by_country_adds_up(spark, sf):
    total = reports.churn_rate(spark, sf).first()
    by = reports.churn_rate_by_country(spark, sf).agg(
        F.sum("churned_customers"), F.sum("total_customers")).first()
    assert (by[0], by[1]) == (total.churned_customers, total.total_customers)


def test_tenure_frequency_counts_every_customer_value(spark, sf, con):
    freq = reports.tenure_segments(spark, sf).agg(F.sum("frequency")).first()[0]
    want = con.execute("SELECT COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) "
                       "FROM invoice").fetchone()[0]
    assert freq == want


def test_revenue_by_geography_laws(spark, sf, con):
    g = reports.revenue_by_geography(spark, sf).agg(F.sum("no_of_invoices"), F.sum("total_revenue")).first()
    n, s = con.execute("SELECT COUNT(*), SUM(total) FROM invoice").fetchone()
    assert g[0] == n and g[1] == s


def test_sorted_outputs(spark, sf):
    rows = reports.revenue_by_geography(spark, sf).collect()
    keys = [(-r.no_of_invoices, -(r.total_revenue or 0)) for r in rows]
    assert keys == sorted(keys)
    rows = reports.customer_lifetime_value(spark, sf).collect()
    days = [r.days_since_last_purchase for r in rows]
    assert days == sorted(days, reverse=True)


def test_dedup_is_idempotent_and_matches_audit(spark, sf, tmp_path):
    first = reports.deduplicate_invoice_lines(spark, sf, target=str(tmp_path / "a"))
    store = Store(spark, sf)
    audit = {r.table_name: r for r in quality.duplicate_audit(store, ("invoice_line",)).collect()}
    assert first.count() == audit["invoice_line"].distinct_count
    assert first.distinct().count() == first.count()


def test_ingest_rejects_mistyped_table(spark, tmp_path):
    src = str(tmp_path / "src")
    good = Store(spark, folder("sf0.001"))
    for t in TABLES:
        df = good.table(t)
        if t == "genre":
            df = df.withColumn("genre_id", F.col("genre_id").cast("string"))
        df.write.parquet(os.path.join(src, f"{t}.parquet"))
    target = str(tmp_path / "out")
    with pytest.raises(SchemaMismatch):
        reports.ingest_store_snapshot(spark, src, target=target)
    assert not os.path.exists(target)


def test_repair_writes_new_snapshot(spark, tmp_path):
    target = str(tmp_path / "repaired")
    counts = {(r.table_name, r.column_name): r.filled_count
              for r in reports.repair_defaults_snapshot(spark, folder("odd"), target=target).collect()}
    assert counts[("album", "release_year")] == 0
    repaired = spark.read.parquet(os.path.join(target, "album.parquet"))
    assert "release_year" in repaired.columns
    assert repaired.filter(F.col("release_year").isNotNull()).count() == 0
    again = quality.repair_counts(Store(spark, target)).collect()
    assert all(r.filled_count == 0 for r in again)
    assert set(os.listdir(target)) == {f"{t}.parquet" for t in TABLES}


def test_copurchase_pairs_same_when_invoices_are_split(spark, sf):
    # A tiny hot share over the full sample sends most invoices through the split path.
    whole = sorted(tuple(r) for r in reports.track_copurchase_pairs(spark, folder(sf), min_baskets=2).collect())
    split = sorted(tuple(r) for r in reports.track_copurchase_pairs(
        spark, folder(sf), min_baskets=2, hot_share=2e-5, hot_sample=1.0, blocks=3).collect())
    assert whole and split == whole


def test_customer_track_sales_order_leaves_no_ties(spark):
    rows = reports.customer_track_sales(spark, folder("sf0.001")).select("total_quantity", "full_name", "track_name").collect()
    key = lambda r: (r.total_quantity is None, -(r.total_quantity or 0), r.full_name is not None, r.full_name or "",
                     r.track_name is not None, r.track_name or "")
    assert [key(r) for r in rows] == sorted(map(key, rows)) and len(set(rows)) == len(rows)
