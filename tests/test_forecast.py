"""The revenue forecast against a plain guess and a hand-worked series, and that it never looks ahead."""

import datetime as dt
import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans.forecast import revenue_forecast
from cadenza.sources.store import SCHEMAS, Store

from compare import duck, folder

CUTOFF = dt.date(2025, 7, 1)


def store_of(spark, invoices):
    store = Store(spark, "unused")
    store._cache["invoice"] = invoices
    return store


def orders(spark, rows):
    """Invoices from (country, placed, recorded, total)."""
    full = [(i, 1, placed, None, None, None, country, None, total, recorded) for i, (country, placed, recorded, total) in enumerate(rows)]
    return store_of(spark, spark.createDataFrame(full, SCHEMAS["invoice"]))


def round_money(x):
    return Decimal(f"{x:.2f}")


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_beats_last_years_months(spark, sf):
    months = duck(folder(sf)).execute(
        "SELECT billing_country, CAST(date_trunc('month', invoice_date) AS DATE), CAST(sum(total) AS DOUBLE) FROM invoice GROUP BY ALL").fetchall()
    sold = defaultdict(float, {(c, m): t or 0.0 for c, m, t in months})
    rows = revenue_forecast(Store(spark, folder(sf))).collect()
    assert len({(r.billing_country, r.month) for r in rows}) == len(rows)
    assert {r.month for r in rows} == {dt.date(2025, m, 1) for m in range(7, 13)}
    assert all(float(r.actual) == pytest.approx(sold[r.billing_country, r.month]) and r.forecast >= 0 for r in rows)
    missed = sum(abs(r.forecast - float(r.actual)) for r in rows)
    plain = sum(abs(sold[r.billing_country, r.month.replace(year=2024)] - float(r.actual)) for r in rows)
    assert missed <= 0.8 * plain


def test_later_records_change_no_forecast(spark):
    store = Store(spark, folder("sf0.001"))
    late = (F.col("invoice_date") >= F.lit(CUTOFF)) | (F.col("recorded_at") >= F.lit(CUTOFF))
    changed = store.invoice.withColumn("total", F.when(late, F.col("total") * 50 + 7).otherwise(F.col("total")).cast("decimal(18,2)"))
    before, after = (sorted((str(r.billing_country), r.month, round(r.forecast, 6)) for r in revenue_forecast(x).collect())
                     for x in (store, store_of(spark, changed)))
    assert before == after and before


def test_steady_growth_goes_on(spark):
    # Made-up orders: both countries grow by a tenth each month, and a quarter of each month is recorded in the next.
    rows = []
    for age in range(1, 31):
        at = dt.datetime(2025 - (age + 5) // 12, (6 - age) % 12 + 1, 10)
        for country, size in (("Chile", 30000), (None, 9000)):
            total = size * 1.1 ** -age
            rows += [(country, at, at, round_money(total * 0.75)), (country, at, at + dt.timedelta(30), round_money(total * 0.25))]
    rows += [("Peru", dt.datetime(2020, 1, 5), dt.datetime(2020, 1, 5), None)]
    got = {(r.billing_country, r.month.month): r for r in revenue_forecast(orders(spark, rows)).collect()}
    assert len(got) == 18
    for ahead in range(6):
        assert math.isclose(got["Chile", 7 + ahead].forecast, 30000 * 1.1 ** ahead, rel_tol=1e-3)
        assert math.isclose(got[None, 7 + ahead].forecast, 9000 * 1.1 ** ahead, rel_tol=1e-3)
        assert got["Peru", 7 + ahead].forecast == 0 == got["Peru", 7 + ahead].actual


def test_cutoff_starts_a_month(spark):
    with pytest.raises(ValueError):
        revenue_forecast(orders(spark, []), dt.date(2025, 7, 2))
