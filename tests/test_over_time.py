"""Buyers over ranges of days from merged sketches, and prices before each sale on made-up ties."""

import datetime as dt

import pytest

from cadenza.operators.asof import latest_before
from cadenza.plans import reach
from cadenza.sources.store import Store

from compare import duck, folder


def test_buyers_by_date_range(spark, scratch):
    found = {(r.billing_country, r.until, r.days): r.buyers
             for r in reach.buyers_by_date_range(Store(spark, folder("sf0.01")), scratch + "/sketches").collect()}
    exact = duck(folder("sf0.01")).execute("""
        WITH ends AS (SELECT DISTINCT last_day(d) AS until FROM (
            SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY)) AS d FROM invoice))
        SELECT billing_country, until, days, count(DISTINCT customer_id)
        FROM invoice, ends, (VALUES (30), (90), (365)) s(days)
        WHERE customer_id IS NOT NULL AND CAST(invoice_date AS DATE) BETWEEN until - CAST(days - 1 AS INTEGER) AND until
        GROUP BY ALL""").fetchall()
    assert {x[:3] for x in exact} == set(found)
    assert all(abs(found[country, until, days] - n) <= max(1, 0.07 * n) for country, until, days, n in exact)


def test_any_range_can_be_asked(spark, scratch):
    store = Store(spark, folder("odd"))
    sketches = reach.write_buyer_sketches(store, scratch + "/sketches")
    first, last = dt.date(2021, 3, 9), dt.date(2024, 11, 2)
    exact = dict(duck(folder("odd")).execute(
        "SELECT billing_country, count(DISTINCT customer_id) FROM invoice WHERE customer_id IS NOT NULL "
        "AND CAST(invoice_date AS DATE) BETWEEN ? AND ? GROUP BY 1", [first, last]).fetchall())
    found = {r.billing_country: r.buyers for r in reach.buyers_between(sketches, first, last).collect()}
    assert found.keys() == exact.keys() and all(abs(found[c] - n) <= max(1, 0.07 * n) for c, n in exact.items())


@pytest.mark.parametrize("hot", [None, [], ["a"]])
def test_latest_before_in_one_piece_or_by_day(spark, hot):
    noon = dt.datetime(2024, 5, 1, 12)
    rows = [("ab"[i % 2], noon + dt.timedelta(hours=7 * (i // 4)), i, 100 + i) for i in range(40)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, number int, price int")
    got = {r.number: r.before for r in latest_before(df, "key", "at", "number", "price", "before", keys=hot).collect()}
    assert got == {i: 100 + i // 4 * 4 - 2 + i % 2 if i >= 4 else None for i in range(40)}


def test_latest_before_skips_ties_and_days(spark):
    noon = dt.datetime(2024, 5, 1, 12)
    day = dt.timedelta(days=1)
    rows = [("a", noon, 1, 10), ("a", noon, 2, 20), ("a", noon + day / 24, 3, 30), ("a", noon + 9 * day, 4, None),
            ("a", noon + 9 * day, 5, 50), ("a", noon + 10 * day, 6, 60), ("b", noon, 7, 70), (None, noon, 8, 80), ("a", None, 9, 90)]
    df = spark.createDataFrame(rows, "key string, at timestamp_ntz, number int, price int")
    got = {r.number: r.before for r in latest_before(df, "key", "at", "number", "price", "before").collect()}
    assert got == {1: None, 2: None, 3: 20, 4: 30, 5: 30, 6: 50, 7: None}
