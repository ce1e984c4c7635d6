"""A tiny store built here, with hand-worked answers for the long-standing analyses.

The rows are made up for the test.  They carry the awkward cases: an
invoice total counted once per line, namesake customers, an album in two
genres, a 181-day and an exactly-180-day gap, two invoices on one day, a
customer with one invoice and one with none, a clamped month boundary, an
invoice without lines, billing abroad and with no country, a track without
album or genre, an unsold genre, and tied ranks.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest

from cadenza import Store
from cadenza.plans import catalogue, customers, markets, products, quality, retention
from cadenza.sources.store import SCHEMAS

CUSTOMERS = [
    (1, "Ana", "Lee", "Acme", "Austin", "TX", "USA", "+1 1", None),
    (2, "Ana", "Lee", None, "Boston", "MA", "USA", "+1 2", None),
    (3, "Bo", "Kim", None, "Paris", None, "France", None, None),
    (4, "Cy", "Roy", None, "Paris", None, "France", "+33 4", "+33 9"),
    (5, "Di", "Fox", None, "Ottawa", "ON", "Canada", "+1 5", None),
    (6, "Ed", "Orr", None, "Ottawa", "ON", "Canada", "+1 6", None),
]
INVOICES = [
    (1, 1, "2020-01-31 00:00", "Austin", "TX", "USA", "3.00"),
    (2, 1, "2020-01-31 00:00", "Austin", "TX", "USA", "1.00"),
    (3, 1, "2020-07-30 00:00", "Austin", "TX", "USA", "2.00"),
    (4, 2, "2020-01-01 00:00", "Boston", "MA", "USA", "1.00"),
    (5, 2, "2020-06-29 00:00", "Boston", "MA", "USA", "1.00"),
    (6, 3, "2020-02-29 00:00", "Paris", None, "France", "2.00"),
    (7, 3, "2020-05-31 00:00", "Paris", None, "France", "5.00"),
    (8, 4, "2020-12-01 00:00", "Austin", "TX", "USA", "3.00"),
    (9, 6, "2020-01-31 00:00", "Ottawa", "ON", "Canada", "1.00"),
    (10, 6, "2020-02-29 09:00", "Ottawa", "ON", "Canada", "1.00"),
    (11, 6, "2020-02-29 18:00", None, None, None, "1.00"),
]
LINES = [(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 4, 1), (3, 1, 2), (4, 7, 1), (5, 3, 1), (6, 5, 1),
         (8, 4, 3), (9, 2, 1), (10, 3, 1), (11, 1, 1)]
TRACKS = [(1, "Dawn", 1, 1, "Ray", "1.00"), (2, "Dusk", 1, 1, None, "1.00"), (3, "Tide", 2, 2, "Ray", "1.00"),
          (4, "Sol", 3, 3, None, "1.00"), (5, "Loose", None, None, None, "2.00"), (6, "Quiet", 2, 4, "Ray", "1.00"),
          (7, "Hum", 3, 5, "Ray", "1.00")]
ALBUMS = [(1, "First", 1), (2, "Second", 2), (3, "Third", 2)]
ARTISTS = [(1, "North"), (2, "South")]
GENRES = [(1, "Rock"), (2, "Jazz"), (3, "Latin"), (4, "Opera"), (5, "Folk")]


def ts(s):
    return dt.datetime.strptime(s, "%Y-%m-%d %H:%M")


def row(table, **values):
    return tuple(values.get(f.name) for f in SCHEMAS[table])


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    rows = {
        "store_customer": [row("store_customer", customer_id=c, first_name=f, last_name=ln, company=co, city=ci,
                               state=st, country=cn, phone=ph, fax=fx, email=f"{c}@example.test")
                           for c, f, ln, co, ci, st, cn, ph, fx in CUSTOMERS],
        "invoice": [row("invoice", invoice_id=i, customer_id=c, invoice_date=ts(d), billing_city=ci,
                        billing_state=st, billing_country=cn, total=Decimal(t), recorded_at=ts(d))
                    for i, c, d, ci, st, cn, t in INVOICES],
        "invoice_line": [row("invoice_line", invoice_line_id=n, invoice_id=i, track_id=t, quantity=q,
                             unit_price=Decimal("1.00")) for n, (i, t, q) in enumerate(LINES, 1)],
        "track": [row("track", track_id=t, name=nm, album_id=al, genre_id=g, composer=cp, unit_price=Decimal(p),
                      media_type_id=1, milliseconds=1000) for t, nm, al, g, cp, p in TRACKS],
        "album": [row("album", album_id=a, title=tt, artist_id=ar) for a, tt, ar in ALBUMS],
        "artist": [row("artist", artist_id=a, name=n) for a, n in ARTISTS],
        "genre": [row("genre", genre_id=g, name=n) for g, n in GENRES],
        "employee": [row("employee", employee_id=1, first_name="Al", last_name="Bo"),
                     row("employee", employee_id=2, first_name="Cy", last_name="Do", reports_to=1)],
        "media_type": [row("media_type", media_type_id=1, name="File")],
        "playlist": [], "playlist_track": [],
    }
    for t, data in rows.items():
        spark.createDataFrame(data, SCHEMAS[t]).coalesce(1).write.parquet(os.path.join(folder, f"{t}.parquet"))
    return Store(spark, folder)


def rows_of(df):
    return sorted((tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def test_top_tracks(store):
    got = [tuple(r) for r in products.top_tracks(store).collect()]
    assert [(a, b, c, float(d), e) for a, b, c, d, e in got] == [
        ("Dawn", "North", "Rock", 5, 1), ("Sol", "South", "Latin", 4, 2), ("Tide", "South", "Jazz", 4, 2),
        ("Dusk", "North", "Rock", 3, 4), ("Hum", "South", "Folk", 1, 5)]


def test_geography_and_revenue(store):
    assert rows_of(markets.customer_geography(store)) == sorted([
        ("Ottawa", "ON", "Canada", 2), ("Paris", "Unknown", "France", 2), ("Austin", "TX", "USA", 1),
        ("Boston", "MA", "USA", 1)], key=str)
    got = {(r.country, r.state, r.city): (r.no_of_invoices, float(r.total_revenue))
           for r in markets.revenue_by_geography(store).collect()}
    assert got == {("USA", "TX", "Austin"): (4, 9.0), ("France", None, "Paris"): (2, 7.0),
                   ("Canada", "ON", "Ottawa"): (2, 2.0), ("USA", "MA", "Boston"): (2, 2.0),
                   (None, None, None): (1, 1.0)}


def test_top_customers(store):
    assert rows_of(markets.top_customers_by_country(store)) == sorted([
        ("Canada", "Ed Orr", 3.0, 1), ("France", "Bo Kim", 7.0, 1), ("France", "Cy Roy", 3.0, 2),
        ("USA", "Ana Lee", 8.0, 1)], key=str)


def test_churn(store):
    r = retention.churn_rate(store).first()
    assert (r.churned_customers, r.total_customers, float(r.churn_rate)) == (1, 6, 16.67)
    assert rows_of(retention.churn_rate_by_country(store)) == sorted([
        ("Canada", 0, 2, 0.0), ("France", 0, 2, 0.0), ("USA", 1, 2, 50.0)], key=str)


def test_genre_share_and_rank(store):
    r = products.top_genre_artist_share(store).first()
    assert (r.genre, r.artist, float(r.genre_sales), float(r.total_sales), float(r.percent_sales)) == (
        "Rock", "North", 8.0, 17.0, 47.06)
    assert rows_of(products.genre_sales_rank(store)) == sorted([
        ("Rock", 8.0, 1), ("Jazz", 4.0, 2), ("Latin", 4.0, 2), ("Folk", 1.0, 3)], key=str)


def test_multi_genre_and_quiet(store):
    assert rows_of(customers.multi_genre_customers(store)) == [(1, "Ana Lee", 3, 4)]
    assert rows_of(retention.quiet_before_last_purchase(store)) == [
        (1, "Ana", "Lee", dt.date(2020, 1, 31), dt.date(2020, 7, 30)),
        (2, "Ana", "Lee", dt.date(2020, 1, 1), dt.date(2020, 6, 29)),
        (4, "Cy", "Roy", dt.date(2020, 12, 1), dt.date(2020, 12, 1))]


def test_albums_and_outside(store):
    got = [tuple(r) for r in products.top_albums(store).collect()]
    assert [(a, b, c, float(d), e, f) for a, b, c, d, e, f in got] == [
        ("First", "North", "Rock", 8.0, 4, 1), ("Second", "South", "Jazz", 4.0, 2, 2),
        ("Third", "South", "Folk", 1.0, 1, 3)]
    assert rows_of(products.genre_sales_outside(store)) == sorted([
        (None, None, 2.0, 1, 1), (1, "Rock", 1.0, 1, 1), (2, "Jazz", 1.0, 1, 1)], key=str)


def test_tenure_segments(store):
    assert rows_of(retention.tenure_segments(store)) == sorted([
        ("Long-term Customer", 21.0, 9, 3), ("Short-term Customer", 6.0, 6, 2)], key=str)


def test_lifetime_value_and_country_summary(store):
    got = [tuple(r) for r in customers.customer_lifetime_value(store, as_of=dt.date(2021, 1, 1)).collect()]
    assert [(a, b, c, d, float(e), float(f), g) for a, b, c, d, e, f, g in got] == [
        (6, "Ed Orr", 29, 3, 3.0, 1.0, 307), (3, "Bo Kim", 92, 2, 7.0, 3.5, 215),
        (2, "Ana Lee", 180, 2, 2.0, 1.0, 186), (1, "Ana Lee", 181, 3, 6.0, 2.0, 155),
        (4, "Cy Roy", 0, 1, 3.0, 3.0, 31)]
    assert rows_of(markets.country_spend_summary(store)) == sorted([
        ("USA", 1.0, 8.0, 2, 4.0), ("Canada", 1.0, 3.0, 1, 3.0), ("France", 1.0, 5.0, 2, 2.5)], key=str)


def test_null_profile_and_repair(store, tmp_path):
    nulls = {(r.table_name, r.column_name): r.null_count for r in quality.null_profile(store).collect()}
    assert (nulls[("store_customer", "company")], nulls[("store_customer", "state")],
            nulls[("store_customer", "phone")], nulls[("store_customer", "fax")],
            nulls[("track", "composer")], nulls[("employee", "reports_to")]) == (5, 2, 1, 5, 3, 1)
    target = str(tmp_path / "repaired")
    quality.repair_defaults_snapshot(store, target)
    repaired = Store(store.spark, target)
    states = {r.state for r in markets.customer_geography(repaired).collect()}
    assert "None" in states and "Unknown" not in states
    with pytest.raises(ValueError, match="release_year"):
        quality.repair_defaults_snapshot(repaired, str(tmp_path / "again"))


def test_repeat_purchase_interval(store):
    # Two invoices on 2020-02-29 are one purchase day; customer 4 has a single day.
    assert rows_of(retention.repeat_purchase_interval(store)) == sorted([
        ("USA", "181-365", 181, 365, 1, 1, 181.0, 50.0), ("USA", "91-180", 91, 180, 1, 1, 180.0, 50.0),
        ("France", "91-180", 91, 180, 1, 1, 92.0, 100.0), ("Canada", "8-30", 8, 30, 1, 1, 29.0, 100.0)], key=str)


def test_artist_monthly_trend(store):
    # Track 5 has no album, so its line has no artist; gaps reset the month before to 0.
    got = rows_of(catalogue.artist_monthly_trend(store).select(
        "artist_name", "month", "revenue", "units", "prev_revenue", "revenue_change", "change_pct"))
    m = dt.date
    third = -200.0 / 3
    assert [g[:6] for g in got] == sorted([
        ("North", m(2020, 1, 1), 3.0, 3, 0.0, 3.0), ("North", m(2020, 2, 1), 1.0, 1, 3.0, -2.0),
        ("North", m(2020, 7, 1), 2.0, 2, 0.0, 2.0), ("South", m(2020, 1, 1), 3.0, 3, 0.0, 3.0),
        ("South", m(2020, 2, 1), 1.0, 1, 3.0, -2.0), ("South", m(2020, 6, 1), 1.0, 1, 0.0, 1.0),
        ("South", m(2020, 12, 1), 3.0, 3, 0.0, 3.0)], key=str)
    pct = {(g[0], g[1].month): g[6] for g in got}
    assert pct[("North", 2)] == pytest.approx(third) and pct[("South", 2)] == pytest.approx(third)
    assert sum(v is None for v in pct.values()) == 5


def test_media_type_by_country(store):
    # Invoice 8 bills the USA for a French customer; invoice 11 has no billing country.
    assert rows_of(markets.media_type_by_country(store)) == sorted([
        ("USA", 1, "File", 8, 11, 11.0, 100.0), ("France", 1, "File", 1, 1, 1.0, 100.0),
        ("Canada", 1, "File", 2, 2, 2.0, 100.0), (None, 1, "File", 1, 1, 1.0, 100.0)], key=str)


def test_customer_affinity(store):
    # An invoice without lines adds its total where artist and genre are unknown.
    assert rows_of(customers.customer_affinity(store)) == sorted([
        (1, "Ana", "Lee", "North", "Rock", 4, 8.0), (1, "Ana", "Lee", "South", "Jazz", 1, 3.0), (1, "Ana", "Lee", "South", "Latin", 1, 1.0),
        (2, "Ana", "Lee", "South", "Folk", 1, 1.0), (2, "Ana", "Lee", "South", "Jazz", 1, 1.0), (3, "Bo", "Kim", None, None, 1, 7.0),
        (4, "Cy", "Roy", "South", "Latin", 3, 3.0), (6, "Ed", "Orr", "North", "Rock", 2, 2.0), (6, "Ed", "Orr", "South", "Jazz", 1, 1.0)], key=str)
