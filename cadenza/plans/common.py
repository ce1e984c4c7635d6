"""Building blocks shared by several reports.

Lines reach the catalogue through ``track_id``, and one hit track holds about a
tenth of all lines.  Reports therefore aggregate lines to one row per track
(Spark's partial aggregation absorbs the hot track map-side) before joining
the catalogue, so the dimension joins never see the skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import line_revenue
from cadenza.operators.joins import hot_keys, skew_aware_join
from cadenza.sources.store import Store

HEADER = "header"
LINE = "line"


def line_amount(measure: str) -> Column:
    """Amount a line contributes to a sales figure.

    ``header`` is the whole invoice total once per line, which is how the
    store's long-standing sales reports define "sales" (an invoice with three
    lines counts three times).  ``line`` is the line's own price x quantity.
    """
    if measure == HEADER:
        return F.col("total")
    if measure == LINE:
        return line_revenue()
    raise ValueError(f"measure must be {HEADER!r} or {LINE!r}, not {measure!r}")


def sales_lines(store: Store, invoices: DataFrame | None = None) -> DataFrame:
    """Every invoice_line row (repeats kept) inner-joined to its invoice.

    ``invoices`` narrows the invoices first (for example one billing country),
    so the filter is applied before the large join.
    """
    inv = invoices if invoices is not None else store.invoice
    inv = inv.select("invoice_id", "customer_id", "total")
    lines = store.invoice_line.select("invoice_id", "track_id", "unit_price", "quantity")
    return lines.join(inv, "invoice_id")


def distinct_lines(store: Store) -> DataFrame:
    """invoice_line with exact repeat rows removed.

    Repeats share their invoice, so lines are dealt out by invoice first.  No task
    then looks for repeats in all the lines it read, where there are next to none,
    and a join with the invoices needs no other shuffle.
    """
    return store.invoice_line.repartition("invoice_id").dropDuplicates(["invoice_id", "invoice_line_id"])


def invoiced_lines(store: Store, invoices: DataFrame, how: str = "inner") -> DataFrame:
    """invoice_line with exact repeat rows removed, joined to ``invoices``; lines are shuffled once for both steps."""
    return distinct_lines(store).join(invoices, "invoice_id", how)


def per_track(lines: DataFrame, measure: str = HEADER) -> DataFrame:
    """Collapse lines to one row per track_id: sales and units."""
    return lines.groupBy("track_id").agg(
        F.sum(line_amount(measure)).alias("sales"),
        F.sum("quantity").alias("units"),
    )


def hot_tracks(store: Store) -> list[int]:
    """The few tracks with a large share of all lines."""
    return store.remembered("hot tracks", lambda: [r[0] for r in hot_keys(store.invoice_line, "track_id").collect()])


def join_tracks(store: Store, rows: DataFrame, tracks: DataFrame, how: str = "inner") -> DataFrame:
    """``rows``, several for each track, joined to a table with one row per track_id.

    A hit track has a row for almost every customer, so the few tracks with a
    large share of all lines are dealt over many tasks.
    """
    return skew_aware_join(rows, tracks, "track_id", how, keys=hot_tracks(store))


def join_customers(store: Store, invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """``invoices``, all kept, with the columns of a table with one row per customer_id.

    Invoices of the few very active customers are dealt over many tasks.
    """
    active = store.remembered("active customers", lambda: [r[0] for r in hot_keys(store.invoice, "customer_id").collect()])
    return skew_aware_join(invoices, customers, "customer_id", "left", keys=active)


def catalogue(store: Store, album: str = "inner", artist: str = "inner",
              genre: str = "inner") -> DataFrame:
    """track with its album title, artist name and genre name attached.

    Join types choose whether a missing album, artist or genre drops the
    track (``inner``) or leaves the name NULL (``left``).
    """
    t = store.track.select("track_id", "album_id", "genre_id", F.col("name").alias("track_name"))
    al = store.album.select("album_id", "artist_id", F.col("title").alias("album_name"))
    ar = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    g = store.genre.select("genre_id", F.col("name").alias("genre_name"))
    out = t.join(al, "album_id", album)
    out = out.join(ar, "artist_id", artist if album == "inner" else "left")
    return out.join(g, "genre_id", genre)
