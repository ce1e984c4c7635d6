"""Catalogue reports: genres, media types, artists, playlists and what sells.

Line figures use distinct invoice_line rows (an exact re-delivered copy counts
once) and are summed per track before joining the catalogue, so a hit track
is one row in every catalogue join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY, line_revenue, month_start
from cadenza.operators.joins import bounded_broadcast
from cadenza.operators.ranking import global_rank, rank_within
from cadenza.plans.common import distinct_lines
from cadenza.sources.store import Store


def sold_per_track(store: Store) -> DataFrame:
    """One row per sold track_id: distinct lines, units and line revenue."""
    return distinct_lines(store).groupBy("track_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(line_revenue()).alias("revenue"))


def genre_catalogue_profile(store: Store) -> DataFrame:
    """Per genre: catalogue size, mean length and price, missing composers, tracks ever sold.

    Tracks with no or an unknown genre form one extra row with NULL genre_id
    and name, present only when such tracks exist.
    """
    sold = store.invoice_line.select("track_id").distinct().withColumn("sold", F.lit(1))
    g = bounded_broadcast(store.genre.select("genre_id", "name"))
    known = g.select(F.col("genre_id").alias("gid"))
    t = (store.track.select("track_id", "genre_id", "milliseconds", "unit_price", "composer")
         .join(known, F.col("genre_id") == F.col("gid"), "left")
         .join(sold, "track_id", "left"))
    per = t.groupBy("gid").agg(
        F.count(F.lit(1)).alias("tracks"),
        (F.avg("milliseconds") / 60000.0).alias("avg_minutes"),
        F.avg(F.col("unit_price").cast("double")).alias("avg_price"),
        F.count_if(F.col("composer").isNull()).alias("no_composer"),
        F.count("sold").alias("sold_tracks"))
    genres = store.genre.select("genre_id", "name")
    joined = genres.join(per, genres["genre_id"] == per["gid"], "full")
    return joined.select(
        genres["genre_id"], genres["name"],
        F.coalesce("tracks", F.lit(0)).alias("tracks"), "avg_minutes", "avg_price",
        F.coalesce("no_composer", F.lit(0)).alias("no_composer"),
        F.coalesce("sold_tracks", F.lit(0)).alias("sold_tracks"))


def media_type_performance(store: Store) -> DataFrame:
    """Per media type: catalogue size, tracks sold, units, revenue and mean length."""
    sold = sold_per_track(store)
    t = store.track.select("track_id", "media_type_id", "milliseconds").join(sold, "track_id", "left")
    per = t.groupBy("media_type_id").agg(
        F.count(F.lit(1)).alias("tracks"),
        F.count("lines").alias("tracks_sold"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        (F.avg("milliseconds") / 60000.0).alias("avg_minutes"))
    m = store.media_type.select("media_type_id", "name")
    return m.join(per, "media_type_id", "left").select(
        "media_type_id", "name",
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
        F.coalesce("tracks_sold", F.lit(0)).alias("tracks_sold"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast(SUM_MONEY).alias("revenue"),
        "avg_minutes")


def artist_revenue_ranking(store: Store) -> DataFrame:
    """Artists (by id) ranked by line revenue, with units, buyers and albums sold."""
    inv = store.invoice.select("invoice_id", "customer_id")
    per = (distinct_lines(store).join(inv, "invoice_id", "left")
           .groupBy("track_id", "customer_id")
           .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units")))
    t = store.track.select("track_id", "album_id")
    al = store.album.select("album_id", "artist_id")
    ar = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    joined = per.join(t, "track_id").join(al, "album_id").join(ar, "artist_id")
    g = joined.groupBy("artist_id", "artist_name").agg(
        F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.countDistinct("customer_id").alias("buyers"),
        F.countDistinct("album_id").alias("albums_sold"))
    # Artists grow with the catalogue, so the rank is computed without
    # gathering every artist into one task.
    return global_rank(g, "revenue", descending=True, out="revenue_rank").select(
        "artist_id", "artist_name", "revenue", "units", "buyers", "albums_sold", F.col("revenue_rank").cast("int").alias("revenue_rank"))


def catalogue_unsold_tracks(store: Store) -> DataFrame:
    """Catalogue tracks that appear on no invoice line."""
    sold = store.invoice_line.select("track_id").distinct()
    return (store.track.join(sold, "track_id", "left_anti")
            .select("track_id", "name", "album_id", "genre_id", "unit_price"))


def playlist_summary(store: Store) -> DataFrame:
    """Per playlist: entries, distinct tracks, repeats, running minutes and unknown tracks."""
    per_pair = store.playlist_track.groupBy("playlist_id", "track_id").agg(F.count(F.lit(1)).alias("n"))
    t = store.track.select("track_id", "milliseconds", F.lit(True).alias("known"))
    joined = per_pair.join(t, "track_id", "left")
    per = joined.groupBy("playlist_id").agg(
        F.sum("n").alias("entries"),
        F.count(F.lit(1)).alias("tracks"),
        F.sum("milliseconds").alias("ms"),
        F.count_if(F.col("known").isNull()).alias("unknown_tracks"))
    p = store.playlist.select("playlist_id", "name")
    return p.join(per, "playlist_id", "left").select(
        "playlist_id", "name",
        F.coalesce("entries", F.lit(0)).alias("entries"),
        F.coalesce("tracks", F.lit(0)).alias("tracks"),
        (F.coalesce("entries", F.lit(0)) - F.coalesce("tracks", F.lit(0))).alias("repeated_entries"),
        (F.coalesce("ms", F.lit(0)) / 60000.0).alias("minutes"),
        F.coalesce("unknown_tracks", F.lit(0)).alias("unknown_tracks"))


def _genre_names(store: Store) -> DataFrame:
    """track_id -> genre name, NULL when the genre is missing or unknown."""
    g = bounded_broadcast(store.genre.select("genre_id", F.col("name").alias("genre")))
    return store.track.select("track_id", "genre_id").join(g, "genre_id", "left").select("track_id", "genre")


def genre_trend_by_year(store: Store) -> DataFrame:
    """Line revenue and units per (year, genre), ranked within the year, with change on the year before."""
    inv = store.invoice.select("invoice_id", F.year("invoice_date").alias("year"))
    per = (distinct_lines(store).join(inv, "invoice_id")
           .groupBy("year", "track_id")
           .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units")))
    g = (per.join(_genre_names(store), "track_id", "left")
         .groupBy("year", "genre")
         .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
              F.sum("units").cast("bigint").alias("units")))
    w = Window.partitionBy("genre").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_rev = F.lag("revenue").over(w)
    return g.select(
        "year", "genre", "revenue", "units",
        rank_within(["year"], "revenue").alias("year_rank"),
        F.when(prev_year == F.col("year") - 1, F.col("revenue") - prev_rev).cast(SUM_MONEY)
        .alias("revenue_change"))


def genre_share_by_country(store: Store) -> DataFrame:
    """Every genre's share (percent) of line revenue in each billing country, with its rank there."""
    inv = (store.invoice.filter(F.col("billing_country").isNotNull())
           .select("invoice_id", F.col("billing_country").alias("country")))
    per = (distinct_lines(store).join(inv, "invoice_id")
           .groupBy("country", "track_id").agg(F.sum(line_revenue()).alias("revenue")))
    g = (per.join(_genre_names(store), "track_id", "left")
         .groupBy("country", "genre").agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue")))
    country_total = F.sum("revenue").over(Window.partitionBy("country"))
    return g.select(
        "country", "genre", "revenue",
        F.try_divide(F.col("revenue").cast("double") * 100.0, country_total.cast("double")).alias("share"),
        rank_within(["country"], "revenue").alias("genre_rank"))


def artist_monthly_trend(store: Store) -> DataFrame:
    """Line revenue and units per artist per calendar month, with the change on
    the artist's calendar month before.

    A row exists for each month in which the artist sold.  ``prev_revenue`` is
    the artist's revenue in the month before, 0 when nothing sold then, so a
    return after a quiet month counts in full as growth; ``change_pct`` is NULL
    when the month before had no revenue.  Lines are summed per (track, month)
    before the catalogue joins, and the month before is matched by an equi-join
    on (artist, month) rather than an ordered window, so neither a hit track
    nor a long-selling artist becomes one oversized task.
    """
    inv = store.invoice.select("invoice_id", month_start("invoice_date").alias("month"))
    per_track = (distinct_lines(store).select("invoice_id", "track_id", "unit_price", "quantity")
                 .join(inv, "invoice_id")
                 .groupBy("track_id", "month")
                 .agg(F.sum(line_revenue()).alias("revenue"), F.sum("quantity").alias("units")))
    t = store.track.select("track_id", "album_id")
    al = store.album.filter(F.col("artist_id").isNotNull()).select("album_id", "artist_id")
    per = (per_track.join(t, "track_id").join(al, "album_id")
           .groupBy("artist_id", "month")
           .agg(F.sum("revenue").cast(SUM_MONEY).alias("revenue"),
                F.sum("units").cast("bigint").alias("units")))
    prev = per.select("artist_id", F.add_months("month", 1).alias("month"),
                      F.col("revenue").alias("prev_revenue"))
    ar = store.artist.select("artist_id", F.col("name").alias("artist_name"))
    out = per.join(prev, ["artist_id", "month"], "left").join(ar, "artist_id", "left")
    before = F.coalesce(F.col("prev_revenue"), F.lit(0).cast(SUM_MONEY))
    change = (F.col("revenue") - before).cast(SUM_MONEY)
    return out.select(
        "artist_id", "artist_name", "month", "revenue", "units",
        before.cast(SUM_MONEY).alias("prev_revenue"),
        change.alias("revenue_change"),
        F.try_divide(change.cast("double") * 100.0, before.cast("double")).alias("change_pct"))
