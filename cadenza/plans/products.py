"""Product rankings: tracks, albums, genres and artists by sales in a market.

Every report here first filters invoices to the market, joins the lines, and
collapses them to one row per track before the catalogue joins (see
``cadenza.plans.common``).  Name-keyed groups then merge same-named tracks,
albums, artists and genres, which is what the store's reports have always
shown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY, line_revenue, percent
from cadenza.operators.joins import bounded_broadcast, one_row
from cadenza.operators.ranking import rank_all, rank_within, ranked_top_k
from cadenza.plans.common import HEADER, catalogue, join_tracks, per_track, sales_lines
from cadenza.sources.store import Store


def top_tracks(store: Store, country: str = "USA", k: int = 10, measure: str = HEADER) -> DataFrame:
    """Top k (track, artist, genre) name triples by sales in one billing country.

    Sales are header sales by default: the invoice total once per line.
    ``sales_rank`` is the rank (gaps after ties) over all triples; ties at the
    cut go to the names in ascending order, NULL first.
    """
    inv = store.invoice.filter(F.col("billing_country") == country)
    tracks = per_track(sales_lines(store, inv), measure)
    named = tracks.join(catalogue(store), "track_id")
    groups = named.groupBy("track_name", "artist_name", "genre_name").agg(
        F.sum("sales").cast(SUM_MONEY).alias("total_sales"))
    top = ranked_top_k(groups, "total_sales", k, ["track_name", "artist_name", "genre_name"],
                       "sales_rank")
    return top.select("track_name", "artist_name", "genre_name", "total_sales", "sales_rank")


def top_genre_artist_share(store: Store, country: str = "USA", k: int = 1,
                           measure: str = HEADER) -> DataFrame:
    """Best-selling (genre, artist) name pairs in one billing country and their share.

    The denominator is the country's sales over all its lines, including lines
    of unknown tracks and of tracks without a genre; the numerators need an
    existing track and genre, while album and artist are optional.
    """
    inv = store.invoice.filter(F.col("billing_country") == country)
    tracks = per_track(sales_lines(store, inv), measure)
    total = one_row(tracks.agg(F.sum("sales").cast(SUM_MONEY).alias("total_sales")))
    named = tracks.join(catalogue(store, album="left", artist="left", genre="inner"), "track_id")
    groups = (named.groupBy(F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist"))
              .agg(F.sum("sales").cast(SUM_MONEY).alias("genre_sales")))
    top = groups.orderBy(F.col("genre_sales").desc_nulls_last(), F.col("genre").asc_nulls_first(),
                         F.col("artist").asc_nulls_first()).limit(k)
    return (top.crossJoin(total)
            .withColumn("percent_sales", percent(F.col("genre_sales"), F.col("total_sales")))
            .select("genre", "artist", "genre_sales", "total_sales", "percent_sales")
            .orderBy(F.col("genre_sales").desc_nulls_last(), F.col("genre").asc_nulls_first(),
                     F.col("artist").asc_nulls_first()))


def genre_sales_rank(store: Store, country: str = "USA", measure: str = HEADER) -> DataFrame:
    """Genres by sales in one billing country, dense-ranked (no gaps after ties)."""
    inv = store.invoice.filter(F.col("billing_country") == country)
    tracks = per_track(sales_lines(store, inv), measure)
    t = store.track.select("track_id", "genre_id")
    g = bounded_broadcast(store.genre.select("genre_id", F.col("name").alias("genre")))
    groups = (tracks.join(t, "track_id").join(g, "genre_id")
              .groupBy("genre").agg(F.sum("sales").cast(SUM_MONEY).alias("total_sales")))
    return (groups.withColumn("genre_rank", rank_all("total_sales", "dense_rank"))
            .orderBy("genre_rank", F.col("genre").asc_nulls_first()))


def top_albums(store: Store, country: str = "USA", k: int = 3, measure: str = HEADER) -> DataFrame:
    """Top k (album, artist, genre) name triples by sales to customers living in one country.

    The customer's home country decides, not the billing country.  An album
    whose tracks span two genres gives two triples.  ``sales_rank`` numbers the
    k returned rows.
    """
    cust = store.store_customer.filter(F.col("country") == country).select("customer_id")
    inv = store.invoice.join(cust, "customer_id", "left_semi")
    named = per_track(sales_lines(store, inv), measure).join(catalogue(store), "track_id")
    groups = named.groupBy(F.col("album_name"), "artist_name", "genre_name").agg(
        F.sum("sales").cast(SUM_MONEY).alias("total_sales"),
        F.sum("units").cast("bigint").alias("total_quantity"))
    top = ranked_top_k(groups, "total_sales", k, ["album_name", "artist_name", "genre_name"],
                       "sales_rank", method="row_number")
    return top.select("album_name", "artist_name", "genre_name", "total_sales", "total_quantity",
                      "sales_rank")


def artist_rank_within_genre(store: Store, country: str = "USA", measure: str = HEADER) -> DataFrame:
    """Every artist's sales and rank (no gaps after ties) within each genre in one billing country.

    The track needs an existing genre; album and artist are optional.
    """
    inv = store.invoice.filter(F.col("billing_country") == country)
    cat = catalogue(store, album="left", artist="left", genre="inner")
    groups = (per_track(sales_lines(store, inv), measure).join(cat, "track_id")
              .groupBy(F.col("genre_name").alias("genre"), F.col("artist_name").alias("artist"))
              .agg(F.sum("sales").cast(SUM_MONEY).alias("genre_sales")))
    return groups.withColumn("genre_rank", rank_within(["genre"], "genre_sales", "dense_rank"))


def genre_sales_outside(store: Store, country: str = "USA") -> DataFrame:
    """Catalogue-price revenue, units and distinct invoices per genre, billed outside a country.

    Revenue prices each line at the track's catalogue price, not the price
    charged.  Invoices with no billing country are left out; tracks with no
    or an unknown genre fall in the group whose genre_id and name are NULL.
    """
    inv = (store.invoice
           .filter(F.col("billing_country").isNotNull() & (F.col("billing_country") != country))
           .select("invoice_id"))
    lines = store.invoice_line.select("invoice_id", "track_id", "quantity").join(inv, "invoice_id")
    t = store.track.select("track_id", "genre_id", "unit_price")
    g = bounded_broadcast(store.genre.select(F.col("genre_id").alias("gid"), "name"))
    # Units and revenue are additive, so they are summed per (track, invoice)
    # before the track join; the distinct invoice count needs the invoice id.
    per_pair = lines.groupBy("track_id", "invoice_id").agg(F.sum("quantity").alias("q"))
    joined = join_tracks(store, per_pair, t).join(g, F.col("genre_id") == F.col("gid"), "left")
    return (joined.groupBy(F.col("gid").alias("genre_id"), "name").agg(
                F.sum(line_revenue("unit_price", "q")).cast(SUM_MONEY).alias("total_revenue_for_genre"),
                F.sum("q").cast("bigint").alias("total_tracks_sold"),
                F.countDistinct("invoice_id").alias("total_invoices"))
            .orderBy(F.col("total_revenue_for_genre").desc_nulls_last()))
