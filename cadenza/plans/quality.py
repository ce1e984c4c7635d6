"""Loading, auditing and repairing the store's tables.

Audits return one small row per table or column and never remove anything.
Jobs that change data (ingest, repair, deduplicate) write a new snapshot
folder and return what they wrote, read back from that folder; they never
overwrite the folder they read.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.columns import SUM_MONEY, full_name, line_revenue
from cadenza.sources.store import (
    SCHEMAS,
    TABLES,
    Store,
    check_schema,
    path_exists,
    read_table,
    table_path,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<table>.parquet``; the folder must be new."""
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot folder {folder} already exists")
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(folder, name))


def ingest_store_snapshot(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Check the eleven raw tables against their declared schemas and write a typed snapshot.

    Every table is checked before anything is written, so a bad table fails
    the whole job.  Columns beyond the declared schema are dropped; rows are
    copied as they are, repeats included.  Returns (table_name, row_count) of
    the written snapshot.
    """
    for t in TABLES:
        check_schema(spark, source, t)
    write_snapshot(spark, {t: read_table(spark, source, t) for t in TABLES}, target)
    written = Store(spark, target)
    return _union([written.table(t).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(t).alias("table_name"), "row_count") for t in TABLES])


def duplicate_audit(store: Store, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """Rows, distinct whole rows and surplus copies of every table.

    Rows compare on every column, NULL equal to NULL and text exactly.
    """
    frames = []
    for t in tables:
        df = store.table(t)
        counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")).agg(
            F.coalesce(F.sum("_copies"), F.lit(0)).alias("row_count"), F.count(F.lit(1)).alias("distinct_count"))
        frames.append(counts.select(
            F.lit(t).alias("table_name"), "row_count", "distinct_count",
            (F.col("row_count") - F.col("distinct_count")).alias("duplicate_count")))
    return _union(frames)


def null_profile(store: Store, tables: tuple[str, ...] = TABLES) -> DataFrame:
    """NULL count of every declared column, with the table's row count.

    One scan and one aggregate per table; an empty or blank string is a value.
    """
    frames = []
    for t in tables:
        cols = [f.name for f in SCHEMAS[t]]
        counts = store.table(t).agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot("row_count", cols, "column_name", "null_count").select(
            F.lit(t).alias("table_name"), "column_name", "null_count", "row_count"))
    return _union(frames)


# Documented defaults for missing values, as (table, column) -> replacement.
REPAIR_DEFAULTS: dict[tuple[str, str], str] = {
    ("store_customer", "company"): "Unknown",
    ("store_customer", "state"): "None",
    ("store_customer", "phone"): "+0 000 000 0000",
    ("store_customer", "fax"): "+0 000 000 0000",
    ("track", "composer"): "Unknown",
}

ADDED_COLUMN = ("album", "release_year", T.IntegerType())


def fill_defaults(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Replace NULLs in the named columns; present values, even blank, stay."""
    return df.fillna(defaults)


def add_column(df: DataFrame, name: str, dtype: T.DataType) -> DataFrame:
    """Append an all-NULL column; fail if the name is taken."""
    if name in df.columns:
        raise ValueError(f"column {name} already exists")
    return df.withColumn(name, F.lit(None).cast(dtype))


def repaired_tables(store: Store) -> dict[str, DataFrame]:
    """All eleven tables with the documented defaults filled and the album column added."""
    out = {}
    for t in TABLES:
        df = store.table(t)
        defaults = {c: v for (tab, c), v in REPAIR_DEFAULTS.items() if tab == t}
        if defaults:
            df = fill_defaults(df, defaults)
        if t == ADDED_COLUMN[0]:
            # The declared schema hides further stored columns, so ask the file.
            if ADDED_COLUMN[1] in store.spark.read.parquet(table_path(store.folder, t)).columns:
                raise ValueError(f"column {ADDED_COLUMN[1]} already exists")
            df = add_column(df, ADDED_COLUMN[1], ADDED_COLUMN[2])
        out[t] = df
    return out


def repair_counts(store: Store) -> DataFrame:
    """How many values the repair sets, per repaired column."""
    frames = []
    for t in sorted({tab for tab, _ in REPAIR_DEFAULTS}):
        cols = [c for tab, c in REPAIR_DEFAULTS if tab == t]
        counts = store.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot([], cols, "column_name", "filled_count")
                      .select(F.lit(t).alias("table_name"), "column_name", "filled_count"))
    spark = store.spark
    added = spark.createDataFrame([(ADDED_COLUMN[0], ADDED_COLUMN[1], 0)],
                                  "table_name string, column_name string, filled_count bigint")
    return _union(frames + [added])


def repair_defaults_snapshot(store: Store, target: str) -> DataFrame:
    """Write the repaired snapshot to ``target`` and return the fill counts.

    The counts are taken from the source before writing, so they describe
    exactly what the repair changed.
    """
    if os.path.abspath(target) == os.path.abspath(store.folder):
        raise ValueError("the repaired snapshot must not overwrite the snapshot being read")
    counts = repair_counts(store).collect()
    write_snapshot(store.spark, repaired_tables(store), target)
    return store.spark.createDataFrame(counts, "table_name string, column_name string, filled_count bigint")


# References between store tables: child table, child column, parent table, parent key.
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("invoice", "customer_id", "store_customer", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("track", "media_type_id", "media_type", "media_type_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("playlist_track", "playlist_id", "playlist", "playlist_id"),
    ("playlist_track", "track_id", "track", "track_id"),
    ("store_customer", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
)


def referential_integrity_audit(store: Store) -> DataFrame:
    """NULL and dangling references for every foreign key between store tables.

    Child references are first counted per distinct value, so a value held by
    millions of rows (a hit track) is one row in the anti join.
    """
    frames = []
    for child, col, parent, key in REFERENCES:
        refs = store.table(child).groupBy(F.col(col).alias("ref")).agg(F.count(F.lit(1)).alias("n"))
        keys = store.table(parent).select(F.col(key).alias("ref")).distinct()
        nulls = refs.filter(F.col("ref").isNull()).agg(F.sum("n").alias("null_rows"))
        orphans = (refs.filter(F.col("ref").isNotNull()).join(keys, "ref", "left_anti")
                   .agg(F.sum("n").alias("orphan_rows"), F.count(F.lit(1)).alias("distinct_orphans")))
        frames.append(nulls.crossJoin(orphans).select(
            F.lit(f"{child}.{col}").alias("child"), F.lit(parent).alias("parent"),
            F.coalesce(F.col("null_rows"), F.lit(0)).cast("bigint").alias("null_rows"),
            F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            F.col("distinct_orphans")))
    return _union(frames)


def invoice_total_reconciliation(store: Store) -> DataFrame:
    """Invoices whose recorded total is NULL, has no lines, or differs from its lines' sum.

    Lines are counted once per distinct row.
    """
    lines = (store.invoice_line.distinct().groupBy("invoice_id")
             .agg(F.sum(line_revenue()).cast(SUM_MONEY).alias("line_total"),
                  F.count(F.lit(1)).alias("line_count")))
    inv = store.invoice.select("invoice_id", "total")
    joined = inv.join(lines, "invoice_id", "left")
    bad = joined.filter(F.col("total").isNull() | F.col("line_total").isNull()
                        | (F.col("total") != F.col("line_total")))
    return bad.select("invoice_id", "total", "line_total",
                      F.coalesce(F.col("line_count"), F.lit(0)).alias("line_count"),
                      (F.col("total") - F.col("line_total")).cast(SUM_MONEY).alias("difference"))


def deduplicated_lines(store: Store) -> DataFrame:
    """invoice_line with one row per distinct whole row."""
    return store.invoice_line.distinct()


def deduplicate_invoice_lines(store: Store, target: str) -> DataFrame:
    """Write the deduplicated invoice lines to ``target`` and return them, read back."""
    if path_exists(store.spark, target):
        raise FileExistsError(target)
    deduplicated_lines(store).write.parquet(target)
    return store.spark.read.schema(SCHEMAS["invoice_line"]).parquet(target)


def namesake_audit(store: Store) -> DataFrame:
    """Full names (as stored) held by two or more customer ids."""
    c = store.store_customer.select("customer_id", "country", full_name().alias("full_name"))
    return (c.filter(F.col("full_name").isNotNull()).groupBy("full_name")
            .agg(F.countDistinct("customer_id").alias("customer_count"),
                 F.countDistinct("country").alias("countries"))
            .filter(F.col("customer_count") >= 2))


def price_deviation_audit(store: Store) -> DataFrame:
    """Tracks with lines charged other than the catalogue price.

    Lines are first counted per (track, charged price), which collapses the
    hit tracks before the catalogue join.
    """
    per_price = store.invoice_line.groupBy("track_id", "unit_price").agg(F.count(F.lit(1)).alias("n"))
    t = store.track.select("track_id", F.col("unit_price").alias("catalogue_price"))
    dev = per_price.join(t, "track_id").filter(F.col("unit_price") != F.col("catalogue_price"))
    return dev.groupBy("track_id", "catalogue_price").agg(
        F.sum("n").alias("deviating_lines"), F.min("unit_price").alias("min_charged"),
        F.max("unit_price").alias("max_charged"))


# Text columns whose stray padding or case variants split name-keyed groups.
AUDITED_TEXT: tuple[tuple[str, str], ...] = (
    ("artist", "name"), ("album", "title"), ("track", "name"), ("playlist", "name"),
    ("store_customer", "first_name"), ("store_customer", "last_name"), ("store_customer", "city"),
    ("store_customer", "country"), ("store_customer", "email"),
    ("invoice", "billing_city"), ("invoice", "billing_country"),
)

EDGE_SPACE = r"^\s|\s$"


def padded_text_audit(store: Store) -> DataFrame:
    """Per text column: values with edge white space, and groups of distinct values
    equal after trimming and lower-casing."""
    frames = []
    for t, c in AUDITED_TEXT:
        v = store.table(t).select(F.col(c).alias("v")).filter(F.col("v").isNotNull())
        per_value = v.groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        padded = per_value.agg(F.sum(F.when(F.col("v").rlike(EDGE_SPACE), F.col("n"))).alias("padded"))
        norm = F.lower(F.regexp_replace("v", r"^\s+|\s+$", ""))
        variants = (per_value.groupBy(norm.alias("k")).agg(F.count(F.lit(1)).alias("values"))
                    .agg(F.count_if(F.col("values") >= 2).alias("variant_groups")))
        frames.append(padded.crossJoin(variants).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.coalesce(F.col("padded"), F.lit(0)).cast("bigint").alias("padded_values"),
            "variant_groups"))
    return _union(frames)
