"""Typed access to the store's eleven tables.

A ``Store`` is a set of named DataFrames read from one folder of Parquet
files (``<folder>/<table>.parquet``).  Every table is read under its declared
schema, so a report never depends on what a writer happened to infer, and
Spark prunes columns and pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.session import TASK_SIZES, fill_unset

MONEY = T.DecimalType(18, 2)

# Declared schema of each store table, in column order.
SCHEMAS: dict[str, T.StructType] = {
    "genre": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "media_type": T.StructType([
        T.StructField("media_type_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "artist": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "album": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "track": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("media_type_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "playlist": T.StructType([
        T.StructField("playlist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "playlist_track": T.StructType([
        T.StructField("playlist_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
    ]),
    "employee": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("reports_to", T.LongType()),
        T.StructField("birth_date", T.TimestampNTZType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "store_customer": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("support_rep_id", T.LongType()),
    ]),
    "invoice": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "invoice_line": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables that single reports read and that are no part of the store's snapshots.
MORE_SCHEMAS: dict[str, T.StructType] = {
    "customer_signup": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("signed_up_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "refund": T.StructType([
        T.StructField("refund_id", T.LongType()),
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("refunded_at", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("amount", MONEY),
        T.StructField("reason", T.StringType()),
    ]),
}


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it under another type."""


def table_path(folder: str, table: str) -> str:
    return os.path.join(folder, f"{table}.parquet")


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table under its declared schema (no inference, no extra columns)."""
    return spark.read.schema((SCHEMAS | MORE_SCHEMAS)[table]).parquet(table_path(folder, table))


def check_schema(spark: SparkSession, folder: str, table: str) -> None:
    """Fail when the stored file misses a declared column or types it differently.

    Only the Parquet footer is read.  Extra stored columns are allowed; they are
    dropped by ``read_table``.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(folder, table)).schema}
    problems = []
    for f in SCHEMAS[table]:
        if f.name not in stored:
            problems.append(f"{table}.{f.name} is missing")
        elif stored[f.name] != f.dataType:
            problems.append(f"{table}.{f.name} is {stored[f.name].simpleString()}, "
                            f"declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch("; ".join(problems))


@dataclass
class Store:
    """The store's tables, read lazily from one folder of Parquet files.

    Opening a store fills the session's ``TASK_SIZES`` where they are unset, so
    that a task's memory doesn't grow with the tables.
    """

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)
    _facts: dict[str, Any] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        fill_unset(self.spark, TASK_SIZES)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def remembered(self, name: str, find: Callable[[], Any]) -> Any:
        """A small fact about the tables, found once for all reports over this store."""
        if name not in self._facts:
            self._facts[name] = find()
        return self._facts[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS or name in MORE_SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it (local,
    HDFS or an object store), as Spark itself would see it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def new_run_folder(base: str, prefix: str) -> str:
    """A fresh, not yet existing folder under ``base`` for one job's output."""
    return os.path.join(base, f"{prefix}-{uuid.uuid4().hex[:12]}")


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Read from ``spark.checkpoint.dir``; a session without it is a
    misconfigured cluster, so this fails rather than guessing a local path.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    return base
