"""Keys for rows of text, and schemas of tables that gain columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keyed(documents: DataFrame) -> DataFrame:
    """The documents with a 128-bit key of doc_id and text, so that repeated and missing ids do no harm."""
    return documents.withColumns({"_key_a": F.xxhash64("doc_id", "text"), "_key_b": F.xxhash64("text", F.lit(1), "doc_id")})


def schema_with(df: DataFrame, more: str) -> StructType:
    """The schema of ``df`` and then the columns that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])


def small_batches(df: DataFrame) -> DataFrame:
    """``df`` itself, for a session that sends long texts to Python.

    Spark sends 10,000 rows at a time by default, which can be hundreds of
    megabytes of text.  Unless the session has another number, it is 1,000
    from here on.
    """
    name, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if conf.get(name) == "10000":
        conf.set(name, "1000")
    return df
