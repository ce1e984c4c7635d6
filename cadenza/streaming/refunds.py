"""Refunds checked against the order lines they repay, while both arrive.

Both arrive as streams, and each waits for the other however long that takes:
the lines in a table of three narrow columns, the refunds in a table of those
whose line is still missing.  So no executor holds the lines in memory.  Every
batch judges its refunds, and the waiting ones whose line has come, against
what earlier batches left of the line.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.columns import line_revenue
from cadenza.sources.store import path_exists

JUDGED = "refund_id long, invoice_line_id long, status string, units_left long, value_left decimal(38,2)"


def judge(refunds: DataFrame) -> DataFrame:
    """Accept each refund that asks for no more than is left of its line, in order of time and id.

    ``refunds`` has refund_id, invoice_line_id, refunded_at, quantity, amount,
    and in units_left and value_left what was left of the line before.  One
    line's refunds depend on each other, so a task walks through them in order;
    it holds one batch of rows and the state of one line.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, units, value = None, 0, Decimal(0)
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["invoice_line_id"] != current:
                    current, units, value = row["invoice_line_id"], row["units_left"], row["value_left"]
                amount = row["amount"] or Decimal(0)
                accepted = row["quantity"] <= units and amount <= value
                if accepted:
                    units, value = units - row["quantity"], value - amount
                found.append((row["refund_id"], current, "accepted" if accepted else "held", units, value))
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.decimal128(38, 2)]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                  ["refund_id", "invoice_line_id", "status", "units_left", "value_left"])

    return (refunds.repartition("invoice_line_id").sortWithinPartitions("invoice_line_id", "refunded_at", "refund_id")
            .mapInArrow(walk, JUDGED))


def check_refunds(lines: DataFrame, refunds: DataFrame, judged: str, held: str, checkpoint: str) -> StreamingQuery:
    """Judge refunds into ``judged`` as soon as their line is known, and copy those held back to ``held``.

    Each folder gets one subfolder for each batch, named by its id, and so do
    the lines and waiting refunds that are kept beside the query's checkpoint.
    A batch that is repeated after a failure starts from the same earlier
    batches and replaces its own output, so no refund is accepted twice.
    """
    known, waiting = os.path.join(checkpoint, "known_lines"), os.path.join(checkpoint, "waiting_refunds")
    sold = lines.select("invoice_line_id", F.col("quantity").cast("long").alias("units"), line_revenue().cast("decimal(38,2)").alias("value"))
    asked = refunds.select("refund_id", "invoice_line_id", "refunded_at", "quantity", "amount")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark, part = batch.sparkSession, f"batch={batch_id:012d}"
        batch.filter("units is not null").select(*sold.columns).write.mode("overwrite").parquet(os.path.join(known, part))
        due = batch.filter("units is null").select(*asked.columns)
        before = os.path.join(waiting, f"batch={batch_id - 1:012d}")
        if path_exists(spark, before):
            due = due.unionByName(spark.read.schema(asked.schema).parquet(before))
        # Line ids grow with time, so the bounds leave out most files of other times.
        least, most = due.agg(F.min("invoice_line_id"), F.max("invoice_line_id")).first()
        found = (spark.read.schema(sold.schema.add("batch", "long")).parquet(known)
                 .filter((F.col("batch") <= batch_id) & F.col("invoice_line_id").between(F.lit(least), F.lit(most))).drop("batch")
                 .join(due.select("invoice_line_id"), "invoice_line_id", "left_semi").dropDuplicates(["invoice_line_id"]))
        left = earlier(spark, judged, batch_id).groupBy("invoice_line_id").agg(
            F.min("units_left").alias("units_left"), F.min("value_left").alias("value_left"))  # never grows again
        ready = due.join(found, "invoice_line_id").join(left, "invoice_line_id", "left").withColumns({
            "units_left": F.coalesce("units_left", "units"), "value_left": F.coalesce("value_left", "value")})
        judge(ready.drop("units", "value")).write.mode("overwrite").parquet(os.path.join(judged, part))
        done = spark.read.schema(JUDGED).parquet(os.path.join(judged, part))
        done.filter("status = 'held'").write.mode("overwrite").parquet(os.path.join(held, part))
        due.join(done, "refund_id", "left_anti").select(*asked.columns).write.mode("overwrite").parquet(os.path.join(waiting, part))

    return (sold.unionByName(asked, allowMissingColumns=True).writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def earlier(spark: SparkSession, judged: str, batch_id: int) -> DataFrame:
    """What batches before ``batch_id`` have judged."""
    if not path_exists(spark, judged):
        return spark.createDataFrame([], JUDGED)
    return spark.read.schema(JUDGED + ", batch long").parquet(judged).filter(F.col("batch") < batch_id).drop("batch")
