"""Alerts for customers who have stopped buying, from the invoice stream.

A customer's purchase days that lie close together form one session window.
Spark closes it once event time has passed its end by the lateness that the
feed allows, so no later invoice can prolong it, and that is the moment to alert.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.columns import SUM_MONEY
from cadenza.sources.store import path_exists
from cadenza.streaming.jobs import INVOICE_LATENESS, wall_clock, with_event_time

ALERTS = "customer_id long, last_purchase_date date, purchases long, spent decimal(38,2)"


def churn_alerts(invoices: DataFrame, alerts: str, checkpoint: str, gap_days: int = 180) -> StreamingQuery:
    """Append an alert for every purchase day that ``gap_days`` without another follow.

    ``purchases`` and ``spent`` count all of the customer's invoices up to that
    day.  Invoices without a customer, recorded before they were placed or
    recorded too late are skipped.  ``alerts`` gets one subfolder for each
    batch, named by its id, which a repeated batch replaces.
    """
    in_time = F.col("recorded_at").between(F.col("invoice_date"), F.col("invoice_date") + F.expr(f"INTERVAL {INVOICE_LATENESS}"))
    days = with_event_time(invoices.filter(F.col("customer_id").isNotNull() & in_time)
                           .withColumn("invoice_date", F.date_trunc("day", "invoice_date").cast("timestamp_ntz")))
    # Windows that only touch don't merge, and the next purchase may be exactly gap_days later.
    window = F.session_window("event_time", f"{gap_days} days 1 microsecond")
    silences = (days.withWatermark("event_time", INVOICE_LATENESS).groupBy("customer_id", window.alias("s"))
                .agg(F.max("event_time").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("total").alias("total"))
                .select("customer_id", F.to_date(wall_clock("last")).alias("last_purchase_date"), "n", "total"))

    def append(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = earlier(spark, alerts, batch_id).groupBy("customer_id").agg(
            F.max_by("purchases", "last_purchase_date").alias("purchases"), F.max_by("spent", "last_purchase_date").alias("spent"))
        so_far = Window.partitionBy("customer_id").orderBy("last_purchase_date")  # a row for each silence
        spent = F.sum("total").over(so_far)
        added = batch.join(before, "customer_id", "left").select(
            "customer_id", "last_purchase_date", (F.coalesce("purchases", F.lit(0)) + F.sum("n").over(so_far)).alias("purchases"),
            F.coalesce(F.col("spent") + spent, "spent", spent).cast(SUM_MONEY).alias("spent"))
        added.write.mode("overwrite").parquet(os.path.join(alerts, f"batch={batch_id:012d}"))

    return (silences.writeStream.outputMode("append").foreachBatch(append).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def earlier(spark: SparkSession, alerts: str, batch_id: int) -> DataFrame:
    """Alerts of batches before ``batch_id``."""
    if not path_exists(spark, alerts):
        return spark.createDataFrame([], ALERTS)
    return spark.read.schema(ALERTS + ", batch long").parquet(alerts).filter(F.col("batch") < batch_id).drop("batch")
