"""Purchase sessions: bursts of a customer's orders with short pauses between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY
from cadenza.operators.sessions import session_starts
from cadenza.sources.store import Store


def purchase_sessions(store: Store, gap_minutes: int = 30) -> DataFrame:
    """One row per session of a customer's invoices; a pause of more than
    ``gap_minutes`` starts a new session."""
    inv = store.invoice.filter(F.col("customer_id").isNotNull()).select("customer_id", "invoice_date", "total")
    tagged = session_starts(inv, "customer_id", "invoice_date", gap_minutes * 60)
    return tagged.groupBy("customer_id", "session_start").agg(
        F.max("invoice_date").alias("session_end"), F.count(F.lit(1)).alias("invoices"),
        F.sum("total").cast(SUM_MONEY).alias("revenue"))
