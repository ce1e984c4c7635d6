"""How the prices charged for tracks move from sale to sale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.asof import latest_before
from cadenza.plans.common import hot_tracks, invoiced_lines
from cadenza.sources.store import Store


def price_before_sale(store: Store) -> DataFrame:
    """Every distinct order line with the price last charged for its track before, and the change since.

    "Before" means at an earlier moment: many orders carry only their day, and
    those of one midnight don't follow each other.  Lines whose invoice is
    missing have no time and are left out.
    """
    sold = store.invoice.select("invoice_id", F.col("invoice_date").alias("sold_at"))
    lines = invoiced_lines(store, sold).select("invoice_line_id", "track_id", "unit_price", "sold_at")
    priced = latest_before(lines, "track_id", "sold_at", "invoice_line_id", "unit_price", "previous_price",
                           keys=hot_tracks(store))
    return priced.select("invoice_line_id", "track_id", "sold_at", "unit_price", "previous_price",
                         (F.col("unit_price") - F.col("previous_price")).cast("decimal(18,2)").alias("price_change"))
