"""cadenza: sales and customer analytics for a digital music store, on Spark.

Reports are plain functions from a :class:`cadenza.sources.store.Store` (the
store's tables as DataFrames) to a DataFrame.  They use only Spark's built-in
operators, so the same code runs on a laptop and on a cluster.
"""

from cadenza.sources.store import Store

__all__ = ["Store"]
