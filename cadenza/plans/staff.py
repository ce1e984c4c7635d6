"""Staff reports: the reporting tree and the revenue each employee's customers bring."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY
from cadenza.operators.graph import ancestor_pairs, tree_roots
from cadenza.operators.ranking import rank_all
from cadenza.plans.markets import spend_per_customer
from cadenza.sources.store import Store


def _tree(store: Store) -> DataFrame:
    return store.employee.select(F.col("employee_id").alias("node"), F.col("reports_to").alias("parent"))


def _direct_reports(store: Store) -> DataFrame:
    return (store.employee.filter(F.col("reports_to").isNotNull())
            .groupBy(F.col("reports_to").alias("node")).agg(F.count(F.lit(1)).alias("direct_reports")))


def employee_reporting_chain(store: Store) -> DataFrame:
    """Per employee: depth in the reporting tree, its top manager, direct and all reports.

    An employee whose chain of managers loops gets depth, root and all
    reports NULL.
    """
    nodes = _tree(store)
    roots = tree_roots(nodes)
    below = (ancestor_pairs(nodes, roots).groupBy(F.col("anc").alias("node"))
             .agg(F.count(F.lit(1)).alias("all_reports")))
    return (roots.join(_direct_reports(store), "node", "left").join(below, "node", "left")
            .select(F.col("node").alias("employee_id"), "depth", F.col("root").alias("root_id"),
                    F.coalesce("direct_reports", F.lit(0)).alias("direct_reports"),
                    F.when(F.col("depth").isNotNull(), F.coalesce("all_reports", F.lit(0)))
                    .alias("all_reports")))


def _own_revenue(store: Store) -> DataFrame:
    """Per support rep id: revenue of the invoices of the customers they serve."""
    spend = spend_per_customer(store)
    c = store.store_customer.select("customer_id", "support_rep_id")
    return (c.join(spend, "customer_id").groupBy("support_rep_id")
            .agg(F.sum("spent").alias("own")))


def revenue_rollup_by_manager(store: Store) -> DataFrame:
    """Own revenue of each employee's customers, rolled up through the reporting tree."""
    nodes = _tree(store)
    roots = tree_roots(nodes)
    own = (store.employee.select(F.col("employee_id").alias("node"))
           .join(_own_revenue(store), F.col("node") == F.col("support_rep_id"), "left")
           .select("node", F.coalesce(F.col("own"), F.lit(0)).cast(SUM_MONEY).alias("own_revenue")))
    pairs = ancestor_pairs(nodes, roots)
    below = (pairs.join(own, "node").groupBy(F.col("anc").alias("node"))
             .agg(F.sum("own_revenue").alias("below_revenue"), F.count(F.lit(1)).alias("team_size")))
    finite = F.col("depth").isNotNull()
    return (own.join(roots, "node").join(below, "node", "left")
            .select(F.col("node").alias("employee_id"), "own_revenue",
                    F.when(finite, F.col("own_revenue") + F.coalesce("below_revenue", F.lit(0)))
                    .cast(SUM_MONEY).alias("team_revenue"),
                    F.when(finite, F.coalesce("team_size", F.lit(0))).cast("bigint").alias("team_size")))


def support_rep_performance(store: Store) -> DataFrame:
    """Per employee serving customers: customers, buyers, invoices, revenue and its rank."""
    spend = spend_per_customer(store)
    c = store.store_customer.filter(F.col("support_rep_id").isNotNull()).select("customer_id", "support_rep_id")
    per = (c.join(spend, "customer_id", "left").groupBy("support_rep_id").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("invoices").alias("buyers"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(SUM_MONEY).alias("revenue")))
    e = store.employee.select(F.col("employee_id").alias("support_rep_id"), "first_name", "last_name")
    return (per.join(e, "support_rep_id")
            .select(F.col("support_rep_id").alias("employee_id"), "first_name", "last_name", "customers",
                    "buyers", "invoices", "revenue")
            .withColumn("revenue_rank", rank_all("revenue")))
