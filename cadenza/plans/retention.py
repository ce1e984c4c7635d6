"""Retention: churn by the last purchase gap, quiet spells, tenure segments,
cohorts and inactivity.

Per-customer orderings never sort a customer's raw invoices.  Invoices are
first reduced to one row per (customer, calendar day), so a window over one
customer holds at most one row per day of the sales period, however many
orders that customer places.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.columns import SUM_MONEY, line_revenue, minus_months, percent, ratio_double, whole_months
from cadenza.operators.joins import one_row
from cadenza.plans.common import HEADER, LINE
from cadenza.sources.store import Store


def purchase_days(store: Store) -> DataFrame:
    """One row per (customer_id, day) with the number of invoices that day."""
    return (store.invoice.filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id", F.to_date("invoice_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n")))


def last_two_days(store: Store) -> DataFrame:
    """Per customer with invoices: first and last purchase day, the number of
    invoices on the last day, and the latest earlier purchase day (or NULL)."""
    days = purchase_days(store)
    w = Window.partitionBy("customer_id").orderBy(F.col("day").desc())
    return (days.withColumn("prev_day", F.lead("day").over(w))
            .withColumn("first_day", F.min("day").over(Window.partitionBy("customer_id")))
            .withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") == 1)
            .select("customer_id", "first_day", F.col("day").alias("last_day"),
                    F.col("n").alias("last_day_invoices"), "prev_day"))


def churn_flags(store: Store, gap_days: int = 180) -> DataFrame:
    """customer_id and ``churned`` for every customer with invoices.

    Churned means the two latest invoices lie more than ``gap_days`` calendar
    days apart; two on one day are 0 apart and one invoice is never churn.
    """
    last = last_two_days(store)
    gap = (F.when(F.col("last_day_invoices") >= 2, F.lit(0))
           .otherwise(F.datediff("last_day", "prev_day")))
    return last.select("customer_id", F.coalesce(gap > gap_days, F.lit(False)).alias("churned"))


def churn_rate(store: Store, gap_days: int = 180) -> DataFrame:
    """Share of all customers churned by the last-gap rule, in percent."""
    c = store.store_customer.select("customer_id")
    flagged = c.join(churn_flags(store, gap_days), "customer_id", "left")
    g = flagged.agg(F.count_if(F.col("churned")).alias("churned_customers"),
                    F.count(F.lit(1)).alias("total_customers"))
    return g.select("churned_customers", "total_customers",
                    percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"))


def churn_rate_by_country(store: Store, gap_days: int = 180) -> DataFrame:
    """The churn rate of each home country, countries without churn included."""
    c = store.store_customer.select("customer_id", "country")
    flagged = c.join(churn_flags(store, gap_days), "customer_id", "left")
    g = flagged.groupBy("country").agg(F.count_if(F.col("churned")).alias("churned_customers"),
                                       F.count(F.lit(1)).alias("total_customers"))
    return g.select("country", "churned_customers", "total_customers",
                    percent(F.col("churned_customers"), F.col("total_customers")).alias("churn_rate"))


def quiet_before_last_purchase(store: Store, months: int = 3) -> DataFrame:
    """Customers with no purchase from ``months`` before their own last purchase
    day up to the day before it.

    Every earlier purchase day lies before the last day, so the window is
    empty exactly when the latest earlier day is missing or before its start.
    """
    last = last_two_days(store)
    start = minus_months("last_day", months)
    quiet = last.filter(F.col("prev_day").isNull() | (F.col("prev_day") < start))
    c = store.store_customer.select("customer_id", "first_name", "last_name")
    return (quiet.join(c, "customer_id")
            .select("customer_id", "first_name", "last_name",
                    F.col("first_day").alias("first_purchase_date"),
                    F.col("last_day").alias("last_purchase_date"))
            .orderBy("customer_id"))


def tenure_segments(store: Store, measure: str = HEADER) -> DataFrame:
    """Split invoice customer values at the mean tenure (whole months) and compare segments.

    Sales count the invoice total once per line (once for an invoice without
    lines), or each line's own revenue with the ``line`` measure;
    ``basket_size`` is units and ``frequency`` the number of customers.
    """
    per_invoice = store.invoice_line.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("items"), F.sum(line_revenue()).alias("revenue"))
    inv = store.invoice.select("invoice_id", "customer_id", "invoice_date", "total")
    joined = inv.join(per_invoice, "invoice_id", "left")
    sales = F.col("revenue") if measure == LINE else F.col("total") * F.coalesce(F.col("lines"), F.lit(1))
    per_cust = joined.groupBy("customer_id").agg(
        whole_months(F.min("invoice_date"), F.max("invoice_date")).alias("tenure"),
        F.sum(sales).alias("sales"),
        F.sum("items").alias("items"))
    mean = one_row(per_cust.agg(F.avg("tenure").alias("mean_tenure")))
    labelled = per_cust.crossJoin(mean).withColumn(
        "category", F.when(F.col("tenure") > F.col("mean_tenure"), F.lit("Long-term Customer"))
        .otherwise(F.lit("Short-term Customer")))
    return labelled.groupBy("category").agg(
        F.sum("sales").cast(SUM_MONEY).alias("total_spending"),
        F.sum("items").cast("bigint").alias("basket_size"),
        F.count(F.lit(1)).alias("frequency"))


def cohort_retention(store: Store) -> DataFrame:
    """Customers grouped by month of first purchase: how many buy in each later month."""
    months = (store.invoice.filter(F.col("customer_id").isNotNull())
              .select("customer_id", F.trunc(F.to_date("invoice_date"), "month").alias("month"))
              .distinct())
    w = Window.partitionBy("customer_id")
    m = months.withColumn("cohort_month", F.min("month").over(w)).withColumn(
        "months_since", (F.year("month") * 12 + F.month("month")
                         - F.year("cohort_month") * 12 - F.month("cohort_month")).cast("int"))
    active = m.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    size = (active.filter(F.col("months_since") == 0)
            .select("cohort_month", F.col("active_customers").alias("cohort_size")))
    return (active.join(size, "cohort_month")
            .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
            .select("cohort_month", "months_since", "active_customers", "cohort_size", "retention"))


def inactive_customers(store: Store, as_of: dt.date = dt.date(2026, 1, 1), months: int = 3) -> DataFrame:
    """Customers whose last purchase day is before ``as_of`` minus ``months``, or who never bought."""
    last = (store.invoice.groupBy("customer_id")
            .agg(F.max(F.to_date("invoice_date")).alias("last_purchase_date")))
    c = store.store_customer.select("customer_id", "country")
    cutoff = F.add_months(F.lit(as_of), -months)
    joined = c.join(last, "customer_id", "left")
    return (joined.filter(F.col("last_purchase_date").isNull() | (F.col("last_purchase_date") < cutoff))
            .select("customer_id", "country", "last_purchase_date",
                    F.datediff(F.lit(as_of), F.col("last_purchase_date")).alias("days_inactive")))



# Bands of days between consecutive purchase days: (first day, last day), None for open-ended.
INTERVAL_BANDS = ((1, 7), (8, 30), (31, 90), (91, 180), (181, 365), (366, None))


def _band(days: str, bands=INTERVAL_BANDS):
    """The band's label, first and last day for a gap in days, as three columns.

    Each band wraps the test of the bands below it, so the highest band whose
    first day the gap reaches wins.
    """
    label = low = high = None
    for lo, hi in bands:
        cond = F.col(days) >= lo
        name = f"{lo}+" if hi is None else f"{lo}-{hi}"
        hi_col = F.lit(hi).cast("int")
        label = F.when(cond, F.lit(name)) if label is None else F.when(cond, F.lit(name)).otherwise(label)
        low = F.when(cond, F.lit(lo)) if low is None else F.when(cond, F.lit(lo)).otherwise(low)
        high = F.when(cond, hi_col) if high is None else F.when(cond, hi_col).otherwise(high)
    return label, low, high


def repeat_purchase_interval(store: Store) -> DataFrame:
    """How long customers of each home country wait between purchases.

    A gap is the number of days between two consecutive purchase days of one
    customer (several invoices on one day are one purchase day).  Gaps are
    counted per (country, band of ``INTERVAL_BANDS``) with the customers
    having such a gap, the mean gap in the band and the band's share of the
    country's gaps.  Customers without a store_customer row fall under a NULL
    country; invoices without a customer are left out.  The per-customer
    ordering runs over one row per purchase day, never over raw invoices.
    """
    w = Window.partitionBy("customer_id").orderBy("day")
    gaps = (purchase_days(store)
            .select("customer_id", F.datediff("day", F.lag("day").over(w)).alias("gap"))
            .filter(F.col("gap").isNotNull()))
    c = store.store_customer.select("customer_id", "country")
    label, low, high = _band("gap")
    per = (gaps.join(c, "customer_id", "left")
           .groupBy("country", label.alias("band"), low.alias("min_days"), high.alias("max_days"))
           .agg(F.count(F.lit(1)).alias("intervals"),
                F.countDistinct("customer_id").alias("customers"),
                F.avg("gap").alias("mean_days")))
    country_total = F.sum("intervals").over(Window.partitionBy("country"))
    return per.select("country", "band", "min_days", "max_days", "intervals", "customers", "mean_days",
                      (ratio_double(F.col("intervals"), country_total) * 100.0).alias("share_pct"))
