"""People behind the customer accounts: who shares contact details, and whose data is due for erasure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.graph import components
from cadenza.operators.joins import hot_keys, skew_aware_join
from cadenza.plans.quality import REPAIR_DEFAULTS
from cadenza.sources.store import MORE_SCHEMAS, SCHEMAS, Store, path_exists, table_path

ERASED = "Erased"
# Columns with personal data of a customer, by table.  A customer's invoices carry the address again.
PERSONAL = {
    "store_customer": ["first_name", "last_name", "company", "address", "postal_code", "phone", "fax", "email"],
    "customer_signup": ["email"],
    "invoice": ["billing_address", "billing_postal_code"],
}


def clean_email(email: str) -> Column:
    """The address in lower case without white space at its edges; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"(?U)^\s+|\s+$", "")), F.lit(""))


def phone_digits(phone: str) -> Column:
    """The digits of a phone number; NULL without any, and for the number that repairs fill in."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    filled_in = digits(F.lit(REPAIR_DEFAULTS["store_customer", "phone"]))
    return F.nullif(F.nullif(digits(F.col(phone)), filled_in), F.lit(""))


def customer_identity_groups(store: Store) -> DataFrame:
    """The person behind each customer id: accounts that share an email or phone, in chains of any length.

    ``person_id`` is the smallest customer id of the person, ``accounts`` how
    many ids they have.  Emails count from the customer's record and from their
    sign-up.  Every account is linked to the smallest one with the same contact
    detail, so a detail that many share gives one link each, not all pairs.
    """
    customers = store.store_customer.select("customer_id", "email", "phone")
    signups = store.customer_signup.select("customer_id", "email").join(customers.select("customer_id"), "customer_id", "left_semi")
    emails = customers.select("customer_id", "email").unionByName(signups).select("customer_id", clean_email("email").alias("detail"))
    phones = customers.select("customer_id", F.concat(F.lit("phone "), phone_digits("phone")).alias("detail"))
    details = emails.unionByName(phones).filter("detail is not null").distinct().checkpoint()
    shared = details.groupBy("detail").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    links = skew_aware_join(details, shared.drop("n"), "detail", "inner")
    found = components(links.select(F.col("customer_id").alias("a"), F.col("first").alias("b")))
    people = (customers.join(found.withColumnRenamed("node", "customer_id"), "customer_id", "left")
              .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))).checkpoint()
    accounts = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return skew_aware_join(people, accounts, "person_id", "inner").select("customer_id", "person_id", "accounts")


def inactive_since(store: Store, before: dt.date) -> DataFrame:
    """Customers whose latest invoice and sign-up both lie before a day; those with neither are left out."""
    bought = store.invoice.groupBy("customer_id").agg(F.max("invoice_date").alias("bought"))
    joined = store.customer_signup.groupBy("customer_id").agg(F.max("signed_up_at").alias("joined"))
    last = F.greatest("bought", "joined")  # skips NULL
    return (store.store_customer.select("customer_id").join(bought, "customer_id", "left").join(joined, "customer_id", "left")
            .filter(last < F.lit(before).cast("timestamp_ntz")).select("customer_id").distinct())


def erase_inactive_customers(store: Store, target: str, as_of: dt.date = dt.date(2026, 1, 1), years: int = 3) -> DataFrame:
    """Write all tables to the new folder ``target``, without the personal data of customers inactive for ``years``.

    Every value of theirs in the columns of ``PERSONAL`` becomes 'Erased'; NULL
    stays NULL.  Countries, cities, totals and all rows stay, so sales figures
    are the same as before.  Returns how many values changed in each column.
    """
    if path_exists(store.spark, target):
        raise FileExistsError(target)
    gone = inactive_since(store, as_of.replace(year=as_of.year - years)).withColumn("_gone", F.lit(True)).checkpoint()
    active = [r[0] for r in hot_keys(store.invoice, "customer_id").collect()]
    for table in SCHEMAS | MORE_SCHEMAS:
        rows = store.table(table)
        if table in PERSONAL:
            wiped = {c: F.when(F.col("_gone") & F.col(c).isNotNull(), F.lit(ERASED)).otherwise(F.col(c)) for c in PERSONAL[table]}
            rows = skew_aware_join(rows, gone, "customer_id", "left", keys=active).withColumns(wiped).select(*rows.columns)
        rows.write.parquet(table_path(target, table))
    after = Store(store.spark, target)
    return _count_erased(after, 1).unionByName(_count_erased(store, -1)).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("erased_values"))


def _count_erased(store: Store, sign: int) -> DataFrame:
    """``sign`` times the number of values 'Erased' in each personal column."""
    counts = None
    for table, columns in PERSONAL.items():
        wide = store.table(table).agg(*[(sign * F.count_if(F.col(c) == ERASED)).alias(c) for c in columns])
        long = wide.unpivot([], columns, "column_name", "n").select(F.lit(table).alias("table_name"), "column_name", "n")
        counts = long if counts is None else counts.unionByName(long)
    return counts
