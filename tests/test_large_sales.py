"""What reports over many lines shuffle and hold at once."""

from decimal import Decimal

import pyarrow as pa

from cadenza.plans import customers, net_sales
from cadenza.plans.common import distinct_lines
from cadenza.sources.store import SCHEMAS, Store


def test_distinct_lines_are_shuffled_once_for_their_invoices(spark, tmp_path):
    lines = [(1, 7, 3, Decimal("0.99"), 1), (1, 7, 3, Decimal("0.99"), 1), (2, 7, 4, Decimal("1.99"), 2)]
    spark.createDataFrame(lines, SCHEMAS["invoice_line"]).write.parquet(f"{tmp_path}/invoice_line.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    invoices = session.createDataFrame([(7, "x")], "invoice_id long, country string")
    found = distinct_lines(Store(session, str(tmp_path))).join(invoices, "invoice_id")
    assert sorted(r.invoice_line_id for r in found.collect()) == [1, 2]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_breakdowns_count_a_buyer_once_in_each_subtotal():
    rows = [(2024, "A", "Rock", "m", 1, Decimal("1.00"), 1), (2025, "A", "Rock", "m", 1, Decimal("2.00"), 2),
            (2025, None, "Jazz", "m", 2, Decimal("4.00"), 1), (2025, "A", "Rock", "m", None, Decimal("8.00"), 1)]
    types = [pa.int32(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.decimal128(38, 2), pa.int64()]
    names = [*net_sales.CUBE, "customer_id", "revenue", "units"]
    batch = pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    found = {tuple(r.values()) for b in net_sales._breakdowns(iter([batch[:2], batch[2:]])) for r in b.to_pylist()}
    assert len({r[0] for r in found}) == 16
    assert {r for r in found if r[0] in ("", "country")} == {
        ("", None, None, None, None, Decimal("15.00"), 5, 2),
        ("country", None, "A", None, None, Decimal("11.00"), 4, 1), ("country", None, None, None, None, Decimal("4.00"), 1, 1)}


def test_customer_affinity_adds_names_to_summed_lines(sf0001):
    plan = customers.customer_affinity(sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert not [x for x in plan.splitlines() if "Aggregate [" in x and "last_name" in x]
