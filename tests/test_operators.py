"""Operators checked against brute-force versions on small inputs built here."""

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.functions.columns import percent, rounded_quotient
from cadenza.operators import graph
from cadenza.operators.graph import ancestor_pairs, bipartite_pagerank, connected_components, tree_roots
from cadenza.operators.joins import bounded_broadcast, skew_aware_join
from cadenza.operators.ranking import global_rank, ranked_top_k
from cadenza.operators.sessions import session_starts
from cadenza.plans.common import invoiced_lines
from cadenza.sources.store import SCHEMAS, Store


def test_global_rank_matches_window_rank(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 1, 2, 2, 3, 5, 5, 5, 8])) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, v int")
    got = {r.id: r.rank for r in global_rank(df, "v", descending=True, partitions=5).collect()}
    want = {r.id: r.rk for r in df.withColumn(
        "rk", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last()))).collect()}
    assert got == want


def test_quotients_are_rounded_once(spark):
    rows = [("12.34", "1.00", 2), ("37034.99", "3000.08", 2), ("-37034.99", "3000.08", 2), ("1.00", "8.00", 2), ("5.00", "0.00", 2), ("246.90", "20.00", 2)]
    df = spark.createDataFrame(rows, "p string, w string, n int").selectExpr("cast(p as decimal(38,2)) p", "cast(w as decimal(38,2)) w")
    for r in df.select("p", "w", rounded_quotient(F.col("p"), F.col("w")).alias("q")).collect():
        want = None if not r.w else (r.p / r.w).quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert r.q == want
    tie = spark.range(1).select(rounded_quotient(F.lit(Decimal("123449996.00")), F.lit(Decimal("10000000.00"))).alias("q"))
    assert tie.first().q == Decimal("12.34")


def test_sessions_of_tied_events_on_either_join_side(spark):
    rows = [(1, dt.datetime(2025, 1, 1, 10, 0)), (1, dt.datetime(2025, 1, 1, 10, 0)), (1, dt.datetime(2025, 1, 1, 10, 0)),
            (1, dt.datetime(2025, 1, 1, 10, 20)), (1, dt.datetime(2025, 1, 1, 12, 0)), (1, dt.datetime(2025, 1, 1, 12, 0))]
    events = spark.createDataFrame(rows * 20, "k int, ts timestamp_ntz").repartition(7)
    found = session_starts(events, "k", "ts", 1800).select("ts", "session_start").distinct().collect()
    assert {(r.ts.hour, r.ts.minute, r.session_start.hour) for r in found} == {(10, 0, 10), (10, 20, 10), (12, 0, 12)}
    assert len(found) == 3


def test_ranked_top_k_keeps_full_ranks(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), ("c", 4), ("d", 4), ("e", 1), ("f", None)],
                               "k string, m int")
    rows = ranked_top_k(df, "m", 3, ["k"], "r").collect()
    assert [(r.k, r.r) for r in rows] == [("a", 1), ("b", 1), ("c", 3)]


def test_bounded_broadcast_only_small(spark):
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in bounded_broadcast(small, 100)._jdf.queryExecution().logical().toString().lower()
    assert "broadcast" not in bounded_broadcast(big, 100)._jdf.queryExecution().logical().toString().lower()


def test_skew_aware_join_equals_plain_join(spark):
    # One hot key holds most of the facts; some facts have no dimension row or a NULL key.
    facts = [(i, 7 if i % 3 else (i % 50 if i % 7 else None)) for i in range(3000)]
    fact = spark.createDataFrame(facts, "fid long, k long")
    dim = spark.createDataFrame([(k, f"n{k}") for k in range(0, 40)], "k long, name string")
    for how in ("inner", "left"):
        got = sorted(tuple(r) for r in skew_aware_join(fact, dim, "k", how).select("fid", "k", "name").collect())
        want = sorted(tuple(r) for r in fact.join(dim, "k", how).select("fid", "k", "name").collect())
        assert got == want


def brute_depths(parent):
    out = {}
    for n in parent:
        seen, cur, depth = {n}, n, 0
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            depth += 1
            if cur in seen:
                depth, cur = None, None
                break
            seen.add(cur)
        out[n] = (depth, cur)
    return out


def test_tree_roots_with_cycle_and_dangling_parent(spark):
    # A tree 1 <- 2 <- 3 <- 4, a dangling manager 99 for 5, and a loop 6 -> 7 -> 6 with 8 under it.
    parent = {1: None, 2: 1, 3: 2, 4: 3, 5: 99, 6: 7, 7: 6, 8: 6, 9: 4}
    nodes = spark.createDataFrame(list(parent.items()), "node long, parent long")
    got = {r.node: (r.depth, r.root) for r in tree_roots(nodes).collect()}
    assert got == brute_depths(parent)
    roots = tree_roots(nodes)
    pairs = {(r.node, r.anc) for r in ancestor_pairs(nodes, roots).collect()}
    assert pairs == {(2, 1), (3, 2), (3, 1), (4, 3), (4, 2), (4, 1), (9, 4), (9, 3), (9, 2), (9, 1)}


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for left, right in edges:
        a, b = find(("L", left)), find(("R", right))
        if a != b:
            parent[a] = b
    groups = {}
    for _, right in edges:
        groups.setdefault(find(("R", right)), set()).add(right)
    return {t: min(g) for g in groups.values() for t in g}


def test_connected_components_matches_union_find(spark):
    rnd = random.Random(5)
    edges = sorted({(rnd.randrange(30), rnd.randrange(200)) for _ in range(150)})
    df = spark.createDataFrame(edges, "left long, right long")
    got = {r.right: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def skewed_edges(seed):
    """Random edges plus one left node linked to a third of them, and a right node on many lefts."""
    rnd = random.Random(seed)
    edges = {(rnd.randrange(8), rnd.randrange(60)) for _ in range(90)}
    edges |= {(100, r) for r in range(0, 120, 2)} | {(lft, 7) for lft in range(8)}
    return sorted(edges)


def test_components_of_a_long_chain(spark):
    edges = [(i, i) for i in range(300)] + [(i, i + 1) for i in range(299)]
    got = connected_components(spark.createDataFrame(edges, "left long, right long")).collect()
    assert len(got) == 300 and {r.component for r in got} == {0}


def test_connected_components_with_a_hot_node(spark):
    edges = skewed_edges(3)
    df = spark.createDataFrame(edges, "left long, right long")
    got = {r.right: r.component for r in connected_components(df).collect()}
    assert got == brute_components(edges)


def pagerank_by_power_iteration(edges):
    np = pytest.importorskip("numpy")
    nodes = sorted({("left", a) for a, _ in edges} | {("right", b) for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[("left", a)], idx[("right", b)]] = adj[idx[("right", b)], idx[("left", a)]] = 1
    deg = adj.sum(axis=0)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = (1 - 0.85) / n + 0.85 * adj @ (s / deg)
    return {node: s[i] for node, i in idx.items()}


def test_pagerank_with_a_hot_node(spark):
    edges = skewed_edges(4)
    df = spark.createDataFrame(edges, "left long, right long")
    got = {(r.side, r.node): r.score for r in bipartite_pagerank(df, hot_share=0.05, hot_sample=1.0).collect()}
    want = pagerank_by_power_iteration(edges)
    assert got.keys() == want.keys()
    for node, score in want.items():
        assert got[node] == pytest.approx(score, rel=1e-4)


def test_pagerank_needs_few_sweeps(spark, monkeypatch):
    passes, along = [], graph._SkewedEdges.along
    monkeypatch.setattr(graph._SkewedEdges, "along", lambda *args: passes.append(1) or along(*args))
    bipartite_pagerank(spark.createDataFrame(skewed_edges(4), "left long, right long"))
    assert len(passes) <= 40


def test_pagerank_matches_power_iteration(spark):
    np = pytest.importorskip("numpy")
    rnd = random.Random(11)
    edges = sorted({(rnd.randrange(8), rnd.randrange(40)) for _ in range(90)})
    df = spark.createDataFrame(edges, "left long, right long")
    got = {(r.side, r.node): r.score for r in bipartite_pagerank(df).collect()}
    nodes = sorted({("left", a) for a, _ in edges} | {("right", b) for _, b in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    adj = np.zeros((n, n))
    for a, b in edges:
        adj[idx[("left", a)], idx[("right", b)]] = adj[idx[("right", b)], idx[("left", a)]] = 1
    deg = adj.sum(axis=0)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        s = (1 - 0.85) / n + 0.85 * adj @ (s / deg)
    for node, i in idx.items():
        assert got[node] == pytest.approx(s[i], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_quotients_of_whole_numbers_round_ties_away_from_zero(spark):
    rows = spark.range(1, 4001).select(F.col("id").alias("n")).join(spark.range(0, 42).select(F.col("id").alias("m"))).selectExpr("m", "n")
    got = rows.select("m", "n", percent(F.col("m"), F.col("n")).alias("p")).toPandas()
    want = [(Decimal(100 * m) / Decimal(n)).quantize(Decimal("0.01"), ROUND_HALF_UP) for m, n in zip(got.m.tolist(), got.n.tolist())]
    assert got.p.tolist() == want
    assert got.p[(got.m == 41) & (got.n == 4000)].tolist() == [Decimal("1.03")]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_aware_join_equals_a_plain_join(spark, how):
    facts = spark.range(5000).selectExpr("if(id % 3 = 0, 1, if(id % 11 = 0, null, id % 50)) k", "id v")
    names = spark.range(1, 40).selectExpr("id k", "concat('n', id) name")
    joined = skew_aware_join(facts, names, "k", how, keys=[1, 45, None])
    assert sorted(map(str, joined.collect())) == sorted(map(str, facts.join(names, "k", how).collect()))
    assert sorted(map(str, skew_aware_join(facts, names, "k", how).collect())) == sorted(map(str, joined.collect()))


def test_store_bounds_task_sizes_unless_the_session_does(spark):
    session = spark.newSession()
    read, shuffled = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(read, "5m")
    Store(session, "unread")
    assert (session.conf.get(read), session.conf.get(shuffled)) == ("5m", "16m")


def test_distinct_lines_and_their_invoices_share_a_shuffle(spark, tmp_path):
    lines = [(1, 7, 3, Decimal("0.99"), 1), (1, 7, 3, Decimal("0.99"), 1), (2, 7, 4, Decimal("1.99"), 2), (3, 9, 4, Decimal("1.99"), 1)]
    spark.createDataFrame(lines, SCHEMAS["invoice_line"]).write.parquet(f"{tmp_path}/invoice_line.parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    invoices = session.createDataFrame([(7, "x"), (8, "y")], "invoice_id long, country string")
    found = invoiced_lines(Store(session, str(tmp_path)), invoices, "left")
    assert sorted((r.invoice_line_id, r.country) for r in found.collect()) == [(1, "x"), (2, "x"), (3, None)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
