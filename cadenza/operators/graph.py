"""Iterative graph operators over edge DataFrames.

Each round is a join plus an aggregation over the edge list, so the work is
spread over the cluster however large the graph is.  Between rounds the
lineage is cut with ``DataFrame.checkpoint()``, which writes to the shared
``spark.checkpoint.dir``; a lost executor then recomputes one round, not
all of them.

A node may hold a large share of all edges (one playlist listing a third of
the catalogue).  The label and score propagations therefore find such hot
nodes once, from a sample of the edges, and join their edges against a
salted copy of the hot nodes' values, so a hot node's edges are spread over
many tasks instead of arriving at one as a single join key.
The aggregations after the joins combine map-side, so a hot destination
node is absorbed there.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import hot_keys

# Rounds between checkpoints in long iterations.
CHECKPOINT_EVERY = 5


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


class _SkewedEdges:
    """An edge list of (left, right) with its hot nodes on each side found once.

    ``share`` and ``sample`` are passed to ``hot_keys``: a node is hot when
    it holds more than ``share`` of the sampled edges, so at most ``1 /
    share`` nodes per side are hot and their ids may be held as a literal
    set.  Each edge of a hot node carries a salt, a hash of its other end
    modulo ``buckets`` (0 for other edges), so a join on (node, salt) spreads
    a hot node's edges over ``buckets`` tasks.  The salt is a pure function
    of the edge, so a recomputed task sends every edge to the same place.
    """

    def __init__(self, edges: DataFrame, share: float, sample: float, buckets: int):
        self.buckets = buckets
        self.hot = {side: [r[0] for r in hot_keys(edges, side, share=share, sample=sample).collect()]
                    for side in ("left", "right")}
        salts = []
        for side, other in (("left", "right"), ("right", "left")):
            salt = F.when(self._is_hot(side), F.pmod(F.xxhash64(other), F.lit(buckets))).otherwise(F.lit(0))
            salts.append(salt.cast("int").alias(f"salt_{side}"))
        self.edges = _cut(edges.select("left", "right", *salts))

    def _is_hot(self, side: str) -> F.Column:
        return F.col(side).isin(self.hot[side]) if self.hot[side] else F.lit(False)

    def along(self, values: DataFrame, key: str) -> DataFrame:
        """Every edge with the value row of its ``key`` node (one row per node in ``values``).

        A hot node's value row is copied once per salt bucket (at most
        ``buckets / share`` rows in all), and the join runs on (node, salt).
        """
        copies = F.when(self._is_hot(key), F.sequence(F.lit(0), F.lit(self.buckets - 1))).otherwise(F.array(F.lit(0)))
        spread = values.select(*values.columns, F.explode(copies).alias(f"salt_{key}"))
        return self.edges.join(spread, [key, f"salt_{key}"])


def tree_roots(nodes: DataFrame) -> DataFrame:
    """Depth and root of every node of a forest given as (node, parent).

    A root is a node whose parent is NULL or names no node.  Pointer jumping
    doubles the distance covered each round, so ``ceil(log2(n)) + 1`` rounds
    reach the root from any depth.  A node whose walk up never ends (it is on,
    or leads into, a cycle) gets depth and root NULL.

    Returns (node, depth, root).
    """
    ids = nodes.select(F.col("node").alias("pid"))
    # ptr is the current ancestor reached and dist the steps to it; done when
    # ptr is a root.
    state = (nodes.join(ids, nodes["parent"] == ids["pid"], "left")
             .select("node",
                     F.when(F.col("pid").isNull(), F.col("node")).otherwise(F.col("pid")).alias("ptr"),
                     F.when(F.col("pid").isNull(), 0).otherwise(1).alias("dist"),
                     F.col("pid").isNull().alias("done")))
    state = _cut(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        hop = state.select(F.col("node").alias("hnode"), F.col("ptr").alias("hptr"),
                           F.col("dist").alias("hdist"), F.col("done").alias("hdone"))
        state = _cut(state.join(hop, state["ptr"] == hop["hnode"], "left").select(
            "node",
            F.when(F.col("done"), F.col("ptr")).otherwise(F.col("hptr")).alias("ptr"),
            F.when(F.col("done"), F.col("dist")).otherwise(F.col("dist") + F.col("hdist")).alias("dist"),
            (F.col("done") | F.col("hdone")).alias("done")))
    return state.select(
        "node",
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("ptr")).alias("root"))


def ancestor_pairs(nodes: DataFrame, depths: DataFrame) -> DataFrame:
    """(node, ancestor) for every node with a finite walk to its root.

    ``depths`` is the output of ``tree_roots``.  The number of rounds is the
    greatest depth; the output has one row per (node, ancestor), which is the
    sum of all depths.
    """
    finite = depths.filter(F.col("depth").isNotNull()).select("node")
    parent = nodes.join(finite, "node").select(F.col("node").alias("child"), F.col("parent").alias("anc"))
    parent = parent.join(finite.select(F.col("node").alias("anc")), "anc")
    max_depth = depths.agg(F.max("depth")).first()[0] or 0
    step = parent.select(F.col("child").alias("via"), F.col("anc").alias("next"))
    frontier = parent.select(F.col("child").alias("node"), "anc")
    pairs = frontier
    for i in range(1, max_depth):
        frontier = (frontier.join(step, F.col("anc") == F.col("via"))
                    .select("node", F.col("next").alias("anc")))
        if i % CHECKPOINT_EVERY == 0:
            frontier = _cut(frontier)
        pairs = pairs.unionByName(frontier)
    return pairs


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) edges, repeats allowed.

    Each pass lets every node point to its smallest neighbour, if that is
    smaller than the node, follows these pointers to their end by doubling,
    and puts the node reached in place of each node in the edges.  Every node
    left with an edge then stands for at least two of the pass before, so the
    number of passes is logarithmic in the graph's size however long its
    chains are, and there is no limit on it.

    Returns (node, component) for every node of an edge between two different
    nodes; component is the smallest node of its component.
    """
    edges = _cut(edges.select("a", "b").filter(F.col("a") != F.col("b")).distinct())
    placed = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = _cut(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                  .select("node", F.least("node", "low").alias("top")))
        while True:
            above = up.select(F.col("node").alias("top"), F.col("top").alias("next"))
            further = _cut(up.join(above, "top").select("node", F.col("next").alias("top"),
                                                        (F.col("next") != F.col("top")).alias("moved")))
            up = further.select("node", "top")
            if further.filter("moved").isEmpty():
                break
        if placed is None:
            placed = up
        else:
            again = up.select(F.col("node").alias("top"), F.col("top").alias("next"))
            placed = _cut(placed.join(again, "top", "left")
                          .select("node", F.coalesce("next", "top").alias("top")))
        edges = _cut(edges.join(up.select(F.col("node").alias("a"), F.col("top").alias("x")), "a")
                     .join(up.select(F.col("node").alias("b"), F.col("top").alias("y")), "b")
                     .filter(F.col("x") != F.col("y"))
                     .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
    if placed is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return placed.select("node", F.col("top").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of a bipartite graph given as distinct (left, right) edges.

    The right nodes of one left node are linked to the smallest of them, which
    joins the same nodes with one edge for each given edge.

    Returns (right, component) for every right node; component is the
    smallest right id of its component.
    """
    lowest = edges.groupBy("left").agg(F.min("right").alias("low"))
    stars = edges.join(lowest, "left").select(F.col("right").alias("a"), F.col("low").alias("b"))
    found = components(stars).withColumnRenamed("node", "right")
    return (edges.select("right").distinct().join(found, "right", "left")
            .select("right", F.coalesce("component", "right").alias("component")))


def bipartite_pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 2e-6,
                       hot_share: float = 1e-3, hot_sample: float = 0.01,
                       salt_buckets: int = 64) -> DataFrame:
    """Stationary random-walk score of every node of an undirected bipartite graph.

    ``edges`` holds distinct (left, right) pairs.  With N nodes,
    s(v) = (1 - d) / N + d * sum over neighbours u of s(u) / deg(u).  Every
    node has an edge, so no mass leaks and the scores sum to 1.

    Each sweep updates the right side from the left scores and then the left
    side from the new right scores.  Plain repetition would shrink the error by
    d squared a sweep.  Every sweep therefore also steps on from the two sweeps
    before it with Chebyshev's weights, which for d = 0.85 shrink the error to
    about a third a sweep.  It stops when a plain sweep would change no left
    score by more than ``rel_tol`` of itself, a test that doesn't depend on the
    number of nodes.

    Returns (side, node, score) with side 'left' or 'right'.
    """
    graph = _SkewedEdges(edges, hot_share, hot_sample, salt_buckets)
    left_deg = graph.edges.groupBy("left").agg(F.count(F.lit(1)).alias("deg"))
    right_deg = _cut(graph.edges.groupBy("right").agg(F.count(F.lit(1)).alias("deg")))
    ends = right_deg.agg(F.count(F.lit(1)), F.sum("deg")).first()
    left_deg = _cut(left_deg)
    n = max(1, left_deg.count() + ends[0])
    base = (1.0 - damping) / n
    # Without restarts the walk would visit nodes in proportion to their edges.
    start = base + damping * F.col("deg") / F.lit(2.0 * (ends[1] or 1))
    ls = left_deg.select("left", "deg", start.alias("score"), F.lit(0.0).alias("before"))

    def spread(src: DataFrame, src_key: str, dst: DataFrame, dst_key: str) -> DataFrame:
        send = src.select(src_key, (F.col("score") / F.col("deg")).alias("m"))
        inflow = graph.along(send, src_key).groupBy(dst_key).agg(F.sum("m").alias("inflow"))
        return dst.join(inflow, dst_key).withColumn("next", F.lit(base) + damping * F.col("inflow"))

    def right_scores() -> DataFrame:
        return spread(ls, "left", right_deg, "right").select("right", "deg", F.col("next").alias("score"))

    # The two-step walk between left nodes has eigenvalues from 0 to damping ** 2.
    step, width = 2.0 / (2.0 - damping ** 2), damping ** 2 / (2.0 - damping ** 2)
    weight = 1.0
    for sweep in itertools.count(1):
        if sweep > 1:
            weight = 1.0 / (1.0 - width ** 2 * (0.5 if sweep == 2 else weight / 4.0))
        plain = F.col("score") + step * (F.col("next") - F.col("score"))
        ls = _cut(spread(right_scores(), "right", ls, "left").select(
            "left", "deg", (F.col("before") + weight * (plain - F.col("before"))).alias("score"), F.col("score").alias("before"),
            (F.abs(F.col("next") - F.col("score")) / F.col("next")).alias("change")))
        if (ls.agg(F.max("change")).first()[0] or 0.0) < rel_tol:
            break
    return (ls.select(F.lit("left").alias("side"), F.col("left").alias("node"), "score")
            .unionByName(right_scores().select(F.lit("right").alias("side"), F.col("right").alias("node"), "score")))
