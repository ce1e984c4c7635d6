"""Vectors with the largest inner products, found through a few stable projections.

Vectors get one more component that makes all of them equally long.  The
largest inner product then means the smallest distance.  Sums of components
with normal weights (a 2-stable law) project them onto a few dimensions, where
the squared distance of two vectors is their true one times a chi-square
variable.  So once a query knows ``k`` candidates, a better one lies within a
projected radius with a known probability.

A kd-tree over the projections puts close vectors in the same cell.  A query
first searches its own cell, and then those that its radius reaches.  It
compares vectors in the order of their projected distance, and the radius
shrinks with every better candidate.  The search ends where the next vector
lies beyond it: the chi-square test then says that no better one is likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.files import stored

DIMENSIONS = 16
CELL_ROWS = 2048  # vectors in a cell, about
SAMPLE_ROWS = 50_000  # vectors that the tree's cuts are taken from, about
QUERY_BLOCK = 20_000  # queries that are sent to all tasks at a time, about
FOUND = 0.95  # the chance that a true neighbour lies within the search radius
FIRST_STEP = 256  # vectors that are compared before the first stopping test; each step doubles


def chi_square_limit(chance: float, dimensions: int) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with this chance."""
    below = lambda x: 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle) < chance else (low, middle)
    return high


class Tree:
    """A kd-tree of half-spaces; ``cells`` are its leaves, numbered from 0."""

    def __init__(self, sample: np.ndarray, depth: int):
        size = sample.shape[1] if len(sample) else DIMENSIONS
        self.depth = depth
        self.axis, self.cut = np.zeros(1 << depth, np.int64), np.zeros(1 << depth)
        low, high = (np.full((2 << depth, size), x) for x in (-np.inf, np.inf))
        inside = {1: sample}
        for node in range(1, 1 << depth):
            points = inside.pop(node)
            spread = np.ptp(points, axis=0) if len(points) else np.zeros(size)
            axis = int(spread.argmax())
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            for child, part in ((2 * node, points[points[:, axis] <= cut]), (2 * node + 1, points[points[:, axis] > cut])):
                low[child], high[child] = low[node], high[node]
                inside[child] = part
            high[2 * node, axis] = low[2 * node + 1, axis] = cut
        self.low, self.high = low[1 << depth:], high[1 << depth:]

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.cut[node])
        return node - (1 << self.depth)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, size).astype(np.float64)


class Found:
    """The best candidates of each query that one task has seen, and the radius that they leave to search.

    ``score`` and ``number`` are those of each query's ``k``-th candidate from
    an earlier search, which a new one has to beat.
    """

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, longest: float, limit: float, score: np.ndarray, number: np.ndarray):
        self.queries, self.ids, self.k = queries, ids, k
        self.longest, self.limit = longest, limit
        self.scale = np.sqrt(longest / (queries * queries).sum(axis=1))
        self.score, self.number = score.copy(), number.copy()
        self.best = [(np.empty(0), np.empty(0, np.int64))] * len(ids)

    def radius(self, q: int | slice) -> np.ndarray:
        """Squared projected distance within which a better candidate lies with the chosen chance."""
        return self.limit * np.maximum(0, 2 * self.longest - 2 * self.score[q] * self.scale[q])

    def compare(self, q: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take what beats the ``k``-th candidate of query ``q``."""
        near = np.flatnonzero(vectors @ self.queries[q] >= self.score[q] - 1e-9 * self.longest)
        near = near[ids[near] != self.ids[q]]
        # A sum for each row gives equal vectors equal scores, which a matrix product doesn't promise.
        score, number = (vectors[near] * self.queries[q]).sum(axis=1), ids[near]
        ahead = (score > self.score[q]) | (score == self.score[q]) & (number < self.number[q])
        if ahead.any():
            score, number = (np.concatenate(x) for x in zip(self.best[q], (score[ahead], number[ahead])))
            order = np.lexsort([number, -score])
            first = np.sort(np.unique(number[order], return_index=True)[1])[:self.k]
            self.best[q] = score, number = score[order][first], number[order][first]
            if len(score) == self.k:
                self.score[q], self.number[q] = score[-1], number[-1]

    def walk(self, q: int, away: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare vectors with query ``q`` by projected distance, until the next one is beyond the radius.

        Vectors whose distance is not a number are left out.
        """
        near = np.flatnonzero(away <= self.radius(q))
        near = near[np.argsort(away[near])]
        done, step = 0, FIRST_STEP
        while done < len(near) and away[near[done]] <= self.radius(q):
            rows = near[done:done + step]
            self.compare(q, ids[rows], vectors[rows])
            done, step = done + step, 2 * step


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, found: float = FOUND) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products for every row of ``queries``.

    Both tables have vec_id and embedding.  A row takes no part if its id or
    vector is null, if the vector is zero or has a null or non-finite
    component, or if its length isn't the usual one.  A query's own id is no
    candidate.  Returns query_id, rank (from 1), vec_id and score, ties to the
    smaller vec_id; all candidates if there are fewer than ``k``.  Rows that
    share a vec_id count as one, with the best of their scores.  Each true
    neighbour is found with a chance of about ``found`` or more.
    """
    spark = vectors.sparkSession
    whole = F.col("embedding").cast("array<double>")
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
              & F.exists("embedding", lambda x: x != 0))
    clean = lambda df: df.select(F.col("vec_id").cast("long"), whole.alias("embedding")).filter(usable)
    sizes = clean(vectors).groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sizes is None:
        return empty
    size, rows = sizes["size"], sizes["count"]
    points, asked = (clean(x).filter(F.size("embedding") == size) for x in (vectors, queries))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = points.agg(F.max(squares)).first()[0]

    weights = np.random.default_rng(11).normal(size=(size + 1, DIMENSIONS))
    limit = chi_square_limit(found, DIMENSIONS)

    def project(x: np.ndarray, query: bool) -> np.ndarray:
        square = (x * x).sum(axis=1)
        if query:
            return x * np.sqrt(longest / square)[:, None] @ weights[:-1]
        return x @ weights[:-1] + np.sqrt(np.maximum(0, longest - square))[:, None] * weights[-1]

    chance = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = points.filter(chance <= min(1.0, SAMPLE_ROWS / rows)).select("embedding").toArrow()
    tree = Tree(project(_matrix(sample.column(0).combine_chunks(), size), False), max(0, math.ceil(math.log2(rows / CELL_ROWS))))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = tree.cell(project(_matrix(batch.column(1), size), False))
            yield pa.record_batch([*batch.columns, pa.array(cell)], ["vec_id", "embedding", "cell"])

    # Cells of many equal vectors are spread over tasks like any other range of rows.
    placed = stored(points.mapInArrow(place, "vec_id long, embedding array<double>, cell long")
                    .repartitionByRange(max(1, math.ceil(rows / (4 * CELL_ROWS))), "cell", "vec_id")
                    .sortWithinPartitions("cell", "vec_id"), "vectors")

    def search(block: pa.Table, last: tuple[np.ndarray, np.ndarray], at_home: bool) -> DataFrame:
        """Better candidates than ``last`` from each query's own cell, or else from all others that its radius reaches."""
        sent = spark.sparkContext.broadcast((_matrix(block.column("embedding").combine_chunks(), size), block.column("vec_id").to_numpy(), last))

        def reach(cell: int, here: np.ndarray, home: np.ndarray, seen: Found) -> np.ndarray:
            """Which queries have to look into a cell."""
            if at_home:
                return home == cell
            gap = np.maximum(0, np.maximum(tree.low[cell] - here, here - tree.high[cell]))
            return ((gap * gap).sum(axis=1) <= seen.radius(slice(None))) & (home != cell)

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            asked, ids, last = sent.value
            seen = Found(asked, ids, k, longest, limit, *last)
            here = project(asked, True)
            home = tree.cell(here)
            for batch in batches:
                if not batch.num_rows:
                    continue
                cells, own, data = batch.column("cell").to_numpy(), batch.column("vec_id").to_numpy(), _matrix(batch.column("embedding"), size)
                flat = project(data, False)
                cuts = np.array([0, *(np.flatnonzero(np.diff(cells)) + 1).tolist(), len(cells)])
                reached = np.stack([reach(cell, here, home, seen) for cell in cells[cuts[:-1]]])
                squares = (flat * flat).sum(axis=1)
                for q in np.flatnonzero(reached.any(axis=0)):
                    away = squares - 2 * (flat @ here[q]) + here[q] @ here[q]
                    if not reached[:, q].all():
                        away[~np.repeat(reached[:, q], np.diff(cuts))] = np.nan
                    seen.walk(q, away, own, data)
            out = [(np.full(len(score), x), number, score) for x, (score, number) in zip(ids, seen.best) if len(score)]
            if out:
                yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], ["query_id", "vec_id", "score"])

        return placed.mapInArrow(scan, "query_id long, vec_id long, score double")

    def ranked(hits: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return hits.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)

    results = []
    blocks = max(1, math.ceil(asked.count() / QUERY_BLOCK))
    for i in range(blocks):
        block = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        if not block.num_rows:
            continue
        asked_ids = block.column("vec_id").to_pylist()
        nothing = np.full(len(asked_ids), -np.inf), np.zeros(len(asked_ids), np.int64)
        near = stored(ranked(search(block, nothing, True)), "near")
        known = near.filter(F.col("rank") == k).select("query_id", "score", "vec_id").toArrow()
        worst = {query: (score, number) for query, score, number in zip(*(x.to_pylist() for x in known.columns))}
        last = tuple(np.array(x) for x in zip(*(worst.get(x, (-np.inf, 0)) for x in asked_ids)))
        more = search(block, last, False)
        results.append(stored(ranked(near.drop("rank").unionByName(more)), "neighbours"))
    if not results:
        return empty
    whole = results[0]
    for more in results[1:]:
        whole = whole.unionByName(more)
    return whole.select("query_id", "rank", "vec_id", "score")
