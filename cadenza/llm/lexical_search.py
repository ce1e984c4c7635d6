"""The best documents for each item of a query set, ranked by weighted terms.

Items and documents both hang in trees.  A node knows the largest value that
any row below it has for each term.  The product of an item node's values with
a document node's is at least every score between the rows below them, so the
pair is dropped whole when it stays under the weakest score that still counts
for those items.  What is left at the leaves is scored exactly.

Documents are searched where they lie: a task keeps the best of its own rows
for each item, and starts with the weakest score that counted in a sample,
which is a safe lower bound, so few rows leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.files import stored
from cadenza.llm.rows import small_batches
from cadenza.llm.words import LETTER_OR_DIGIT, Words, text_slices

ITEM_TEXT = 16 << 20  # bytes of item texts that are searched for in one pass over the documents
ITEMS = 256  # items in a tree
CELLS = 4 << 20  # numbers in the largest table of documents by terms
SAMPLE = 16  # one document in so many gives the first bounds
VECTORS = "doc_id long, n long, terms array<int>, counts array<int>"


class Tree:
    """Rows of a table in a balanced tree, split where they spread most; ``tops`` has the column maxima of each level's nodes."""

    def __init__(self, rows: np.ndarray, leaf: int):
        depth = max(0, math.ceil(math.log2(max(1, len(rows)) / leaf)))
        points = rows @ np.random.default_rng(5).choice([-1.0, 1.0], (rows.shape[1], 16))
        parts = [np.arange(len(rows))]
        for _ in range(depth):
            parts = [half for part in parts for half in self._halves(points, part)]
        self.order = np.concatenate(parts)
        self.starts = np.cumsum([0, *map(len, parts)])
        self.rows = rows[self.order]
        self.tops = [np.maximum.reduceat(self.rows, self.starts[:-1], axis=0)]
        while len(self.tops[0]) > 1:
            self.tops.insert(0, np.maximum(self.tops[0][::2], self.tops[0][1::2]))

    @staticmethod
    def _halves(points: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        x = points[part]
        order = np.argsort(x[:, np.ptp(x, axis=0).argmax()], kind="stable")
        return part[order[:len(part) // 2]], part[order[len(part) // 2:]]


class Best:
    """The ``k`` highest scores found for each item; equal scores prefer the smaller id."""

    def __init__(self, items: int, k: int, floor: np.ndarray):
        self.scores, self.ids = np.zeros((items, k)), np.full((items, k), np.iinfo(np.int64).max)
        self.floor = np.maximum(floor, 1)

    def weakest(self) -> np.ndarray:
        """The score that a document needs to count for each item."""
        return np.maximum(self.scores[:, -1], self.floor)

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = np.where(scores >= self.weakest()[items, None], scores, 0)
        some = scores.any(axis=1)
        items, scores = items[some], np.concatenate([self.scores[items[some]], scores[some]], axis=1)
        ids = np.concatenate([self.ids[items], np.broadcast_to(ids, (len(items), len(ids)))], axis=1)
        first = np.lexsort((ids, -scores), axis=-1)[:, :self.scores.shape[1]]
        self.scores[items], self.ids[items] = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)


class ItemTree(Tree):
    """A tree over items, given as arrays of term numbers; ``terms`` are all terms in it."""

    def __init__(self, numbers: np.ndarray, items: list[np.ndarray], weights: np.ndarray):
        self.terms = np.unique(np.concatenate(items))
        rows = np.zeros((len(items), len(self.terms)))
        for row, terms in zip(rows, items):
            row[np.searchsorted(self.terms, terms)] = weights[terms]
        super().__init__(rows, leaf=8)
        self.numbers = numbers[self.order]

    def search(self, documents: Tree, ids: np.ndarray, best: Best) -> None:
        """Score every document that can be among the best of an item, walking both trees from their roots."""
        weakest = [np.minimum.reduceat(best.weakest()[self.numbers], self.starts[:-1])]
        while len(weakest[0]) > 1:
            weakest.insert(0, np.minimum(weakest[0][::2], weakest[0][1::2]))
        alive = np.ones((1, 1), bool)
        for level in range(max(len(self.tops), len(documents.tops))):
            left, right = min(level, len(self.tops) - 1), min(level, len(documents.tops) - 1)
            alive = alive.repeat(len(self.tops[left]) // alive.shape[0], 0).repeat(len(documents.tops[right]) // alive.shape[1], 1)
            i, j = np.flatnonzero(alive.any(axis=1)), np.flatnonzero(alive.any(axis=0))
            bounds = np.zeros(alive.shape)
            bounds[np.ix_(i, j)] = self.tops[left][i] @ documents.tops[right][j].T
            alive &= bounds >= weakest[left][:, None]
        sizes = np.diff(self.starts)
        for leaf in np.argsort(-np.where(alive, bounds, 0).max(axis=0), kind="stable"):
            a, b = documents.starts[leaf:leaf + 2]
            rows = np.flatnonzero(np.repeat(alive[:, leaf], sizes))
            rows = rows[np.repeat(bounds[:, leaf], sizes)[rows] >= best.weakest()[self.numbers[rows]]]
            if len(rows):
                best.add(self.numbers[rows], ids[documents.order[a:b]], self.rows[rows] @ documents.rows[a:b].T)


def term_vectors(documents: DataFrame, terms: np.ndarray) -> DataFrame:
    """doc_id, number of terms ``n``, and how often each of ``terms`` (sorted hashes) occurs in every whole text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), LETTER_OR_DIGIT, lower=True)
                hashes = words.hashes()
                at = np.searchsorted(terms[:-1], hashes)
                known = terms[at] == hashes
                found, times = np.unique(words.row[known] * len(terms) + at[known], return_counts=True)
                row, term = np.divmod(found, len(terms))
                cuts = pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32))
                yield pa.record_batch([part.column("doc_id"), pa.array(words.count.astype(np.int64)),
                                       pa.ListArray.from_arrays(cuts, pa.array(term.astype(np.int32))),
                                       pa.ListArray.from_arrays(cuts, pa.array(times.astype(np.int32)))],
                                      ["doc_id", "n", "terms", "counts"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.transform(small_batches).mapInArrow(scan, VECTORS), "term-vectors")


def search(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest score for each item: item_id, rank (from 1), doc_id, score.

    A term is a run of letters and digits, with A to Z in lower case; anything
    beyond ASCII counts as a letter.  With N documents that have terms, L terms
    in them all, n in one document, and df documents holding a term, a term
    weighs w = floor(1000 ln((2N + 2) / (2 df + 1))) and adds w x (10^9 tf div
    (1000 tf + 20 m)), where m = 50 + 50 n N div L.  Each term of an item counts
    once, and only scores above 0 are returned.  Equal scores rank by doc_id.

    ``documents`` needs doc_id and text, ``items`` item_id and text; null text
    has no terms.  Rows with the same item_id are one item with the terms of
    all.  Documents without a doc_id count in N, L and df but aren't returned.
    Every other row is a document of its own, also if it is a repeated one.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = math.ceil(size / ITEM_TEXT)
    part = F.pmod(F.xxhash64("item_id"), F.lit(max(1, parts)))
    found = [_search_part(documents, items.filter(part == i).select("item_id", "text"), k) for i in range(parts)]
    kept = [x for x in found if x is not None]
    if not kept:
        return items.select("item_id").limit(0).selectExpr("item_id", "int(0) rank", "0L doc_id", "0L score")
    result = kept[0]
    for more in kept[1:]:
        result = result.unionByName(more)
    return result


def _search_part(documents: DataFrame, items: DataFrame, k: int) -> DataFrame | None:
    spark = documents.sparkSession
    given = items.toArrow().combine_chunks()
    words = Words(given.column("text").combine_chunks(), LETTER_OR_DIGIT, lower=True)
    terms, number = np.unique(words.hashes(), return_inverse=True)
    if not len(terms):
        return None
    names = list(dict.fromkeys(given.column("item_id").to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    owner = np.array([place[x] for x in given.column("item_id").to_pylist()])[words.row]
    owner, number = np.unique(np.stack([owner, number]), axis=1)
    wanted = [number[slice(*np.searchsorted(owner, [i, i + 1]))] for i in range(len(names))]

    vectors = term_vectors(documents, terms)
    totals = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(terms), np.int64)
    held = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    holding[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * df + 1))) for df in holding.tolist()], np.float64)

    groups = [np.array([i for i in range(a, min(a + ITEMS, len(names))) if len(wanted[i])], np.int64) for a in range(0, len(names), ITEMS)]
    inputs = [(g, [wanted[i] for i in g], weights) for g in groups if len(g)]
    best = lambda rows, floor: _best(rows, inputs, totals, floor, k)
    sample = best(vectors.filter(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(SAMPLE)) == 0), np.zeros(len(names)))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    last = sample.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") == k).select("item", "score").toArrow()
    floor = np.zeros(len(names))
    floor[last.column("item").to_numpy()] = last.column("score").to_numpy()

    item = spark.createDataFrame(pa.table({"item": pa.array(range(len(names)), pa.int32()),
                                           "item_id": pa.array(names, given.schema.field("item_id").type)}))
    ranked = best(vectors, floor).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.join(F.broadcast(item), "item").select("item_id", "rank", "doc_id", "score")


def _best(vectors: DataFrame, inputs: list, totals: tuple[int, int], floor: np.ndarray, k: int) -> DataFrame:
    """The best documents of each item among those of one task, as far as they reach ``floor``."""
    count, length = totals

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees, best = None, Best(len(floor), k, floor)
        for batch in batches:
            trees = trees or [ItemTree(*x) for x in inputs]
            ids, n, terms, counts = batch.columns
            cuts, terms, tf = terms.offsets.to_numpy(), terms.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            ids, n = ids.to_numpy(), n.to_numpy()
            row = np.repeat(np.arange(len(ids)), np.diff(cuts))
            terms, tf = terms[cuts[0]:cuts[-1]], tf[cuts[0]:cuts[-1]]
            value = 10 ** 9 * tf // (1000 * tf + 20 * (50 + 50 * n * count // max(1, length))[row])
            for tree in trees:
                at = np.minimum(np.searchsorted(tree.terms, terms), len(tree.terms) - 1)
                inside = tree.terms[at] == terms
                step = max(16, CELLS // len(tree.terms))
                for a in range(0, len(ids), step):
                    b = min(a + step, len(ids))
                    own = slice(*np.searchsorted(row, [a, b]))
                    table = np.zeros((b - a, len(tree.terms)))
                    table[row[own][inside[own]] - a, at[own][inside[own]]] = value[own][inside[own]]
                    tree.search(Tree(table, leaf=16), ids[a:b], best)
        item, place = np.nonzero(best.scores)
        yield pa.record_batch([pa.array(item.astype(np.int32)), pa.array(best.ids[item, place]),
                               pa.array(best.scores[item, place].astype(np.int64))], ["item", "doc_id", "score"])

    known = vectors.filter(F.col("doc_id").isNotNull() & (F.size("terms") > 0))
    return known.mapInArrow(scan, "item int, doc_id long, score long")
