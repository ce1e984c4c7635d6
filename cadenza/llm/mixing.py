"""Mixes of documents in which every source takes its target share.

The documents of a source fall into a fixed number of blocks by a hash of their
ids.  A source takes whole turns of all its blocks and then, in a new random
order, the blocks that still fit its target.  How many blocks of each source go
to which output shard is drawn in a tree: the numbers for a range of shards are
split between its halves by a multivariate hypergeometric draw, down to single
shards.  So every shard has the mix of the whole by chance alone, no block is
drawn twice in one turn, and only the order inside a shard is left to shuffle.

Planning needs the number of words in each block, not the documents.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1024  # blocks of every source
MAX_SOURCES = 1000  # BLOCKS times this many rows are planned in the driver at most
COPIES = "array<struct<shard:int,turn:int>>"


def word_count(text: str) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], most: int = 3) -> list[float]:
    """The share of the total that each source takes by weight.

    No source takes more than ``most`` times its size.  What is above goes to
    the others by weight, until none is above.
    """
    full: set[int] = set()
    while True:
        left = sum(sizes) - most * sum(sizes[i] for i in full)
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        found = [float(most * n) if i in full else left * w / weight for i, (n, w) in enumerate(zip(sizes, weights))]
        above = {i for i, (n, x) in enumerate(zip(sizes, found)) if i not in full and x > most * n}
        if not above:
            return found
        full |= above


def draw_blocks(words: np.ndarray, target: float, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Block numbers in the order drawn, and the turn of each, with about ``target`` words in all."""
    size = int(words.sum())
    turns = int(target // size) if size else 0
    drawn = [rng.permutation(len(words)) for _ in range(turns)]
    left, last, skipped = target - turns * size, [], []
    for block in rng.permutation(np.flatnonzero(words)).tolist() if left > 0 else []:
        if words[block] <= left:
            last.append(block)
            left -= words[block]
        else:
            skipped.append(block)
    if skipped:
        nearest = min(skipped, key=lambda x: words[x])
        if words[nearest] - left < left:  # one block too many is nearer than one too few
            last.append(nearest)
    drawn.append(np.array(last, np.int64))
    return np.concatenate(drawn), np.repeat(np.arange(turns + 1), [len(x) for x in drawn])


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """How many blocks of every source each shard gets (one row per shard)."""
    if shards == 1:
        return quotas[None]
    half = shards // 2
    first = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    return np.concatenate([split_quotas(first, half, rng), split_quotas(quotas - first, shards - half, rng)])


def mix(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), most: int = 3, shards: int = 64, seed: int = 11) -> DataFrame:
    """Where each document goes in a mix as large as all documents together.

    ``documents`` needs doc_id, source and size (a whole number of words, null
    for 0).  Sources in the order of their names, null last, weigh ``weights``,
    repeating.  Returns every row with three more columns, which replace those
    of the same name: source_size, target (the words its source should take)
    and copies, an array with the shard and turn of each time it is taken.

    A document is taken ``most`` times at most.  A source misses its target by
    less than its smallest block that was left out.  Rows with the same doc_id
    and source are taken together.  The same documents give the same mix
    however they are stored.  More than MAX_SOURCES sources are refused.
    """
    spark = documents.sparkSession
    rows = documents.drop("source_size", "target", "copies")
    block = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(BLOCKS)).cast("int")
    if rows.select("source").distinct().limit(MAX_SOURCES + 1).count() > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: name fewer, larger ones")
    sums = (rows.groupBy("source", block.alias("block")).agg(F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("words"))
            .toArrow().to_pydict())
    names = sorted(set(sums["source"]), key=lambda x: (x is None, x or ""))
    words = np.zeros((len(names), BLOCKS), np.int64)
    place = {name: i for i, name in enumerate(names)}
    words[[place[x] for x in sums["source"]], sums["block"]] = sums["words"]
    sizes = words.sum(axis=1).tolist()
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(names))], most)

    rng = np.random.default_rng(seed)
    drawn = [draw_blocks(w, t, rng) for w, t in zip(words, targets)]
    quotas = split_quotas(np.array([len(b) for b, _ in drawn], np.int64), shards, rng)
    copies: list[list] = [[] for _ in range(words.size)]
    for i, (blocks, turns) in enumerate(drawn):
        for b, turn, shard in zip(blocks.tolist(), turns.tolist(), np.repeat(np.arange(shards), quotas[:, i]).tolist()):
            copies[i * BLOCKS + b].append({"shard": shard, "turn": turn})
    plan = pa.table({"_mix_source": pa.array(np.repeat(np.array(names, object), BLOCKS), pa.string()),
                     "_mix_block": pa.array(np.tile(np.arange(BLOCKS, dtype=np.int32), len(names))),
                     "source_size": pa.array(np.repeat(np.array(sizes, np.int64), BLOCKS)),
                     "target": pa.array(np.repeat(np.array(targets, np.float64), BLOCKS)),
                     "copies": pa.array(copies, pa.list_(pa.struct([("shard", pa.int32()), ("turn", pa.int32())])))})
    planned = spark.createDataFrame(plan, f"_mix_source string, _mix_block int, source_size long, target double, copies {COPIES}")
    at = F.col("source").eqNullSafe(F.col("_mix_source")) & (block == F.col("_mix_block"))
    return rows.join(F.broadcast(planned), at).drop("_mix_source", "_mix_block")


def shuffled(mixed: DataFrame, shards: int = 64, seed: int = 11) -> DataFrame:
    """The rows of a mix, each as often as it is taken, with one partition per shard and shuffled inside it."""
    copy = mixed.withColumn("copy", F.explode("copies")).drop("copies")
    rows = copy.withColumns({"shard": F.col("copy.shard"), "_mix_place": F.xxhash64("doc_id", "copy.turn", F.lit(seed + 1))})
    return (rows.drop("copy").repartitionById(shards, F.col("shard")).sortWithinPartitions("_mix_place").drop("_mix_place"))
