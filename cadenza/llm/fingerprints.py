"""SimHash fingerprints of texts, and groups of documents whose fingerprints are close.

Every pair of distinct fingerprints that can be close is compared.  The
fingerprints are cut into tiles by the number of bits set in either half.  Two
fingerprints differ in at least as many bits as these counts do, so a pair of
tiles whose counts differ by more than the allowed distance is skipped; the
others are compared whole, with exclusive or and bit counts over numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.rows import small_batches
from cadenza.operators.graph import components

# Fingerprints in a tile, about; a pair of tiles is compared in one go.
TILE = 4096


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The 64-bit fingerprint of a text's lower-case word shingles; 0 without words."""
    import xxhash

    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    start = [0, *(gaps + 1).tolist()]
    end = [*gaps.tolist(), len(joined)][min(shingle, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(start, end)], "<u8")
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 15):
        bits = np.unpackbits(hashes[part:part + (1 << 15)].view(np.uint8), bitorder="little")
        ones += np.add.reduce(bits.reshape(-1, 64), axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every document.  Null text counts as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(x.as_py() or "", shingle, seed) for x in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                                  ["doc_id", "fingerprint"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.transform(small_batches).mapInArrow(scan, "doc_id long, fingerprint long")


def close_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Edges (a, b) that connect every two of the distinct ``fingerprint`` values within ``distance`` bits.

    Each pair of tiles gives a forest of its links instead of all of them: the
    same fingerprints are connected, and a dense group stays small.
    """
    half = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))
    counted = prints.select("fingerprint", half.alias("low"), (F.bit_count("fingerprint") - half).alias("high"))
    sizes = counted.groupBy("low", "high").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("blocks"))  # 33 x 33 at most
    tiles = (counted.join(F.broadcast(sizes), ["low", "high"])
             .withColumn("block", F.pmod(F.xxhash64("fingerprint"), F.col("blocks")))
             .groupBy("low", "high", "block").agg(F.collect_list("fingerprint").alias("prints"))
             .checkpoint())
    shifts = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"))
                       for i in range(-distance, distance + 1) for j in range(-distance, distance + 1)
                       if abs(i) + abs(j) <= distance and (i, j) >= (0, 0)])
    near = (tiles.withColumn("shift", F.explode(shifts))
            .select((F.col("low") + F.col("shift.i")).alias("low"), (F.col("high") + F.col("shift.j")).alias("high"),
                    F.col("block").alias("other_block"), F.col("prints").alias("others"),
                    ((F.col("shift.i") == 0) & (F.col("shift.j") == 0)).alias("same")))
    pairs = (near.join(tiles, ["low", "high"])
             .filter(~F.col("same") | (F.col("block") <= F.col("other_block")))
             .select("prints", "others"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(*batch.columns):
                a, b = (x.values.to_numpy().view(np.uint64) for x in (left, right))
                yield pa.record_batch(_forest(a, b, distance), ["a", "b"])

    return pairs.repartition(F.xxhash64("prints", "others")).transform(small_batches).mapInArrow(compare, "a long, b long")


def _forest(a: np.ndarray, b: np.ndarray, distance: int) -> list[pa.Array]:
    links = []
    for at in range(0, len(a), 64):
        close = np.bitwise_count(a[at:at + 64, None] ^ b[None, :]) <= distance
        i, j = np.nonzero(close)
        links.append(np.stack([a[i + at], b[j]]))
    pairs = np.concatenate(links, axis=1)
    pairs = pairs[:, pairs[0] != pairs[1]]
    nodes, ends = np.unique(pairs, return_inverse=True)
    left, right = ends.reshape(2, -1)
    top = np.arange(len(nodes))
    while True:
        low = np.minimum(top[left], top[right])
        new = top.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == top).all():
            break
        top = new
    below = np.flatnonzero(top != np.arange(len(nodes)))
    return [pa.array(nodes[below].view(np.int64)), pa.array(nodes[top[below]].view(np.int64))]


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest doc_id that can be reached by links.
    Every input row gives a row.  Null and empty texts have fingerprint 0 and
    are linked like others.  A null doc_id is never a component_id unless the
    whole component has no other.  Columns besides doc_id and text are ignored.
    """
    prints = fingerprints(documents, shingle, seed).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    groups = components(close_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    placed = (distinct.join(groups, "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    lowest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(placed.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))
