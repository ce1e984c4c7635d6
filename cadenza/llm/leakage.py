"""Passages of benchmark items in documents, found by winnowing.

A window is ``span`` consecutive words; an item of fewer words is one window.
The fingerprint of a window is the smallest hash of the ``gram``-word groups in
it.  Neighbouring windows mostly share their fingerprint, and equal windows
always do, so fingerprints find every shared passage of ``span`` words.
Documents keep the fingerprints that a fixed-size bit map of the benchmark's
knows.  These are joined with the benchmark's, and each hit is extended over
all windows around it that are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.files import stored
from cadenza.llm.rows import keyed, small_batches
from cadenza.llm.words import LETTER_OR_DIGIT, Words, sliding_min, text_slices, window_hashes

MAP_BITS = 24  # the bit map of known fingerprints has 1 << MAP_BITS bits, whatever the benchmark's size


def _windows(words: Words, hashes: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, fingerprint and hash of every window of ``width`` words inside one text."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    inside = np.flatnonzero(words.row[:n] == words.row[width - 1:])
    whole = window_hashes(hashes, width)
    low = sliding_min(window_hashes(hashes, gram), width - gram + 1) if width > gram else whole
    return inside, low[inside] ^ np.uint64(width), whole[inside]


def _item_windows(benchmark: DataFrame, span: int, gram: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Words(batch.column("text"), LETTER_OR_DIGIT, lower=True)
            hashes = words.hashes()
            for width in {*np.minimum(words.count, span).tolist()} - {0}:
                first, print_, whole = _windows(words, hashes, width, gram)
                kept = np.minimum(words.count[words.row[first]], span) == width
                yield pa.record_batch([batch.column("item_id").take(pa.array(words.row[first][kept])),
                                       pa.array(np.full(kept.sum(), width, np.int32)),
                                       pa.array(print_[kept].view(np.int64)), pa.array(whole[kept].view(np.int64))],
                                      ["item_id", "width", "print", "window"])

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return stored(items.transform(small_batches).mapInArrow(scan, "item_id string, width int, print long, window long").distinct(), "item-windows")


def find_leaks(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """Which items each document contains passages of, and how many of its words belong to them.

    Words are runs of letters and digits (anything beyond ASCII counts as a
    letter), with A to Z in lower case.  Returns one row per document row:
    doc_id, n_words, n_hit (words inside a window that an item has too), items
    (their ids as sorted strings), contaminated, and the row's key.  Null and
    empty texts have no words.  Items without words, or without an id, are in
    no list; the latter still count for n_hit.  Other columns are ignored.
    """
    items = _item_windows(benchmark, span, gram)
    widths = [x.width for x in items.select("width").distinct().collect()]  # span at most
    places = items.select(F.pmod("print", F.lit(1 << MAP_BITS)).alias("at")).distinct().toArrow().column("at").to_numpy()
    known = np.zeros(1 << MAP_BITS, bool)
    known[places] = True
    packed = np.packbits(known)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, mask = np.unpackbits(packed).view(bool), np.uint64((1 << MAP_BITS) - 1)
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column("text"), LETTER_OR_DIGIT, lower=True)
                hashes, found = words.hashes(), []
                for width in widths:
                    first, print_, whole = _windows(words, hashes, width, gram)
                    hit = np.flatnonzero(known[print_ & mask])
                    found.append((words.row[first[hit]], first[hit], np.full(len(hit), width), print_[hit], whole[hit]))
                row, first, width, print_, whole = (np.concatenate(x) for x in zip(*found)) if found else [
                    np.zeros(0, np.int64)] * 5
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(part) + 1))
                hits = pa.StructArray.from_arrays(
                    [pa.array((first - words.first[row])[order].astype(np.int32)), pa.array(width[order].astype(np.int32)),
                     pa.array(print_[order].view(np.int64)), pa.array(whole[order].view(np.int64))],
                    ["word", "width", "print", "window"])
                yield pa.record_batch([part.column("_key_a"), part.column("_key_b"), part.column("doc_id"),
                                       pa.array(words.count.astype(np.int64)),
                                       pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), hits)],
                                      ["_key_a", "_key_b", "doc_id", "n_words", "hits"])

    texts = keyed(documents.select("doc_id", F.col("text").cast("string")))
    scanned = stored(texts.transform(small_batches).mapInArrow(scan, "_key_a long, _key_b long, doc_id long, n_words long, "
                                      "hits array<struct<word: int, width: int, print: long, window: long>>"), "scanned")
    key = ["_key_a", "_key_b"]
    shared = (scanned.filter(F.size("hits") > 0).select(*key, F.inline("hits")).join(items, ["print", "width", "window"])
              .groupBy(*key).agg(F.collect_set(F.struct("word", (F.col("word") + F.col("width")).alias("end"))).alias("at"),
                                 F.array_sort(F.collect_set("item_id")).alias("items")))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(F.array_sort("at"), start, lambda done, x: F.struct(
        (done["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(done["end"], x["word"]))).alias("n"),
        F.greatest(done["end"], x["end"]).alias("end")))
    counted = shared.select(*key, covered["n"].cast("long").alias("n_hit"), "items")
    return (scanned.drop("hits").join(counted, key, "left")
            .select(*key, "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                    F.col("n_hit").isNotNull().alias("contaminated")))


def remove_leaks(documents: DataFrame, benchmark: DataFrame, span: int = 10, gram: int = 5) -> DataFrame:
    """The documents that share no window with any benchmark item."""
    found = stored(find_leaks(documents, benchmark, span, gram).filter("contaminated").select("_key_a", "_key_b").distinct(),
                   "leaking")
    texts = keyed(documents.withColumn("text", F.col("text").cast("string")))
    return texts.join(found, ["_key_a", "_key_b"], "left_anti").drop("_key_a", "_key_b")
