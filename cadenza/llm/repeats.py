"""Removal of word passages that occur more than once in a collection of documents.

A window is a run of consecutive words.  Its minimiser is the smallest hash of
the short word groups in it.  Neighbouring windows mostly share their
minimiser; such a run of windows is packed into one string and sent to the
bucket of the minimiser.  Equal windows have equal minimisers, so they meet in
one bucket, where sorting shows which windows occur more than once.

Passages that are very common would send much of the collection to the same
few buckets.  Two things prevent that: equal packed strings of one batch
travel once, and word groups that are common in a sample are only minimisers
of windows that have no other group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.files import stored
from cadenza.llm.rows import keyed, schema_with, small_batches
from cadenza.llm.words import NOT_SPACE, Words, ranges, sliding_min, text_slices, window_hashes

GROUP = 4  # words that a minimiser is taken over
BUCKET_BYTES = 2 << 20  # text for each bucket, before packing
COMMON_SHARE = 0.002  # a group in more than this share of sampled documents is common
SAMPLE = 5_000  # documents in the sample, about; it only spreads work and changes no result

SLOTS = 1 << 20  # hashed document keys that are broadcast at most

_TOP = np.uint64(1 << 63)
_RUN = np.dtype([("a", "<i8"), ("b", "<i8"), ("word", "<i4"), ("copies", "<i4")])
_FOUND = np.dtype([("a", "<i8"), ("b", "<i8"), ("word", "<i4"), ("end", "<i4")])


def _common_groups(documents: DataFrame, total: int) -> np.ndarray:
    """Hashes of word groups in more than COMMON_SHARE of sampled documents, sorted.

    A document of the usual length has some hundred groups, so at most some
    hundred / COMMON_SHARE of them can be that common.
    """
    share = min(1.0, SAMPLE / max(1, total))
    picked = documents.select("text").filter(F.pmod(F.xxhash64("_key_a"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = Words(part.column(0), NOT_SPACE)
                groups = window_hashes(words.hashes(), GROUP)
                inside = words.row[:len(groups)] == words.row[GROUP - 1:]
                pairs = np.unique(np.stack([groups[inside], words.row[:len(groups)][inside].astype(np.uint64)]), axis=1)
                values, counts = np.unique(pairs[0], return_counts=True)
                yield pa.record_batch([pa.array(values.view(np.int64)), pa.array(counts)], ["group", "n"])

    limit = max(3, math.ceil(COMMON_SHARE * min(total, SAMPLE)))
    rows = (picked.transform(small_batches).mapInArrow(scan, "group long, n long").groupBy("group").agg(F.sum("n").alias("n"))
            .filter(F.col("n") > limit).select("group").toArrow().column(0).to_numpy())
    return np.sort(rows.view(np.uint64))


def _pack(window: int, buckets: int, common: np.ndarray):
    """The function that turns texts into packed runs of windows, by bucket."""
    import zstandard

    longest = window - GROUP + 1  # windows that can share the place of a minimiser

    def runs(part: pa.RecordBatch) -> tuple[bytes, list[tuple]]:
        """The words of a batch with single spaces between them, and its runs: bucket, start and end there, row, words."""
        words = Words(part.column("text"), NOT_SPACE)
        total = len(words.start)
        if total < window:
            return b"", []
        # One space stays between words.  Runs never reach across rows, which may have none between them.
        word = NOT_SPACE[words.data]
        kept = word.copy()
        kept[1:] |= word[:-1]
        start = np.cumsum(kept, dtype=np.int32)[words.start] - 1
        text = np.where(word, words.data, np.uint8(0x20))[kept]
        end_ = start + (words.end - words.start)
        groups = window_hashes(words.hashes(), GROUP)
        if len(common):
            at = np.searchsorted(common, groups)
            usual = common[np.minimum(at, len(common) - 1)] == groups
            groups = np.where(usual, groups | _TOP, groups & ~_TOP)
        least = sliding_min(groups, longest)
        n = len(least)
        inside = words.row[:n] == words.row[window - 1:]
        first = inside.copy()
        first[1:] &= (least[1:] != least[:-1]) | ~inside[:-1] | (words.row[1:n] != words.row[:n - 1])
        begin = np.flatnonzero(first)
        last = inside.copy()
        last[:-1] &= first[1:] | ~inside[1:]
        length = np.flatnonzero(last) + 1 - begin
        pieces = -(-length // longest)
        run = np.repeat(np.arange(len(begin)), pieces)
        step = ranges(np.zeros(len(begin), np.int64), pieces) * longest
        count = np.minimum(length[run] - step, longest)
        begin = begin[run] + step
        end = begin + count + window - 1
        mixed = (least[begin] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(32)
        row = words.row[begin]
        return text.tobytes(), list(zip((mixed % np.uint64(buckets)).tolist(), start[begin].tolist(),
                                        end_[end - 1].tolist(), row.tolist(),
                                        (begin - words.first[row]).tolist(), (end - words.first[row]).tolist()))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        squeeze = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            for part in text_slices(batch, "text", 5 << 20):
                seen: dict[bytes, list] = {}
                found: dict[int, list] = {}
                a, b = (part.column(x).to_pylist() for x in ("_key_a", "_key_b"))
                joined, listed = runs(part)
                for bucket, start, end, row, word, stop in listed:
                    text = joined[start:end]
                    held = seen.setdefault(text, [bucket, a[row], b[row], word, 0, stop])
                    held[4] += 1
                    if held[4] > 1:
                        if held[4] == 2:
                            found.setdefault(bucket, []).append((held[1], held[2], held[3], held[5]))
                        found.setdefault(bucket, []).append((a[row], b[row], word, stop))
                sent: dict[int, list] = {}
                for text, held in seen.items():
                    sent.setdefault(held[0], []).append((text, tuple(held[1:5])))
                rows = [(bucket, squeeze(b"\n".join(x[0] for x in group)),
                         np.array([x[1] for x in group], _RUN).tobytes(),
                         np.array(found.get(bucket, []), _FOUND).tobytes()) for bucket, group in sent.items()]
                if rows:
                    yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["bucket", "texts", "runs", "found"])

    return pack


def _count(window: int):
    """The function that finds the windows of one bucket that occur more than once."""
    import zstandard

    def count(table: pa.Table) -> pa.Table:
        texts = b"\n".join(zstandard.decompress(x.as_py()) for x in table.column("texts")).split(b"\n")
        runs = np.concatenate([np.frombuffer(x.as_py(), _RUN) for x in table.column("runs")])
        found = [np.frombuffer(x.as_py(), _FOUND) for x in table.column("found")]
        words = Words(pa.array(texts, pa.binary()).cast(pa.string()), NOT_SPACE)
        hashes = words.hashes()
        n = len(hashes) - window + 1
        inside = np.flatnonzero(words.row[:n] == words.row[window - 1:])
        one = window_hashes(hashes, window)[inside]
        two = window_hashes(hashes ^ (hashes >> np.uint64(29)) ^ np.uint64(0x5851F42D4C957F2D), window)[inside]
        order = np.argsort(one)
        if ((one[order][1:] == one[order][:-1]) & (two[order][1:] != two[order][:-1])).any():
            order = np.lexsort([two, one])
        same = (one[order][1:] == one[order][:-1]) & (two[order][1:] == two[order][:-1])
        again = np.zeros(len(one), bool)
        again[order[1:]] = same
        again[order[:-1]] |= same
        row = words.row[inside]
        # What was equal to other runs of its batch has been found there.
        at = np.flatnonzero(again & (runs["copies"][row] == 1))
        row, word = row[at], (inside - words.first[row])[at]
        if len(at):
            new = np.append(True, (row[1:] != row[:-1]) | (word[1:] != word[:-1] + 1))
            first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(at)) - 1
            more = np.empty(len(first), _FOUND)
            more["a"], more["b"] = runs["a"][row[first]], runs["b"][row[first]]
            more["word"] = runs["word"][row[first]] + word[first]
            more["end"] = runs["word"][row[first]] + word[last] + window
            found.append(more)
        out = np.concatenate(found)
        return pa.table({"_key_a": out["a"], "_key_b": out["b"], "word": out["word"], "end": out["end"]})

    return count


def repeated_ranges(documents: DataFrame, window: int = 35) -> DataFrame:
    """Word ranges (``word`` to ``end``, the latter excluded) of keyed documents covered by repeated windows."""
    size = documents.agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size")).first()
    buckets = max(1, math.ceil((size["size"] or 0) / BUCKET_BYTES))
    texts = documents.select("_key_a", "_key_b", F.coalesce("text", F.lit("")).alias("text"))
    packed = texts.transform(small_batches).mapInArrow(_pack(window, buckets, _common_groups(texts, size["n"])),
                              "bucket long, texts binary, runs binary, found binary")
    return packed.groupBy("bucket").applyInArrow(_count(window), "_key_a long, _key_b long, word int, end int")


def remove_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """The documents with every word removed that a repeated window covers.

    A window is ``window`` consecutive words of one text, split at ASCII white
    space; it is repeated if the same words start at any other place, in the
    same text too.  All windows are judged on the input.  Columns stay as they
    are but for ``text``; ``n_words`` (before) and ``n_removed`` are added, in
    place of columns of these names.  A text that loses nothing keeps its
    white space; elsewhere one space stands where words went.  Null stays null
    and has no words.  Rows that repeat are copies of each other and lose
    their windows like any other.
    """
    texts = keyed(documents.drop("n_words", "n_removed").withColumn("text", F.col("text").cast("string")))
    found = (repeated_ranges(texts, window).groupBy("_key_a", "_key_b")
             .agg(F.collect_list("word").alias("_words"), F.collect_list("end").alias("_ends")))
    found = stored(found, "repeated-ranges")
    # Most documents lose nothing.  Their texts needn't be shuffled to find that out.
    slot = F.pmod("_key_a", F.lit(SLOTS)).alias("_slot")
    slots = F.broadcast(found.select(slot).distinct())
    placed = texts.withColumn("_slot", slot)
    joined = (placed.join(slots, "_slot", "left_semi").join(found, ["_key_a", "_key_b"], "left")
              .unionByName(placed.join(slots, "_slot", "left_anti"), allowMissingColumns=True)
              .drop("_key_a", "_key_b", "_slot"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, gone = [], [], []
            for text, begin, end in zip(*(batch.column(x) for x in ("text", "_words", "_ends"))):
                text = text.as_py()
                kept, n, lost = _without(text or "", begin.as_py(), end.as_py())
                texts.append(None if text is None else kept)
                counts.append(n)
                gone.append(lost)
            columns = {name: pa.array(texts, pa.string()) if name == "text" else batch.column(name)
                       for name in batch.schema.names if name not in ("_words", "_ends")}
            yield pa.RecordBatch.from_pydict(columns | {"n_words": pa.array(counts, pa.int64()),
                                                        "n_removed": pa.array(gone, pa.int64())})

    return joined.transform(small_batches).mapInArrow(cut, schema_with(joined.drop("_words", "_ends"), "n_words long, n_removed long"))


def _without(text: str, begin: list[int] | None, end: list[int] | None) -> tuple[str, int, int]:
    """The text without some ranges of its words, its number of words, and how many went."""
    data = text.encode()
    if not begin:
        return text, len(data.split()), 0
    words = Words(pa.array([text], pa.string()), NOT_SPACE)
    edges = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    kept = np.cumsum(edges)[:-1] == 0
    change = np.diff(np.concatenate([[False], kept, [False]]).astype(np.int8))
    first, last = np.flatnonzero(change == 1), np.flatnonzero(change == -1) - 1
    left = b" ".join(data[words.start[i]:words.end[j]] for i, j in zip(first, last))
    return left.decode(), len(kept), int((~kept).sum())
