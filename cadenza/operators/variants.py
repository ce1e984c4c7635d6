"""Pairs of strings that differ by few edits, without comparing all pairs.

If two strings are at most t edits apart and one is cut into t + 1 segments, at
least one segment is left whole and appears in the other, shifted by no more
than the edits around it allow.  So every string is filed under its segments,
looks itself up under the substrings at matching places, and is only compared
with what it meets there.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plain(name: str) -> str:
    """Lower case without accents, edge white space or runs of it."""
    decomposed = unicodedata.normalize("NFD", name.lower())
    return " ".join("".join(c for c in decomposed if unicodedata.category(c)[0] != "M").split())


def segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of ``parts`` segments whose lengths differ by one at most."""
    cuts = [length * i // parts for i in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def filed_under(text: str, per_edit: int) -> Iterator[str]:
    """Keys of ``text`` for every number of edits that it may be away from a string of its length or more."""
    for edits in range(max(1, len(text) // per_edit), len(text) // (per_edit - 1) + 1):
        for i, (a, b) in enumerate(segments(len(text), edits + 1)):
            yield f"{edits} {len(text)} {i} {text[a:b]}"


def looked_up(text: str, per_edit: int) -> Iterator[str]:
    """Keys under which strings of the same length or less are filed if they are near ``text``."""
    edits = len(text) // per_edit
    for length in range(len(text) - edits, len(text) + 1) if edits else ():
        longer = len(text) - length
        for i, (a, b) in enumerate(segments(length, edits + 1)):
            for start in range(max(0, a - (edits - longer) // 2), min(len(text) - (b - a), a + (edits + longer) // 2) + 1):
                yield f"{edits} {length} {i} {text[start:start + b - a]}"


def near_pairs(names: DataFrame, per_edit: int = 5) -> DataFrame:
    """(a, b, edits) for all pairs of the distinct values in ``name`` with at most one edit for every ``per_edit``
    characters of the longer one, each pair once."""

    def keyed(keys):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [(x, k) for x in batch.column(0).to_pylist() for k in set(keys(x, per_edit))]
                yield pa.record_batch([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["name", "key"])
        return names.select("name").mapInArrow(scan, "name string, key string")

    short, long = keyed(filed_under).withColumnRenamed("name", "a"), keyed(looked_up).withColumnRenamed("name", "b")
    edits = F.levenshtein("a", "b")
    ordered = (F.char_length("a") < F.char_length("b")) | (F.col("a") < F.col("b"))
    return (short.join(long, "key").filter(ordered & (edits * per_edit <= F.char_length("b")))
            .select("a", "b").distinct().withColumn("edits", edits))
