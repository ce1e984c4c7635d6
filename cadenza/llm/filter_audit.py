"""What filters remove in every order in which they can be applied.

A document fails some of n filters.  For each of the n! orders that decides the
step at which it goes.  All n! x n step outcomes of one such set of failures are
the fields of one wide integer, so adding the integers of many documents counts
every outcome at once.  A field has 64 bits, more than documents can fill, and
no count runs into the next.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIELD = 8  # bytes
SPREAD = 256  # partial sums of a part that are added in one task at most, after the first round
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


@cache
def outcomes(mask: int, filters: int) -> int:
    """The step that removes a document failing the filters in ``mask``, for every order; the last field counts the document."""
    fields = 0
    for i, order in enumerate(permutations(range(filters))):
        step = next((j for j, f in enumerate(order) if mask >> f & 1), None)
        if step is not None:
            fields |= 1 << 8 * FIELD * (i * filters + step)
    return fields | 1 << 8 * FIELD * (i + 1) * filters


@cache
def counters(code: int, filters: int) -> int:
    """The outcomes of one document, then the same again if it is good, and if it is toxic."""
    one = outcomes(code & (1 << filters) - 1, filters)
    width = one.bit_length() - 1 + 8 * FIELD
    return one + (one << width) * (code >> filters & 1) + (one << 2 * width) * (code >> filters + 1 & 1)


def text_failures(documents: DataFrame) -> DataFrame:
    """doc_id, lang, a digest of the text, and whether it fails each of four filters on whole texts.

    ``short``: under 200 words; ``repetitive``: fewer distinct words than half
    of all; ``capitals``: more than 3 in 100 characters are A to Z; ``marks``:
    holds any of #$%&*|.  Null text counts as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    return (documents.select("doc_id", "lang", text.alias("text"))
            .select("doc_id", "lang", "text", F.unhex(F.md5("text")).alias("digest"), words.alias("words"))
            .select("doc_id", "lang", "digest",
                    (F.size("words") < 200).alias("short"),
                    (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("repetitive"),
                    (100 * F.regexp_count("text", F.lit("[A-Z]")) > 3 * F.char_length("text")).alias("capitals"),
                    F.col("text").rlike(r"[#$%&*|]").alias("marks")))


def mark_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with ``copied``: whether a smaller doc_id has the same digest.

    Rows without a doc_id are no copies, and nothing is a copy of them.  The
    first of each text is found by a grouped minimum and joined on its own id,
    so a text that a third of all documents share is spread like others.
    """
    firsts = (documents.filter("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
              .withColumn("_first", F.lit(True)))
    return (documents.join(firsts, ["doc_id", "digest"], "left")
            .withColumn("copied", F.col("doc_id").isNotNull() & F.col("_first").isNull()).drop("_first"))


def audit_filters(documents: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Per part, order of the filters and step: what the step removes and what that costs.

    ``documents`` needs part (string; null counts as empty), good and toxic
    (boolean; null is false) and one boolean column for every filter, true
    where the document fails it.  In filter_order A stands for the first of
    ``filters``, B for the second, and so on.

    Of each part, every order and step is returned, zeros included: documents
    ``kept`` after the step and ``removed`` by it; ``redundant``, failing the
    step's filter but gone before; ``unique_fails``, failing no other filter;
    good_lost and toxic_lost among the removed; and ``shapley``, removed by the
    filter over all orders.  An empty table gives no rows.
    """
    n = len(filters)
    code = sum((F.coalesce(F.col(c).cast("int"), F.lit(0)) * (1 << i) for i, c in enumerate([*filters, "good", "toxic"])), F.lit(0))
    coded = documents.select(F.coalesce("part", F.lit("")).alias("part"), code.cast("int").alias("code"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, int] = {}
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(["part", "code"]).aggregate([([], "count_all")])
            for part, c, times in zip(*(counted.column(x).to_pylist() for x in ("part", "code", "count_all"))):
                sums[part] = sums.get(part, 0) + counters(c, n) * times
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array(map(_packed, sums.values()), pa.binary())], ["part", "total"])

    def merge(group: pa.Table) -> pa.Table:
        return pa.table({"part": group.column("part")[:1], "total": pa.array([_packed(_sum(group))], pa.binary())})

    def report(group: pa.Table) -> pa.Table:
        return _report(group.column("part")[0].as_py(), _sum(group), n)

    sums = coded.mapInArrow(add, "part string, total binary").withColumn("slot", F.spark_partition_id() % SPREAD)
    return sums.groupBy("part", "slot").applyInArrow(merge, "part string, total binary").groupBy("part").applyInArrow(report, AUDIT)


def _packed(total: int) -> bytes:
    return total.to_bytes(-(-total.bit_length() // 8), "little")


def _sum(group: pa.Table) -> int:
    return sum(int.from_bytes(x.as_py(), "little") for x in group.column("total"))


def _report(part: str, total: int, n: int) -> pa.Table:
    orders = np.array(list(permutations(range(n))))
    fields = np.frombuffer(total.to_bytes(3 * FIELD * (orders.size + 1), "little"), "<i8").reshape(3, -1)
    removed, good, toxic = fields[:, :-1]
    steps = removed.reshape(orders.shape)
    fails, alone, value = np.zeros((3, n), np.int64)
    fails[orders[:, 0]] = steps[:, 0]  # the first filter removes all that fail it
    alone[orders[:, -1]] = steps[:, -1]  # the last one only those that pass all others
    np.add.at(value, orders, steps)
    names = ["".join(chr(65 + f) for f in order) for order in orders.tolist()]
    return pa.table({
        "part": [part] * orders.size, "filter_order": np.repeat(names, n), "step": np.tile(np.arange(1, n + 1, dtype=np.int32), len(orders)),
        "kept": (fields[0, -1] - steps.cumsum(axis=1)).ravel(), "removed": removed, "redundant": (fails[orders] - steps).ravel(),
        "unique_fails": alone[orders].ravel(), "good_lost": good, "toxic_lost": toxic, "shapley": value[orders].ravel()})
