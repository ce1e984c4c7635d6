"""Token ids of documents in compressed files, in the order of doc_id.

A file holds the ids of consecutive documents as independent blocks of an
entropy code, one after the other, and then the doc_id and length of each
document.  All files of a folder share one table of id frequencies, counted
over the whole collection.  The index lists the files in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.entropy import BLOCK, Coder, frequencies
from cadenza.llm.files import NewFile, RangeReader, run_folder, stored
from cadenza.llm.rows import small_batches
from cadenza.llm.tokens import encoder, texts_of

FILE_IDS = 4 << 20  # ids that go to one file, about
GROUP = 1024  # files whose sizes are added up in one task
INDEX = "file string, size long, blocks array<long>, part long, n_tokens long"


def encoded(documents: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id and the token ids of every whole text, packed in 2 or 4 bytes each; null text has none.

    Written once, so that no text is encoded again or moved between executors.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array([encode.encode(x).tobytes() for x in texts_of(batch.column(1))], pa.binary())],
                                  ["doc_id", "ids"])

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return stored(texts.transform(small_batches).mapInArrow(scan, "doc_id long, ids binary"), "token-ids")


def id_counts(ids: DataFrame, dtype: np.dtype) -> np.ndarray:
    """How often each token id occurs; there are no more rows to gather than the vocabulary has ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(max(rows.column("id").to_pylist(), default=-1) + 1, np.int64)
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    return counts


def write_token_files(documents: DataFrame, tokenizer: str, end_id: int, folder: str) -> tuple[DataFrame, np.ndarray]:
    """Write the ids of every text, each followed by ``end_id``, and return the index and the frequency table.

    ``documents`` needs doc_id and text.  Null text is empty and gives
    ``end_id`` alone.  Rows with the same doc_id stay next to each other;
    those without one come first.
    """
    ids, dtype = encoded(documents, tokenizer), encoder(tokenizer).dtype
    counts = id_counts(ids, dtype)
    total = int(counts.sum())
    counts = np.append(counts, np.zeros(max(0, end_id + 1 - len(counts)), np.int64))
    counts[end_id] += ids.count()
    scaled = frequencies(counts)
    ordered = ids.repartitionByRange(max(1, math.ceil(total / FILE_IDS)), "doc_id").sortWithinPartitions("doc_id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, end = Coder(scaled), np.array([end_id])
        out, blocks, waiting, held, docs, lengths = None, [], [], 0, [], []
        for batch in batches:
            out = out or NewFile(folder, ".tokens")
            docs += batch.column("doc_id").to_pylist()
            for packed in batch.column("ids"):
                found = np.frombuffer(packed.as_buffer(), dtype)
                lengths.append(len(found) + 1)
                waiting += [found, end]
                held += lengths[-1]
                while held >= BLOCK:
                    found = np.concatenate(waiting)
                    blocks.append(out.write(coder.encode(found[:BLOCK])))
                    waiting, held = [found[BLOCK:]], held - BLOCK
        if not docs:
            return
        if held:
            blocks.append(out.write(coder.encode(np.concatenate(waiting))))
        known = pa.record_batch([pa.array(docs, pa.int64()), pa.array(lengths, pa.int64())], ["doc_id", "length"])
        with pa.BufferOutputStream() as table:
            with pa.ipc.new_stream(table, known.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
                stream.write(known)
            blocks.append(out.write(table.getvalue().to_pybytes()))
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": out.name, "size": out.size, "blocks": blocks, "part": TaskContext.get().partitionId(),
                                           "n_tokens": sum(lengths)}])

    return stored(ordered.mapInArrow(write, INDEX), "token-index"), scaled


def placed(index: DataFrame) -> DataFrame:
    """The files with ``start``, the number of ids in all files before each."""
    group = F.floor(F.col("part") / GROUP)
    before = lambda *w: F.coalesce(F.sum("n_tokens").over(w[0].rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = (index.groupBy(group.alias("group")).agg(F.sum("n_tokens").alias("n_tokens"))
              .select("group", before(Window.orderBy("group")).alias("_before")))  # one row for GROUP files
    return (index.withColumn("group", group).withColumn("start", before(Window.partitionBy("group").orderBy("part")))
            .join(F.broadcast(groups), "group").withColumn("start", F.col("start") + F.col("_before")).drop("group", "_before", "part"))


def read_token_files(index: DataFrame, scaled: np.ndarray, folder: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and ids.

    ``ids`` holds little-endian unsigned 32-bit integers, and null if
    ``with_ids`` is false; ``ids_crc32`` is their checksum.
    """
    files = placed(index).repartition(max(1, index.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, coder = RangeReader(folder), Coder(scaled)
        for batch in batches:
            for row in batch.to_pylist():
                yield from _documents(reader, coder, row, with_ids)

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def _documents(reader: RangeReader, coder: Coder, row: dict, with_ids: bool) -> Iterator[pa.RecordBatch]:
    cuts = [*row["blocks"], row["size"]]
    read = lambda i: reader.read(row["file"], cuts[i], cuts[i + 1] - cuts[i])
    known = pa.ipc.open_stream(read(len(cuts) - 2)).read_all()
    lengths = known.column("length").to_numpy()
    ends = np.cumsum(lengths)
    sums, texts, parts, done, doc, crc = [], [], [], 0, 0, 0
    for i in range(len(cuts) - 2):
        ids = memoryview(coder.decode(read(i)).astype("<u4").tobytes())
        first = done
        while done < first + len(ids) // 4:
            stop = min(int(ends[doc]), first + len(ids) // 4)
            part = ids[4 * (done - first):4 * (stop - first)]
            crc = zlib.crc32(part, crc)
            if with_ids:
                parts.append(part)
            if stop == ends[doc]:
                sums.append(crc)
                texts.append(b"".join(parts) if with_ids else None)
                doc, crc, parts = doc + 1, 0, []
            done = stop
    yield pa.record_batch([known.column("doc_id").combine_chunks(), pa.array(row["start"] + ends - lengths),
                           pa.array(lengths), pa.array(sums, pa.int64()), pa.array(texts, pa.binary())],
                          ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def token_file_round_trip(documents: DataFrame, tokenizer: str, end_id: int, with_ids: bool = True) -> DataFrame:
    """Write token files of ``documents`` to a new folder in the session's shared folder and read them back."""
    folder = run_folder(documents.sparkSession, "tokens")
    index, scaled = write_token_files(documents, tokenizer, end_id, folder)
    return read_token_files(index, scaled, folder, with_ids)
