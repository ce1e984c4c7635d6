"""Web archives of pages, written with an index and read back by byte range.

Pages become records of WARC 1.1 files, each record a gzip member of its own,
so that it can be read without the rest of its file.  The index holds one row
for each record: its file, offset, length, address and payload digest.  A page
whose payload another page has too is written as a revisit of the one with the
smallest page_id, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.files import NewFile, RangeReader, run_folder, stored
from cadenza.llm.rows import small_batches

FILE_BYTES = 1 << 30  # a file ends with the record that reaches this size
TASK_BYTES = 16 << 20  # of records, read by one task
GAP_BYTES = 64 << 10  # records that lie no further apart are read in one go
READ_BYTES = 8 << 20  # about the most that is read in one go

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

INDEX = "file string, offset long, length long, page_id long, url string, digest string"
RECORDS = ("page_id long, record_type string, refers_to long, url string, payload_digest string, payload_bytes long, "
           "payload binary")


def write_archive(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) and return the index of all records.

    A null html is an empty payload.  Rows that repeat a page_id with the same
    html are all responses, as is a page without a page_id.  Other columns are
    ignored.  Files of tasks that Spark repeats stay unlisted in the index.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"),
                         F.sha1(payload.cast("binary")).alias("sha1"))
    first = stored(pages.groupBy("sha1").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                   .filter("last > refers_to").drop("last"), "archive-copies")
    revisits = stored(pages.select("sha1", "page_id").join(first, "sha1").filter("page_id > refers_to").distinct(),
                      "archive-revisits")
    written_at = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(x) for x in ("page_id", "url", "html", "sha1", "refers_to"))):
                page_id, url, html, sha1, refers_to = (x.as_py() for x in row)
                digest = base64.b32encode(bytes.fromhex(sha1)).decode()
                record = _record(page_id, url, html.encode(), digest, refers_to, written_at)
                out = out or NewFile(folder, ".warc.gz")
                rows.append((out.name, out.write(record), len(record), page_id, url, digest))
                if out.size >= FILE_BYTES:
                    out.close()
                    out = None
            if rows:
                yield pa.record_batch([pa.array(x, kind) for x, kind in zip(zip(*rows), (
                    pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                    ["file", "offset", "length", "page_id", "url", "digest"])
        if out:
            out.close()

    return stored(pages.join(revisits, ["page_id", "sha1"], "left").transform(small_batches).mapInArrow(write, INDEX), "archive-index")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
            date: str) -> bytes:
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = uuid.uuid4().urn if page_id is None else f"{PAGE}{page_id}"
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", f"<{name}>"),
              ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda x: quote(x[0]), url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"), ("WARC-Profile", SAME_PAYLOAD)]
    block = head if refers_to is not None else head + payload
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return zlib.compress(text.encode() + block + b"\r\n\r\n", 4, wbits=31)


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` lists, which may be any selection of rows of an archive's index.

    Their places are sorted, and records that lie close together are read in
    one go.  Every payload is checked against its digest.  A revisit has the
    digest and size of the payload it refers to, but no payload; nor has any
    record if ``with_payload`` is false.
    """
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(1, math.ceil(total / TASK_BYTES))
    places = (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
              .sortWithinPartitions("file", "offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RangeReader(folder)
        for batch in batches:
            listed = list(zip(*(x.to_pylist() for x in batch.columns)))
            for run in _runs(listed):
                name, start, _ = run[0]
                data = memoryview(reader.read(name, start, run[-1][1] + run[-1][2] - start))
                rows = [_parse(data[at - start:at - start + length], with_payload) for _, at, length in run]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                    ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                    ("payload", pa.binary())]))

    return places.transform(small_batches).mapInArrow(read, RECORDS)


def _runs(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted places in runs that are read in one go."""
    run: list[tuple[str, int, int]] = []
    for place in places:
        if run and (place[0] != run[0][0] or place[1] - run[-1][1] - run[-1][2] > GAP_BYTES
                    or place[1] + place[2] - run[0][1] > READ_BYTES):
            yield run
            run = []
        run.append(place)
    if run:
        yield run


def _parse(record: memoryview, with_payload: bool) -> dict:
    head, _, rest = zlib.decompress(record, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload differs from its digest")
    number = lambda name: int(x[len(PAGE) + 1:-1]) if (x := fields.get(name, "")).startswith(f"<{PAGE}") else None
    return {"page_id": number("WARC-Record-ID"), "record_type": kind, "refers_to": number("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"), "payload_digest": digest,
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload": payload if with_payload and kind == "response" else None}


def archive_pages(pages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Write ``pages`` to a new archive in the session's shared folder and read every record back."""
    folder = run_folder(pages.sparkSession, "archive")
    return read_records(write_archive(pages, folder), folder, with_payload)
