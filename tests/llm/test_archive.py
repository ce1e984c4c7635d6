"""Web archives: round trip, revisits and selected reads."""

import base64
import gzip
import hashlib
import os

from cadenza.llm.archive import archive_pages, read_records, write_archive
from cadenza.llm.files import run_folder

ROWS = [(5, "http://a/1", "<p>one</p>"), (3, "http://a/2", "<p>one</p>"), (9, "http://a/3", "<p>é\r\n\r\n</p>"), (7, None, None),
        (8, "http://a/ b\n", ""), (11, "u", "x" * 300_000), (12, "u", "<p>one</p>"), (12, "u", "<p>one</p>"), (None, "n", "<p>one</p>")]


def test_every_page_comes_back(spark):
    pages = spark.createDataFrame([(*r, "z") for r in ROWS], "page_id long, url string, html string, file string").repartition(3)
    got = archive_pages(pages).collect()
    assert len(got) == len(ROWS)
    first = {}
    for page, _, html in ROWS:
        if page is not None:
            first[html or ""] = min(page, first.get(html or "", page))
    for page, _, html in ROWS:
        payload = (html or "").encode()
        r = next(x for x in got if x.page_id == page)
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        again = page is not None and first[html or ""] != page
        assert (r.record_type, r.refers_to) == (("revisit", first[html or ""]) if again else ("response", None))
        assert r.payload is None if again else bytes(r.payload) == payload


def test_selected_records_and_standard_files(spark):
    pages = spark.createDataFrame(ROWS, "page_id long, url string, html string").coalesce(1)
    folder = run_folder(spark, "archive-test")
    index = write_archive(pages, folder)
    assert {r.page_id for r in read_records(index.filter("page_id in (5, 9, 11)"), folder).collect()} == {5, 9, 11}
    name = index.first().file
    with gzip.open(os.path.join(folder.removeprefix("file://"), name)) as f:
        assert f.read().count(b"WARC/1.1\r\n") == index.filter(index.file == name).count()


def test_empty_table(spark):
    assert archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
