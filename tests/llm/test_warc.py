"""Pages written to archives and read back whole.  All pages here are made up for the tests."""

from __future__ import annotations

import base64
import glob
import gzip
import hashlib

import pytest

from pitflow.llm import warc
from pitflow.session import run_dir

PAGES = [(3, "http://a/x", "<p>same é</p>"), (1, "http://a/\r\nWARC-Type: hoax", "<p>same é</p>"), (2, None, None), (4, "http://b", ""), (5, "http://c", "WARC/1.1\r\n\r\nContent-Length: 9\r\n\r\n" * 3),
         (6, "http://d", "𝒳" * 3_000_000), (7, "http://a/x", "<p>same é</p>"), (7, "http://a/x", "<p>same é</p>")]


def digest(payload):
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


@pytest.fixture(scope="module")
def archive(spark):
    path = run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(PAGES, "page_id bigint, url string, html string").withColumnRenamed("url", "digest"), path, url_col="digest")
    return path


def test_round_trip(spark, archive):
    rows = warc.read_warc(spark, archive).select("*", warc.page_id("record_id").alias("page"), warc.page_id("refers_to").alias("first")).collect()
    assert sorted(r.page for r in rows) == sorted(p[0] for p in PAGES)
    first = {1: None, 3: 1, 7: 1, 2: None, 4: 2, 5: None, 6: None}
    for r in rows:
        html = next(p[2] for p in PAGES if p[0] == r.page) or ""
        payload = html.encode()
        assert (r.first, r.record_type) == (first[r.page], "revisit" if first[r.page] else "response")
        assert (r.payload_bytes, r.payload_digest) == (len(payload), digest(payload))
        assert r.payload == (None if first[r.page] else payload)


def test_payloads_are_measured_by_their_bytes(spark, archive, scratch):
    payloads = {p[0]: (p[2] or "").encode() for p in PAGES}
    figures = lambda path: sorted((r.page, r.payload_bytes, "sha1:" + r.payload_digest) for r in warc.measured_payloads(warc.read_warc(spark, path)).withColumn("page", warc.page_id("record_id")).collect())
    assert figures(archive) == sorted((p[0], len(payloads[p[0]]), digest(payloads[p[0]])) for p in PAGES)
    # The same archive with one payload corrupted on purpose; its headers still state the old digest.
    for i, file in enumerate(glob.glob(archive.removeprefix("file://") + "/*.gz")):
        with gzip.open(f"{scratch}/{i}.warc.gz", "wb", compresslevel=1) as out:
            out.write(gzip.open(file).read().replace(b"<p>same", b"<p>sane"))
    payloads = {page: p.replace(b"same", b"sane") for page, p in payloads.items()}
    assert figures(scratch) == sorted((p[0], len(payloads[p[0]]), digest(payloads[p[0]])) for p in PAGES)


def test_filters_are_checked_on_headers(spark, archive):
    frame = warc.read_warc(spark, archive, "record_type string, target_uri string").filter("record_type = 'revisit' and target_uri in ('http://a/x', 'http://b')")
    assert "Filter (" not in frame._jdf.queryExecution().executedPlan().toString().replace("PushedFilters", "")
    assert sorted(r.target_uri for r in frame.collect()) == ["http://a/x"] * 3 + ["http://b"]


def test_small_payloads_are_always_responses(spark):
    path = run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame(PAGES[:4], "page_id bigint, url string, html string"), path, least_bytes=100)
    assert {r.record_type for r in warc.read_warc(spark, path).collect()} == {"response"}


def test_files_follow_the_format(archive):
    files = glob.glob(archive.removeprefix("file://") + "/*.gz")
    text = b"".join(gzip.open(f).read() for f in files)
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: ") and text.endswith(b"\r\n\r\n")
    assert b"\r\nWARC-Type: hoax" not in text


def test_no_pages(spark):
    path = run_dir(spark, "warc-test")
    warc.write_warc(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_warc(spark, path).count() == 0
