"""Web archives (WARC 1.1): pages written as records, and a data source that reads archives back.

Writing goes through Spark's own text writer, so files are committed like any other output and land in
whatever store the cluster uses.  Pages with equal payloads are stored once; later ones become ``revisit``
records that refer to the first.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition
from pyspark.sql.types import StructType

from pitflow.llm.shared_tables import written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_URN = "urn:page:"
#: Columns read from a record's own headers, which filters can use before anything else is read.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes bigint, payload binary"
#: Records handed to Spark at once: so many, or fewer with payloads of so many bytes.
BATCH_RECORDS, BATCH_BYTES = 1000, 4 << 20


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: five hex digits are four digits of base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", least_bytes: int = 0,
               captured: str = "1970-01-01T00:00:00Z", records_per_file: int = 100_000) -> None:
    """Write one record for each row of ``pages`` under ``path``, as gzip-compressed WARC files.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is the response
    and the others revisit it; smaller payloads are always written out.  A null payload counts as empty, a
    null url has no header, and rows that repeat an id are records of their own.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    rows = rows.select("*", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("size"))
    # Written first, so that a payload shared by a great many pages can be split over tasks in the join.
    shared = written(rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1"), "shared-payloads")
    known = rows.join(shared.drop("n"), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit("\r\n\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    urn = lambda c: F.concat(F.lit(f"<{PAGE_URN}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    lines = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), header("WARC-Type", F.when(revisit, "revisit").otherwise("response")), header("WARC-Record-ID", urn("id")),
        header("WARC-Target-URI", url), F.lit(f"WARC-Date: {captured}"), header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(header("WARC-Refers-To", urn("first")), F.lit(f"\r\nWARC-Profile: {REVISIT_PROFILE}"))),
        F.lit("Content-Type: application/http;msgtype=response"), header("Content-Length", F.octet_length("block").cast("string")))
    records = known.withColumn("block", block).select(F.concat(lines, F.lit("\r\n\r\n"), F.col("block")).alias("value"))
    # Two line breaks end a record, which is what the writer puts after each value.
    records.write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file).text(path, compression="gzip")


class WarcSource(DataSource):
    """``spark.read.format("warc").load(path)``: the records of all archives under a path."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        return WarcReader(self.options["path"], schema.fieldNames())


class ArchiveFile(InputPartition):
    def __init__(self, store: fs.FileSystem, path: str):
        self.store, self.path = store, path


class WarcReader(DataSourceReader):
    """One task a file.  A record's headers are parsed first; where they fail a filter, its content is skipped undecoded,
    and payloads are cut out only if the schema asks for them."""

    def __init__(self, path: str, columns: list[str]):
        self.path, self.columns = path, columns
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            values = {f.value} if isinstance(f, EqualTo) else set(f.value) if isinstance(f, In) else None
            column = f.attribute[0] if values is not None and len(f.attribute) == 1 else None
            if column in HEADERS:
                self.wanted[column] = self.wanted.get(column, values) & values
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [ArchiveFile(store, f.path) for f in found if f.is_file and not f.base_name.startswith(("_", "."))]

    def read(self, partition: ArchiveFile) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        with partition.store.open_input_stream(partition.path) as raw, io.BufferedReader(raw, 1 << 20) as stream:
            for row in self._records(stream):
                rows.append(row)
                size += len(row.get("payload") or b"")
                if len(rows) >= BATCH_RECORDS or size >= BATCH_BYTES:
                    yield self._batch(rows)
                    rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[dict]) -> pa.RecordBatch:
        types = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in self.columns], names=self.columns)

    def _records(self, stream: io.BufferedReader) -> Iterator[dict]:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue  # the line breaks between records
            headers = _headers(stream)
            length = int(headers["content-length"])
            row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
            if any(row[column] not in values for column, values in self.wanted.items()):
                _skip(stream, length)
                continue
            if {"payload", "payload_bytes"}.isdisjoint(self.columns):
                _skip(stream, length)
            else:
                block = io.BytesIO(stream.read(length))
                http = _headers(block) if headers.get("content-type", "").startswith("application/http") else {}
                row["payload_bytes"] = int(http.get("content-length", length - block.tell()))
                if "payload" in self.columns and row["record_type"] != "revisit":
                    row["payload"] = block.read()
            yield row


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the empty one, by lower-case name; a start line without a colon is passed over."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            found[name.lower()] = value.strip()
    return found


def _skip(stream: io.BufferedReader, length: int) -> None:
    while length > 0:
        length -= len(stream.read(min(length, 1 << 20))) or length


def read_warc(spark: SparkSession, path: str, columns: str = SCHEMA) -> DataFrame:
    """Records of all archives under a path.  Filters on header columns are checked before contents are read, and leaving
    payload out of ``columns`` saves decoding it."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").schema(columns).load(path)


def measured_payloads(records: DataFrame) -> DataFrame:
    """Size and SHA-1 of each record's payload, worked out from its bytes: (record_type, record_id, refers_to, payload_bytes, payload_digest).

    ``records`` has the columns of ``read_warc``.  A revisit has the figures of the response that it refers to, or nulls if that is missing.
    """
    read = written(records.select("record_type", "record_id", "refers_to", F.col("payload_digest").alias("stated"), F.octet_length("payload").cast("bigint").alias("payload_bytes"),
                                  base32_sha1(F.col("payload")).alias("payload_digest")), "payload-figures")
    revisit, columns = F.col("record_type") == "revisit", ["record_type", "record_id", "refers_to", "payload_bytes", "payload_digest"]
    # Records that repeat an id are told apart by the digest in their headers.
    figures = F.min(F.struct("payload_bytes", "payload_digest")).alias("figures")
    revisits = read.filter(revisit).select("record_type", "record_id", "refers_to", "stated")
    responses = read.join(revisits.select(F.col("refers_to").alias("record_id"), "stated").distinct(), ["record_id", "stated"], "left_semi").filter(~revisit)
    first = written(responses.groupBy(F.col("record_id").alias("refers_to"), "stated").agg(figures), "revisited-payloads")
    return read.filter(~revisit).select(columns).union(revisits.join(first, ["refers_to", "stated"], "left").select(*columns[:3], "figures.*"))


def page_id(urn: Column) -> Column:
    """The page id in a record id written by ``write_warc``."""
    return F.regexp_extract(urn, rf"^<{PAGE_URN}(-?\d+)>$", 1).try_cast("bigint")
