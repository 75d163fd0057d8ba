"""Web archives as tables: WARC files written from pages and read back in chunks.

Writing and reading both handle a record as rows of (record, chunk number), so no
task needs memory for a whole payload beyond the page row that it was given.  HTTP's
chunked transfer encoding frames the chunks in the file: a chunk is a line with its
length and then its bytes, each followed by CRLF, which is also how Spark's text
writer ends its rows.  The archives therefore go to any store that Spark can write.

Pages with equal payloads are stored once.  The page with the smallest id gets a
``response`` record; the others get ``revisit`` records that refer to it and carry
the payload's digest and length.  Null payloads count as empty, and pages without an
id as the last ones.  Rows that repeat both id and payload have the same record type.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogcast.session import scratch_dir

CRLF = "\r\n"
CHUNK_BYTES = 1 << 20
SMALLEST_SHARED = 0
CHUNK_SCHEMA = (
    "record_id string, chunk_no int, record_type string, target_uri string, refers_to string, "
    "data binary, payload_bytes long, payload_digest string, is_last boolean"
)


def base32(sha1_hex: Column) -> Column:
    """Upper-case base32 of a hexadecimal SHA-1: each 5 hex digits are 4 digits of 5 bits."""
    digits = F.concat(*[F.lpad(F.conv(F.substring(sha1_hex, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def hex_length(n: Column) -> Column:
    return F.length(F.hex(n))


def mark_revisits(pages: DataFrame, smallest: int = SMALLEST_SHARED) -> DataFrame:
    """Adds ``first_id``: the page that holds a revisit's payload, null for responses.

    ``pages`` has page_id, url, payload (binary) and digest.  Payloads below
    ``smallest`` bytes are always stored.
    """
    narrow = pages.where(F.octet_length("payload") >= smallest).select("page_id", "digest").distinct()
    first = narrow.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    revisits = (narrow.join(first, "digest").where(~F.col("page_id").eqNullSafe(F.col("first_id")) & F.col("first_id").isNotNull())
                .select(F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first_id"))
    same = pages.page_id.eqNullSafe(F.col("_page")) & (pages.digest == F.col("_digest"))
    return pages.join(revisits, same, "left").drop("_page", "_digest")


def header_safe(text: Column) -> Column:
    """Header values stay on one line."""
    return F.regexp_replace(text, r"[\x00-\x20\x7F]", "%20")


def archive_lines(pages: DataFrame, captured_at: str, chunk: int = CHUNK_BYTES) -> DataFrame:
    """The CRLF-terminated pieces of all records, in file order within a partition."""
    size = F.octet_length("payload").cast("long")
    is_response = F.col("first_id").isNull()
    full, rest = F.floor(size / chunk), size % chunk
    framed = (full * (chunk + hex_length(F.lit(chunk)) + 4)
              + F.when(rest > 0, rest + hex_length(rest) + 4).otherwise(0) + 5)
    record_id = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}X-Payload-Length: "), size.cast("string"),
        F.when(is_response, F.lit(f"{CRLF}Transfer-Encoding: chunked")).otherwise(""), F.lit(CRLF * 2),
    )
    length = F.length(http) + F.when(is_response, framed).otherwise(0)
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.when(is_response, "response").otherwise("revisit"),
        F.lit(f"{CRLF}WARC-Record-ID: "), record_id,
        F.lit(f"{CRLF}WARC-Date: {captured_at}"),
        F.coalesce(F.concat(F.lit(f"{CRLF}WARC-Target-URI: "), header_safe(F.col("url"))), F.lit("")),
        F.lit(f"{CRLF}WARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(is_response, "").otherwise(F.concat(
            F.lit(f"{CRLF}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  f"{CRLF}WARC-Refers-To: <urn:page:"), F.col("first_id").cast("string"), F.lit(">"))),
        F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: "), length.cast("string"),
        F.lit(CRLF * 2), http,
    )
    # Rows 1..n are chunks; row 0 is the head, and the last one ends the record.
    n_chunks = F.when(is_response, F.ceil(size / chunk)).otherwise(0)
    numbered = pages.select(
        head.alias("head"), "payload", is_response.alias("stored"), n_chunks.alias("n"),
        F.explode(F.sequence(F.lit(0), n_chunks + 1)).alias("i"))
    part = F.substring(F.col("payload"), ((F.col("i") - 1) * chunk + 1).cast("int"), F.lit(chunk))
    return numbered.select(
        F.when(F.col("i") == 0, F.expr(f"substring(head, 1, length(head) - {len(CRLF)})"))
        .when(F.col("i") <= F.col("n"), F.concat(F.hex(F.octet_length(part)), F.lit(CRLF), part.cast("string")))
        .otherwise(F.when(F.col("stored"), f"0{CRLF * 3}").otherwise(CRLF)).alias("value"))


def write_archives(pages: DataFrame, path: str, captured_at: str = "2025-01-01T00:00:00Z", chunk: int = CHUNK_BYTES) -> None:
    """Write one gzipped WARC file for each partition of ``pages`` (page_id, url, html)."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = (pages.select("page_id", "url", payload.alias("payload"))
            .withColumn("sha1", F.sha1("payload")).withColumn("digest", base32(F.col("sha1"))).drop("sha1"))
    archive_lines(mark_revisits(rows), captured_at, chunk).write.option("lineSep", CRLF).option("compression", "gzip").text(path)


class RecordReader:
    """Turns the CRLF-separated pieces of WARC files into chunk rows, keeping one chunk at a time."""

    def __init__(self) -> None:
        self.step, self.left = self.header_line, 0
        self.fields: dict[str, str] = {}

    def header_line(self, line: bytes) -> Iterator[tuple]:
        if line.startswith(b"WARC/"):
            self.fields, self.number, self.size, self.digest = {}, 0, 0, hashlib.sha1()
        elif line:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            self.fields[name.lower()] = value.strip()
        elif self.fields:
            self.step = self.http_line
        return iter(())

    def http_line(self, line: bytes) -> Iterator[tuple]:
        if line:
            name, _, value = line.decode("latin-1").partition(":")
            self.fields["http:" + name.lower()] = value.strip()
        elif self.fields["warc-type"] == "revisit":
            self.size = int(self.fields["http:x-payload-length"])
            yield self.row(b"", self.fields["warc-payload-digest"].removeprefix("sha1:"), True)
            self.fields, self.step = {}, self.header_line
        else:
            self.step = self.size_line

    def size_line(self, line: bytes) -> Iterator[tuple]:
        self.left = int(line, 16)
        self.parts: list[bytes] = []
        if self.left:
            self.step = self.data_line
        else:
            yield self.row(b"", self.running(), True)
            self.fields, self.step = {}, self.header_line

    def data_line(self, line: bytes) -> Iterator[tuple]:
        """A CRLF inside the payload also parts lines; the chunk's length tells them from its end."""
        self.parts.append(line)
        self.left -= len(line)
        if self.left:
            self.parts.append(b"\r\n")
            self.left -= 2
        if self.left == 0 and self.parts[-1] != b"\r\n":
            data = b"".join(self.parts)
            self.size += len(data)
            self.digest.update(data)
            yield self.row(data, self.running(), False)
            self.step = self.size_line

    def running(self) -> str:
        return base64.b32encode(self.digest.digest()).decode()

    def row(self, data: bytes, digest: str, last: bool) -> tuple:
        f, number = self.fields, self.number
        self.number += 1
        return (f["warc-record-id"], number, f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to"),
                data, self.size, digest, last)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Chunk rows of the archives that :func:`write_archives` wrote.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and including
    the row's chunk; the row with ``is_last`` has those of the full payload.
    """
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    types = [pa.string(), pa.int32(), pa.string(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, held = RecordReader(), [], 0

        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            for line in batch.column(0):
                for row in reader.step(line.as_py()):
                    rows.append(row)
                    held += len(row[5])
                if held > 8 * CHUNK_BYTES or len(rows) > 5000:
                    yield packed()
                    rows, held = [], 0
        if rows:
            yield packed()

    lines = spark.read.option("lineSep", CRLF).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(chunks, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back and report what each record holds."""
    path = scratch_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)

    def page_id(uri: str) -> Column:
        return F.regexp_extract(uri, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    return read_archives(spark, path).where("is_last").select(
        page_id("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_id("refers_to").alias("refers_to"))
