"""Web archives (WARC 1.1) written and read by Spark, with payloads as a chunked record table.

A record's payload may be larger than a task should hold at once, so it is
never put together: it travels as rows of (record, chunk number, data), each
carrying the number of bytes and the SHA-1 digest of the payload up to there.

In the archive a payload is an HTTP response body in chunked transfer encoding,
where every chunk is a line with its size and a line with its data. Spark's text
writer, with the line end that HTTP and WARC use, can thus write archives to any
file system, with its usual protection against lost and repeated tasks. The
files are compressed whole with gzip, so each is read by one task, in order.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from urllib.parse import unquote_to_bytes

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LINE_END = "\r\n"
CHUNK_BYTES = 8 << 10
IDENTIFIER = "urn:record:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNKS = (
    "record_id string, record_type string, refers_to string, target_uri string, chunk_no long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest as archives write it, in upper-case base32."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits at a time are eight base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_copies(records: DataFrame, least_bytes: int) -> DataFrame:
    """``digest`` and ``first_id`` of payloads of ``least_bytes`` or more that several records share."""
    return (
        records.where(F.octet_length("payload") >= least_bytes)
        .select(base32_sha1(F.col("payload")).alias("digest"), "id")
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )


def write_archives(
    df: DataFrame, path: str, key: str, url: str, payload: str, scratch: str, least_bytes: int = 0, date: Column | None = None
) -> None:
    """Write one record for each row to new archives in the folder ``path``.

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with
    the smallest key is a response and the others revisit it; all other rows are
    responses, as are rows without a key. A null payload is empty; strings are
    written in UTF-8. A row without a URL is filed under its record id.
    ``scratch`` is a folder for the list of repeated payloads.
    """
    spark = df.sparkSession
    records = df.select(
        F.col(key).alias("id"),
        F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload"),
    )
    # Written, so that Spark knows its size when it chooses how to join.
    first_copies(records, least_bytes).write.mode("overwrite").parquet(scratch)
    firsts = spark.read.parquet(scratch)

    name = lambda value: F.concat(F.lit(f"<{IDENTIFIER}"), F.url_encode(F.coalesce(value.cast("string"), F.lit(""))), F.lit(">"))
    size, count = F.octet_length("payload"), F.ceil(F.octet_length("payload") / F.lit(CHUNK_BYTES))
    revisit = F.col("first_id").isNotNull() & (F.col("id") != F.col("first_id"))
    target = F.regexp_replace("url", r"[\x00-\x20]", "%20")
    moment = F.date_format(F.to_utc_timestamp(date if date is not None else F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    lines = lambda *parts: F.concat_ws(LINE_END, *[F.lit(p) if isinstance(p, str) else p for p in parts])

    response_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    revisit_head = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size, F.lit("\r\n\r\n"))
    rest = size % F.lit(CHUNK_BYTES)
    full_chunks = F.floor(size / F.lit(CHUNK_BYTES))
    # Each chunk adds its size in hexadecimal and two line ends; the last, empty one adds five bytes.
    framing = full_chunks * (len(f"{CHUNK_BYTES:X}") + 4) + F.when(rest > 0, F.length(F.hex(rest)) + 4).otherwise(0)
    block_bytes = F.when(revisit, F.length(revisit_head)).otherwise(len(response_head) + size + framing + 5)
    head = lines(
        "WARC/1.1",
        F.when(revisit, lines("WARC-Type: revisit", f"WARC-Profile: {SAME_PAYLOAD}", F.concat(F.lit("WARC-Refers-To: "), name(F.col("first_id")))))
        .otherwise("WARC-Type: response"),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("id"))),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce(target, F.concat(F.lit(IDENTIFIER), F.col("id").cast("string")), F.lit(IDENTIFIER))),
        F.concat(F.lit("WARC-Date: "), moment),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        "Content-Type: application/http;msgtype=response",
        F.concat(F.lit("Content-Length: "), block_bytes),
        "",
        F.when(revisit, F.concat(revisit_head, F.lit(LINE_END))).otherwise(response_head.removesuffix(LINE_END)),
    )
    n = F.col("n")
    chunk = F.substring(F.col("payload"), (n * CHUNK_BYTES + 1).cast("int"), F.lit(CHUNK_BYTES))
    body = F.concat(F.concat(F.hex(F.octet_length(chunk).cast("long")), F.lit(LINE_END)).cast("binary"), chunk).cast("string")
    line = F.when(n < 0, head).when(n < count, body).otherwise("0\r\n\r\n\r\n")
    (
        records.withColumn("digest", base32_sha1(F.col("payload")))
        .join(firsts, "digest", "left")
        .withColumn("n", F.explode(F.sequence(F.lit(-1).cast("long"), F.when(revisit, F.lit(-1)).otherwise(count).cast("long"))))
        .select(line.alias("value"))
        .write.option("lineSep", LINE_END)
        .option("compression", "gzip")
        .text(path)
    )


class RecordReader:
    """Turns the lines of archives into rows of CHUNKS, holding one line at a time."""

    def __init__(self, with_data: bool):
        self.with_data = with_data
        self.state = "between"
        self.fields: dict[str, str] = {}
        self.http: dict[str, str] = {}

    def feed(self, line: bytes) -> Iterator[tuple]:
        """The rows that this line completes; it was followed by a line end."""
        if self.state == "between":
            if line.startswith(b"WARC/"):
                self.fields, self.state = {}, "fields"
        elif self.state == "fields":
            if line:
                self._field(line, self.fields)
            else:
                yield from self._begin()
        elif self.state == "http":
            self.left -= len(line) + 2
            if line:
                self._field(line, self.http)
            elif self._is_revisit() or self.left <= 0 and self.http.get("transfer-encoding") != "chunked":
                yield self._end()
            else:
                self.state = "size" if self.http.get("transfer-encoding") == "chunked" else "data"
        elif self.state == "closing":
            self.state = "size"
        elif self.state == "size":
            self.left = int(line.split(b";")[0], 16)
            self.state = "data"
            if not self.left:
                yield self._end()
        else:  # a line end within the data belongs to it
            whole = len(line) + 2 <= self.left
            data = line + b"\r\n" if whole else line[: self.left]
            self.left -= len(data)
            yield from self._chunk(data)
            if not self.left:
                if self.http.get("transfer-encoding") == "chunked":
                    # Where the data ended with a line end, the one that closes the chunk is still to come.
                    self.state = "closing" if whole else "size"
                else:
                    yield self._end()

    def _field(self, line: bytes, into: dict[str, str]) -> None:
        name, _, value = line.decode("utf-8", "replace").partition(":")
        into[name.strip().lower()] = value.strip()

    def _is_revisit(self) -> bool:
        return self.fields.get("warc-type") == "revisit"

    def _begin(self) -> Iterator[tuple]:
        self.http, self.number, self.total, self.sha1 = {}, 0, 0, hashlib.sha1()
        self.left = int(self.fields.get("content-length", 0))
        is_http = self.fields.get("content-type", "").startswith("application/http")
        self.state = "http" if is_http else "data"
        if not self.left:
            yield self._end()

    def _row(self, data: bytes | None, size: int, digest: str, last: bool) -> tuple:
        identifier = lambda name: self._key(self.fields[name]) if name in self.fields else None
        kind, uri = self.fields.get("warc-type"), self.fields.get("warc-target-uri")
        return identifier("warc-record-id"), kind, identifier("warc-refers-to"), uri, self.number, data, size, digest, last

    @staticmethod
    def _key(value: str) -> str:
        return unquote_to_bytes(value.strip("<>").removeprefix(IDENTIFIER).replace("+", "%20")).decode()

    def _digest(self) -> str:
        return base64.b32encode(self.sha1.digest()).decode()

    def _chunk(self, data: bytes) -> Iterator[tuple]:
        self.sha1.update(data)
        self.total += len(data)
        if self.with_data:
            yield self._row(data, self.total, self._digest(), False)
        self.number += 1

    def _end(self) -> tuple:
        self.state = "between"
        if self._is_revisit():
            size = int(self.http.get("content-length", 0))
            return self._row(None, size, self.fields.get("warc-payload-digest", "").removeprefix("sha1:"), True)
        return self._row(None, self.total, self._digest(), True)


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunked record table (CHUNKS) of all gzip-compressed archives in a folder.

    A record's rows are numbered from 0. The last one has no data and carries
    the digest and size of the whole payload; for a revisit, those of the payload
    it refers to. Without ``with_data`` only these last rows are returned.
    """
    lines = spark.read.option("lineSep", LINE_END).text(path).select(F.col("value").cast("binary").alias("line"))
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    text, number = pa.string(), pa.int64()
    kinds = [text, text, text, text, number, pa.binary(), number, text, pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = RecordReader(with_data)
        for batch in batches:
            rows = [row for line in batch.column(0).to_pylist() for row in reader.feed(line)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return lines.mapInArrow(run, CHUNKS)
