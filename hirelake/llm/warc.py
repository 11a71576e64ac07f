"""Web archives as tables of payload chunks.

Archives are written and read by Spark's text source, so they can lie on any
file system that Spark reaches.  A payload longer than one chunk becomes a
segmented record: a first segment and numbered ``continuation`` records, as the
WARC standard has it.  Reading gives one row per record and chunk, each with
the digest of the payload up to there, so no step holds a whole large payload.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import stored

CHUNK_BYTES = 1 << 20
VERSION, END = "WARC/1.1", "\r\n\r\n"
# The standard's name for revisits whose payload equals that of the record they refer to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
HEX5 = 5  # hex digits whose 20 bits make four base-32 digits


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in base 32, as WARC digests are written."""
    digest = F.sha1(payload)
    parts = []
    for start in range(1, 41, HEX5):
        digits = F.lpad(F.conv(F.substring(digest, start, HEX5), 16, 32), 4, "0")
        parts.append(F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"))
    return F.concat(*parts)


def with_roles(pages: DataFrame, least_bytes: int, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``: payloads already archived under a larger id refer to it.

    Who refers to whom is settled on ids and digests alone; payloads are then
    joined by page, so that a payload with very many copies stays spread out.
    """
    payload = F.coalesce(F.col(html_col).cast("string"), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), payload.alias("payload")).withColumn(
        "digest", base32_sha1(F.col("payload")))
    digests = stored(rows.select("page_id", "digest", F.octet_length("payload").alias("n")), "payload_digests")
    first = digests.where(F.col("n") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("keep_id"), F.count("*").alias("copies"))
    revisits = digests.join(first.where("copies > 1"), "digest").where("page_id <> keep_id").select("page_id", "digest", "keep_id").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left").withColumnRenamed("keep_id", "refers_to")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write one WARC record per row to compressed archives under ``path``.

    The payload is the page's HTML in UTF-8, NULL as empty.  Of records with
    equal payloads of at least ``least_bytes`` bytes, that with the largest id
    is a ``response``; the others are ``revisit`` records without payload that
    refer to it.  Rows that repeat that id are responses too.
    """
    rows = with_roles(pages, least_bytes, id_col, url_col, html_col)
    size = F.octet_length("payload").cast("long")
    is_revisit = F.col("refers_to").isNotNull()
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    last = F.greatest(F.lit(1), F.ceil(F.octet_length("body") / chunk_bytes)).cast("int")
    parts = rows.withColumn("body", body).select(
        "*", last.alias("segments"), F.explode(F.sequence(F.lit(1), last)).alias("segment"))
    content = F.substring("body", (F.col("segment") - 1) * chunk_bytes + 1, chunk_bytes)

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value.cast("string")), F.lit(""))

    first, own_id = F.col("segment") == 1, F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id"), F.lit(">"))
    segmented = F.when(F.col("segments") > 1, F.col("segment"))
    header = F.concat(
        F.lit(VERSION),
        line("WARC-Type", F.when(~first, F.lit("continuation")).when(is_revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", F.when(first, own_id).otherwise(F.concat(F.lit(f"<{RECORD_ID}"), F.col("page_id"), F.lit("#"), F.col("segment"), F.lit(">")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Profile", F.when(is_revisit, F.lit(SAME_PAYLOAD))),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")),
        line("WARC-Refers-To", F.concat(F.lit(f"<{RECORD_ID}"), F.col("refers_to"), F.lit(">"))),
        line("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), F.col("digest")))),
        line("WARC-Payload-Length", F.when(first, size)),
        line("WARC-Segment-Number", segmented),
        line("WARC-Segment-Origin-ID", F.when(~first, own_id)),
        line("WARC-Segment-Total-Length", F.when((F.col("segment") == F.col("segments")) & ~first, size)),
        line("Content-Length", F.octet_length(content)), F.lit(END))
    record = F.concat(header.cast("binary"), content).cast("string")
    parts.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


CHUNKS = T.StructType([
    T.StructField("page_id", T.StringType()), T.StructField("record_type", T.StringType()), T.StructField("url", T.StringType()),
    T.StructField("refers_to", T.StringType()), T.StructField("stated_bytes", T.LongType()), T.StructField("stated_digest", T.StringType()),
    T.StructField("chunk", T.LongType()), T.StructField("content", T.BinaryType()), T.StructField("bytes_so_far", T.LongType()),
    T.StructField("digest_so_far", T.StringType()), T.StructField("is_last", T.BooleanType()),
])


class _Reader:
    """Follows an archive's lines and gives a row for every chunk of every record."""

    def __init__(self, chunk_bytes: int):
        self.chunk_bytes, self.left, self.header = chunk_bytes, 0, None
        self.record, self.digest, self.chunk, self.total, self.buffer = None, None, 0, 0, bytearray()

    def feed(self, line: bytes) -> Iterator[tuple]:
        if self.left:  # inside a payload; the line break that ended the line belongs to it unless the payload is over
            data = (line + b"\n")[:self.left]
            self.left -= len(data)
            self.buffer += data
            while len(self.buffer) > self.chunk_bytes:
                yield self._row(bytes(self.buffer[:self.chunk_bytes]), False)
                del self.buffer[:self.chunk_bytes]
            if not self.left:
                yield from self._end()
        elif self.header is None:
            if line.startswith(b"WARC/"):
                self.header = {}
        elif line.strip():
            name, _, value = line.partition(b":")
            self.header[name.strip().lower()] = value.strip().decode("utf-8", "replace")
        else:
            yield from self._begin()

    def _begin(self) -> Iterator[tuple]:
        header = self.header
        self.left = int(header.get(b"content-length", 0))
        if header.get(b"warc-type") != "continuation":
            self.record, self.digest, self.chunk, self.total = header, hashlib.sha1(), 0, 0
        if not self.left:
            yield from self._end()

    def _end(self) -> Iterator[tuple]:
        """The record's last bytes; a segmented payload is over with the segment that states its total length."""
        header, self.header = self.header, None
        more = b"warc-segment-number" in header and b"warc-segment-total-length" not in header
        if self.buffer or not more:
            yield self._row(bytes(self.buffer), not more)
            self.buffer.clear()

    def _row(self, content: bytes, is_last: bool) -> tuple:
        self.digest.update(content)
        self.total += len(content)
        self.chunk += 1
        record = self.record
        number = lambda name: (record.get(name) or "").strip("<>").removeprefix(RECORD_ID) or None
        so_far = base64.b32encode(self.digest.digest()).decode()
        return (number(b"warc-record-id"), record.get(b"warc-type"), record.get(b"warc-target-uri"), number(b"warc-refers-to"),
                int(record.get(b"warc-payload-length", 0)), record.get(b"warc-payload-digest", "").removeprefix("sha1:"),
                self.chunk - 1, content, self.total, so_far, is_last)


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Chunks of all records in the archives under ``path``: columns ``CHUNKS``.

    ``digest_so_far`` of a record's last chunk is the digest of its payload.  A
    compressed archive is read by one task from start to end.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").cast("binary").alias("line"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, size = _Reader(chunk_bytes), [], 0
        for batch in batches:
            for line in batch.column("line"):
                for row in reader.feed(line.as_py()):
                    rows.append(row)
                    size += len(row[7])
                    if size >= 8 * chunk_bytes:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    return lines.mapInArrow(run, CHUNKS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kinds[field.dataType.simpleString()]) for column, field in zip(zip(*rows), CHUNKS)], CHUNKS.names)


def payloads(chunks: DataFrame) -> DataFrame:
    """One row per record from its chunks: size and digest as read, or as stated for a revisit, which has no payload.

    ``intact`` tells whether what was read agrees with what the record states.
    """
    revisit = F.col("record_type") == "revisit"
    return chunks.where("is_last").select(
        "page_id", "url", F.when(revisit, F.col("stated_bytes")).otherwise(F.col("bytes_so_far")).alias("payload_bytes"),
        F.when(revisit, F.col("stated_digest")).otherwise(F.col("digest_so_far")).alias("payload_digest"), "record_type", "refers_to",
        (revisit | ((F.col("stated_bytes") == F.col("bytes_so_far")) & (F.col("stated_digest") == F.col("digest_so_far")))).alias("intact"))
