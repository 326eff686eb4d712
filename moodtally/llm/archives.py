"""Web archives (WARC) written from a table and read back in chunks.

A payload of any size is a series of rows, numbered from 0 within its record.
Long payloads are written as segments: a response and its continuations, each a
WARC record of bounded length.  The reader takes archives piece by piece, so
that no task ever holds a whole record, and each chunk it returns carries the
digest of the payload up to there.

A record with the same payload as another one is written as a revisit of it,
without the payload.

Archives are files compressed with gzip, which Spark's text source reads from
any file system, one task from start to end.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import groupby

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtally.llm.columns import cut
from moodtally.operators.joins import broadcast_if_small

# Most bytes of a payload in one segment, and in one row of what is read.
CHUNK_BYTES = 1 << 20
END = "\r\n\r\n"
# Repeated payloads whose original all tasks are told; beyond it, a join deals them out.
MOST_REPEATED = 200_000

CHUNKS = (
    "record_id string, record_type string, uri string, refers_to string, chunk long, data binary, "
    "payload_bytes long, payload_digest string, last boolean"
)


def digest_of(payload: str | Column) -> Column:
    """The SHA-1 of a binary column in base 32, as archives write it."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _fields(**values: Column | str) -> Column:
    """Header lines for the values that aren't null."""
    lines = []
    for name, value in values.items():
        value = F.lit(value) if isinstance(value, str) else value.cast("string")
        lines.append(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), value, F.lit("\r\n")), F.lit("")))
    return F.concat(*lines)


def _segments(pages: DataFrame, least_bytes: int, chunk_bytes: int) -> DataFrame:
    """``record_id, uri, digest, original, bytes, pieces, at, data``: a row for each segment, in order."""
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = pages.select("record_id", "uri", payload.alias("payload")).withColumn("digest", digest_of("payload"))
    originals = cut(
        rows.filter(F.col("record_id").isNotNull() & (F.octet_length("payload") >= least_bytes))
        .groupBy("digest")
        .agg(F.max("record_id").alias("original"), F.min("record_id").alias("other"))
        .filter("original <> other")
        .drop("other")
    )
    size = F.octet_length("payload")
    revisits = F.col("record_id") < F.col("original")
    chunks = F.transform(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda k: F.substring("payload", k * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    return (
        rows.join(broadcast_if_small(originals, MOST_REPEATED), "digest", "left")
        .withColumn("original", F.when(revisits, F.col("original")))
        .withColumn("bytes", size)
        .withColumn("payload", F.when(F.col("original").isNull(), F.col("payload")).otherwise(F.lit(b"")))
        .withColumn("pieces", F.greatest(F.lit(1), F.ceil(size / chunk_bytes)).cast("int"))
        .select("record_id", "uri", "digest", "original", "bytes", "pieces", F.posexplode(chunks).alias("at", "data"))
    )


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for each row of ``pages`` (``record_id, uri, payload``) to the new folder ``path``.

    ``record_id`` is a number.  Of records with the same payload of at least
    ``least_bytes``, the one with the largest ``record_id`` has the payload and
    the others revisit it.  A null ``payload`` (string or binary) counts as
    empty; a null ``uri`` is left out, and line breaks in it become spaces.
    Rows without ``record_id`` are written in full, named by their digest.  If
    an id occurs twice with the same payload, neither row revisits the other.
    """
    named = lambda number: F.concat(F.lit("<urn:record:"), number, F.lit(">"))
    own = F.coalesce(named(F.col("record_id")), F.concat(F.lit("<urn:sha1:"), "digest", F.lit(">")))
    revisit, many = F.col("original").isNotNull(), F.col("pieces") > 1
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END)
    )
    first = F.concat(
        _fields(
            WARC_Type=F.when(revisit, "revisit").otherwise("response"),
            WARC_Record_ID=own,
            WARC_Target_URI=F.translate("uri", "\r\n", "  "),
            WARC_Payload_Digest=F.concat(F.lit("sha1:"), "digest"),
            WARC_Refers_To=named(F.col("original")),
            WARC_Profile=F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            WARC_Segment_Number=F.when(many, 1),
            Content_Type="application/http; msgtype=response",
            Content_Length=F.length(http) + F.octet_length("data"),
        ),
        F.lit("\r\n"),
        http,
    )
    further = F.concat(
        _fields(
            WARC_Type="continuation",
            WARC_Record_ID=F.concat(F.rtrim(own, F.lit(">")), F.lit("#"), "at", F.lit(">")),
            WARC_Segment_Origin_ID=own,
            WARC_Segment_Number=F.col("at") + 1,
            WARC_Segment_Total_Length=F.when(F.col("at") == F.col("pieces") - 1, F.length(http) + F.col("bytes")),
            Content_Length=F.octet_length("data"),
        ),
        F.lit("\r\n"),
    )
    now = f"WARC/1.1\r\nWARC-Date: {datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}\r\n"
    segment = F.concat(F.lit(now), F.when(F.col("at") == 0, first).otherwise(further), F.col("data").cast("string"))
    # The text source writes the bytes of a string as they are, whatever they mean.
    lines = _segments(pages, least_bytes, chunk_bytes).select(segment.alias("value"))
    lines.write.option("lineSep", END).option("compression", "gzip").text(path)


class _Stream:
    """Bytes that come in pieces of any size."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held, self.at, self.position = pieces, b"", 0, 0

    def read(self, most: int, until: bytes = b"") -> bytes:
        """Some of the next ``most`` bytes, none behind ``until``; nothing at the end."""
        while self.at == len(self.held):
            self.held, self.at = next(self.pieces, None), 0
            if self.held is None:
                self.held = b""
                return b""
        end = self.held.find(until, self.at) + 1 if until else 0
        out = self.held[self.at : min(self.at + most, end or len(self.held))]
        self.at, self.position = self.at + len(out), self.position + len(out)
        return out

    def exactly(self, size: int) -> bytes:
        """The next ``size`` bytes, fewer only at the end."""
        parts = []
        while size and (part := self.read(size)):
            parts.append(part)
            size -= len(part)
        return b"".join(parts)

    def line(self) -> bytes:
        """All up to the next line feed, that included."""
        parts = []
        while part := self.read(1 << 16, until=b"\n"):
            parts.append(part)
            if part.endswith(b"\n"):
                break
        return b"".join(parts)

    def fields(self) -> dict[str, str]:
        """Header lines up to an empty one, by name in lower case."""
        found = {}
        while line := self.line().strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found


def _chunks_of(stream: _Stream, chunk_bytes: int) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for one archive.  What follows a damaged header is given up."""
    record = name = digest = None
    while version := stream.line():
        if not version.strip():
            continue
        fields = stream.fields()
        if not version.startswith(b"WARC/") or not fields.get("content-length", "").isdigit():
            return
        left, kind = int(fields["content-length"]), fields.get("warc-type")
        if kind != "continuation":
            name, digest, size, chunk, http = fields.get("warc-record-id"), hashlib.sha1(), 0, 0, {}
            if fields.get("content-type", "").startswith("application/http"):
                begin = stream.position
                stream.line()
                http = stream.fields()
                left -= stream.position - begin
            record = (name, kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"))
        elif fields.get("warc-segment-origin-id") != name:
            record = None  # its beginning isn't in this archive
        whole = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        while True:
            data = stream.exactly(min(left, chunk_bytes))
            if left and not data:
                return
            left -= len(data)
            last = whole and not left
            if record and (data or last):
                size += len(data)
                digest.update(data)
                found = (size, base64.b32encode(digest.digest()).decode())
                if kind == "revisit":
                    told = re.sub("^sha1:", "", fields.get("warc-payload-digest", "")) or None
                    found = (int(http["content-length"]) if http.get("content-length", "").isdigit() else None, told)
                yield (*record, chunk, data, *found, last)
                chunk += 1
            if not left:
                break


def read_chunks(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The payloads in the archives (``.warc.gz``) under ``path``, as rows of ``CHUNKS``.

    ``payload_bytes`` and ``payload_digest`` are those of the payload up to and
    with this ``chunk``.  The one marked ``last`` has those of the whole; a
    record that its file ends in has no such chunk.  A revisit is one chunk
    without data, and has the size and digest that it tells of the payload.
    Segments of a record must follow one another in their file.  Without
    ``with_data``, ``data`` is null.
    """
    schema = pa.schema(
        [("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
         ("chunk", pa.int64()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("last", pa.bool_())]
    )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = (
            (file, b"".join(part["line"].to_pylist()))
            for b in batches
            for file in b["file"].unique().to_pylist()
            for part in [b.filter(pa.compute.equal(b["file"], file))]
        )
        rows, held = [], 0
        for _, own in groupby(pieces, lambda p: p[0]):
            for row in _chunks_of(_Stream(data for _, data in own), chunk_bytes):
                rows.append(row if with_data else (*row[:5], None, *row[6:]))
                held += len(rows[-1][5] or b"") + 1000
                if held > 16 * CHUNK_BYTES:
                    yield batch(rows)
                    rows, held = [], 0
        if rows:
            yield batch(rows)

    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.xxhash64(F.input_file_name()).alias("file"), F.concat(F.col("value").cast("binary"), F.lit(b"\n")).alias("line")
    )
    return lines.mapInArrow(chunks, CHUNKS)
