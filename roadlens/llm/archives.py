"""Web archives in the WARC 1.1 format: writing, reading and reassembling records.

A page becomes a response record with its HTTP answer in chunked transfer
encoding.  A long answer is cut into segments: the response holds the first, and
continuation records hold the rest.  A page whose payload another page has too
is written as a short revisit record that refers to it.  Reading turns the steps
round: segments are grouped by the record they belong to, put in order, checked
against the stated total length, and freed of the chunk framing.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.batches import broadcast_if_small
from roadlens.session import work_dir

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
PAGES_PER_FILE = 5000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Ends a record, and so separates the records of a file.
RECORD_END = "\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP chunked transfer encoding."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; chunk extensions and trailers are skipped.  Raises ValueError if it is cut off."""
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if line + 2 + size + 2 > len(body):
            raise ValueError("the body ends inside a chunk")
        out.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2


def _record(kind: str, record_id: str, block: bytes, **fields) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>"]
    lines += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block


def page_records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, segment_bytes: int) -> list[bytes]:
    """The WARC records of one page, without the line ends that close them."""
    name = f"urn:page:{page_id}"
    uri = None if url is None else "".join(url.split()) or None
    known = {"Target_URI": uri, "Payload_Digest": f"sha1:{payload_digest(payload)}"}
    if refers_to is not None:
        head = f"HTTP/1.1 200 OK\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
        return [_record("revisit", name, head, Profile=PROFILE, Refers_To=f"<urn:page:{refers_to}>", **known)]
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    segments = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    if len(segments) == 1:
        return [_record("response", name, block, **known)]
    out = [_record("response", name, segments[0], Segment_Number=1, **known)]
    for number, segment in enumerate(segments[1:], 2):
        total = len(block) if number == len(segments) else None
        out.append(_record("continuation", f"{name}:{number}", segment, Segment_Number=number,
                           Segment_Origin_ID=f"<{name}>", Segment_Total_Length=total))
    return out


def _write(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "payload", "refers_to")))
        for row in rows:
            yield pa.RecordBatch.from_arrays([pa.array(page_records(*row, segment_bytes), pa.binary())], names=["record"])


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files into the new folder ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads, the one with the largest ``page_id`` is stored and the others refer
    to it.
    """
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                            F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload")).withColumn("sha", F.sha1("payload"))
    # One row per payload that several pages share.
    stored = payloads.groupBy("sha").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = payloads.join(broadcast_if_small(stored, "shared-payloads"), "sha", "left").select(
        "page_id", "url", "payload", F.when(F.col("stored") != F.col("page_id"), F.col("stored")).alias("refers_to"))
    records = rows.mapInArrow(partial(_write, segment_bytes=segment_bytes), "record binary")
    # The text writer puts out the bytes as they are.
    (records.select(F.col("record").cast("string")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", PAGES_PER_FILE).text(path))


_FIELDS = {"warc-record-id": "record_id", "warc-type": "record_type", "warc-target-uri": "url",
           "warc-payload-digest": "digest", "warc-refers-to": "refers_to", "warc-segment-number": "segment",
           "warc-segment-origin-id": "origin_id", "warc-segment-total-length": "total_length"}
_RECORDS = ", ".join(f"{c} {'long' if c in ('segment', 'total_length') else 'string'}" for c in _FIELDS.values())


def parse_records(file) -> Iterator[dict]:
    """The records of an open WARC file, with their header fields and ``block``."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        record, length = dict.fromkeys(_FIELDS.values()), 0
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            name, value = name.strip().lower(), value.strip()
            if name == "content-length":
                length = int(value)
            elif column := _FIELDS.get(name):
                record[column] = int(value) if column in ("segment", "total_length") else value.strip("<>")
        record["block"] = file.read(length)
        if len(record["block"]) < length:
            raise ValueError(f"record {record['record_id']} is cut off")
        yield record


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(c, pa.int64() if c in ("segment", "total_length") else pa.string()) for c in _FIELDS.values()]
                       + [("block", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            data = content.as_buffer()
            plain = io.BufferedReader(gzip.GzipFile(fileobj=pa.BufferReader(data)) if data[:2].to_pybytes() == b"\x1f\x8b"
                                      else pa.BufferReader(data))
            rows, size = [], 0
            for record in parse_records(plain):
                rows.append(record)
                size += len(record["block"])
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files in a folder, gzipped or not, as they are stored."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_read, f"{_RECORDS}, block binary")


def payload_of(block: bytes) -> tuple[bytes, int | None]:
    """Payload of an HTTP answer, and the length that its head states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {n.strip().lower(): v.strip() for n, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    length = fields.get(b"content-length")
    return unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body, length and int(length)


def _join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            parts = row.pop("segments")
            block = b"".join(p["block"] for p in parts)
            total = next((p["total_length"] for p in parts if p["total_length"] is not None), None)
            problem, payload, size = None, None, None
            if row["record_type"] is None:
                problem = "the first segment is missing"
            elif [p["segment"] or 1 for p in parts] != list(range(1, len(parts) + 1)) or (parts[0]["segment"] and total is None):
                problem = "a segment is missing or repeated"
            elif total not in (None, len(block)):
                problem = "the segments do not have the stated total length"
            else:
                try:
                    payload, size = payload_of(block)
                except ValueError as error:
                    problem = f"unreadable body: {error}"
            if row["record_type"] == "revisit":
                payload = None
            elif payload is not None:
                size = len(payload)
                if row["digest"] and row["digest"] != f"sha1:{payload_digest(payload)}":
                    problem = "the payload does not have the stated digest"
            yield pa.RecordBatch.from_pylist([row | {"payload": payload, "payload_bytes": size, "problem": problem}], _WHOLE)


_WHOLE = pa.schema([(c, pa.string()) for c in ("record_id", "record_type", "url", "digest", "refers_to")]
                   + [("payload", pa.binary()), ("payload_bytes", pa.int64()), ("problem", pa.string())])


def reassemble(records: DataFrame) -> DataFrame:
    """One row per response or revisit record, with its segments joined and its payload decoded.

    Returns ``record_id``, ``record_type``, ``url``, ``digest``, ``refers_to``,
    ``payload`` (null for revisits), ``payload_bytes`` and ``problem``, which says
    what is wrong with a record whose segments are missing, repeated or of the
    wrong length, or whose body cannot be decoded; its payload is then null or
    does not match the digest.  Only segmented records are shuffled.
    """
    part = F.struct("segment", "total_length", "block")
    named = ["record_id", "record_type", "url", "digest", "refers_to"]
    whole = records.where("segment is null").select(*named, F.array(part).alias("segments"))
    first = F.col("segment") == 1
    cut = (records.where("segment is not null").withColumn("own_id", F.when(first, F.col("record_id")).otherwise(F.col("origin_id")))
           .groupBy("own_id").agg(*(F.max(F.when(first, F.col(c))).alias(c) for c in named[1:]),
                                  F.array_sort(F.collect_list(part)).alias("segments"))
           .withColumnRenamed("own_id", "record_id"))
    return whole.union(cut.select(whole.columns)).mapInArrow(
        _join_segments, "record_id string, record_type string, url string, digest string, refers_to string, "
                        "payload binary, payload_bytes long, problem string")


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive the pages table and read it back: size, digest and kind of every page's record."""
    path = work_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    number = r"^urn:page:(-?\d+)$"
    return reassemble(read_records(spark, path)).select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"), "payload_bytes",
        F.substring_index("digest", ":", -1).alias("payload_digest"), "record_type",
        F.when(F.col("refers_to").isNotNull(), F.regexp_extract("refers_to", number, 1).cast("long")).alias("refers_to"), "problem")
