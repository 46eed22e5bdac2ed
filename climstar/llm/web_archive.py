"""WARC records in seekable Zstandard bundles.

A bundle is a valid .warc.zst file: groups of records are compressed as
independent frames, and a footer (a frame that decoders skip) lists the size
of each, so that one record can be read without the frames before it. Bundles
are rows of a table, each with the place of every record: its frame and the
offset within the frame's records.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climstar.llm.storage import stored, table

SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:record:"
BUNDLE_TYPE = ("bundle string, data binary, records"
               " array<struct<record_id:long,frame:int,offset:int,length:int>>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _uri(record_id: int | None) -> str:
    return f"<{RECORD_ID}{'' if record_id is None else record_id}>"


def make_record(record_id: int | None, url: str | None, payload: bytes,
                refers_to: int | None) -> bytes:
    """A response record with the payload, or a revisit without it."""
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _uri(record_id),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": 0 if revisit else len(payload),
    }
    if revisit:
        fields |= {"WARC-Refers-To": _uri(refers_to), "WARC-Profile": PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return (b"WARC/1.1\r\n" + head.encode() + b"\r\n"
            + (b"" if revisit else payload) + b"\r\n\r\n")


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The header fields and the content of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


class BundleWriter:
    """Collects records into frames of about ``frame_bytes``."""

    def __init__(self, frame_bytes: int):
        self.frame_bytes = frame_bytes
        self.compress = zstandard.ZstdCompressor(level=3).compress
        self.frames: list[bytes] = []
        self.sizes: list[int] = []
        self.places: list[tuple] = []
        self.open = bytearray()

    def add(self, record_id: int | None, record: bytes) -> None:
        self.places.append((record_id, len(self.frames), len(self.open), len(record)))
        self.open += record
        if len(self.open) >= self.frame_bytes:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            self.frames.append(self.compress(bytes(self.open)))
            self.sizes.append(len(self.open))
            self.open.clear()

    def finish(self) -> bytes:
        self.close_frame()
        sizes = b"".join(struct.pack("<II", len(frame), size)
                         for frame, size in zip(self.frames, self.sizes))
        footer = sizes + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        return b"".join(self.frames) + struct.pack("<II", SKIPPABLE, len(footer)) + footer


def frame_spans(data: bytes) -> list[tuple[int, int]]:
    """Start and end of each frame, from the bundle's footer."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    spans, at = [], 0
    for size, _ in struct.iter_unpack("<II", data[-9 - 8 * count:-9]):
        spans.append((at, at + size))
        at += size
    return spans


def read_frame(data: bytes, span: tuple[int, int]) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data[span[0]:span[1]])


def read_places(data: bytes, places: Iterable[dict]) -> Iterator[bytes]:
    """The records at the given places; each frame is unpacked once."""
    spans, at, frame = frame_spans(data), None, b""
    for place in sorted(places, key=lambda p: (p["frame"], p["offset"])):
        if place["frame"] != at:
            at = place["frame"]
            frame = read_frame(data, spans[at])
        yield frame[place["offset"]:place["offset"] + place["length"]]


def write_bundles(records: DataFrame, frame_bytes: int = 1 << 18,
                  bundle_bytes: int = 1 << 25) -> DataFrame:
    """Bundles of rows (record_id, url, payload, refers_to)."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, made = TaskContext.get().partitionId(), 0

        def bundle(writer: BundleWriter) -> pa.RecordBatch:
            data, keys = writer.finish(), ("record_id", "frame", "offset", "length")
            return pa.RecordBatch.from_pylist([{
                "bundle": f"{task:06d}-{made:06d}.warc.zst", "data": data,
                "records": [dict(zip(keys, p)) for p in writer.places]}], pa.schema([
                    ("bundle", pa.string()), ("data", pa.binary()),
                    ("records", pa.list_(pa.struct([
                        ("record_id", pa.int64()), ("frame", pa.int32()),
                        ("offset", pa.int32()), ("length", pa.int32())])))]))

        writer, size = BundleWriter(frame_bytes), 0
        for batch in batches:
            for row in batch.to_pylist():
                record = make_record(**row)
                if size and size + len(record) > bundle_bytes:
                    yield bundle(writer)
                    writer, size, made = BundleWriter(frame_bytes), 0, made + 1
                writer.add(row["record_id"], record)
                size += len(record)
        if size:
            yield bundle(writer)

    return records.select(
        F.col("record_id").cast("long"), "url", F.col("payload").cast("binary"),
        F.col("refers_to").cast("long")).mapInArrow(write, BUNDLE_TYPE)


def _number(uri: str) -> int | None:
    digits = uri[len(RECORD_ID) + 1:-1]
    return int(digits) if digits else None


def _parsed(data: bytes) -> dict:
    """One record as a row; its payload must match its digest."""
    fields, content = parse_record(data)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(content) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"record_id": _number(fields["WARC-Record-ID"]),
            "url": fields["WARC-Target-URI"],
            "payload_bytes": int(fields["X-Payload-Length"]),
            "payload_digest": digest, "record_type": fields["WARC-Type"],
            "refers_to": _number(fields["WARC-Refers-To"]) if revisit else None,
            "payload": None if revisit else content}


RECORD_TYPE = pa.schema([
    ("record_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload", pa.binary())])


def read_bundles(bundles: DataFrame,
                 wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """The records of bundles: headers, and payloads of responses.

    ``wanted`` picks records by their place, such as
    ``lambda r: r.record_id == 7``; only the frames that hold them are
    unpacked.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, places in zip(batch.column("data"), batch.column("records")):
                rows = [_parsed(r) for r in read_places(data.as_py(), places.as_py())]
                yield pa.RecordBatch.from_pylist(rows, RECORD_TYPE)

    if wanted is not None:
        bundles = bundles.withColumn("records", F.filter("records", wanted)).where(
            F.size("records") > 0)
    return bundles.select("data", "records").mapInArrow(
        read, "record_id long, url string, payload_bytes long, payload_digest string,"
              " record_type string, refers_to long, payload binary")


def archive_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record per row and return the bundles.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the largest id is a response and the others revisit it. A null
    payload is an empty one; a row without an id is written like any other.
    Rows that repeat the largest id are responses too.
    """
    payload = F.coalesce(pages[payload_col], F.lit("")).cast("binary")
    rows = pages.select(pages[id_col].alias("record_id"), pages[url_col].alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("key"))
    shared = stored(rows.where(F.octet_length("payload") >= min_revisit_bytes)
                    .groupBy("key").agg(F.max("record_id").alias("first"),
                                        F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "shared-payloads")
    return stored(write_bundles(
        rows.join(shared, "key", "left").withColumn("refers_to", F.expr(
            "CASE WHEN NOT record_id <=> first THEN first END"))), "web-archive")


def archive_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page and list the records read back."""
    records = read_bundles(archive_pages(table(spark, source_dir, "pages")))
    return records.select(F.col("record_id").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type", "refers_to")
