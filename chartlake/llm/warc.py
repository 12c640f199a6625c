"""Web archives as seekable Zstandard bundles.

A bundle is a file of independent Zstandard frames, each with some whole WARC records, closed by
a seek table in a skippable frame. Any Zstandard tool unpacks it to a plain WARC file, and a
reader finds one record through an index row (bundle, frame, offset, length) by unpacking one frame.

Of pages with equal bodies of at least `REVISIT_BYTES` bytes only that with the smallest id is
stored; the others become revisit records that refer to it. Null bodies are empty ones. Rows that
repeat the smallest id are all stored.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 100

#: Unpacked bytes of a frame and packed bytes of a bundle, about.
FRAME_BYTES, BUNDLE_BYTES = 1 << 20, 1 << 28

#: Marks of the seekable format: its skippable frame and the end of its seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "record_id long, record_type string, bundle string, frame int, offset int, length int"
RECORD = "record_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://"))


def to_record(page: dict, date: str) -> bytes:
    """A WARC record with the HTTP answer; that of a revisit has no body."""
    payload = b"" if page["refers_to"] is not None else page["payload"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(page['payload'])}\r\n\r\n"
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page['record_id'] is None else page['record_id']}>",
        f"WARC-Date: {date}",
        "WARC-Target-URI: " + " ".join((page["url"] or "").split()),
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(page['payload']).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + len(payload)}",
    ]
    if page["refers_to"] is not None:
        lines[5:5] = [
            f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return "\r\n".join([*lines, "", http]).encode() + payload + b"\r\n\r\n"


def from_record(record: bytes) -> dict:
    """The fields of a record. A stored body must agree with its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the body doesn't match its digest")
    return {
        "record_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": digest,
        "payload_bytes": int(http.rpartition(b"Content-Length: ")[2]), "payload": payload if stored else None,
    }


class BundleWriter:
    """Writes one bundle; `add` returns where a record went."""

    def __init__(self, folder: str):
        self.uri = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.warc.zst"
        where, path = _open(self.uri)
        self.file, self.packer = where.open_output_stream(path, compression=None), zstandard.ZstdCompressor(level=3)
        self.frames, self.held, self.size, self.packed = [], [], 0, 0

    def add(self, record: bytes) -> tuple[int, int, int]:
        if self.size >= FRAME_BYTES:
            self.flush()
        place = (len(self.frames), self.size, len(record))
        self.held.append(record)
        self.size += len(record)
        return place

    def flush(self) -> None:
        if self.held:
            frame = self.packer.compress(b"".join(self.held))
            self.file.write(frame)
            self.frames.append((len(frame), self.size))
            self.packed += len(frame)
            self.held, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE)
        self.file.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.file.close()


class BundleReader:
    """Unpacks single frames of a bundle with the help of its seek table."""

    def __init__(self, uri: str):
        where, path = _open(uri)
        self.file = where.open_input_file(path)
        end = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, end - 9))
        if mark != SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.read_at(8 * count, end - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, size in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, size))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, size = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=size)


def mark_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", body: str = "html") -> DataFrame:
    """record_id, url, payload and refers_to of each page. Ids meet by digest; a body is moved once at most."""
    records = pages.select(
        F.col(page_id).cast("long").alias("record_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(body).cast("string"), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.when(F.length("payload") >= REVISIT_BYTES, F.sha2("payload", 256)))
    first = (
        records.where("digest is not null").groupBy("digest")
        .agg(F.min("record_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    )
    revisits = F.col("first").isNotNull() & ~F.col("record_id").eqNullSafe(F.col("first"))
    return records.join(first, "digest", "left").select("record_id", "url", "payload", F.when(revisits, F.col("first")).alias("refers_to"))


def write_bundles(records: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes the records as bundles into a shared folder and returns their index, itself stored there.

    A task that is run again writes new files; the index names only those of the tasks that
    counted, so files of lost attempts do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, rows = None, []
        for batch in batches:
            for page in (dict(zip(batch.schema.names, (c[i].as_py() for c in batch.columns), strict=True)) for i in range(len(batch))):
                writer = writer or BundleWriter(folder)
                place = writer.add(to_record(page, date))
                rows.append((page["record_id"], "response" if page["refers_to"] is None else "revisit", writer.uri, *place))
                if writer.packed >= BUNDLE_BYTES:
                    writer.close()
                    writer = None
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                rows = []
        if writer:
            writer.close()

    names = [part.split()[0] for part in INDEX.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32()]
    where, path = _open(folder)
    where.create_dir(path, recursive=True)
    records.mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return records.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name. Each frame is unpacked once, one at a time in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bundle, number, frame = None, None, None, b""
        schema = pa.schema([
            ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
            ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["bundle"] != bundle:
                    reader, bundle, number = BundleReader(row["bundle"]), row["bundle"], None
                if row["frame"] != number:
                    frame, number = reader.frame(row["frame"]), row["frame"]
                found.append(from_record(frame[row["offset"] : row["offset"] + row["length"]]))
                if len(found) == 500:
                    yield pa.RecordBatch.from_pylist(found, schema=schema)
                    found = []
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    # Index rows are tiny beside the records they name, so the number of tasks is set here and not left to their size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.repartition(tasks, "bundle", F.floor(F.col("frame") / 16)).sortWithinPartitions("bundle", "frame", "offset")
    return placed.mapInArrow(run, RECORD)
