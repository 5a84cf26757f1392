"""Web pages as WARC records in Zstandard archives that can be read in parts.

Records are grouped into frames of about a megabyte, each compressed by itself.
A table of all frames ends the archive, in a frame that decompressors skip, so
every archive is also an ordinary ``.warc.zst`` file.  An index tells for each
page the archive, the frame and where in the frame's text its record begins;
reading a page then takes one frame.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemart.llm.columns import column
from tablemart.session import ensure_checkpoint_dir

FRAME_BYTES = 1 << 20
ARCHIVE_BYTES = 1 << 30
TASK_BYTES = 1 << 25  # text of records that one task reads back
# Equal payloads from this size on are stored once.
MIN_REVISIT_BYTES = 100
# Payloads with at least this share of all repeated pages are joined apart.
HOT_SHARE = 1000

# Zstandard's seekable format: a skippable frame with the compressed and plain
# size of every frame, then their number, a descriptor of zero and a magic number.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_TABLE_END = "<IBI"
_SIZES = "<II"

_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX = "page_id bigint, archive string, frame int, start bigint, length bigint"
_RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder or file that Spark names."""
    if re.match(r"(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record: a ``response`` with its payload, or a ``revisit`` without it
    if it refers to another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        # Spaces and control characters would end the field.
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else _SAME_PAYLOAD,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Fields of :data:`_RECORDS`; the payload is NULL for a revisit.  Raises if
    a payload does not have its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")

    def page(field: str) -> int | None:
        named = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(field, ""))
        return int(named[1]) if named else None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


class _Archive:
    """An archive being written, frame by frame."""

    def __init__(self, folder: str):
        files, path = _file_system(folder)
        files.create_dir(path, recursive=True)
        # A task that is tried again writes other files; the index names those that count.
        name = f"pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}.warc.zst"
        self.path = f"{folder}/{name}"
        self.out = files.open_output_stream(f"{path}/{name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.written = 0

    def add_frame(self, records: list[bytes]) -> None:
        plain = b"".join(records)
        frame = zstandard.ZstdCompressor().compress(plain)
        self.out.write(frame)
        self.sizes.append((len(frame), len(plain)))
        self.written += len(frame)

    def close(self) -> None:
        table = b"".join(struct.pack(_SIZES, *s) for s in self.sizes) + struct.pack(_TABLE_END, len(self.sizes), 0, _SEEKABLE)
        self.out.write(struct.pack(_SIZES, _SKIPPABLE, len(table)) + table)
        self.out.close()


def frame_table(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Offset and compressed size of every frame, from the end of an archive."""
    end = file.size() - struct.calcsize(_TABLE_END)
    file.seek(end)
    frames, _, magic = struct.unpack(_TABLE_END, file.read())
    if magic != _SEEKABLE:
        raise ValueError("the archive has no seek table")
    table = frames * struct.calcsize(_SIZES)
    file.seek(end - table)
    found, at = [], 0
    for size, _ in struct.iter_unpack(_SIZES, file.read(table)):
        found.append((at, size))
        at += size
    return found


def _first_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``first_id``: the smallest page_id with the same payload,
    NULL if no other page has it or it is short."""
    repeated = pages.where(F.col("size") >= MIN_REVISIT_BYTES).groupBy("digest")
    firsts = repeated.agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    total = firsts.agg(F.sum("n")).first()[0] or 0
    # A payload of very many pages would bring them all to one task.  At most
    # HOT_SHARE payloads can be that frequent, few enough to send everywhere.
    hot = F.col("n") * HOT_SHARE >= total
    often = firsts.where(hot).select("digest", F.col("first_id").alias("hot_id"))
    seldom = firsts.where(~hot).select(F.col("digest").alias("match"), F.col("first_id").alias("cold_id"))
    marked = pages.join(F.broadcast(often), "digest", "left")
    alone = F.col("hot_id").isNotNull() | (F.col("size") < MIN_REVISIT_BYTES)
    match = F.when(alone, F.concat(F.lit("page "), F.coalesce("page_id", F.rand()).cast("string"))).otherwise(F.col("digest"))
    found = marked.withColumn("key", match).join(seldom.hint("shuffle_hash"), F.col("key") == F.col("match"), "left")
    return found.withColumn("first_id", F.coalesce("hot_id", "cold_id"))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write a record per page to archives in ``folder`` and return their index:
    page_id, archive, frame, and start and length of the record in the frame.

    Of pages with equal payloads of 100 bytes or more the one with the smallest
    page_id keeps the payload and the others refer to it; rows that repeat this
    page keep it too.  NULL html is an empty payload.  A page without a page_id
    always keeps its payload, and others don't refer to it.  All executors must
    reach the folder.
    """
    spark = pages.sparkSession
    ensure_checkpoint_dir(spark)
    payload = F.coalesce(column(pages, html), F.lit("")).cast("binary")
    typed = pages.select(column(pages, page_id).cast("bigint").alias("page_id"), column(pages, url).alias("url"), payload.alias("payload"))
    measured = typed.select("*", F.octet_length("payload").cast("bigint").alias("size"), F.sha2("payload", 256).alias("digest"))
    first = F.when(F.col("first_id") < F.col("page_id"), F.col("first_id"))
    rows = _first_pages(measured).select("page_id", "url", F.when(first.isNull(), F.col("payload")).alias("payload"), "size", "digest", first.alias("refers_to"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, records, index, size = None, [], [], 0

        def end_frame() -> pa.RecordBatch:
            archive.add_frame(records)
            columns = zip(*index)
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64()))]
            records.clear(), index.clear()
            return pa.RecordBatch.from_arrays(arrays, ["page_id", "archive", "frame", "start", "length"])

        for batch in batches:
            for r in range(batch.num_rows):
                row = [c[r].as_py() for c in batch.columns]
                archive = archive or _Archive(folder)
                record = warc_record(*row, date)
                index.append((row[0], archive.path, len(archive.sizes), size, len(record)))
                records.append(record)
                size += len(record)
                if size >= FRAME_BYTES:
                    yield end_frame()
                    size = 0
                    if archive.written >= ARCHIVE_BYTES:
                        archive.close()
                        archive = None
        if records:
            yield end_frame()
        if archive:
            archive.close()

    rows.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the pages in ``index``, all or a part of what
    :func:`write_archives` returned: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest and payload, which is NULL for revisits and
    without ``payloads``.  Only frames that hold one of the pages are read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, opened, frames, number, plain = None, None, [], None, b""
        for batch in batches:
            found, size = [], 0
            for archive, frame, start, length in zip(*(c.to_pylist() for c in batch.columns)):
                if archive != path:
                    files, at = _file_system(archive)
                    path, opened, number = archive, files.open_input_file(at), None
                    frames = frame_table(opened)
                if frame != number:
                    at, compressed = frames[frame]
                    opened.seek(at)
                    number, plain = frame, zstandard.ZstdDecompressor().decompress(opened.read(compressed))
                record = parse_record(plain[start : start + length])
                if not payloads:
                    record["payload"] = None
                found.append(record)
                size += len(record["payload"] or b"")
                if size >= FRAME_BYTES:
                    yield pa.RecordBatch.from_pylist(found, schema)
                    found, size = [], 0
            yield pa.RecordBatch.from_pylist(found, schema)

    big, text = pa.int64(), pa.string()
    types = {"page_id": big, "url": text, "record_type": text, "refers_to": big, "payload_bytes": big, "payload_digest": text, "payload": pa.binary()}
    schema = pa.schema(list(types.items()))
    wanted = index.select("archive", "frame", "start", "length")
    # Rows of the index are small, so the tasks are counted by what they will read.
    tasks = 1 + (wanted.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    wanted = wanted.repartition(tasks, "archive", "frame").sortWithinPartitions("archive", "frame")
    return wanted.mapInArrow(read, _RECORDS)
