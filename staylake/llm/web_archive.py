"""Web archives (WARC 1.1) as seekable Zstandard bundles.

Records are grouped into Zstandard frames that decompress on their own, and each
bundle ends in the seek table of Zstandard's seekable format, a skippable frame
that ordinary tools ignore. An index maps every record to its bundle, its frame
and its place in the frame, so one record costs one small read.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.sources.tables import write_parquet

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
# Payloads shorter than this are stored again rather than referred to.
SHARED_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "page_id bigint, bundle string, frame int, frame_at bigint, frame_bytes bigint, record_at bigint, record_bytes bigint"


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The store that a Spark path names, and the path in it."""
    path = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class _Bundle:
    """One bundle being written: whole frames, then the seek table."""

    def __init__(self, folder: str, level: int):
        store, path = _filesystem(folder)
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.path.rpartition('/')[2]}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=level)
        self.frames: list[tuple[int, int]] = []
        self.size, self.waiting, self.waiting_bytes = 0, [], 0

    def add(self, page_id: int | None, record: bytes) -> list[tuple]:
        self.waiting.append((page_id, record))
        self.waiting_bytes += len(record)
        return self.flush() if self.waiting_bytes >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Writes the waiting records as one frame; returns their index rows."""
        if not self.waiting:
            return []
        packed = self.packer.compress(b"".join(r for _, r in self.waiting))
        rows, at = [], 0
        for page_id, record in self.waiting:
            rows.append((page_id, self.path, len(self.frames), self.size, len(packed), at, len(record)))
            at += len(record)
        self.out.write(packed)
        self.frames.append((len(packed), at))
        self.size += len(packed)
        self.waiting, self.waiting_bytes = [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + 9) + table + struct.pack("<IBI", len(self.frames), 0, SEEKABLE))
        self.out.close()
        return rows


def seek_table(path: str) -> list[tuple[int, int]]:
    """(compressed, decompressed) bytes of each frame, read from a bundle's end."""
    store, path = _filesystem(path)
    with store.open_input_file(path) as file:
        end = file.size()
        frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        return [*struct.iter_unpack("<II", file.read_at(8 * frames, end - 9 - 8 * frames))]


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], f.type) for k, f in enumerate(schema)], schema=schema)


def write_archives(pages: DataFrame, folder: str, date: str, level: int = 3) -> DataFrame:
    """Writes one record per row of ``pages`` (page_id, url, html) under ``folder``, a new
    folder on storage that all executors share, and returns the index.

    Of equal payloads of at least ``SHARED_BYTES`` bytes, the page with the least id is
    stored and the others become revisit records that refer to it. A null html counts as
    empty. Rows that repeat the stored page's id are stored as well. A task that runs
    twice writes bundles of its own each time, and the index (``folder``/index, in
    Parquet) names only those of the attempt that counted.
    """
    store, path = _filesystem(folder)
    store.create_dir(f"{path}/bundles", recursive=True)
    payload = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", payload.alias("html"),
                         F.sha2(payload.cast("binary"), 256).alias("digest"))
    large = named.where(F.octet_length("html") >= SHARED_BYTES).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = large.join(first, "digest").where("page_id != first").select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), "first").distinct()
    rows = named.join(again, (F.col("page_id") == F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    schema = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                        *((n, pa.int64()) for n in ("frame_at", "frame_bytes", "record_at", "record_bytes"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            done = []
            for k in range(len(batch)):
                page_id, url, html, digest, refers_to = (c[k].as_py() for c in batch.columns)
                bundle = bundle or _Bundle(f"{folder}/bundles", level)
                done += bundle.add(page_id, _record(page_id, url, html.encode(), digest, refers_to, date))
                if bundle.size >= BUNDLE_BYTES:
                    done += bundle.close()
                    bundle = None
            yield _rows(done, schema)
        if bundle:
            yield _rows(bundle.close(), schema)

    index = rows.select("page_id", "url", "html", "digest", "first").mapInArrow(run, INDEX)
    write_parquet(index, f"{folder}/index")
    return pages.sparkSession.read.schema(INDEX).parquet(f"{folder}/index")


def parse_record(record: bytes) -> dict:
    """A record's fields: page_id, record_type, refers_to, url, payload (None for a
    revisit), payload_bytes and payload_digest (taken from the payload where it is there)."""
    head, _, block = record[:-4].partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block.partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))
        return int(found[1]) if found else None

    revisit = fields["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if not revisit and (size != len(payload) or hashlib.sha256(payload).hexdigest() != stated):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI"), "payload": None if revisit else payload, "payload_bytes": size,
            "payload_digest": stated}


def read_records(index: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records that ``index`` names (all, or a selection of its rows), read frame by
    frame: page_id, payload_bytes, payload_digest, record_type, refers_to and, if asked
    for, payload. Payloads are checked against their digests."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, kinds)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for bundle, at, size, places in zip(*(c.to_pylist() for c in batch.columns)):
                store, path = _filesystem(bundle)
                with store.open_input_file(path) as file:
                    frame = unpacker.decompress(file.read_at(size, at))
                found = [parse_record(frame[p["record_at"]:p["record_at"] + p["record_bytes"]]) for p in places]
                yield _rows([tuple(r[n] for n in names) for r in found], schema)

    frames = index.groupBy("bundle", "frame_at", "frame_bytes").agg(F.collect_list(F.struct("record_at", "record_bytes")))
    return frames.mapInArrow(run, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                                  "refers_to bigint" + ", payload binary" * with_payload)
