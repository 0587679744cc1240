"""WARC archives in seekable Zstandard bundles.

An archive file is a row of independent Zstandard frames, each holding some
whole WARC records, and ends with a seek table in the seekable format: a
skippable frame that lists the frames' sizes. A manifest maps each record to
its file, frame and place in the frame, so one record is read by fetching and
unpacking one frame.

Payloads that occur more than once are stored once: the record with the
smallest page id is the response, the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.sources.workspace import materialize

MANIFEST_SCHEMA = "page_id bigint, record_id string, file string, frame int, frame_start bigint, frame_size bigint, start bigint, length bigint"
RECORD_SCHEMA = "page_id bigint, url string, record_id string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def open_store(folder: str):
    """File-system client and path for a folder given as URI or path."""
    from pyarrow import fs

    local = re.fullmatch(r"(?:file:(?://[^/]*)?)?(/.*)", folder)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(folder)


def warc_record(page_id, url, html, digest, refers_to, record_id: str, date: str) -> bytes:
    """One response or revisit record; a null page or URL leaves its field out."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse_records(data: bytes):
    """The records of an unpacked frame as rows of ``RECORD_SCHEMA``; a revisit
    has no payload of its own, but its length and digest are the full one's."""
    at = 0
    while at < len(data):
        split = data.index(b"\r\n\r\n", at)
        fields = dict(line.split(": ", 1) for line in data[at:split].decode().split("\r\n")[1:])
        block = data[split + 4 : split + 4 + int(fields["Content-Length"])]
        at = split + 8 + len(block)
        http, payload = block.split(b"\r\n\r\n", 1)
        revisit = fields["WARC-Type"] == "revisit"
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if not revisit and (length != len(payload) or digest != payload_digest(payload)):
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        page_id = fields.get("Page-ID")
        refers_to = int(fields["WARC-Refers-To"].removeprefix("<urn:page:")[:-1]) if revisit else None
        yield (None if page_id is None else int(page_id), fields.get("WARC-Target-URI"), fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], refers_to, length, digest, None if revisit else payload)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing skippable frame for (packed, unpacked) frame sizes."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<II", SKIPPABLE, len(body)) + body


def read_seek_table(source, size: int) -> list[tuple[int, int]]:
    """(packed, unpacked) frame sizes from the end of an open archive file."""
    source.seek(size - 9)
    count, _, magic = struct.unpack("<IBI", source.read(9))
    if magic != SEEKABLE:
        raise ValueError("no seek table")
    source.seek(size - 9 - 8 * count)
    return list(struct.iter_unpack("<II", source.read(8 * count)))


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = 1 << 20, file_bytes: int = 1 << 30, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` under ``folder``; returns the manifest.

    Each task writes files of its own, under names no other attempt uses; only
    those of finished tasks are in the manifest. A null ``html`` is an empty
    payload. Among repeated rows of the smallest page id each is a response.
    """
    pages = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.col("html").cast("string"))
    digest = F.sha1(F.coalesce("html", F.lit("")))
    copies = pages.groupBy(digest.alias("digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 AND first IS NOT NULL")
    copies = materialize(copies.drop("n"), "repeated-payloads")

    def write(batches):
        import pyarrow as pa
        import zstandard

        store, base = open_store(folder)
        store.create_dir(base)
        packer = zstandard.ZstdCompressor(level=3)
        sink, name, frames, written = None, "", [], 0
        buffer, rows = [], []

        def close_frame():
            nonlocal sink, name, frames, written, buffer, rows
            if not rows:
                return None
            if sink is None:
                name = f"pages-{uuid.uuid4().hex}.warc.zst"
                sink, frames, written = store.open_output_stream(f"{base}/{name}", compression=None), [], 0
            raw = b"".join(buffer)
            packed = packer.compress(raw)
            sink.write(packed)
            done = [(p, r, name, len(frames), written, len(packed), start, length) for p, r, start, length in rows]
            frames.append((len(packed), len(raw)))
            written += len(packed)
            buffer, rows = [], []
            if written >= file_bytes:
                close_file()
            kinds = [pa.int64(), pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 4]
            names = [f.split()[0] for f in MANIFEST_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)

        def close_file():
            nonlocal sink
            if sink is not None:
                sink.write(seek_table(frames))
                sink.close()
                sink = None

        size = 0
        for batch in batches:
            for page_id, url, html, sha1, first in zip(*(batch.column(i) for i in range(5))):
                page_id, first = page_id.as_py(), first.as_py()
                refers_to = None if first is None or first == page_id else first
                record_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
                base32 = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                record = warc_record(page_id, url.as_py(), html.as_py(), base32, refers_to, record_id, date)
                rows.append((page_id, record_id, size, len(record)))
                buffer.append(record)
                size += len(record)
                if size >= frame_bytes:
                    yield close_frame()
                    size = 0
        last = close_frame()
        close_file()
        if last is not None:
            yield last

    marked = pages.withColumn("digest", digest).join(copies, "digest", "left").select("page_id", "url", "html", "digest", "first")
    return materialize(marked.mapInArrow(write, MANIFEST_SCHEMA), "archive-manifest")


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """The records that the manifest lists, read from their frames.

    Pass a filtered manifest to fetch single records: only their frames are read.
    """

    def read(batches):
        import pyarrow as pa
        import zstandard

        store, base = open_store(folder)
        unpacker = zstandard.ZstdDecompressor()
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for frame in batch.to_pylist():
                with store.open_input_file(f"{base}/{frame['file']}") as source:
                    data = unpacker.decompress(source.read_at(frame["frame_size"], frame["frame_start"]))
                records = [r for start, length in sorted((p["start"], p["length"]) for p in frame["places"]) for r in parse_records(data[start : start + length])]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*records), kinds)], names)

    frames = manifest.groupBy("file", "frame_start", "frame_size").agg(F.collect_list(F.struct("start", "length")).alias("places"))
    # the list of frames is short, what they hold is not: an explicit number of
    # partitions keeps them apart
    parts = max(manifest.sparkSession.sparkContext.defaultParallelism, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return frames.repartition(parts).mapInArrow(read, RECORD_SCHEMA)
