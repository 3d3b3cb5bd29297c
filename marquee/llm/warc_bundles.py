"""Web archives as seekable Zstandard bundles.

Every task writes its pages as WARC records into a bundle of its own.  Records
are grouped into frames that decompress independently; a seek table at the end
of the file (a skippable frame, as in the Zstandard seekable format) lists
them, and an index maps each record to its frame and its place there.  A
payload that occurs again is stored once: the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import ship_package
from marquee.sources.scratch import StagedTables, new_run_folder
from marquee.sources.tables import read_table

FRAME_BYTES = 1 << 20
BYTES_PER_TASK = 16 << 20
LEAST_SHARED_BYTES = 1000
SEEK_FRAME, SEEK_END = 0x184D2A5E, 0x8F92EAB1
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit without the payload if ``refers_to`` names a page."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    uri = "".join(c for c in url or f"urn:page:{page_id}" if c > " ")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
        "WARC-Date": date, "WARC-Target-URI": uri,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if refers_to is not None:
        fields |= {"WARC-Profile": REVISIT, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """Skippable frame with the compressed and plain size of each frame."""
    body = b"".join(struct.pack("<II", *sizes) for sizes in frames) + struct.pack("<IBI", len(frames), 0, SEEK_END)
    return struct.pack("<II", SEEK_FRAME, len(body)) + body


INDEX = "page_id long, bundle string, frame int, frame_offset long, frame_size long, offset long, size long"


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=3)
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        # a retried or repeated task writes a file of its own; only the index tells which one counts
        name, frames, at = f"{uuid.uuid4().hex}.warc.zst", [], 0
        waiting, size = [], 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            def flush():
                nonlocal waiting, size, at
                packed = compressor.compress(b"".join(data for _, data in waiting))
                out.write(packed)
                rows, offset = [], 0
                for page_id, data in waiting:
                    rows.append((page_id, name, len(frames), at, len(packed), offset, len(data)))
                    offset += len(data)
                frames.append((len(packed), offset))
                waiting, size, at = [], 0, at + len(packed)
                return pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.string() if k == 1 else pa.int32() if k == 2 else pa.int64())
                     for k, c in enumerate(zip(*rows))], names=[f.split()[0] for f in INDEX.split(", ")])

            for batch in batches:
                for columns in zip(*[batch.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "refers_to")]):
                    page_id, url, html, digest, refers_to = columns
                    data = record(page_id, url, (html or "").encode(), digest, refers_to, date)
                    waiting.append((page_id, data))
                    size += len(data)
                    if size >= FRAME_BYTES:
                        yield flush()
            if waiting:
                yield flush()
            out.write(seek_table(frames))
    return run


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write page_id, url and html of every row as a record below ``folder``; returns the index.

    Of equal payloads of at least LEAST_SHARED_BYTES the one with the largest
    page_id is stored.  A null html is an empty payload; a row without page_id
    is always stored.  ``folder`` must be on storage that all executors share.
    """
    ship_package(pages.sparkSession)
    html = F.coalesce("html", F.lit(""))
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(html).alias("digest"),
                          F.octet_length(html).alias("bytes"))
    large = source.where(F.col("bytes") >= LEAST_SHARED_BYTES).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (large.join(stored, "digest").where("page_id < refers_to")
                .select("page_id", "digest", "refers_to").distinct())
    records = source.join(revisits, ["page_id", "digest"], "left")
    return StagedTables(pages.sparkSession, "warc-index").write(records.mapInArrow(_write(folder, date), INDEX), "index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records back, one range request per frame, and check their digests."""
    ship_package(index.sparkSession)
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def run(frame: pa.Table) -> pa.Table:
        import zstandard

        first = frame.slice(0, 1).to_pylist()[0]
        store, root = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{root}/{first['bundle']}") as file:
            file.seek(first["frame_offset"])
            data = zstandard.ZstdDecompressor().decompress(file.read(first["frame_size"]))
        rows = []
        for page_id, offset, size in zip(*[frame.column(c).to_pylist() for c in ("page_id", "offset", "size")]):
            fields, http, payload = parse(data[offset:offset + size])
            digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
            stored = fields["WARC-Type"] == "response"
            if stored and hashlib.sha1(payload).hexdigest() != digest:
                raise ValueError(f"damaged payload of page {page_id} in {first['bundle']}")
            refers_to = None if stored else int(fields["WARC-Refers-To"][len("<urn:page:"):-1])
            rows.append((page_id, fields["WARC-Target-URI"], payload if stored else None,
                         int(http["Content-Length"]), digest, fields["WARC-Type"], refers_to))
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    # the index is small, however much there is to read: tasks follow the size of the records
    tasks = 1 + (index.agg(F.sum("size")).first()[0] or 0) // BYTES_PER_TASK
    return index.repartition(tasks, "bundle", "frame").groupBy("bundle", "frame").applyInArrow(
        run, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
             "record_type string, refers_to long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new shared folder and list the records as read back."""
    out = new_run_folder(spark, "warc")
    return read_records(write_bundles(read_table(spark, folder, "pages"), out), out).drop("url", "payload")
