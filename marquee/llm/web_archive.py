"""Web archives: write pages as WARC records, and read archives in splits.

Every record is a gzip member of its own, so a file can be read from any
point: a task looks for the next gzip header in its byte range, checks that a
WARC record unpacks from there, and owns the records that start in its range.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP_MAGIC = b"\x1f\x8b\x08"
SPLIT_BYTES = 64 << 20
LEAST_REVISIT_BYTES = 100
RECORD_PREFIX = "<urn:x-page:"
RECORDS = (
    "path string, offset long, record_type string, record_id string, refers_to string, target_uri string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """Pages with ``digest`` and ``first_id``: for repeated payloads the smallest ``page_id``, else null."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha2("html", 256))
    long_ones = rows.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    firsts = long_ones.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = long_ones.join(firsts, "digest").filter("page_id <> first_id")
    copies = copies.select(F.col("page_id").alias("copy_id"), "first_id", F.col("digest").alias("copied")).distinct()
    same = rows["page_id"].eqNullSafe(copies["copy_id"]) & (rows["digest"] == copies["copied"])
    return rows.join(copies, same, "left").select("page_id", "url", "html", "digest", "first_id")


def record(page_id: object, url: str | None, html: bytes, digest: str, first_id: object, date: str) -> bytes:
    """One WARC record; a revisit names the first copy and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    name = lambda key: f"{RECORD_PREFIX}{'' if key is None else key}>"
    headers = {
        "WARC-Type": "response" if first_id is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") if url else "about:blank",
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if first_id is not None:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = name(first_id)
        html = b""
    headers["Content-Length"] = str(len(http) + len(html))
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + html + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z") -> list[tuple[str, int]]:
    """Write all pages (``page_id, url, html``) as archives, one per task; return their paths and sizes.

    Of equal payloads of 100 bytes or more, the page with the smallest id is a
    response and the others revisit it. A null page is empty. A task writes to
    a name of its own and renames the finished file, so one that runs again
    replaces its file whole. ``folder`` is a path or URI that all tasks reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        context, size = TaskContext.get(), 0
        store.create_dir(root)
        path = f"{root}/pages-{context.partitionId():06d}.warc.gz"
        unfinished = f"{path}.{context.taskAttemptId()}"
        with store.open_output_stream(unfinished, compression=None) as out:
            for batch in batches:
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    page_id, url, html, digest, first_id = row
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    data = packer.compress(record(page_id, url, html.encode(), digest, first_id, date)) + packer.flush()
                    size += out.write(data) or len(data)
        store.move(unfinished, path)
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "size"])

    return [(r.path, r.size) for r in with_first_copies(pages).mapInArrow(write, "path string, size long").collect()]


def members(data: bytes, first: int, end: int, more: Callable[[], bytes]) -> Iterator[tuple[int, bytes]]:
    """The WARC records, with their places, that start from ``first`` up to ``end`` in ``data``.

    ``more`` gives what follows ``data`` in the file, empty at its end. Bytes
    that only look like a gzip header, and broken records, are passed over.
    """
    at = data.find(GZIP_MAGIC, first)
    while 0 <= at < end:
        unpacker, content, fed, step = zlib.decompressobj(31), bytearray(), at, 4096
        try:
            while not unpacker.eof:
                if fed == len(data):
                    if not (rest := more()):
                        break
                    data += rest
                piece = data[fed : fed + step]
                content += unpacker.decompress(piece)
                fed, step = fed + len(piece), min(4 * step, 1 << 20)
                if not b"WARC/".startswith(content[:5]):
                    break
        except zlib.error:
            content.clear()
        if unpacker.eof and content.startswith(b"WARC/"):
            yield at, bytes(content)
            at = fed - len(unpacker.unused_data)
        else:
            at += 1
        at = data.find(GZIP_MAGIC, at)


def parsed(content: bytes) -> tuple:
    """Type, ids, address, digest, payload size and payload of a record; a revisit has no payload."""
    head, _, block = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ": " in line)
    http, _, payload = block[: int(headers.get("Content-Length", len(block)))].partition(b"\r\n\r\n")
    sizes = [int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    kind = headers.get("WARC-Type")
    return (
        kind, headers.get("WARC-Record-ID"), headers.get("WARC-Refers-To"), headers.get("WARC-Target-URI"),
        headers.get("WARC-Payload-Digest"), sizes[0] if sizes else len(payload), None if kind == "revisit" else payload,
    )


def read_archives(spark: SparkSession, files: list[tuple[str, int]], folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """One row per record of the files, given as paths in the store of ``folder`` and sizes.

    A file is cut into ranges of ``split_bytes``, each read by a task of its own.
    """
    splits = [(path, start, min(size, start + split_bytes)) for path, size in files for start in range(0, size, split_bytes)]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        schema = pa.schema(
            [("path", pa.string()), ("offset", pa.int64()), *((c, pa.string()) for c in
             ("record_type", "record_id", "refers_to", "target_uri", "payload_digest")), ("payload_bytes", pa.int64()), ("payload", pa.binary())]
        )
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as file:
                    file.seek(start)
                    data = file.read(end - start + len(GZIP_MAGIC) - 1)
                    rows, held = [], 0
                    for at, content in members(data, 0, end - start, lambda: file.read(1 << 20)):
                        rows.append((path, start + at, *parsed(content)))
                        held += len(content)
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    ranges = spark.createDataFrame(splits, "path string, start long, end long")
    return ranges.repartitionByRange(max(1, len(splits)), "path", "start").mapInArrow(read, RECORDS)
