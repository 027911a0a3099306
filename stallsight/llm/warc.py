"""WARC archives of web pages: a writer that stores equal payloads once, and a sequential reader.

Archives hold one gzip member per record.  The reader decompresses a member
piece by piece, frames its block by the declared length and checks the block
against its digest, so its memory does not depend on the size of an archive.

Rows: a null page text is an empty payload, a null address gives a record
without one, and a null identifier comes back as null.  Rows that share an
identifier each have a record.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stallsight.sources.storage import run_folder

READ_BYTES = 1 << 20
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, refers_to_id string, record_type string, url string, "
                 "payload_bytes long, payload_digest string, payload binary")
ARCHIVE_SCHEMA = "path string, records long"


def digest_text(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record_name(identifier: str | None) -> str:
    return f"<urn:page:{quote(identifier or '', safe='')}>"


def identifier_of(name: str | None) -> str | None:
    return unquote(name.removeprefix("<urn:page:").removesuffix(">")) or None if name else None


def gzip_record(row: dict, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit that leaves the payload out."""
    payload, digest = row["payload"] or b"", digest_text(row["sha1"])
    revisit = row["first"] is not None and row["first"] != row["id"]
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
             + (b"" if revisit else payload))
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": record_name(row["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": row["url"] and quote(row["url"], safe="%/:?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{digest_text(hashlib.sha1(block).digest())}",
        "WARC-Refers-To": record_name(row["first"]) if revisit else None,
        "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str, identifier: str = "page_id", url: str = "url",
                   html: str = "html", min_revisit_bytes: int = 0, archive_bytes: int = 1 << 30) -> DataFrame:
    """Write a record per page into archives under ``folder``; returns their paths and record counts.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the smallest identifier keeps the payload and the others refer to
    it.  ``folder`` must be one that all executors reach.  Each attempt of a
    task writes files of its own, and only those of the attempt that counted
    are returned.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select(F.col(identifier).alias("id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.unhex(F.sha1(payload)).alias("sha1"))
    first = rows.groupBy("sha1").agg(F.min("id").cast("string").alias("first"))
    kept = F.when(F.length("payload") >= min_revisit_bytes, F.col("first"))
    todo = rows.join(first, "sha1").select(F.col("id").cast("string").alias("id"), "url", "payload", "sha1",
                                           kept.alias("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, path, count, size = None, "", 0, 0
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None:
                    path, count, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{root}/{path}", compression=None)
                member = gzip_record({n: c[i].as_py() for n, c in zip(batch.schema.names, batch.columns, strict=True)}, date)
                out.write(member)
                count, size = count + 1, size + len(member)
                if size >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"], "records": [count]})

    make_folder(folder)
    return todo.mapInArrow(write, ARCHIVE_SCHEMA).checkpoint()


def make_folder(folder: str) -> None:
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root, recursive=True)


def inflate(stream) -> Iterator[Iterator[bytes]]:
    """The members of a gzip file, each as an iterator over its decompressed pieces."""
    data = stream.read(READ_BYTES)

    def pieces() -> Iterator[bytes]:
        nonlocal data
        unpacker = zlib.decompressobj(wbits=31)
        while True:
            if piece := unpacker.decompress(data, READ_BYTES):
                yield piece
            if unpacker.eof:
                data = unpacker.unused_data or stream.read(READ_BYTES)
                return
            data = unpacker.unconsumed_tail or stream.read(READ_BYTES)
            if not data:
                raise EOFError("the archive ends inside a record")

    while data:
        yield pieces()


def read_record(pieces: Iterator[bytes], with_payload: bool) -> dict:
    """A record from its member's pieces; fails if length or digest don't fit."""
    buffer = b""
    while b"\r\n\r\n" not in buffer:
        buffer += next(pieces)
    top, _, buffer = buffer.partition(b"\r\n\r\n")
    head = dict(line.split(": ", 1) for line in top.decode().split("\r\n")[1:])
    left = int(head["Content-Length"])
    whole, payload, http, kept, length = hashlib.sha1(), hashlib.sha1(), b"", [], None
    while left:
        if not buffer:
            buffer = next(pieces)
        part, buffer = buffer[:left], buffer[left:]
        left -= len(part)
        whole.update(part)
        if length is None:
            http += part
            if b"\r\n\r\n" not in http:
                continue
            http, _, part = http.partition(b"\r\n\r\n")
            length = next(int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        payload.update(part)
        if with_payload:
            kept.append(part)
    for piece in pieces:
        buffer += piece
    if buffer != b"\r\n\r\n":
        raise ValueError(f"record {head['WARC-Record-ID']} is longer or shorter than its Content-Length")
    revisit, digest = head["WARC-Type"] == "revisit", head["WARC-Payload-Digest"].removeprefix("sha1:")
    if (digest_text(whole.digest()) != head["WARC-Block-Digest"].removeprefix("sha1:")
            or not revisit and digest_text(payload.digest()) != digest):
        raise ValueError(f"record {head['WARC-Record-ID']} doesn't match its digest")
    address = head.get("WARC-Target-URI")
    return {"record_id": identifier_of(head["WARC-Record-ID"]), "refers_to_id": identifier_of(head.get("WARC-Refers-To")),
            "record_type": head["WARC-Type"], "url": address, "payload_bytes": length, "payload_digest": digest,
            "payload": b"".join(kept) if with_payload and not revisit else None}


def read_archives(archives: DataFrame, with_payload: bool = True, batch_bytes: int = 16 << 20) -> DataFrame:
    """Every record of the archives listed in column ``path``, an archive being read by one task.

    A revisit has the digest and length of the payload that it refers to, but
    no payload.  A damaged record fails the job and is named in the error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_SCHEMA.split(", ")]
        types = {"payload": pa.binary(), "payload_bytes": pa.int64()}
        schema = pa.schema([(n, types.get(n, pa.string())) for n in names])
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with system.open_input_stream(name, compression=None) as stream:
                    for pieces in inflate(stream):
                        rows.append(read_record(pieces, with_payload))
                        size += 500 + len(rows[-1]["payload"] or b"")
                        if size >= batch_bytes:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, then report from the archives what is stored for each page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    date = spark.sql("SELECT date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    archives = write_archives(pages, run_folder(spark, "warc"), date)
    kind = dict(pages.dtypes)["page_id"]
    return read_archives(archives, with_payload=False).select(
        F.col("record_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_id").cast(kind).alias("refers_to"), "url")
