"""Write web pages as a deduplicated WARC archive and read it back.

Only headers (page id, payload digest, size) are shuffled to find, for each
payload, the page with the smallest id.  That page's record is the response;
pages with the same payload become revisit records, which hold the HTTP
headers and point to the response.  Every record gets fresh headers.

A null payload counts as empty.  Payloads of fewer than ``min_bytes`` bytes
are never revisits.  Repeated rows of one page are written each; those of the
response's own page are responses as well.  Pages without an id can't be
referred to: they are revisits if another page has their payload, else responses.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.files import new_file, open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "path string, records long, bytes long"
_RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``sha1``, ``refers_to`` and ``refers_to_url`` (both null for responses) to pages (page_id, url, html)."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digested = pages.withColumn("sha1", F.sha1(F.encode("html", "UTF-8")))
    headers = digested.select("page_id", "url", "sha1", F.octet_length("html").alias("size"))
    originals = (
        headers.filter(F.col("size") >= min_bytes)
        .groupBy("sha1")
        .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1 and original is not null")
    )
    # Only copies need an entry, each page and payload once.
    revisits = (
        headers.join(originals, "sha1")
        .filter(~F.col("page_id").eqNullSafe(F.col("original.page_id")))
        .groupBy(F.col("page_id").alias("id"), F.col("sha1").alias("payload"))
        .agg(F.first("original").alias("original"))
    )
    return (
        digested.join(revisits, F.col("page_id").eqNullSafe(F.col("id")) & (F.col("sha1") == F.col("payload")), "left")
        .withColumns({"refers_to": F.col("original.page_id"), "refers_to_url": F.col("original.url")})
        .drop("id", "payload", "original")
    )


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<urn:uuid:{uuid.uuid4()}>"


def _clean(value: str) -> str:
    return " ".join(value.split())


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write the pages as gzipped WARC files in ``folder``; returns the manifest (path, records, bytes).

    Readers must take the files from the manifest, written once by the caller:
    a task attempt that was lost may leave a file that isn't in it.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        batches = (b for b in batches if len(b))
        first = next(batches, None)
        if first is None:
            return
        records = size = 0
        with new_file(folder, ".warc.gz") as (path, out):
            batch = first
            while batch is not None:
                for page_id, url, html, sha1, refers_to, refers_url in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "html", "sha1", "refers_to", "refers_to_url"))):
                    payload = html.encode()
                    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                    revisit = refers_to is not None
                    block = http if revisit else http + payload
                    head = [
                        "WARC/1.1",
                        f"WARC-Type: {'revisit' if revisit else 'response'}",
                        f"WARC-Record-ID: {_record_id(page_id)}",
                        f"WARC-Date: {date}",
                        "Content-Type: application/http;msgtype=response",
                        f"Content-Length: {len(block)}",
                        f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
                        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
                    ]
                    head += [f"WARC-Target-URI: {_clean(url)}"] if url else []
                    if revisit:
                        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(refers_to)}"]
                        head += [f"WARC-Refers-To-Target-URI: {_clean(refers_url)}"] if refers_url else []
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)  # each record is a gzip member
                    data = packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()
                    out.write(data)
                    records, size = records + 1, size + len(data)
                batch = next(batches, None)
        yield pa.RecordBatch.from_pylist([{"path": path, "records": records, "bytes": size}])

    columns = ["page_id", "url", "html", "sha1", "refers_to", "refers_to_url"]
    return resolve_revisits(pages, min_bytes).select(*columns).mapInArrow(write, _MANIFEST)


def _members(file, size: int = 1 << 20) -> Iterator[bytes]:
    """The unpacked gzip members of a file, one at a time."""
    data = b""
    while True:
        unpack, parts = zlib.decompressobj(31), []
        while not unpack.eof:
            data = data or file.read(size)
            if not data:
                return
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
        yield b"".join(parts)


def _page_number(record_id: str | None) -> int | None:
    kind, _, number = (record_id or "").strip("<>").rpartition(":")
    return int(number) if kind == "urn:page" else None


def parse_record(record: bytes) -> dict:
    """One record as a row of ``read_archive``."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {
        "page_id": _page_number(fields["WARC-Record-ID"]),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "payload_bytes": length,
        "payload_digest": digest,
        "refers_to": _page_number(fields.get("WARC-Refers-To")),
        "payload": None if revisit else payload,
    }


def read_archive(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of the files that ``manifest`` names, checked against their digests.

    Without ``payloads``, the column ``payload`` is null.
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows, held = [], 0
                with open_file(path) as file:
                    for member in _members(file):
                        rows.append(parse_record(member))
                        if payloads:
                            held += len(member)
                        else:
                            rows[-1]["payload"] = None
                        if held > 8 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A file is a task's work, so the paths are dealt out singly.
    files = manifest.select("path")
    return files.repartition(max(1, manifest.count())).mapInArrow(read, _RECORDS)
