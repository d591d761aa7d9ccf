"""WARC archives of web pages: written as one gzip stream per file, then
normalised to one gzip member per record with a sidecar index of offsets.

Tasks write through pyarrow's file systems into a folder that all machines
share. A task that runs twice writes two files; only those that a finished
task reported are read, so lost executors leave no trace in the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.staging import stage, text_session
from candela.session import run_dir

READ_BYTES = 1 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVES = "archive string, n_records bigint"
NORMALISED = "archive string, index string, n_records bigint"
RECORDS = """page_id bigint, url string, record_type string, refers_to bigint,
             payload_digest string, payload_bytes bigint, payload binary"""


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file given as Spark gives it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(uri)


def mark_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """page_id, url, html, record_type and refers_to.

    Of pages with equal payloads of at least least_bytes bytes, the one with
    the smallest page_id is the response and the others revisit it; smaller
    payloads are all responses. The payload is the html in UTF-8, null as
    empty. Rows that repeat the response's page_id are responses too, and so
    are rows whose equals all lack a page_id."""
    body = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.when(F.octet_length(body) >= least_bytes, F.sha2(body, 256)).alias("_payload"))
    first = keyed.where(F.col("_payload").isNotNull()).groupBy("_payload").agg(F.min("page_id").alias("_first"))
    revisits = F.coalesce(~F.col("_first").eqNullSafe(F.col("page_id")) & F.col("_first").isNotNull(), F.lit(False))
    return keyed.join(first, "_payload", "left").select(
        "page_id",
        "url",
        "html",
        F.when(revisits, "revisit").otherwise("response").alias("record_type"),
        F.when(revisits, F.col("_first")).alias("refers_to"),
    )


def record_bytes(page_id: int | None, url: str | None, html: str | None, record_type: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record. A revisit holds the HTTP header only, whose
    Content-Length is that of the full payload."""
    payload = (html or "").encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    if record_type == "response":
        block += payload
    name = f"page:{page_id}" if page_id is not None else f"uuid:{uuid.uuid4()}"
    fields = [
        ("WARC-Type", record_type),
        ("WARC-Record-ID", f"<urn:{name}>"),
        ("WARC-Target-URI", url and " ".join(url.split())),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("WARC-Profile", REVISIT_PROFILE if record_type == "revisit" else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if refers_to is not None else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write each partition as one WARC file that is a single gzip stream, as
    simple crawlers leave them. Returns the files."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_store(folder)
        store.create_dir(at)
        path, count = posixpath.join(at, f"{uuid.uuid4().hex}.warc.gz"), 0
        with store.open_output_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw, mode="wb", compresslevel=4) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(record_bytes(**row))
                    count += 1
        if count:
            yield pa.RecordBatch.from_pydict({"archive": [posixpath.join(folder, posixpath.basename(path))], "n_records": [count]})

    return records.select("page_id", "url", "html", "record_type", "refers_to").mapInArrow(write, ARCHIVES)


class InflatedStream:
    """Read a gzip file of one or many members as it inflates, holding about
    one read at a time."""

    def __init__(self, raw: BinaryIO) -> None:
        self.raw, self.gunzip, self.held = raw, zlib.decompressobj(31), b""

    def _more(self) -> bool:
        packed = self.gunzip.unconsumed_tail or self.gunzip.unused_data or self.raw.read(READ_BYTES)
        if not packed:
            return False
        if self.gunzip.eof:
            self.gunzip = zlib.decompressobj(31)
        self.held += self.gunzip.decompress(packed, READ_BYTES)
        return True

    def take(self, n: int) -> bytes:
        parts, left = [], n
        while left:
            if not self.held and not self._more():
                raise EOFError("the archive ends inside a record")
            part, self.held = self.held[:left], self.held[left:]
            parts.append(part)
            left -= len(part)
        return b"".join(parts)

    def take_head(self) -> bytes:
        """Up to and with the next empty line; nothing at the end of the file."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self._more():
                if self.held.strip():
                    raise EOFError("the archive ends inside a header")
                return b""
        return self.take(end + 4)


def parse_head(head: bytes) -> dict[str, str]:
    lines = head.decode().strip().split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}


def read_stream(raw: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields and all bytes of each record of a gzipped WARC file."""
    stream = InflatedStream(raw)
    while head := stream.take_head():
        fields = parse_head(head)
        yield fields, head + stream.take(int(fields["content-length"]) + 4)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite WARC files so that each record is a gzip member of its own.

    Every file is inflated once from start to end, record by record. Beside
    the new file goes its index: a line of JSON for each record with its
    offset, length, id and target, by which a reader fetches one record
    without the rest. Returns the new files and their indexes."""

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_store(folder)
        store.create_dir(at)
        for source in (s for batch in batches for s in batch.column(0).to_pylist()):
            name, offset, count = uuid.uuid4().hex, 0, 0
            source_store, path = open_store(source)
            new, index = f"{name}.warc.gz", f"{name}.index.jsonl"
            with (
                source_store.open_input_stream(path, compression=None) as raw,
                store.open_output_stream(posixpath.join(at, new), compression=None) as out,
                store.open_output_stream(posixpath.join(at, index)) as lines,
            ):
                for fields, record in read_stream(raw):
                    member = gzip.compress(record, 4, mtime=0)
                    out.write(member)
                    entry = {"offset": offset, "length": len(member), "id": fields["warc-record-id"], "uri": fields.get("warc-target-uri")}
                    lines.write(json.dumps(entry).encode() + b"\n")
                    offset += len(member)
                    count += 1
            yield pa.RecordBatch.from_pydict(
                {"archive": [posixpath.join(folder, new)], "index": [posixpath.join(folder, index)], "n_records": [count]}
            )

    return archives.select("archive").mapInArrow(rewrite, NORMALISED)


def _page_number(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn.startswith("<urn:page:") else None


def read_record(member: bytes) -> dict:
    """A record from its gzip member. Raises ValueError if a response's
    payload does not have the digest that its header states."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = parse_head(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    digest = fields["warc-payload-digest"].removeprefix("sha1:")
    response = fields["warc-type"] == "response"
    if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['warc-record-id']}: the payload does not match its digest")
    return {
        "page_id": _page_number(fields["warc-record-id"]),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": _page_number(fields.get("warc-refers-to")),
        "payload_digest": digest,
        "payload_bytes": int(parse_head(http)["content-length"]),
        "payload": payload if response else None,
    }


def read_archives(normalised: DataFrame) -> DataFrame:
    """Every record of normalised archives, fetched by the index."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive, index in (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            store, path = open_store(archive)
            index_store, index_path = open_store(index)
            rows, held = [], 0
            with store.open_input_file(path) as f, index_store.open_input_stream(index_path) as lines:
                for line in io.BufferedReader(lines):
                    entry = json.loads(line)
                    rows.append(read_record(f.read_at(entry["length"], entry["offset"])))
                    held += entry["length"]
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    return normalised.select("archive", "index").mapInArrow(read, RECORDS)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages (page_id, url, html) as archives in the shared folder,
    normalise them and return the normalised files."""
    spark = text_session(pages)
    written = stage(write_archives(mark_revisits(pages), run_dir(spark, "warc-streams")), "warc-stream-list")
    spread = written.repartition(max(1, written.count()))
    return stage(normalise_archives(spread, run_dir(spark, "warc")), "warc-list")
