"""Writes pages as WARC archives and reads archives back, past damaged parts.

Each record is a gzip member of its own. The reader checks every record's framing, length and
digest. Where a check fails it searches for the next member or version line, goes on from there and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.llm.stored import saved, shared_folder

_BLOCK = 1 << 16
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_READ = "archive string, at long, size long, kind string, page_id long, refers_to long, digest string, payload binary"


class Record(NamedTuple):
    """A record, or a gap of damaged bytes, whose headers are empty."""

    at: int
    size: int
    headers: dict[str, str]
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit names the record with its payload and carries none."""
    body = payload if refers_to is None else b""
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank"), "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head.encode() + body + b"\r\n\r\n") + pack.flush()


def _member(source: BinaryIO, at: int) -> tuple[bytes, int]:
    """The content of the gzip member or plain record at a place, and where it ends."""
    source.seek(at)
    block = source.read(_BLOCK)
    if block.startswith(b"WARC/"):
        while b"\r\n\r\n" not in block and (more := source.read(_BLOCK)):
            block += more
        head = block.index(b"\r\n\r\n") + 4
        size = head + int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", block[:head])[1]) + 4
        block += source.read(max(0, size - len(block)))
        return block[:size], at + size
    unpack, parts, end = zlib.decompressobj(31), [], at
    while block:
        parts.append(unpack.decompress(block))
        end += len(block)
        if unpack.eof:
            return b"".join(parts), end - len(unpack.unused_data)
        block = source.read(_BLOCK)
    raise ValueError("the member is cut off")


def _parsed(content: bytes) -> tuple[dict[str, str], bytes]:
    head, mark, rest = content.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not mark or not lines[0].startswith("WARC/1."):
        raise ValueError("no version line")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    size = int(headers["content-length"])
    if size < 0 or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError("wrong length")
    known = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") != "revisit" and known.startswith("sha1:") and known[5:] != digest(rest[:size]):
        raise ValueError("wrong digest")
    return headers, rest[:size]


def _next_start(source: BinaryIO, at: int) -> int | None:
    """Where the next member or version line may begin, from a place on."""
    source.seek(at)
    held = b""
    while block := source.read(_BLOCK):
        held += block
        if found := _START.search(held):
            return at + found.start()
        at, held = at + max(0, len(held) - 9), held[-9:]
    return None


def read_records(source: BinaryIO, size: int) -> Iterator[Record]:
    """All sound records of an archive in order, and a gap for each stretch of damaged bytes."""
    at, gap = 0, None
    while at is not None and at < size:
        try:
            content, end = _member(source, at)
            headers, payload = _parsed(content)
        except (ValueError, KeyError, TypeError, zlib.error):
            gap = at if gap is None else gap
            at = _next_start(source, at + 1)
            continue
        if gap is not None:
            yield Record(gap, at - gap, {}, b"")
            gap = None
        yield Record(at, end - at, headers, payload)
        at = end
    if gap is not None:
        yield Record(gap, size - gap, {}, b"")


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for each page into archives below ``folder`` and return their paths.

    Of pages with equal payloads of at least ``least_bytes`` the largest id is a response and the
    others revisit it; all others are responses. A null html is an empty payload. Pages need an id;
    rows without one are left out. An archive's name holds its task's attempt, so a repeated task
    never writes into another's file; only paths that are returned count.
    """
    html = pages.where("page_id is not null").select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("sha", F.sha1("payload"))
    first = html.where(F.octet_length("payload") >= least_bytes).groupBy("sha").agg(F.max("page_id").alias("first"))
    typed = html.join(first, "sha", "left").select("page_id", "url", "payload", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    def write(batches):
        from uuid import uuid4

        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root)
        name, count = f"{uuid4().hex}.warc.gz", 0
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for b in batches:
                for page, url, payload, refers_to in zip(*(c.to_pylist() for c in b.columns), strict=True):
                    out.write(record(page, url, payload, refers_to))
                    count += 1
        if count:
            yield pa.record_batch([pa.array([f"{folder}/{name}"])], ["archive"])

    return typed.mapInArrow(write, "archive string")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record and each gap of the archives; a gap has kind ``gap`` and no payload."""

    def read(batches):
        number = lambda text: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", text or "")) else None
        for b in batches:
            for archive in b.column(0).to_pylist():
                files, path = fs.FileSystem.from_uri(archive)
                rows, held = [], 0
                with files.open_input_file(path) as source:
                    for r in read_records(source, source.size()):
                        h = r.headers
                        rows.append((archive, r.at, r.size, h.get("warc-type", "gap"), number(h.get("warc-record-id")), number(h.get("warc-refers-to")), h.get("warc-payload-digest", "").removeprefix("sha1:") or None, r.payload))
                        held += len(r.payload)
                        if held > 1 << 22:
                            yield _batch(rows)
                            rows, held = [], 0
                yield _batch(rows)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, _READ)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = ["archive", "at", "size", "kind", "page_id", "refers_to", "digest", "payload"]
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written as archives and read back: payload size and digest, and what a revisit refers to."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    folder = shared_folder(pages)
    folder = folder if ":" in folder else f"file://{folder}"
    records = read_archives(saved(write_archives(pages, folder))).where("kind != 'gap'")
    records = saved(records.select("page_id", "kind", "refers_to", "digest", F.octet_length("payload").cast("long").alias("size")))
    first = records.where("kind = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("first_size"))
    size = F.when(F.col("kind") == "revisit", F.col("first_size")).otherwise(F.col("size"))
    return records.join(first, "refers_to", "left").select("page_id", size.alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), "refers_to")
