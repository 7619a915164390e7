"""Archives (zip, tar.gz) opened on the executors, streamed member by member in bounded batches.

Nothing is extracted to disk: each task opens its archives from the bytes in its rows (or by
path on a shared filesystem when no bytes are given) and yields Arrow batches of at most
``batch_rows`` lines. Decompression is the only Python work; CSV parsing and typing happen in
the JVM on the lines this yields. One archive is one task, since gzip cannot be split.
"""

from __future__ import annotations

import io
import lzma
import shutil
import tarfile
import zipfile
import zlib

import pandas as pd
from pyspark.sql import DataFrame

MEMBER_SCHEMA = "path string, member string, is_dir boolean, size bigint, selected boolean"
LINE_SCHEMA = "path string, member string, header string, line_number int, line string"
DAMAGED_SCHEMA = "path string, member string, lines_read bigint"
# What reading a damaged, encrypted or unsupported member raises.
_DAMAGE = (OSError, EOFError, RuntimeError, zlib.error, lzma.LZMAError, tarfile.TarError, zipfile.BadZipFile)


def _is_csv(name: str) -> bool:
    return name.lower().endswith(".csv")


def _open(path: str, content: bytes | None):
    """An opened archive: ('zip', ZipFile) or ('tar', TarFile); raises when it cannot be opened."""
    data = io.BytesIO(content) if content is not None else open(path.removeprefix("file:"), "rb")
    if path.lower().endswith(".zip"):
        return "zip", zipfile.ZipFile(data)
    return "tar", tarfile.open(fileobj=data, mode="r:*")


def _members(kind: str, archive):
    """(name, is_dir, size, reader) for every entry; reader() opens a regular file's bytes."""
    if kind == "zip":
        for info in archive.infolist():
            yield info.filename, info.is_dir(), 0 if info.is_dir() else info.file_size, (lambda i=info: archive.open(i))
    else:
        for info in archive:
            regular = info.isfile()
            yield info.name, info.isdir(), info.size if regular else 0, (
                (lambda i=info: archive.extractfile(i)) if regular else None
            )


def _read(reader) -> tuple[io.BytesIO, bool]:
    """A member's bytes as far as they can be read, and whether that is all of them.

    Only the end of a member tells whether it is sound, so it is held in memory until then.
    """
    data = io.BytesIO()
    try:
        with reader() as member:
            shutil.copyfileobj(member, data, 1 << 20)
        whole = True
    except _DAMAGE:
        whole = False
    data.seek(0)
    return data, whole


def inventory_partition(batches):
    """mapInPandas body: one row per member of every archive, or one NULL row if it will not open."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                kind, archive = _open(path, content)
                rows = [
                    (path, name, bool(is_dir), int(size), (not is_dir) and _is_csv(name) and reader is not None)
                    for name, is_dir, size, reader in _members(kind, archive)
                ]
            except Exception:
                rows = [(path, None, None, None, False)]
            out.extend(rows)
        yield pd.DataFrame(out, columns=["path", "member", "is_dir", "size", "selected"])


def lines_partition(encoding: str, batch_rows: int):
    """mapInPandas body factory: data lines of every CSV member, in batches of ``batch_rows``."""

    cols = ["path", "member", "header", "line_number", "line"]

    def run(batches):
        buf = []
        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                try:
                    kind, archive = _open(path, content)
                    members = [(n, r) for n, d, _, r in _members(kind, archive) if not d and r is not None and _is_csv(n)]
                except Exception:
                    continue
                for name, reader in members:
                    data, whole = _read(reader)
                    if not whole:
                        continue
                    with io.TextIOWrapper(data, encoding=encoding, newline="") as text:
                        header = None
                        number = 0
                        for raw in text:
                            line = raw.rstrip("\r\n")
                            if header is None:
                                header = line
                                continue
                            if not line:
                                continue
                            number += 1
                            buf.append((path, name, header, number, line))
                            if len(buf) >= batch_rows:
                                yield pd.DataFrame(buf, columns=cols)
                                buf = []
        if buf:
            yield pd.DataFrame(buf, columns=cols)

    return run


def damaged_partition(batches):
    """mapInPandas body: one row for each CSV member that breaks off, with the data lines before that."""
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                kind, archive = _open(path, content)
                members = [(n, r) for n, d, _, r in _members(kind, archive) if not d and r is not None and _is_csv(n)]
            except Exception:
                continue
            for name, reader in members:
                data, whole = _read(reader)
                if not whole:
                    out.append((path, name, max(0, data.getvalue().count(b"\n") - 1)))
        yield pd.DataFrame(out, columns=["path", "member", "lines_read"])


def _spread(files: DataFrame) -> DataFrame:
    """One archive per task where possible: hash-partition the (few, large) archive rows by path."""
    n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "content").repartition(n, "path")


def archive_inventory(files: DataFrame) -> DataFrame:
    return _spread(files).mapInPandas(inventory_partition, MEMBER_SCHEMA)


def archive_csv_lines(files: DataFrame, encoding: str = "ISO-8859-1", batch_rows: int = 10_000) -> DataFrame:
    return _spread(files).mapInPandas(lines_partition(encoding, batch_rows), LINE_SCHEMA)


def damaged_members(files: DataFrame) -> DataFrame:
    """CSV members that cannot be read to their end, none of whose lines ``archive_csv_lines`` gives."""
    return _spread(files).mapInPandas(damaged_partition, DAMAGED_SCHEMA)
