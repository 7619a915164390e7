"""Landing-zone ingest against a brute-force reading of the same files with Python's own readers."""

import csv
import datetime as dt
import io
import re
import tarfile
import zipfile

import pyarrow.parquet as pq
import pytest

from airledger.jobs import landing
from airledger.plans.landing import MONTHLY_ARCHIVE
from airledger.schemas import FLIGHT_CSV_HEADER, FLIGHT_RECORD_FIELDS
from tests.oracle import normalize


def _raw(base):
    return pq.read_table(f"{base}/raw_files.parquet").to_pylist()


def _csv_rows(data: bytes):
    """(header, data rows) of a Latin-1 flight CSV; empty fields None; trailing empty field ignored."""
    rows = [r for r in csv.reader(io.StringIO(data.decode("latin-1"))) if r]
    header = rows[0]
    out = []
    for r in rows[1:]:
        out.append({h: (v if v != "" else None) for h, v in zip(header, r) if h})
    return [h for h in header if h], out


def _typed(record):
    out = []
    for name, dtype in FLIGHT_RECORD_FIELDS:
        v = record.get(name)
        t = dtype.simpleString()
        if v is None or t == "string":
            out.append(v)
            continue
        try:
            out.append(int(v.strip()) if t == "int" else float(v.strip()) if t == "double" else dt.date.fromisoformat(v.strip()))
        except ValueError:
            out.append(None)
    return out


def _members(path, content):
    if path.lower().endswith(".zip"):
        z = zipfile.ZipFile(io.BytesIO(content))
        return [(i.filename, i.is_dir(), 0 if i.is_dir() else i.file_size, (lambda i=i: z.read(i))) for i in z.infolist()]
    t = tarfile.open(fileobj=io.BytesIO(content), mode="r:*")
    return [(m.name, m.isdir(), m.size if m.isfile() else 0, (lambda m=m: t.extractfile(m).read()) if m.isfile() else None) for m in t.getmembers()]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_csv_encoded_and_preview(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    want, preview = [], []
    for row in _raw(base):
        if "landing/csv/" in row["path"] and row["path"].lower().endswith(".csv"):
            _, records = _csv_rows(row["content"])
            want += [tuple(r.get(h) for h in FLIGHT_CSV_HEADER) + (row["path"],) for r in records]
            preview += [
                (row["path"], i + 1) + tuple(r.get(h) for h in ["FlightDate", "IATA_CODE_Reporting_Airline",
                 "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime"])
                for i, r in enumerate(records[:5])
            ]
    assert normalize([tuple(r) for r in landing.scan_csv_encoded(spark, base).collect()]) == normalize(want)
    assert normalize([tuple(r) for r in landing.preview_rows(spark, base).collect()]) == normalize(preview)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_archives_match_python_readers(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    members, tar_rows, month_rows, present = [], [], [], set()
    for row in _raw(base):
        path = row["path"]
        low = path.lower()
        if not (low.endswith(".zip") or low.endswith(".tar.gz")):
            continue
        try:
            listing = _members(path, row["content"])
        except Exception:
            members.append((path, None, None, None, False))
            continue
        for name, is_dir, size, read in listing:
            members.append((path, name, is_dir, size, (not is_dir) and name.lower().endswith(".csv") and read is not None))
        m = re.search(MONTHLY_ARCHIVE, path)
        in_range = m and (198710 <= int(m.group(2)) * 100 + int(m.group(3)) <= 202412)
        for name, is_dir, _, read in listing:
            if is_dir or read is None or not name.lower().endswith(".csv"):
                continue
            _, records = _csv_rows(read())
            if low.endswith(".tar.gz"):
                tar_rows += [tuple(_typed(r)) + (name,) for r in records]
            elif in_range:
                present.add((int(m.group(2)), int(m.group(3))))
                month_rows += [tuple(_typed(r)) + (int(m.group(2)), int(m.group(3))) for r in records]
    assert normalize([tuple(r) for r in landing.archive_members(spark, base).collect()]) == normalize(members)
    assert normalize([tuple(r) for r in landing.ingest_tarballs(spark, base).collect()]) == normalize(tar_rows)
    assert normalize([tuple(r) for r in landing.ingest_monthly_archives(spark, base).collect()]) == normalize(month_rows)
    months = [(y, m) for y in range(1987, 2025) for m in range(1, 13) if 198710 <= y * 100 + m <= 202412]
    assert len(months) == 447
    missing = sorted(tuple(r) for r in landing.missing_months(spark, base).collect())
    assert missing == sorted(set(months) - present)
    report = landing.monthly_ingest_report(spark, base).collect()
    unopened = sorted(m[0] for m in members if m[1] is None)
    assert sorted(r["path"] for r in report if r["kind"] == "unopened_archive") == unopened
    assert sorted((r["year"], r["month"]) for r in report if r["kind"] == "missing_month") == missing


def test_compact_refuses_existing_target_and_foreign_headers(spark, sf001, tmp_path):
    raw = spark.read.parquet(f"{sf001}/raw_files.parquet")
    target = str(tmp_path / "compact")
    out = landing.compact_csv(raw, target)
    assert out.count() == landing.scan_csv_encoded(spark, sf001).count()
    with pytest.raises(Exception):
        landing.compact_csv(raw, target)
    from pyspark.sql import functions as F

    renamed = raw.withColumn(
        "content",
        F.when(F.col("path").contains("landing/csv/"), F.encode(F.regexp_replace(F.decode("content", "ISO-8859-1"), '"Tail_Number"', '"TailNo"'), "ISO-8859-1")).otherwise(F.col("content")),
    )
    with pytest.raises(ValueError):
        landing.compact_csv(renamed, str(tmp_path / "other"))
    assert not (tmp_path / "other").exists()


def test_csv_lines_of_any_width_quoting_and_blank_lines(spark):
    from pyspark.sql import functions as F

    from airledger.sources.landing import bind_by_header, file_lines

    # made-up file: 150 columns, doubled quotes around a comma, a field that ends in a backslash, blank lines
    names = [f"n{i}" for i in range(150)]
    first = ["1"] * 148 + ['"a ""x"" b, c"', "last"]
    second = ['"ends in \\"', "next"] + ["2"] * 147 + ["end"]
    text = "\n".join([",".join(names), "", ",".join(first), "", ",".join(second), ""])
    lines = file_lines(spark.createDataFrame([(text,)], "t string"), F.col("t"), [])
    rows = bind_by_header(lines, ["n0", "n1", "n148", "n149"], ["line_number"]).orderBy("line_number").collect()
    assert [tuple(r) for r in rows] == [(1, "1", "1", 'a "x" b, c', "last"), (2, "ends in \\", "next", "2", "end")]


def test_monthly_rows_can_be_written(spark, sf001, tmp_path):
    rows = landing.ingest_monthly_archives(spark, sf001)
    rows.write.parquet(str(tmp_path / "rows"))
    assert {"Year", "year", "Month", "month"} <= set(rows.columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_a_damaged_member_gives_no_rows_and_is_reported(spark):
    from airledger.plans import landing as plan
    from airledger.sources.archives import archive_csv_lines

    # made-up archive: one sound member, and one whose compressed bytes are overwritten in the middle
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("sound.csv", "Year,Month\n2001,3\n")
        z.writestr("broken.csv", "Year,Month\n" + "".join(f"{i * 7919 % 100003},{i}\n" for i in range(50_000)))
    content = bytearray(packed.getvalue())
    middle = len(content) // 2
    content[middle : middle + 64] = bytes(64)
    raw = spark.createDataFrame([("/landing/monthly/2001_3.zip", bytes(content))], "path string, content binary")
    assert [r.member for r in archive_csv_lines(raw).collect()] == ["sound.csv"]
    damaged = plan.monthly_ingest_report(raw).filter("kind = 'damaged_member'").collect()
    assert [r.member for r in damaged] == ["broken.csv"] and 0 <= damaged[0].lines_read <= 50_000


def test_quoted_empty_fields_are_null_when_typed(spark):
    from pyspark.sql import types as T

    from airledger.sources.landing import bind_by_header, typed_columns

    lines = spark.createDataFrame([('"a","b","c"', '"",,"x"')], "header string, line string")
    bound = bind_by_header(lines, ["a", "b", "c"], [])
    assert tuple(bound.first()) == ("", None, "x")
    assert tuple(bound.select(*typed_columns([(n, T.StringType()) for n in "abc"])).first()) == (None, None, "x")
