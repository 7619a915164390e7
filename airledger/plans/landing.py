"""Landing-zone ingest: plain monthly CSVs, monthly zip archives, flight tarballs and ride samples.

Plain files are split and parsed in the JVM. Archives are opened on the executors
(``sources.archives``) and yield raw lines, which then go through the same header binding and
typing as plain files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airledger.plans.rides import rides_from_lines
from airledger.schemas import FLIGHT_CSV_HEADER, FLIGHT_RECORD_FIELDS, FLIGHT_RECORD_COLUMNS
from airledger.sources import archives
from airledger.sources.landing import (
    FLIGHT_CSV_ENCODING,
    bind_by_header,
    file_lines,
    header_names,
    select_files,
    typed_columns,
)

# First and last month of the backfill range.
BACKFILL_START = (1987, 10)
BACKFILL_END = (2024, 12)
# A monthly archive name: year, underscore, month without a leading zero, ".zip".
MONTHLY_ARCHIVE = r"(^|/)landing/monthly/([0-9]{4})_([1-9]|1[0-2])\.zip$"


def plain_csv_lines(raw: DataFrame) -> DataFrame:
    """Data lines of the plain monthly flight CSVs, decoded from Latin-1."""
    files = select_files(raw, "landing/csv/", ".csv")
    return file_lines(files, F.decode(F.col("content"), FLIGHT_CSV_ENCODING), ["path"])


def scan_csv_encoded(raw: DataFrame) -> DataFrame:
    """All 48 header columns of the plain CSVs as unchanged text, plus the source path."""
    bound = bind_by_header(plain_csv_lines(raw), FLIGHT_CSV_HEADER, ["path"])
    return bound.select(*FLIGHT_CSV_HEADER, F.col("path").alias("source_path"))


def preview_rows(raw: DataFrame, rows: int = 5) -> DataFrame:
    """The first ``rows`` data lines of each plain CSV, a few identifying fields as text."""
    names = ["FlightDate", "IATA_CODE_Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest", "CRSDepTime"]
    first = plain_csv_lines(raw).filter(F.col("line_number") <= rows)
    bound = bind_by_header(first, names, ["path", "line_number"])
    return bound.select(F.col("path").alias("source_path"), F.col("line_number").cast("int"), *names)


def header_mismatches(raw: DataFrame) -> DataFrame:
    """Plain CSVs whose header holds a different set of names than the flight report's."""
    files = select_files(raw, "landing/csv/", ".csv")
    headers = files.select(
        "path", header_names(F.get(F.split(F.decode(F.col("content"), FLIGHT_CSV_ENCODING), r"\r?\n", 2), 0)).alias("names")
    )
    expected = F.array_sort(F.array(*[F.lit(n) for n in FLIGHT_CSV_HEADER]))
    return headers.filter(F.array_sort(F.col("names")) != expected)


def typed_flight_rows(bound: DataFrame, extra: list[str]) -> DataFrame:
    """Header-bound text fields converted to the 43 typed flight-record columns."""
    return bound.select(*typed_columns(FLIGHT_RECORD_FIELDS), *extra)


def ingest_tarballs(raw: DataFrame) -> DataFrame:
    """Every CSV member of the tar.gz archives as typed flight rows, with the member name."""
    tars = raw.filter(F.lower(F.col("path")).endswith(".tar.gz"))
    lines = archives.archive_csv_lines(tars, FLIGHT_CSV_ENCODING)
    bound = bind_by_header(lines, FLIGHT_RECORD_COLUMNS, ["member"])
    return typed_flight_rows(bound, [F.col("member").alias("source_member")])


def monthly_archives(raw: DataFrame) -> DataFrame:
    """Monthly zips named within the backfill range, with the year and month of their name."""
    named = raw.select(
        "*",
        F.regexp_extract("path", MONTHLY_ARCHIVE, 2).alias("_y"),
        F.regexp_extract("path", MONTHLY_ARCHIVE, 3).alias("_m"),
    ).filter(F.col("path").rlike(MONTHLY_ARCHIVE))
    ym = F.col("_y").cast("int") * 100 + F.col("_m").cast("int")
    lo, hi = BACKFILL_START[0] * 100 + BACKFILL_START[1], BACKFILL_END[0] * 100 + BACKFILL_END[1]
    return named.filter(ym.between(lo, hi)).select(
        "path", "content", F.col("_y").cast("int").alias("year"), F.col("_m").cast("int").alias("month")
    )


def ingest_monthly_archives(raw: DataFrame) -> DataFrame:
    """CSV members of the monthly zips as typed flight rows labelled by the archive's month."""
    lines = archives.archive_csv_lines(monthly_archives(raw), FLIGHT_CSV_ENCODING)
    labelled = lines.select(
        "*",
        F.regexp_extract("path", MONTHLY_ARCHIVE, 2).cast("int").alias("_archive_year"),
        F.regexp_extract("path", MONTHLY_ARCHIVE, 3).cast("int").alias("_archive_month"),
    )
    bound = bind_by_header(labelled, FLIGHT_RECORD_COLUMNS, ["_archive_year", "_archive_month"])
    # The labels are lower-case twins of the Year and Month columns; they keep private names
    # until this last projection so that name resolution never sees both.
    return typed_flight_rows(bound, [F.col("_archive_year").alias("year"), F.col("_archive_month").alias("month")])


def archive_files(raw: DataFrame) -> DataFrame:
    return raw.filter(F.lower(F.col("path")).endswith(".zip") | F.lower(F.col("path")).endswith(".tar.gz"))


def archive_members(raw: DataFrame) -> DataFrame:
    """Every member of every zip and tar.gz archive; one NULL row for an archive that will not open."""
    return archives.archive_inventory(archive_files(raw))


def backfill_months(spark) -> DataFrame:
    """Every (year, month) of the backfill range."""
    start = f"{BACKFILL_START[0]:04d}-{BACKFILL_START[1]:02d}-01"
    end = f"{BACKFILL_END[0]:04d}-{BACKFILL_END[1]:02d}-01"
    months = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("d")
    )
    return months.select(F.year("d").alias("year"), F.month("d").alias("month"))


def missing_months(raw: DataFrame) -> DataFrame:
    """Months of the range with no monthly zip that opens and holds at least one CSV member."""
    zips = monthly_archives(raw)
    usable = (
        archives.archive_inventory(zips)
        .filter(F.col("selected"))
        .select("path")
        .distinct()
        .join(zips.select("path", "year", "month"), "path")
        .select("year", "month")
        .distinct()
    )
    return backfill_months(raw.sparkSession).join(usable, ["year", "month"], "left_anti")


def scan_rides(raw: DataFrame) -> DataFrame:
    """The ride sample CSVs (UTF-8, header skipped) typed by position."""
    files = select_files(raw, "landing/rides/", ".csv")
    lines = file_lines(files, F.col("content").cast("string"), [])
    return rides_from_lines(lines)


def monthly_ingest_report(raw: DataFrame) -> DataFrame:
    """What a landing run could not load, as one table (kind, path, year, month, member, lines_read):
    archives that would not open, CSV members that break off, with the data lines before that, and
    backfill months with no usable monthly archive."""
    unopened = archive_members(raw).filter(F.col("member").isNull()).select(F.lit("unopened_archive").alias("kind"), "path")
    damaged = archives.damaged_members(archive_files(raw)).select(F.lit("damaged_member").alias("kind"), "*")
    missing = missing_months(raw).select(F.lit("missing_month").alias("kind"), "year", "month")
    found = unopened.unionByName(damaged, True).unionByName(missing, True)
    return found.select("kind", "path", "year", "month", "member", "lines_read")
