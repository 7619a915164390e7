"""Landing-zone jobs over the ``raw_files`` table (a binary-file listing) of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.plans import landing as plan
from airledger.schemas import FLIGHT_CSV_HEADER
from airledger.session import fresh_dir
from airledger.sources.tables import read_table


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_files")


def scan_csv_encoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.scan_csv_encoded(_raw(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.preview_rows(_raw(spark, base_dir))


def compact_csv(raw: DataFrame, target: str) -> DataFrame:
    """Combine the plain CSVs into one all-string Parquet dataset at ``target``.

    Fails, writing nothing, if any file's header holds a different set of names; the write uses
    the default save mode, so an existing target also fails the job.
    """
    count, example = plan.header_mismatches(raw).agg(F.count("path"), F.min("path")).first()
    if count:
        raise ValueError(f"{count} flight CSVs have a different set of header names, such as {example}")
    plan.scan_csv_encoded(raw).select(*FLIGHT_CSV_HEADER).write.mode("errorifexists").parquet(target)
    return raw.sparkSession.read.parquet(target)


def compact_csv_folder(spark: SparkSession, base_dir: str) -> DataFrame:
    return compact_csv(_raw(spark, base_dir), fresh_dir(spark, "compact_csv") + "/flights_csv")


def scan_csv_inferred(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first plain flight CSV (by path) read with its header and inferred column types."""
    files = plan.select_files(_raw(spark, base_dir), "landing/csv/", ".csv")
    first = files.select("path").orderBy("path").limit(1)
    text = files.join(first, "path", "left_semi").select(F.decode("content", "ISO-8859-1").alias("t"))
    lines = text.select(F.explode(F.split("t", r"\r?\n")).alias("line")).filter(F.length("line") > 0)
    inferred = spark.read.csv(lines.rdd.map(lambda r: r.line), header=True, inferSchema=True)
    return inferred.select(*[c for c in inferred.columns if not c.startswith("_c")])


def ingest_tarballs(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.ingest_tarballs(_raw(spark, base_dir))


def run_monthly_ingest(spark: SparkSession, base_dir: str, target: str) -> DataFrame:
    """Write the monthly archives' rows as Parquet partitioned by year and month, and read them back.

    The partitions ``year`` and ``month`` are lower-case twins of the data columns ``Year`` and
    ``Month``, which only case-sensitive analysis keeps apart. The work and the result belong to a
    session of their own with that setting, so the caller's session stays as it is.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    rows = plan.ingest_monthly_archives(_raw(session, base_dir))
    rows.write.mode("overwrite").partitionBy("year", "month").parquet(target)
    return session.read.schema(rows.schema).parquet(target).select(*(F.col(c) for c in rows.columns))


def ingest_monthly_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """The typed flight rows of all monthly archives; ``monthly_ingest_report`` lists what is missing."""
    return run_monthly_ingest(spark, base_dir, fresh_dir(spark, "monthly") + "/flights")


def missing_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.missing_months(_raw(spark, base_dir))


def archive_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.archive_members(_raw(spark, base_dir))


def scan_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.scan_rides(_raw(spark, base_dir))


def monthly_ingest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.monthly_ingest_report(_raw(spark, base_dir))
