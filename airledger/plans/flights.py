"""Flight-record cleaning: declared rules over the monthly report, cleaned rows and quarantine.

The cleaner keeps repeated rows (a re-delivered file stays visible to the counts); the star
schema deduplicates later, where it needs distinct rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from airledger.operators.rules import Rule, all_pass, not_null_all, quarantine
from airledger.schemas import (
    CLEAN_FLIGHT_COLUMNS,
    FLIGHT_RECORD_COLUMNS,
    FLIGHT_RECORD_SCHEMA,
    REQUIRED_FLIGHT_COLUMNS,
)
from airledger.sources.tables import table_path

# Cancellation codes a cancelled flight may carry.
VALID_CANCELLATION_CODES = ["A", "B", "C", "D"]
# Rows that one task counts when whole rows are compared, about.
ROWS_A_TASK = 500_000


def flight_rules() -> list[Rule]:
    """The cleaning rules in the order a rejected row reports them."""
    cancelled, diverted = F.col("Cancelled"), F.col("Diverted")
    return [
        Rule("missing_required", not_null_all(REQUIRED_FLIGHT_COLUMNS)),
        Rule("bad_flag", cancelled.isin(0.0, 1.0) & diverted.isin(0.0, 1.0)),
        Rule("missing_times", (cancelled == 1.0) | (F.col("DepTime").isNotNull() & F.col("ArrTime").isNotNull())),
    ]


def normalized_cancellation_code():
    """The code only when the flight is cancelled and the code is A to D; otherwise NULL."""
    code = F.col("CancellationCode")
    return F.when((F.col("Cancelled") == 1.0) & code.isin(*VALID_CANCELLATION_CODES), code).otherwise(
        F.lit(None).cast("string")
    )


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a flight-record Parquet dataset with the declared 43-column schema."""
    return spark.read.schema(FLIGHT_RECORD_SCHEMA).parquet(path).select(*FLIGHT_RECORD_COLUMNS)


def clean_flights(raw: DataFrame) -> DataFrame:
    """Keep rows passing every rule, project the 38 kept columns and normalize the code.

    One filter and one projection; no shuffle. Repeated rows stay repeated. Running it on its
    own output changes nothing.
    """
    return raw.filter(all_pass(flight_rules())).select(
        *[normalized_cancellation_code().alias(c) if c == "CancellationCode" else F.col(c) for c in CLEAN_FLIGHT_COLUMNS]
    )


def flight_rejections(raw: DataFrame) -> DataFrame:
    """Rows the cleaner drops, all input columns unchanged, plus the first rule each breaks."""
    return quarantine(raw.select(*FLIGHT_RECORD_COLUMNS), flight_rules())


def operated(cleaned: DataFrame) -> DataFrame:
    """Flights that neither were cancelled nor diverted."""
    return cleaned.filter((F.col("Cancelled") == 0.0) & (F.col("Diverted") == 0.0))


def cancelled(cleaned: DataFrame) -> DataFrame:
    return cleaned.filter(F.col("Cancelled") == 1.0)


@dataclass
class CleanRun:
    """Outcome of a cleaning run: where the cleaned table went and the two row counts."""

    output_path: str
    raw_rows: int
    cleaned_rows: int


def run_clean_flights(spark: SparkSession, records_path: str, output_path: str) -> CleanRun:
    """Read raw records, write cleaned flights as Parquet (replacing the target), count both sides.

    The counts are observed while the write runs, so the input is scanned once.
    """
    raw_obs, clean_obs = Observation("raw_flights"), Observation("cleaned_flights")
    raw = read_flight_records(spark, records_path).observe(raw_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = clean_flights(raw).observe(clean_obs, F.count(F.lit(1)).alias("rows"))
    cleaned.write.mode("overwrite").parquet(output_path)
    return CleanRun(output_path, int(raw_obs.get["rows"]), int(clean_obs.get["rows"]))


def reconcile_counts(raw: DataFrame) -> DataFrame:
    """One row: raw, cleaned, rejected and distinct raw rows.

    Rows are grouped by a 128-bit digest of all their columns, in as many tasks as their number asks
    for, so that a task's memory does not grow with the table. Counting the rows first reads no columns.
    """
    # as JSON no two rows look alike; adding zero makes -0.0 equal to 0.0, as in comparisons
    plain = [(F.col(c) + F.lit(0.0)).alias(c) if t in ("double", "float") else F.col(c) for c, t in raw.select(*FLIGHT_RECORD_COLUMNS).dtypes]
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*plain)), 256)), 1, 16)
    rows = raw.select(digest.alias("_row"), all_pass(flight_rules()).alias("_passes"))
    per_row = rows.repartition(raw.count() // ROWS_A_TASK + 1, "_row").groupBy("_row", "_passes").agg(F.count(F.lit(1)).alias("_n"))
    totals = per_row.agg(
        F.sum("_n").cast("bigint").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("_passes"), F.col("_n"))), F.lit(0)).cast("bigint").alias("cleaned_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_raw_rows"),
    )
    return totals.select(
        F.coalesce("raw_rows", F.lit(0)).cast("bigint").alias("raw_rows"),
        "cleaned_rows",
        (F.coalesce("raw_rows", F.lit(0)) - F.col("cleaned_rows")).cast("bigint").alias("rejected_rows"),
        "distinct_raw_rows",
    )


def cleaned_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_flights(read_flight_records(spark, table_path(base_dir, "flight_records")))


_CLEAN_SELECT = ", ".join(
    "CASE WHEN Cancelled = 1 AND CancellationCode IN ('A', 'B', 'C', 'D') THEN CancellationCode END AS CancellationCode"
    if c == "CancellationCode"
    else c
    for c in CLEAN_FLIGHT_COLUMNS
)
_CLEAN_WHERE = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FLIGHT_COLUMNS)

# Cleaned flights as plain SQL over the flight_records table: the reference answer for tests.
CLEANED_FLIGHTS_SQL = f"""
SELECT {_CLEAN_SELECT}
FROM flight_records
WHERE {_CLEAN_WHERE}
  AND Cancelled IN (0, 1) AND Diverted IN (0, 1)
  AND (Cancelled = 1 OR (DepTime IS NOT NULL AND ArrTime IS NOT NULL))
"""

# Rejected flights with the first failing rule, as plain SQL.
FLIGHT_REJECTIONS_SQL = f"""
SELECT *, CASE
    WHEN NOT ({_CLEAN_WHERE}) THEN 'missing_required'
    WHEN Cancelled IS NULL OR Diverted IS NULL OR Cancelled NOT IN (0, 1) OR Diverted NOT IN (0, 1) THEN 'bad_flag'
    ELSE 'missing_times' END AS reason
FROM flight_records
WHERE NOT (
  ({_CLEAN_WHERE})
  AND coalesce(Cancelled IN (0, 1) AND Diverted IN (0, 1), false)
  AND coalesce(Cancelled = 1 OR (DepTime IS NOT NULL AND ArrTime IS NOT NULL), false))
"""

# Raw, cleaned, rejected and distinct raw row counts, as plain SQL.
RECONCILE_COUNTS_SQL = f"""
SELECT raw_rows, cleaned_rows, raw_rows - cleaned_rows AS rejected_rows, distinct_raw_rows
FROM (SELECT count(*) AS raw_rows FROM flight_records)
CROSS JOIN (SELECT count(*) AS cleaned_rows FROM ({CLEANED_FLIGHTS_SQL}))
CROSS JOIN (SELECT count(*) AS distinct_raw_rows FROM (SELECT DISTINCT * FROM flight_records))
"""
