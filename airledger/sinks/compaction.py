"""Few large files for each flight date, made from the many small ones that the live stream leaves.

The copy notes for each date which source files it holds. A run rewrites only dates whose files
changed since, and a date's earlier files stay current until the new ones are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from airledger.schemas import LIVE_FLIGHT_SCHEMA
from airledger.sinks.parts import PartedTable

TARGET_BYTES = 128 << 20
_NO_DATE = "__HIVE_DEFAULT_PARTITION__"
REPORT = "flight_date string, row_count bigint, files bigint"


def compacted_flights(spark: SparkSession, root: str) -> PartedTable:
    """The compacted copy below ``root``, partitioned by flight date."""
    return PartedTable(spark, root, "flight_date", F.col("flight_date"), LIVE_FLIGHT_SCHEMA)


def _held(rows: DataFrame) -> dict[str | None, dict]:
    """Rows, bytes and a fingerprint of the files of each flight date, from partition values and footers alone."""
    meta = F.col("_metadata")
    files = rows.groupBy("flight_date", meta["file_name"].alias("name"), meta["file_size"].alias("bytes")).count()
    dates = files.groupBy("flight_date").agg(F.sum("count").alias("rows"), F.sum("bytes").alias("bytes"), F.count("name").alias("n"), F.bit_xor(F.xxhash64("name")).alias("names"))
    return {r.flight_date: {"rows": r.rows, "bytes": r.bytes, "source": f"{r.n}:{r.names}"} for r in dates.collect()}


def compact_live_files(spark: SparkSession, source: str, root: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Bring the copy below ``root`` up to date with the stream's folder; one row for each flight date.

    NULL and empty dates are one date, NULL, as the stream files them. A date whose rows fit ``target_bytes`` has
    one file. The stream's own folder stays as it is.
    """
    table, rows = compacted_flights(spark, root), spark.read.schema(LIVE_FLIGHT_SCHEMA).parquet(source)
    held, version = _held(rows), max(table.versions(), default=-1) + 1
    date_of = lambda name: None if name == _NO_DATE else spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName(name)
    parts = {name: part for name, part in table.current().items() if held.get(date_of(name), {}).get("source") == part["source"]}
    done = {date_of(name) for name in parts}
    pieces = {date: -(-now["bytes"] // target_bytes) for date, now in held.items() if date not in done}
    if pieces or len(parts) < len(table.current()):
        while pieces:
            chosen = F.broadcast(spark.createDataFrame(list(pieces.items()), "chosen string, pieces long"))
            some = rows.join(chosen, F.col("flight_date").eqNullSafe(F.col("chosen"))).withColumn("piece", F.monotonically_increasing_id() % F.col("pieces"))
            written = table.write(some.repartition(sum(pieces.values()), "flight_date", "piece").select(*LIVE_FLIGHT_SCHEMA.names), version)
            parts |= {name: part | {k: held[date_of(name)][k] for k in ("rows", "source")} for name, part in written.items()}
            # many small files weigh more than the rows they hold, so some dates may need fewer files than that
            needed = {date_of(name): (-(-part["bytes"] // target_bytes), part["files"]) for name, part in written.items()}
            pieces, version = {date: n for date, (n, files) in needed.items() if n < min(files, pieces[date])}, version + 1
        table.publish(version, parts)
    report = [(date_of(name), part["rows"], part["files"]) for name, part in parts.items()]
    return spark.createDataFrame(report, REPORT)
