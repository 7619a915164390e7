"""Rebuilds the whole warehouse from landing archives and trip tables, from Python or the command line.

    python -m airledger.jobs.refresh DATA_FOLDER --dims time airport --trips green --format orc --option path=/warehouse/{table}
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.flights import _choose_dimensions
from airledger.jobs.trips import SERVICES
from airledger.plans import dimensions as dims, facts
from airledger.plans.flights import clean_flights
from airledger.plans.landing import ingest_monthly_archives
from airledger.plans.trips import clean_trips
from airledger.schemas import FLIGHT_RECORD_COLUMNS
from airledger.session import fresh_dir
from airledger.sources.named_tables import NamedTables
from airledger.sources.tables import read_table

REPORT = "table_name string, row_count bigint"


def _choose_services(name: str) -> list[str]:
    if name.lower().startswith("all"):
        return list(SERVICES)
    chosen = [s for s in SERVICES if name.lower().startswith(s)]
    if not chosen:
        raise ValueError(f"trip table {name!r} must start with green, yellow or all")
    return chosen


def archived_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned flights of the monthly archives, written once for all tables made from them.

    The archives' own year and month stand beside the columns Year and Month, which only a session with
    case-sensitive names keeps apart.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    path = fresh_dir(spark, "refresh") + "/cleaned_flights"
    rows = ingest_monthly_archives(read_table(session, base_dir, "raw_files")).select(*FLIGHT_RECORD_COLUMNS)
    clean_flights(rows).write.parquet(path)
    return spark.read.parquet(path)


def refresh(spark: SparkSession, base_dir: str, tables: NamedTables, dimensions: list[str] | tuple[str, ...] = ("all",), trips: str = "all") -> DataFrame:
    """Write the chosen tables, replacing earlier copies: one row for each with the rows it holds.

    Unknown names fail before anything is written. The fact takes its ids from the five stored
    dimensions; while one of them has never been stored, no fact is written. ``all`` trips are saved
    by service and together.
    """
    chosen, services = _choose_dimensions(dimensions), _choose_services(trips)
    cleaned, written = archived_flights(spark, base_dir), []
    for name in chosen:
        written.append((f"dim_{name}", tables.write(dims.DIMENSION_BUILDERS[name](cleaned), f"dim_{name}")))
    if all(tables.holds(f"dim_{name}") for name in dims.DIMENSION_BUILDERS):
        stored = [tables.read(f"dim_{name}") for name in ("time", "airport", "airline", "delay", "cancel")]
        written.append(("fact_table", tables.write(facts.fact_flights_with_ids(facts.fact_flights(cleaned, keyed=True), *stored), "fact_table")))
    for service in services:
        name = f"{service}_trips_cleaned"
        written.append((name, tables.write(clean_trips(read_table(spark, base_dir, f"{service}_trips"), service), name)))
    if len(services) > 1:
        both = tables.read("green_trips_cleaned").unionByName(tables.read("yellow_trips_cleaned"))
        written.append(("trips_cleaned", tables.write(both, "trips_cleaned")))
    return spark.createDataFrame(written, REPORT)


def refresh_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """All nine tables as Parquet folders below the session's output folder."""
    return refresh(spark, base_dir, NamedTables(spark, options={"path": fresh_dir(spark, "warehouse") + "/{table}"}))


def main(arguments: list[str] | None = None) -> DataFrame:
    parser = argparse.ArgumentParser(description="Rebuild the warehouse tables and print how many rows each holds.")
    parser.add_argument("data_folder", help="folder with raw_files, green_trips and yellow_trips")
    parser.add_argument("--dims", nargs="+", default=["all"], help=f"dimensions to build: {', '.join(dims.DIMENSION_BUILDERS)} or all")
    parser.add_argument("--trips", default="all", help="trip table to clean; its name starts with green, yellow or all")
    parser.add_argument("--format", default="parquet", help="table format of every warehouse table")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the format; {table} stands for the table's name")
    given = parser.parse_args(arguments)
    broken = [o for o in given.option if "=" not in o]
    if broken:
        parser.error(f"options must read KEY=VALUE, not {', '.join(broken)}")
    spark = SparkSession.builder.appName("refresh_warehouse").getOrCreate()
    report = refresh(spark, given.data_folder, NamedTables(spark, given.format, dict(o.split("=", 1) for o in given.option)), given.dims, given.trips)
    report.show(truncate=False)
    return report


if __name__ == "__main__":
    main()
