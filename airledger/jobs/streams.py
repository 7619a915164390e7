"""Streaming jobs over the ``flight_messages`` log of a data folder, run to completion.

A finite run reads everything available (``availableNow``), so a job over a log folder returns
when the log is consumed; pointed at a live source the same queries run on a 5-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.flights import cleaned_flights
from airledger.plans.flight_reports import airports_by_code
from airledger.plans.live import flights_with_cities, parse_flight_messages
from airledger.session import fresh_dir
from airledger.sinks import compaction
from airledger.sinks.warehouse import ensure_database, qualified
from airledger.sources.tables import table_path
from airledger.streaming import flights_stream as stream
from airledger.streaming.hourly_departures import hourly_table, start_hourly_departures


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream.message_stream_from_files(spark, table_path(base_dir, "flight_messages"))


def stream_flights_to_files(spark: SparkSession, base_dir: str) -> DataFrame:
    run = fresh_dir(spark, "live_files")
    q = stream.start_file_sink(
        stream.parsed_flight_stream(_messages(spark, base_dir)), f"{run}/data", f"{run}/_checkpoints/files", available_now=True
    )
    q.awaitTermination()
    return stream.read_flight_files(spark, f"{run}/data")


def stream_flights_to_table(spark: SparkSession, base_dir: str, table_name: str = "live_flights") -> DataFrame:
    run = fresh_dir(spark, "live_table")
    ensure_database(spark)
    table = qualified(f"{table_name}_{run.rsplit('-', 1)[-1].lower()}")
    q = stream.start_table_sink(
        stream.parsed_flight_stream(_messages(spark, base_dir)), table, f"{run}/_checkpoints/table", available_now=True
    )
    q.awaitTermination()
    return spark.table(table)


def stream_fan_out(spark: SparkSession, base_dir: str, table_name: str = "live_flights_fan_out") -> DataFrame:
    run = fresh_dir(spark, "live_fan_out")
    ensure_database(spark)
    table = qualified(f"{table_name}_{run.rsplit('-', 1)[-1].lower()}")
    stream.run_fan_out(spark, _messages(spark, base_dir), f"{run}/data", table, f"{run}/_checkpoints", available_now=True)
    return stream.read_flight_files(spark, f"{run}/data")


def stream_flights_with_cities(spark: SparkSession, base_dir: str, table_name: str = "live_flights_with_cities") -> DataFrame:
    """Append live flights with the cities of their airports to a warehouse table."""
    run = fresh_dir(spark, "live_cities")
    ensure_database(spark)
    table = qualified(f"{table_name}_{run.rsplit('-', 1)[-1].lower()}")
    airports_by_code(cleaned_flights(spark, base_dir)).write.parquet(f"{run}/airports")
    parsed = parse_flight_messages(_messages(spark, base_dir), keep=["partition", "offset"])
    with_cities = flights_with_cities(parsed, spark.read.parquet(f"{run}/airports"))
    stream.start_table_sink(with_cities, table, f"{run}/_checkpoint", available_now=True).awaitTermination()
    return spark.table(table)


def live_departures_hourly_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly departures table after the stream has taken in all messages."""
    run = fresh_dir(spark, "hourly_departures")
    start_hourly_departures(_messages(spark, base_dir), f"{run}/table", f"{run}/_checkpoint", available_now=True).awaitTermination()
    return hourly_table(spark, f"{run}/table").read()


def compact_live_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the messages to files, then compact these: rows and files of each flight date."""
    run = fresh_dir(spark, "compacted")
    parsed = stream.parsed_flight_stream(_messages(spark, base_dir))
    stream.start_file_sink(parsed, f"{run}/live", f"{run}/_checkpoint", available_now=True).awaitTermination()
    return compaction.compact_live_files(spark, f"{run}/live", f"{run}/compacted")
