"""Structured Streaming: live flight messages flattened as they arrive, into files and a table.

The parse is the same stateless projection as the batch job, so every micro-batch is a narrow
plan with no shuffle and no state; each sink keeps its own checkpoint, outside its data folder,
and the file and table sinks commit each batch exactly once, so a restart neither loses nor
repeats messages. The two sinks are independent queries and promise nothing to each other
mid-run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.plans.live import parse_flight_messages
from airledger.schemas import LIVE_FLIGHT_COLUMNS, LIVE_FLIGHT_SCHEMA

TRIGGER_SECONDS = 5


def single_match_glob(path: str) -> str:
    """A glob matching exactly ``path``; a file source needs a folder or a pattern, not a file."""
    return f"{path[:-1]}[{path[-1]}]" if path and path[-1] not in "/*]" else path


def message_stream_from_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A message log kept as Parquet files (key, value, topic, partition, offset, timestamp, ...)
    read as a stream; new files are picked up as they land, each exactly once."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(single_match_glob(path))


def message_stream_from_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A broker topic as a stream, tolerating offsets that expired before they were read."""
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "false")
        .load()
    )


def parsed_flight_stream(messages: DataFrame) -> DataFrame:
    return parse_flight_messages(messages)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=f"{TRIGGER_SECONDS} seconds")


def start_file_sink(parsed: DataFrame, path: str, checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append Parquet partitioned by flight_date (text; NULL goes to the default partition)."""
    writer = parsed.writeStream.format("parquet").outputMode("append").partitionBy("flight_date").option(
        "checkpointLocation", checkpoint
    )
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now).start(path)


def start_table_sink(parsed: DataFrame, table: str, checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append to a catalog table, never updating or deduplicating rows."""
    writer = parsed.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, available_now).toTable(table)


def read_flight_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the file sink back with the declared schema, flight_date staying text, in table order."""
    return spark.read.schema(LIVE_FLIGHT_SCHEMA).parquet(path).select(*LIVE_FLIGHT_COLUMNS)


def run_fan_out(
    spark: SparkSession,
    messages: DataFrame,
    files_path: str,
    table: str,
    checkpoint_root: str,
    available_now: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start both sinks on one parsed stream, each with its own checkpoint, and wait.

    A continuous run returns when either query stops; a finite run (``available_now``) waits
    until both have consumed all input.
    """
    parsed = parsed_flight_stream(messages)
    files_q = start_file_sink(parsed, files_path, f"{checkpoint_root}/files", available_now)
    table_q = start_table_sink(parsed, table, f"{checkpoint_root}/table", available_now)
    if available_now:
        files_q.awaitTermination()
        table_q.awaitTermination()
    else:
        while files_q.isActive and table_q.isActive:
            files_q.awaitTermination(1)
        for stopped in (q for q in (files_q, table_q) if not q.isActive):
            stopped.awaitTermination()  # raises the error of a sink that failed
    return files_q, table_q
