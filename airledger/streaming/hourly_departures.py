"""The hourly departures table, kept up to date from the message stream however late a message is.

For each airport and hour the stream keeps the ids of the flights seen and the number of polls as its
state, without a watermark, so no message is ever too late. Each micro-batch gives the new totals of
the hours it touched, and only the table's days that hold these hours are written anew. Totals replace
earlier ones, so a batch that runs again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airledger.plans.live import live_departures_hourly, parse_flight_messages
from airledger.sinks.parts import PartedTable
from airledger.streaming.flights_stream import _trigger

HOURLY_SCHEMA = (
    StructType().add("window_start", "timestamp").add("departure_iata", "string").add("flights", "long").add("polls", "long")
)
_KEY = ["window_start", "departure_iata"]


def hourly_table(spark: SparkSession, root: str) -> PartedTable:
    """The table below ``root``, one part for each UTC day."""
    return PartedTable(spark, root, "day", F.floor(F.unix_seconds("window_start") / 86400), HOURLY_SCHEMA)


def start_hourly_departures(messages: DataFrame, root: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the table below ``root`` up to date with the messages."""
    hours = live_departures_hourly(parse_flight_messages(messages), lambda c: F.size(F.collect_set(c)))
    table = hourly_table(messages.sparkSession, root)

    def replace(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id, lambda old, new: old.join(new, _KEY, "left_anti").unionByName(new))

    return _trigger(hours.writeStream.outputMode("update").foreachBatch(replace).option("checkpointLocation", checkpoint), available_now).start()
