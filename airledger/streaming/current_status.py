"""The current-status table kept up to date from the message stream by micro-batch upserts.

Flights are dealt into buckets by their id. Each micro-batch is reduced to one row per flight (newest
poll, polls counted) and folded into the buckets that hold these flights; the other buckets keep their
files. A batch that runs again after a failure finds its version in place and does nothing, so each poll
counts once. The files that a batch replaces are deleted one batch later, so the table's size
follows the flights, not the batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from airledger.plans.live import MESSAGE_META, latest_state, merge_latest, parse_flight_messages
from airledger.schemas import LIVE_FLIGHT_SCHEMA
from airledger.sinks.parts import PartedTable
from airledger.streaming.flights_stream import _trigger

#: Buckets of a new table. More buckets make small batches cheaper and large ones write more files.
BUCKETS = 32
STATE_SCHEMA = StructType(LIVE_FLIGHT_SCHEMA.fields).add("timestamp", "timestamp").add("partition", "integer").add("offset", "long").add("polls", "long")


def status_table(spark: SparkSession, root: str, buckets: int = BUCKETS) -> PartedTable:
    """The table below ``root``, one row for each flight; ``buckets`` must stay the same for all its writers."""
    return PartedTable(spark, root, "bucket", F.pmod(F.xxhash64("flight_id"), F.lit(buckets)), STATE_SCHEMA)


def upsert_batch(table: PartedTable, parsed_batch: DataFrame, batch_id: int) -> None:
    """Fold one batch of parsed messages (with timestamp, partition, offset) into the table."""
    table.upsert(latest_state(parsed_batch), batch_id, merge_latest)


def start_current_status_stream(
    messages: DataFrame, root: str, checkpoint: str, available_now: bool = False, buckets: int = BUCKETS
) -> StreamingQuery:
    """Keep the table below ``root`` up to date with the messages."""
    table = status_table(messages.sparkSession, root, buckets)
    parsed = parse_flight_messages(messages, keep=MESSAGE_META)
    writer = parsed.writeStream.foreachBatch(lambda batch, batch_id: upsert_batch(table, batch, batch_id))
    return _trigger(writer.option("checkpointLocation", checkpoint), available_now).start()
