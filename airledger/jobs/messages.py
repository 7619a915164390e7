"""Message jobs: saved service responses to flight messages, and ride messages both ways."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.plans import landing, responses, rides
from airledger.session import fresh_dir
from airledger.sinks.messages import publish_messages
from airledger.sources.tables import read_table


def _flights(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.scan_api_responses(read_table(spark, base_dir, "api_responses"))


def flight_id_route(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.route_ids(_flights(spark, base_dir))


def flight_id_schedule(spark: SparkSession, base_dir: str) -> DataFrame:
    return responses.schedule_ids(_flights(spark, base_dir))


def encode_flight_messages(spark: SparkSession, base_dir: str, kafka_options: dict | None = None) -> DataFrame:
    """Key and normalize every saved flight, publish the messages to the flights topic (a broker
    with ``kafka_options``, else message files under the output folder) and return them."""
    encoded = responses.encode_flight_messages(_flights(spark, base_dir))
    publish_messages(encoded, "flights", kafka_options, None if kafka_options else fresh_dir(spark, "topics"))
    return encoded


def filter_events(
    spark: SparkSession,
    base_dir: str,
    dep_iata: str | None = None,
    arr_iata: str | None = None,
    flight_status: str | None = "landed",
    limit: int = 5,
) -> DataFrame:
    return responses.filter_events(_flights(spark, base_dir), dep_iata, arr_iata, flight_status, limit)


def encode_rides(spark: SparkSession, base_dir: str, kafka_options: dict | None = None) -> DataFrame:
    """Ride messages from the ride sample files, published to the rides topic and returned."""
    encoded = rides.encode_rides(landing.scan_rides(read_table(spark, base_dir, "raw_files")))
    publish_messages(encoded, "rides", kafka_options, None if kafka_options else fresh_dir(spark, "topics"))
    return encoded


def decode_rides(spark: SparkSession, base_dir: str) -> DataFrame:
    return rides.decode_rides(read_table(spark, base_dir, "flight_messages"), keep=["partition", "offset"])
