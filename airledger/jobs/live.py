"""Live-feed jobs over the ``flight_messages`` log of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.jobs.flights import cleaned_flights
from airledger.plans import live as plan
from airledger.plans.delay_model import delay_history, delay_model, predict_arrival_delays
from airledger.session import fresh_dir
from airledger.sources.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "flight_messages")


def _parsed_with_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.parse_flight_messages(_messages(spark, base_dir), keep=plan.MESSAGE_META)


def _current(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.latest_flight_status(plan.latest_state(_parsed_with_meta(spark, base_dir)))


def parse_flight_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.parse_flight_messages(_messages(spark, base_dir))


def message_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.message_parse_failures(_messages(spark, base_dir))


def latest_flight_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Upsert the message log into the current-status table by micro-batches, then read it."""
    from airledger.sources.tables import table_path
    from airledger.streaming import current_status
    from airledger.streaming.flights_stream import message_stream_from_files

    run = fresh_dir(spark, "current_status")
    messages = message_stream_from_files(spark, table_path(base_dir, "flight_messages"))
    current_status.start_current_status_stream(messages, f"{run}/table", f"{run}/_checkpoint", available_now=True).awaitTermination()
    return plan.latest_flight_status(current_status.status_table(spark, f"{run}/table").read())


def flight_status_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.flight_status_timeline(_parsed_with_meta(spark, base_dir))


def late_poll_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.late_poll_report(_parsed_with_meta(spark, base_dir))


def live_departures_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.live_departures_hourly(plan.parse_flight_messages(_messages(spark, base_dir)))


def live_delay_by_airport(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.live_delay_by_airport(_current(spark, base_dir))


def route_delay_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.route_delay_benchmark(_current(spark, base_dir), cleaned_flights(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.duplicate_deliveries(_messages(spark, base_dir))


def predict_live_arrival_delays(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Expected arrival delays of all current flights; a model saved at ``model_path`` is used as it is."""
    model = delay_model(spark, delay_history(cleaned_flights(spark, base_dir)), model_path or fresh_dir(spark, "delay_model") + "/model")
    return predict_arrival_delays(_current(spark, base_dir), model)
