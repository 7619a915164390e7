"""Taxi-trip jobs over the ``green_trips`` and ``yellow_trips`` tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airledger.plans import trips as plan
from airledger.sinks.warehouse import publish_dataframe
from airledger.sources.tables import read_table

SERVICES = ("green", "yellow")


def _raw(spark: SparkSession, base_dir: str, service: str) -> DataFrame:
    return read_table(spark, base_dir, f"{service}_trips")


def clean_service(spark: SparkSession, base_dir: str, service: str, table_name: str | None = None) -> DataFrame:
    """Clean one service, save it as ``{table_name}_cleaned`` in the warehouse, return the saved rows."""
    cleaned = plan.clean_trips(_raw(spark, base_dir, service), service)
    table = publish_dataframe(spark, cleaned, f"{table_name or service + '_trips'}_cleaned")
    return spark.table(table)


def clean_trips_green(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_service(spark, base_dir, "green")


def clean_trips_yellow(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_service(spark, base_dir, "yellow")


def clean_trips_named(spark: SparkSession, base_dir: str, table_name: str) -> DataFrame:
    """Route by the name's prefix: ``green``/``yellow`` clean one service into ``{name}_cleaned``;
    ``all`` cleans both, saves each and saves their union (no dedup across services) as
    ``{name}_cleaned``. Any other name fails before anything is written."""
    lowered = table_name.lower()
    for service in SERVICES:
        if lowered.startswith(service):
            return clean_service(spark, base_dir, service, table_name)
    if not lowered.startswith("all"):
        raise ValueError(f"table name {table_name!r} must start with green, yellow or all")
    green = clean_service(spark, base_dir, "green")
    yellow = clean_service(spark, base_dir, "yellow")
    table = publish_dataframe(spark, green.unionByName(yellow), f"{table_name}_cleaned")
    return spark.table(table)


def clean_trips_all(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_trips_named(spark, base_dir, "all_trips")


def all_cleaned_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both services cleaned and appended, computed lazily without saving."""
    return plan.clean_trips(_raw(spark, base_dir, "green"), "green").unionByName(
        plan.clean_trips(_raw(spark, base_dir, "yellow"), "yellow")
    )


def trip_rejections(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.trip_rejections(_raw(spark, base_dir, "green"), _raw(spark, base_dir, "yellow"))


def trip_revenue_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.trip_revenue_by_month(all_cleaned_trips(spark, base_dir))


def zone_pair_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.zone_pair_flows(all_cleaned_trips(spark, base_dir))


def tip_rate_by_payment(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.tip_rate_by_payment(all_cleaned_trips(spark, base_dir))


def hourly_pickups(spark: SparkSession, base_dir: str) -> DataFrame:
    return plan.hourly_pickups(all_cleaned_trips(spark, base_dir))
