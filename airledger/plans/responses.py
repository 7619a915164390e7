"""Saved answers of the flight-status service: one row per reported flight, ids, filters and messages.

The service answers with a ``data`` list of flight events. Exploding it with its position gives
one row per flight; normalization conforms each event to the declared shape (missing records
become all-NULL records, delays become text) before it is keyed and published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airledger.functions.keys import flight_id_route, flight_id_schedule
from airledger.schemas import AIRLINE_LEAVES, ARRIVAL_LEAVES, CODESHARE_LEAVES, DEPARTURE_LEAVES, FLIGHT_LEAVES


def scan_api_responses(responses: DataFrame) -> DataFrame:
    """One row per flight of every response: response_id, requested_at, position (from 0), event."""
    return responses.select(
        "response_id", "requested_at", F.posexplode("data").alias("position", "event")
    ).withColumn("position", F.col("position").cast("int"))


def route_ids(flights: DataFrame) -> DataFrame:
    return flights.select("response_id", "position", flight_id_route(F.col("event")).alias("flight_id"))


def schedule_ids(flights: DataFrame) -> DataFrame:
    return flights.select("response_id", "position", flight_id_schedule(F.col("event")).alias("flight_id"))


def _record(ev: Column, name: str, leaves: list[str]) -> Column:
    """A sub-record rebuilt leaf by leaf as text: a NULL record becomes a record of NULLs."""
    return F.struct(*[ev[name][leaf].cast("string").alias(leaf) for leaf in leaves])


def normalize_event(ev: Column) -> Column:
    """Conform an event to the declared shape: every record present, every leaf text.

    A NULL ``departure``, ``arrival``, ``airline``, ``flight`` or ``codeshared`` becomes a record
    whose leaves are NULL, so nothing downstream dereferences a missing record, and integer
    delays become their decimal text.
    """
    flight = F.struct(
        *[ev["flight"][leaf].cast("string").alias(leaf) for leaf in FLIGHT_LEAVES],
        F.struct(*[ev["flight"]["codeshared"][leaf].cast("string").alias(leaf) for leaf in CODESHARE_LEAVES]).alias(
            "codeshared"
        ),
    )
    return F.struct(
        ev["flight_date"].cast("string").alias("flight_date"),
        ev["flight_status"].cast("string").alias("flight_status"),
        _record(ev, "departure", DEPARTURE_LEAVES).alias("departure"),
        _record(ev, "arrival", ARRIVAL_LEAVES).alias("arrival"),
        _record(ev, "airline", AIRLINE_LEAVES).alias("airline"),
        flight.alias("flight"),
    )


def normalize_events(flights: DataFrame) -> DataFrame:
    return flights.select("response_id", "position", normalize_event(F.col("event")).alias("event"))


def encode_flight_messages(flights: DataFrame) -> DataFrame:
    """Key and JSON value of every normalized flight, ready for the flights topic."""
    normalized = normalize_events(flights)
    fid = flight_id_route(F.col("event"))
    return normalized.select(
        "response_id",
        "position",
        fid.alias("flight_id"),
        F.to_json(F.struct(fid.alias("flight_id"))).alias("key"),
        F.to_json(F.col("event"), {"ignoreNullFields": "false"}).alias("value"),
    )


def filter_events(
    flights: DataFrame,
    dep_iata: str | None = None,
    arr_iata: str | None = None,
    flight_status: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Flights matching the given codes and status (None matches all), at most ``limit`` per route.

    The per-route cap is a ``row_number() <= limit`` window, which Spark plans with a partial
    group limit before the shuffle, so even a route holding most rows sends at most ``limit``
    rows per input partition.
    """
    ev = F.col("event")
    rows = flights.select(
        "response_id",
        "requested_at",
        "position",
        ev["flight_date"].alias("flight_date"),
        ev["flight_status"].alias("flight_status"),
        ev["departure"]["iata"].alias("departure_iata"),
        ev["arrival"]["iata"].alias("arrival_iata"),
    )
    for col, wanted in (("departure_iata", dep_iata), ("arrival_iata", arr_iata), ("flight_status", flight_status)):
        if wanted is not None:
            rows = rows.filter(F.col(col) == F.lit(wanted))
    w = Window.partitionBy("departure_iata", "arrival_iata").orderBy("requested_at", "response_id", "position")
    return (
        rows.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= limit)
        .select("response_id", "position", "flight_date", "flight_status", "departure_iata", "arrival_iata")
    )


# ---------------------------------------------------------------------------------------------
# The same results as plain SQL over api_responses: the reference answers for tests.

_FLIGHTS_SQL = """SELECT response_id, requested_at, CAST(generate_subscripts(data, 1) - 1 AS INT) AS position,
  unnest(data) AS event FROM api_responses"""

FLIGHT_ID_ROUTE_SQL = f"""WITH f AS ({_FLIGHTS_SQL})
SELECT response_id, position, coalesce(event.flight_date, '') || '_' || coalesce(event.flight.iata, '') || '_' ||
  coalesce(event.departure.iata, '') || '_' || coalesce(event.arrival.iata, '') AS flight_id FROM f"""

FLIGHT_ID_SCHEDULE_SQL = f"""WITH f AS ({_FLIGHTS_SQL})
SELECT response_id, position, coalesce(event.flight_date, '') || '_' || coalesce(event.flight.number, '') || '_' ||
  coalesce(event.departure.scheduled, '') AS flight_id FROM f"""

FILTER_EVENTS_LANDED_SQL = f"""WITH f AS ({_FLIGHTS_SQL}),
r AS (SELECT response_id, requested_at, position, event.flight_date AS flight_date, event.flight_status AS flight_status,
  event.departure.iata AS departure_iata, event.arrival.iata AS arrival_iata FROM f)
SELECT response_id, position, flight_date, flight_status, departure_iata, arrival_iata FROM (
  SELECT *, row_number() OVER (PARTITION BY departure_iata, arrival_iata ORDER BY requested_at, response_id, position) AS n
  FROM r WHERE flight_status = 'landed') WHERE n <= 5"""
