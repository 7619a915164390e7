"""Flight fact tables: the deduplicated 16-column fact, its id-carrying variant and the narrow fact.

The fact keeps natural keys only. Attaching dimension ids first reduces every dimension to one
row per natural key (its lowest id), so a key with several descriptions never multiplies
flights. The three lookups are broadcast; the delay and cancellation ids grow with the flights,
so they are brought into one table and joined by shuffle on fact_key. The fact is deduplicated in
the same partitions, so its rows are shuffled once, with NULL keys spread over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airledger.functions.keys import fact_key
from airledger.operators.copies import distinct_by_key
from airledger.operators.joins import original_key, spread_null_key
from airledger.plans.dimensions import _KEY
from airledger.plans.flights import CLEANED_FLIGHTS_SQL
from airledger.schemas import CARRIER, FLIGHT_NO

FACT_COLUMNS = [
    "FlightDate", CARRIER, FLIGHT_NO, "Tail_Number", "fact_key", "OriginAirportID", "Origin",
    "DestAirportID", "Dest", "CRSDepTime", "DepTime", "CRSArrTime", "ArrTime", "Distance",
    "Cancelled", "Diverted",
]
NARROW_FACT_COLUMNS = [
    "FlightDate", CARRIER, FLIGHT_NO, "Tail_Number", "OriginAirportID", "DestAirportID",
    "CRSDepTime", "DepTime", "DepDelay", "CRSArrTime", "ArrTime", "ArrDelay", "Cancelled", "Diverted",
]
# Stands for fact_key in joins, with values that match nothing in place of NULLs.
JOIN_KEY = "_jk"
ID_COLUMNS = ["time_id", "origin_airport_id", "dest_airport_id", "airline_id", "delay_id", "cancellation_id"]


def fact_flights(cleaned: DataFrame, keyed: bool = False) -> DataFrame:
    """One row per distinct 16-column tuple of cleaned flights (exact repeats collapse).

    ``keyed`` puts the column that ``fact_flights_with_ids`` joins on in place of fact_key and
    partitions the rows by it.
    """
    rows = cleaned.select(*[fact_key().alias(c) if c == "fact_key" else F.col(c) for c in FACT_COLUMNS])
    return distinct_by_key(_with_join_key(rows), [JOIN_KEY]) if keyed else rows.distinct()


def _with_join_key(fact: DataFrame) -> DataFrame:
    return fact.withColumn(JOIN_KEY, spread_null_key(F.col("fact_key"), FACT_COLUMNS)).drop("fact_key")


def fact_flights_narrow(cleaned: DataFrame) -> DataFrame:
    """The 14-column fact with delays: a projection of cleaned flights, repeats kept."""
    return cleaned.select(*NARROW_FACT_COLUMNS)


def fact_flights_with_ids(
    fact: DataFrame,
    dim_time: DataFrame,
    dim_airport: DataFrame,
    dim_airline: DataFrame,
    dim_delay: DataFrame,
    dim_cancel: DataFrame,
    merge_hint_for_delay: bool = False,
) -> DataFrame:
    """Attach the lowest dimension id per natural key; row count equals the fact's.

    Dates, airports and carriers are broadcast: the calendar and the industry bound them, however
    many flights there are. Delay and cancellation ids grow with the flights, so Spark chooses their
    join by size; ``merge_hint_for_delay`` asks for a sort-merge join.
    """
    time_ids = F.broadcast(dim_time.groupBy("FlightDate").agg(F.min("time_id").alias("time_id")))
    airport_ids = F.broadcast(dim_airport.groupBy("AirportID").agg(F.min("airport_id").alias("_aid")))
    airline_ids = F.broadcast(dim_airline.groupBy(CARRIER).agg(F.min("airline_id").alias("airline_id")))
    keyed_ids = (
        dim_delay.select("fact_key", "delay_id")
        .unionByName(dim_cancel.select("fact_key", "cancellation_id"), allowMissingColumns=True)
        .filter(F.col("fact_key").isNotNull())
        .groupBy(F.col("fact_key").alias(JOIN_KEY))
        .agg(F.min("delay_id").alias("delay_id"), F.min("cancellation_id").alias("cancellation_id"))
    )
    if merge_hint_for_delay:
        keyed_ids = keyed_ids.hint("merge")
    airports = lambda key, name: airport_ids.select(F.col("AirportID").alias(key), F.col("_aid").alias(name))

    keyed = fact if JOIN_KEY in fact.columns else _with_join_key(fact)
    out = (
        keyed.join(keyed_ids, JOIN_KEY, "left")
        .join(time_ids, "FlightDate", "left")
        .join(airports("OriginAirportID", "origin_airport_id"), "OriginAirportID", "left")
        .join(airports("DestAirportID", "dest_airport_id"), "DestAirportID", "left")
        .join(airline_ids, CARRIER, "left")
    )
    return out.withColumn("fact_key", original_key(F.col(JOIN_KEY))).select(*FACT_COLUMNS, *ID_COLUMNS)


# ---------------------------------------------------------------------------------------------
# The facts as plain SQL over flight_records: the reference answers for tests.

_C = f"WITH cleaned AS ({CLEANED_FLIGHTS_SQL})"

FACT_FLIGHTS_SQL = f"""{_C}
SELECT DISTINCT FlightDate, IATA_CODE_Reporting_Airline, Flight_Number_Reporting_Airline, Tail_Number,
  {_KEY} AS fact_key, OriginAirportID, Origin, DestAirportID, Dest, CRSDepTime, DepTime, CRSArrTime, ArrTime,
  Distance, Cancelled, Diverted
FROM cleaned"""

FACT_FLIGHTS_NARROW_SQL = f"""{_C}
SELECT {", ".join(NARROW_FACT_COLUMNS)} FROM cleaned"""

INCREMENTAL_FACT_SQL = f"""
SELECT *, CAST(year(FlightDate) AS INT) AS year, CAST(month(FlightDate) AS INT) AS month FROM ({FACT_FLIGHTS_SQL})"""


def fact_with_ids_sql(dim_time_sql: str, dim_airport_sql: str, dim_airline_sql: str, dim_delay_sql: str, dim_cancel_sql: str) -> str:
    """SQL joining the fact with the lowest id per natural key of each dimension."""
    return f"""
WITH f AS ({FACT_FLIGHTS_SQL}),
t AS (SELECT FlightDate, min(time_id) AS time_id FROM ({dim_time_sql}) GROUP BY 1),
a AS (SELECT AirportID, min(airport_id) AS airport_id FROM ({dim_airport_sql}) GROUP BY 1),
l AS (SELECT IATA_CODE_Reporting_Airline, min(airline_id) AS airline_id FROM ({dim_airline_sql}) GROUP BY 1),
d AS (SELECT fact_key, min(delay_id) AS delay_id FROM ({dim_delay_sql}) WHERE fact_key IS NOT NULL GROUP BY 1),
c AS (SELECT fact_key, min(cancellation_id) AS cancellation_id FROM ({dim_cancel_sql}) WHERE fact_key IS NOT NULL GROUP BY 1)
SELECT f.*, t.time_id, ao.airport_id AS origin_airport_id, ad.airport_id AS dest_airport_id, l.airline_id,
  d.delay_id, c.cancellation_id
FROM f LEFT JOIN t ON f.FlightDate = t.FlightDate
LEFT JOIN a ao ON f.OriginAirportID = ao.AirportID
LEFT JOIN a ad ON f.DestAirportID = ad.AirportID
LEFT JOIN l ON f.IATA_CODE_Reporting_Airline = l.IATA_CODE_Reporting_Airline
LEFT JOIN d ON f.fact_key = d.fact_key
LEFT JOIN c ON f.fact_key = c.fact_key"""
