"""Star-schema dimensions built from cleaned flights, each with a dense 1..N id.

Lookup dimensions (time, airport, airline) are bounded by the calendar, the airport list and
the carrier list; the delay and cancellation dimensions grow with the flights. All of them get
their ids from the parallel dense-id operator, so none is numbered in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from airledger.functions.keys import fact_key
from airledger.operators.dense_ids import assign_dense_ids
from airledger.plans.flight_reports import AIRPORT_FIELDS, airport_roles
from airledger.plans.flights import CLEANED_FLIGHTS_SQL, cancelled, operated
from airledger.schemas import CARRIER, DELAY_MEASURES

AIRLINE_FIELDS = [CARRIER, "Reporting_Airline", "DOT_ID_Reporting_Airline"]


def dim_time(cleaned: DataFrame) -> DataFrame:
    """One row per observed flight date with parts computed from the date (Sunday = 1)."""
    d = F.col("FlightDate")
    dates = cleaned.select("FlightDate").distinct().select(
        "FlightDate",
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.dayofmonth(d).alias("DayOfMonth"),
        F.dayofweek(d).alias("DayOfWeek"),
    )
    return assign_dense_ids(dates, ["FlightDate"], "time_id", "int")


def dim_airport(cleaned: DataFrame) -> DataFrame:
    """Distinct airport description tuples seen as origin or destination, in one scan."""
    tuples = airport_roles(cleaned).select(*AIRPORT_FIELDS).distinct()
    return assign_dense_ids(tuples, AIRPORT_FIELDS, "airport_id", "int")


def dim_airline(cleaned: DataFrame) -> DataFrame:
    """Distinct (carrier code, reporting carrier, DOT id) tuples."""
    tuples = cleaned.select(*AIRLINE_FIELDS).distinct()
    return assign_dense_ids(tuples, AIRLINE_FIELDS, "airline_id", "int")


def dim_delay(cleaned: DataFrame) -> DataFrame:
    """Distinct (fact_key, seven delay measures) of operated flights, filtered before the dedup."""
    tuples = operated(cleaned).select(fact_key().alias("fact_key"), *DELAY_MEASURES).distinct()
    return assign_dense_ids(tuples, ["fact_key"] + DELAY_MEASURES, "delay_id", "bigint")


def dim_cancel(cleaned: DataFrame) -> DataFrame:
    """Distinct (fact_key, cleaned cancellation code) of cancelled flights, NULL codes kept."""
    tuples = cancelled(cleaned).select(fact_key().alias("fact_key"), "CancellationCode").distinct()
    return assign_dense_ids(tuples, ["fact_key", "CancellationCode"], "cancellation_id", "bigint")


DIMENSION_BUILDERS = {
    "time": dim_time,
    "airport": dim_airport,
    "airline": dim_airline,
    "delay": dim_delay,
    "cancel": dim_cancel,
}


def dimension_key_conflicts(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Natural keys (airport id, carrier code) carried by more than one dimension row."""

    def conflicts(dim: DataFrame, kind: str, key: str, id_col: str) -> DataFrame:
        return (
            dim.groupBy(key)
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("versions"),
                F.min(id_col).cast("int").alias("lowest_id"),
                F.max(id_col).cast("int").alias("highest_id"),
            )
            .filter(F.col("versions") > 1)
            .select(F.lit(kind).alias("kind"), F.col(key).cast("string").alias("natural_key"), "versions", "lowest_id", "highest_id")
        )

    return conflicts(airports, "airport", "AirportID", "airport_id").unionByName(
        conflicts(airlines, "airline", CARRIER, "airline_id")
    )


# ---------------------------------------------------------------------------------------------
# The dimensions as plain SQL over flight_records: the reference answers for tests.

_C = f"WITH cleaned AS ({CLEANED_FLIGHTS_SQL})"
_KEY = (
    "strftime(FlightDate, '%Y-%m-%d') || '_' || IATA_CODE_Reporting_Airline || "
    "CAST(Flight_Number_Reporting_Airline AS VARCHAR) || '_' || Origin || '_' || Dest"
)

DIM_TIME_SQL = f"""{_C}
SELECT FlightDate, CAST(year(FlightDate) AS INT) AS Year, CAST(quarter(FlightDate) AS INT) AS Quarter,
  CAST(month(FlightDate) AS INT) AS Month, CAST(day(FlightDate) AS INT) AS DayOfMonth,
  CAST(dayofweek(FlightDate) + 1 AS INT) AS DayOfWeek,
  CAST(row_number() OVER (ORDER BY FlightDate) AS INT) AS time_id
FROM (SELECT DISTINCT FlightDate FROM cleaned)"""

DIM_AIRPORT_SQL = f"""{_C}
SELECT *, CAST(row_number() OVER (ORDER BY AirportID NULLS FIRST, AirportCode NULLS FIRST, CityName NULLS FIRST,
  State NULLS FIRST, StateFips NULLS FIRST, StateName NULLS FIRST) AS INT) AS airport_id
FROM (
  SELECT OriginAirportID AS AirportID, Origin AS AirportCode, OriginCityName AS CityName, OriginState AS State,
    OriginStateFips AS StateFips, OriginStateName AS StateName FROM cleaned
  UNION
  SELECT DestAirportID, Dest, DestCityName, DestState, DestStateFips, DestStateName FROM cleaned)"""

DIM_AIRLINE_SQL = f"""{_C}
SELECT *, CAST(row_number() OVER (ORDER BY IATA_CODE_Reporting_Airline NULLS FIRST, Reporting_Airline NULLS FIRST,
  DOT_ID_Reporting_Airline NULLS FIRST) AS INT) AS airline_id
FROM (SELECT DISTINCT IATA_CODE_Reporting_Airline, Reporting_Airline, DOT_ID_Reporting_Airline FROM cleaned)"""

DIM_DELAY_SQL = f"""{_C}
SELECT *, row_number() OVER (ORDER BY fact_key NULLS FIRST, DepDelay NULLS FIRST, ArrDelay NULLS FIRST,
  CarrierDelay NULLS FIRST, WeatherDelay NULLS FIRST, NASDelay NULLS FIRST, SecurityDelay NULLS FIRST,
  LateAircraftDelay NULLS FIRST) AS delay_id
FROM (SELECT DISTINCT {_KEY} AS fact_key, DepDelay, ArrDelay, CarrierDelay, WeatherDelay, NASDelay, SecurityDelay,
  LateAircraftDelay FROM cleaned WHERE Cancelled = 0 AND Diverted = 0)"""

DIM_CANCEL_SQL = f"""{_C}
SELECT *, row_number() OVER (ORDER BY fact_key NULLS FIRST, CancellationCode NULLS FIRST) AS cancellation_id
FROM (SELECT DISTINCT {_KEY} AS fact_key, CancellationCode FROM cleaned WHERE Cancelled = 1)"""

DIMENSION_KEY_CONFLICTS_SQL = f"""
WITH a AS ({DIM_AIRPORT_SQL}), l AS ({DIM_AIRLINE_SQL})
SELECT 'airport' AS kind, CAST(AirportID AS VARCHAR) AS natural_key, count(*) AS versions,
  min(airport_id) AS lowest_id, max(airport_id) AS highest_id FROM a GROUP BY AirportID HAVING count(*) > 1
UNION ALL
SELECT 'airline', IATA_CODE_Reporting_Airline, count(*), min(airline_id), max(airline_id)
FROM l GROUP BY IATA_CODE_Reporting_Airline HAVING count(*) > 1"""
