"""Traffic and delay reports over cleaned flights, for the dashboard and for data checks.

Every report is a grouped aggregation: Spark combines partial aggregates map-side, so only one
small row per group and partition crosses the shuffle, and a carrier or airport holding a large
share of the flights does not pin one task. Rankings run on the aggregated rows, whose size is
bounded by the number of groups, never by the number of flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airledger.functions.parsing import iso_weekday
from airledger.operators.copies import distinct_by_key
from airledger.operators.importance import node_importance
from airledger.operators.rules import all_pass
from airledger.operators.sequences import sequence_in_groups
from airledger.plans.flights import CLEANED_FLIGHTS_SQL, flight_rules, operated
from airledger.schemas import CARRIER, CLEAN_FLIGHT_COLUMNS


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1))).cast("bigint")


def airline_yearly_delays(cleaned: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions and mean delays per airline and year."""
    return cleaned.groupBy(CARRIER, "Year").agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        _count_if(F.col("Cancelled") == 1.0).alias("cancelled"),
        _count_if(F.col("Diverted") == 1.0).alias("diverted"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
    )


def traffic_delay_summary(cleaned: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Monthly traffic and delays per airline and origin airport (or any other grouping)."""
    by = by or ["Year", "Month", CARRIER, "Origin"]
    return cleaned.groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("flights"),
        _count_if(F.col("Cancelled") == 1.0).alias("cancelled"),
        _count_if(F.col("Diverted") == 1.0).alias("diverted"),
        F.avg("DepDelay").alias("avg_dep_delay"),
        F.avg("ArrDelay").alias("avg_arr_delay"),
        F.sum("Distance").alias("total_distance"),
    )


def route_frequency(cleaned: DataFrame) -> DataFrame:
    """Flights per directed (Origin, Dest) pair, skipping rows with a missing endpoint."""
    return (
        cleaned.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Origin", "Dest")
        .agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    )


def on_time_rate(cleaned: DataFrame) -> DataFrame:
    """Share of operated flights with a known arrival delay under 15 minutes, per airline and month."""
    base = operated(cleaned).filter(F.col("ArrDelay").isNotNull())
    return (
        base.groupBy(CARRIER, "Year", "Month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("operated"), _count_if(F.col("ArrDelay") < 15).alias("on_time"))
        .withColumn("on_time_rate", F.col("on_time").cast("double") / F.col("operated"))
    )


def delay_cause_totals(cleaned: DataFrame) -> DataFrame:
    """Delay minutes by cause per airline and year, for groups where causes are reported."""
    return (
        cleaned.groupBy(CARRIER, "Year")
        .agg(
            F.count("CarrierDelay").cast("bigint").alias("flights_with_causes"),
            F.sum("CarrierDelay").alias("carrier_minutes"),
            F.sum("WeatherDelay").alias("weather_minutes"),
            F.sum("NASDelay").alias("nas_minutes"),
            F.sum("SecurityDelay").alias("security_minutes"),
            F.sum("LateAircraftDelay").alias("late_aircraft_minutes"),
        )
        .filter(F.col("flights_with_causes") > 0)
    )


def cancellation_reasons(cleaned: DataFrame) -> DataFrame:
    """Cancelled flights per year and cleaned code (NULL is its own group), with the year's share."""
    per_code = (
        cleaned.filter(F.col("Cancelled") == 1.0)
        .groupBy("Year", "CancellationCode")
        .agg(F.count(F.lit(1)).cast("bigint").alias("cancelled"))
    )
    return per_code.withColumn(
        "share", F.col("cancelled") / F.sum("cancelled").over(Window.partitionBy("Year"))
    )


def tail_number_activity(cleaned: DataFrame) -> DataFrame:
    """Per tail number: flights flown, distance, first and last dates and carriers flying it."""
    return (
        cleaned.filter((F.col("Cancelled") == 0.0) & F.col("Tail_Number").isNotNull())
        .groupBy("Tail_Number")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.sum("Distance").alias("total_distance"),
            F.min("FlightDate").alias("first_date"),
            F.max("FlightDate").alias("last_date"),
            F.countDistinct(CARRIER).cast("bigint").alias("carriers"),
        )
    )


def arrival_delay_quantiles(cleaned: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 arrival delay per airline from a mergeable quantile sketch.

    ``percentile_approx`` keeps a bounded summary per group and partition, so the error in rank
    is at most ``flights / accuracy`` and memory does not grow with the flights.
    """
    base = operated(cleaned).filter(F.col("ArrDelay").isNotNull())
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], accuracy)
    return base.groupBy(CARRIER).agg(F.count(F.lit(1)).cast("bigint").alias("flights"), q.alias("_q")).select(
        CARRIER,
        "flights",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def distinct_tails_by_year(cleaned: DataFrame) -> DataFrame:
    """Distinct tail numbers per year and airline.

    Counted exactly: the (year, airline, tail) set is bounded by the fleet, so the two-phase
    distinct aggregation ships fewer bytes than one sketch per group and partition would.
    """
    return (
        cleaned.filter(F.col("Tail_Number").isNotNull())
        .groupBy("Year", CARRIER)
        .agg(F.countDistinct("Tail_Number").cast("bigint").alias("tails"))
    )


def busiest_routes_by_year(cleaned: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest (Origin, Dest) pairs per year; ties by Origin then Dest."""
    per_route = (
        cleaned.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
        .groupBy("Year", "Origin", "Dest")
        .agg(F.count(F.lit(1)).cast("bigint").alias("flights"))
    )
    w = Window.partitionBy("Year").orderBy(F.col("flights").desc(), F.col("Origin").asc(), F.col("Dest").asc())
    return (
        per_route.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("Year", "rank", "Origin", "Dest", "flights")
    )


def carrier_market_share(cleaned: DataFrame) -> DataFrame:
    """Each airline's share of the year's flights and its rank (ties share the lowest rank)."""
    per_airline = cleaned.groupBy("Year", CARRIER).agg(F.count(F.lit(1)).cast("bigint").alias("flights"))
    year = Window.partitionBy("Year")
    return per_airline.select(
        "Year",
        CARRIER,
        "flights",
        (F.col("flights") / F.sum("flights").over(year)).alias("share"),
        F.rank().over(year.orderBy(F.col("flights").desc())).alias("rank"),
    )


def worst_delay_airports(cleaned: DataFrame, top: int = 5, min_flights: int = 20) -> DataFrame:
    """The ``top`` origins by mean departure delay per month among those with ``min_flights``."""
    per_airport = (
        cleaned.filter((F.col("Cancelled") == 0.0) & F.col("Origin").isNotNull() & F.col("DepDelay").isNotNull())
        .groupBy("Year", "Month", "Origin")
        .agg(F.count(F.lit(1)).cast("bigint").alias("flights"), F.avg("DepDelay").alias("avg_dep_delay"))
        .filter(F.col("flights") >= min_flights)
    )
    w = Window.partitionBy("Year", "Month").orderBy(
        F.col("avg_dep_delay").desc(), F.col("flights").desc(), F.col("Origin").asc()
    )
    return (
        per_airport.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("Year", "Month", "rank", "Origin", "flights", "avg_dep_delay")
    )


def weekday_delay_profile(cleaned: DataFrame) -> DataFrame:
    """Flights, cancellation share and mean arrival delay per reported weekday and departure hour."""
    return (
        cleaned.withColumn("dep_hour", F.floor(F.col("CRSDepTime") / 100).cast("int"))
        .groupBy("DayOfWeek", "dep_hour")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            _count_if(F.col("Cancelled") == 1.0).alias("_cancelled"),
            F.avg("ArrDelay").alias("avg_arr_delay"),
        )
        .select(
            "DayOfWeek", "dep_hour", "flights",
            (F.col("_cancelled") / F.col("flights")).alias("cancel_rate"), "avg_arr_delay",
        )
    )


def _calendar_checks() -> list[tuple[str, F.Column]]:
    """Reported calendar part and the value it should have, computed from FlightDate."""
    d = F.col("FlightDate")
    return [
        ("Year", F.year(d)),
        ("Quarter", F.quarter(d)),
        ("Month", F.month(d)),
        ("DayofMonth", F.dayofmonth(d)),
        ("DayOfWeek", iso_weekday(d)),
    ]


def calendar_mismatches(raw: DataFrame) -> DataFrame:
    """Raw rows per flight year whose reported calendar part disagrees with FlightDate, per part."""
    checks = _calendar_checks()
    counts = raw.filter(F.col("FlightDate").isNotNull()).groupBy(F.year("FlightDate").alias("flight_year")).agg(
        *[_count_if(F.col(name).isNotNull() & (F.col(name) != expected)).alias(name) for name, expected in checks]
    )
    stacked = ", ".join(f"'{name}', `{name}`" for name, _ in checks)
    return (
        counts.select("flight_year", F.expr(f"stack({len(checks)}, {stacked}) AS (field, rows)"))
        .filter(F.col("rows") > 0)
        .select(F.col("flight_year").cast("int"), "field", F.col("rows").cast("bigint"))
    )


def diversion_airports(raw: DataFrame) -> DataFrame:
    """Diverted flights the cleaner keeps, per planned destination and diversion airport."""
    return (
        raw.filter(all_pass(flight_rules()) & (F.col("Diverted") == 1.0))
        .groupBy("Dest", "Div1Airport")
        .agg(F.count(F.lit(1)).cast("bigint").alias("diversions"))
    )


def aircraft_rotations(cleaned: DataFrame, clean_columns: list[str]) -> DataFrame:
    """Each operated leg paired with the same aircraft's previous leg that day.

    Legs are numbered per aircraft-day in scheduled-departure order. The numbering is done per
    (aircraft-day, departure hour) and stitched across hours, so even a placeholder tail number
    carrying a large share of the flights never puts one aircraft-day into a single task.
    """
    legs = operated(cleaned).filter(F.col("Tail_Number").isNotNull()).withColumn(
        "_dep_hour", F.floor(F.col("CRSDepTime") / 100)
    )
    order = ["CRSDepTime", *[c for c in clean_columns if c not in ("Tail_Number", "FlightDate", "CRSDepTime")]]
    legs = distinct_by_key(legs, ["Tail_Number", "FlightDate", "_dep_hour"], order)
    sequenced = sequence_in_groups(
        legs, ["Tail_Number", "FlightDate"], "_dep_hour", order, ["Dest", "ArrDelay"],
        ["Tail_Number", "FlightDate", "Origin", "DepDelay"], "leg",
    )
    return sequenced.filter(F.col("leg") >= 2).select(
        "Tail_Number",
        "FlightDate",
        "leg",
        "Origin",
        F.col("prev_Dest").alias("prev_dest"),
        F.col("prev_ArrDelay").alias("prev_arr_delay"),
        F.col("DepDelay").alias("dep_delay"),
        (F.col("prev_Dest") == F.col("Origin")).alias("same_airport"),
    )


def airport_roles(cleaned: DataFrame) -> DataFrame:
    """Both airport description tuples of every cleaned row, in one scan."""
    fields = ["AirportID", "AirportCode", "CityName", "State", "StateFips", "StateName"]
    origin = F.struct(
        *[F.col(src).alias(dst) for src, dst in zip(
            ["OriginAirportID", "Origin", "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName"], fields)]
    )
    dest = F.struct(
        *[F.col(src).alias(dst) for src, dst in zip(
            ["DestAirportID", "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName"], fields)]
    )
    return cleaned.select("FlightDate", F.inline(F.array(origin, dest)))


AIRPORT_FIELDS = ["AirportID", "AirportCode", "CityName", "State", "StateFips", "StateName"]


def airport_versions(cleaned: DataFrame) -> DataFrame:
    """Each airport description with the dates it was in use, flagging the current one per id."""
    versions = airport_roles(cleaned).groupBy(*AIRPORT_FIELDS).agg(
        F.min("FlightDate").alias("valid_from"),
        F.max("FlightDate").alias("valid_to"),
        F.count(F.lit(1)).cast("bigint").alias("flights"),
    )
    latest = F.max("valid_to").over(Window.partitionBy("AirportID"))
    return versions.withColumn("is_current", F.coalesce(F.col("valid_to") == latest, F.lit(False)))


def airports_by_code(cleaned: DataFrame) -> DataFrame:
    """One description for each airport code: the one in use last, the first in the dimension's order among equals."""
    newest = F.struct((-F.unix_date("valid_to")).alias("age"), *AIRPORT_FIELDS)
    named = airport_versions(cleaned).where(F.col("AirportCode").isNotNull())
    return named.groupBy("AirportCode").agg(F.min(newest).alias("a")).select("AirportCode", "a.CityName", "a.StateName")


def airport_importance(routes: DataFrame) -> DataFrame:
    """PageRank of every airport in the network of routes, with the flights that leave and reach it."""
    links = routes.select(F.col("Origin").alias("source"), F.col("Dest").alias("target"), F.col("count").alias("weight"))
    return node_importance(links).select(
        F.col("node").alias("airport"), "score", F.col("weight_out").alias("flights_out"), F.col("weight_in").alias("flights_in")
    )


# ---------------------------------------------------------------------------------------------
# The same reports as plain SQL over the flight_records table: the reference answers for tests.

_C = f"WITH cleaned AS ({CLEANED_FLIGHTS_SQL})"

AIRLINE_YEARLY_DELAYS_SQL = f"""{_C}
SELECT IATA_CODE_Reporting_Airline, CAST(Year AS INT) AS Year, count(*) AS flights,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE Diverted = 1) AS diverted,
  avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay
FROM cleaned GROUP BY ALL"""

TRAFFIC_DELAY_SUMMARY_SQL = f"""{_C}
SELECT Year, Month, IATA_CODE_Reporting_Airline, Origin, count(*) AS flights,
  count(*) FILTER (WHERE Cancelled = 1) AS cancelled, count(*) FILTER (WHERE Diverted = 1) AS diverted,
  avg(DepDelay) AS avg_dep_delay, avg(ArrDelay) AS avg_arr_delay, sum(Distance) AS total_distance
FROM cleaned GROUP BY ALL"""

ROUTE_FREQUENCY_SQL = f"""{_C}
SELECT Origin, Dest, count(*) AS count FROM cleaned
WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY ALL"""

ON_TIME_RATE_SQL = f"""{_C}
SELECT IATA_CODE_Reporting_Airline, Year, Month, count(*) AS operated,
  count(*) FILTER (WHERE ArrDelay < 15) AS on_time,
  (count(*) FILTER (WHERE ArrDelay < 15))::DOUBLE / count(*) AS on_time_rate
FROM cleaned WHERE Cancelled = 0 AND Diverted = 0 AND ArrDelay IS NOT NULL GROUP BY ALL"""

DELAY_CAUSE_TOTALS_SQL = f"""{_C}
SELECT IATA_CODE_Reporting_Airline, Year, count(CarrierDelay) AS flights_with_causes,
  sum(CarrierDelay) AS carrier_minutes, sum(WeatherDelay) AS weather_minutes, sum(NASDelay) AS nas_minutes,
  sum(SecurityDelay) AS security_minutes, sum(LateAircraftDelay) AS late_aircraft_minutes
FROM cleaned GROUP BY ALL HAVING count(CarrierDelay) > 0"""

CANCELLATION_REASONS_SQL = f"""{_C}
SELECT Year, CancellationCode, count(*) AS cancelled,
  count(*) / sum(count(*)) OVER (PARTITION BY Year) AS share
FROM cleaned WHERE Cancelled = 1 GROUP BY Year, CancellationCode"""

TAIL_NUMBER_ACTIVITY_SQL = f"""{_C}
SELECT Tail_Number, count(*) AS flights, sum(Distance) AS total_distance, min(FlightDate) AS first_date,
  max(FlightDate) AS last_date, count(DISTINCT IATA_CODE_Reporting_Airline) AS carriers
FROM cleaned WHERE Cancelled = 0 AND Tail_Number IS NOT NULL GROUP BY ALL"""

DISTINCT_TAILS_BY_YEAR_SQL = f"""{_C}
SELECT Year, IATA_CODE_Reporting_Airline, count(DISTINCT Tail_Number) AS tails
FROM cleaned WHERE Tail_Number IS NOT NULL GROUP BY ALL"""

BUSIEST_ROUTES_BY_YEAR_SQL = f"""{_C}
SELECT Year, rank, Origin, Dest, flights FROM (
  SELECT Year, Origin, Dest, count(*) AS flights,
    row_number() OVER (PARTITION BY Year ORDER BY count(*) DESC, Origin, Dest) AS rank
  FROM cleaned WHERE Origin IS NOT NULL AND Dest IS NOT NULL GROUP BY Year, Origin, Dest)
WHERE rank <= 10"""

CARRIER_MARKET_SHARE_SQL = f"""{_C}
SELECT Year, IATA_CODE_Reporting_Airline, count(*) AS flights,
  count(*) / sum(count(*)) OVER (PARTITION BY Year) AS share,
  rank() OVER (PARTITION BY Year ORDER BY count(*) DESC) AS rank
FROM cleaned GROUP BY Year, IATA_CODE_Reporting_Airline"""

WORST_DELAY_AIRPORTS_SQL = f"""{_C}
SELECT Year, Month, rank, Origin, flights, avg_dep_delay FROM (
  SELECT Year, Month, Origin, count(*) AS flights, avg(DepDelay) AS avg_dep_delay,
    row_number() OVER (PARTITION BY Year, Month ORDER BY avg(DepDelay) DESC, count(*) DESC, Origin) AS rank
  FROM cleaned WHERE Cancelled = 0 AND Origin IS NOT NULL AND DepDelay IS NOT NULL
  GROUP BY Year, Month, Origin HAVING count(*) >= 20)
WHERE rank <= 5"""

WEEKDAY_DELAY_PROFILE_SQL = f"""{_C}
SELECT DayOfWeek, CAST(CRSDepTime // 100 AS INT) AS dep_hour, count(*) AS flights,
  (count(*) FILTER (WHERE Cancelled = 1))::DOUBLE / count(*) AS cancel_rate, avg(ArrDelay) AS avg_arr_delay
FROM cleaned GROUP BY ALL"""

CALENDAR_MISMATCHES_SQL = """
WITH parts AS (
  SELECT year(FlightDate) AS flight_year, Year, Quarter, Month, DayofMonth, DayOfWeek,
    year(FlightDate) AS y, quarter(FlightDate) AS q, month(FlightDate) AS m, day(FlightDate) AS d,
    isodow(FlightDate) AS w
  FROM flight_records WHERE FlightDate IS NOT NULL)
SELECT CAST(flight_year AS INT) AS flight_year, field, rows FROM (
  SELECT flight_year, 'Year' AS field, count(*) FILTER (WHERE Year <> y) AS rows FROM parts GROUP BY 1
  UNION ALL SELECT flight_year, 'Quarter', count(*) FILTER (WHERE Quarter <> q) FROM parts GROUP BY 1
  UNION ALL SELECT flight_year, 'Month', count(*) FILTER (WHERE Month <> m) FROM parts GROUP BY 1
  UNION ALL SELECT flight_year, 'DayofMonth', count(*) FILTER (WHERE DayofMonth <> d) FROM parts GROUP BY 1
  UNION ALL SELECT flight_year, 'DayOfWeek', count(*) FILTER (WHERE DayOfWeek <> w) FROM parts GROUP BY 1)
WHERE rows > 0"""

DIVERSION_AIRPORTS_SQL = f"""
SELECT Dest, Div1Airport, count(*) AS diversions FROM flight_records
WHERE {CLEANED_FLIGHTS_SQL.split('WHERE', 1)[1]} AND Diverted = 1
GROUP BY ALL"""

_ROTATION_REST = ", ".join(
    f"{c} NULLS FIRST" for c in CLEAN_FLIGHT_COLUMNS if c not in ("Tail_Number", "FlightDate", "CRSDepTime")
)

AIRCRAFT_ROTATIONS_SQL = f"""{_C},
legs AS (SELECT DISTINCT * FROM cleaned WHERE Cancelled = 0 AND Diverted = 0 AND Tail_Number IS NOT NULL),
ordered AS (
  SELECT Tail_Number, FlightDate, Origin, DepDelay,
    row_number() OVER w AS leg, lag(Dest) OVER w AS prev_dest, lag(ArrDelay) OVER w AS prev_arr_delay
  FROM legs
  WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime NULLS FIRST, {_ROTATION_REST}))
SELECT Tail_Number, FlightDate, CAST(leg AS INT) AS leg, Origin, prev_dest, prev_arr_delay, DepDelay AS dep_delay,
  prev_dest = Origin AS same_airport
FROM ordered WHERE leg >= 2"""

AIRPORT_VERSIONS_SQL = f"""{_C},
roles AS (
  SELECT FlightDate, OriginAirportID AS AirportID, Origin AS AirportCode, OriginCityName AS CityName,
    OriginState AS State, OriginStateFips AS StateFips, OriginStateName AS StateName FROM cleaned
  UNION ALL
  SELECT FlightDate, DestAirportID, Dest, DestCityName, DestState, DestStateFips, DestStateName FROM cleaned),
v AS (
  SELECT AirportID, AirportCode, CityName, State, StateFips, StateName, min(FlightDate) AS valid_from,
    max(FlightDate) AS valid_to, count(*) AS flights FROM roles GROUP BY ALL)
SELECT *, coalesce(valid_to = max(valid_to) OVER (PARTITION BY AirportID), false) AS is_current FROM v"""


def sample_routes(route_counts: DataFrame, n: int = 100, seed: int = 0) -> DataFrame:
    """``n`` routes drawn with replacement in proportion to their flight counts, repeatable per seed."""
    from airledger.operators.sampling import weighted_draws

    return weighted_draws(route_counts, ["Origin", "Dest"], "count", n, seed)


def sample_routes_sql(n: int = 100, seed: int = 0) -> str:
    """Reference SQL for the weighted draws over flight_records."""
    return f"""WITH routes AS (SELECT * FROM ({ROUTE_FREQUENCY_SQL})),
r AS (SELECT Origin, Dest, sum(count) OVER (ORDER BY Origin, Dest ROWS UNBOUNDED PRECEDING) - count AS lo,
  sum(count) OVER (ORDER BY Origin, Dest ROWS UNBOUNDED PRECEDING) AS hi FROM routes WHERE count > 0),
t AS (SELECT max(hi) AS total FROM r),
d AS (SELECT i AS draw, ('0x' || substr(md5('{seed}:' || i), 1, 15))::BIGINT % (SELECT total FROM t) AS pos
  FROM range({n}) AS g(i))
SELECT draw, Origin, Dest FROM d JOIN r ON r.lo <= d.pos AND d.pos < r.hi"""
