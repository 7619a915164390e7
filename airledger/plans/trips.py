"""Taxi trips: two service layouts harmonized to one, validated, deduplicated and reported on.

The green and yellow layouts differ in column order, time-column prefix and a few extra
columns. Both are renamed to the shared 18-column layout plus ``service_type``; the same rules
then give the cleaned rows and the quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from airledger.operators.rules import Rule, all_pass, not_null_or_nan_all, quarantine
from airledger.schemas import TRIP_COLUMNS, TRIP_MONEY_COLUMNS

# Time-column prefix of each service's layout.
SERVICE_PREFIXES = {"green": "lpep_", "yellow": "tpep_"}


def harmonize_trips(df: DataFrame, service: str) -> DataFrame:
    """Rename the service's time columns, keep the shared columns in order and tag the service."""
    prefix = SERVICE_PREFIXES[service]
    renamed = df.withColumnsRenamed(
        {f"{prefix}pickup_datetime": "pickup_datetime", f"{prefix}dropoff_datetime": "dropoff_datetime"}
    )
    return renamed.select(*TRIP_COLUMNS, F.lit(service).alias("service_type"))


def trip_rules(df: DataFrame) -> list[Rule]:
    """The trip rules in the order a rejected trip reports them."""
    types = dict(df.dtypes)
    c = F.col
    non_negative = F.lit(True)
    for name in ["trip_distance"] + TRIP_MONEY_COLUMNS:
        non_negative = non_negative & (c(name) >= 0)
    return [
        Rule("missing", not_null_or_nan_all(TRIP_COLUMNS, types)),
        Rule("time_order", c("dropoff_datetime") > c("pickup_datetime")),
        Rule("passengers", c("passenger_count") > 0),
        Rule("payment_type", c("payment_type").between(1, 6)),
        Rule("ratecode", c("RatecodeID").between(1, 6)),
        Rule("vendor", c("VendorID").isin(1, 2)),
        Rule("location", c("PULocationID").between(1, 265) & c("DOLocationID").between(1, 265)),
        Rule("negative_amount", non_negative),
    ]


def clean_trips(raw: DataFrame, service: str) -> DataFrame:
    """Harmonize, keep trips passing every rule, then collapse exact repeats."""
    trips = harmonize_trips(raw, service)
    return trips.filter(all_pass(trip_rules(trips))).distinct()


def trip_rejections(green: DataFrame, yellow: DataFrame) -> DataFrame:
    """Trips of both services that fail a rule, with the first rule each breaks; repeats kept."""
    g, y = harmonize_trips(green, "green"), harmonize_trips(yellow, "yellow")
    return quarantine(g, trip_rules(g)).unionByName(quarantine(y, trip_rules(y)))


def trip_revenue_by_month(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        "service_type", F.year("pickup_datetime").alias("year"), F.month("pickup_datetime").alias("month")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"),
        F.sum("passenger_count").cast("bigint").alias("passengers"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("tip_amount").alias("tip_total"),
        F.sum("total_amount").alias("revenue_total"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def zone_pair_flows(trips: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` busiest (pickup, dropoff) zone pairs; ties by pickup then dropoff zone.

    The pairs are aggregated first (bounded by zones squared), then a take-ordered keeps the
    top rows per partition before merging, so no task sees every pair.
    """
    pairs = trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg("total_amount").alias("avg_total")
    )
    order = [F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()]
    best = pairs.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "PULocationID", "DOLocationID", "trips", "avg_total"
    )


def tip_rate_by_payment(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("fare_amount") > 0)
        .groupBy("service_type", "payment_type")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"),
            (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_rate"),
        )
    )


def hourly_pickups(trips: DataFrame) -> DataFrame:
    """Trips and mean duration per service, weekday (Monday = 1) and hour of local pickup time."""
    minutes = F.expr("timestampdiff(MICROSECOND, pickup_datetime, dropoff_datetime)") / F.lit(60_000_000.0)
    return trips.groupBy(
        "service_type",
        (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("hour"),
    ).agg(F.count(F.lit(1)).cast("bigint").alias("trips"), F.avg(minutes).alias("avg_duration_min"))


# ---------------------------------------------------------------------------------------------
# The same results as plain SQL over green_trips and yellow_trips: the reference answers for tests.

_SHARED = ", ".join(TRIP_COLUMNS)
_NON_NEG = " AND ".join(f"{c} >= 0" for c in ["trip_distance"] + TRIP_MONEY_COLUMNS)
_FILLED = " AND ".join(
    f"{c} IS NOT NULL" + (f" AND NOT isnan({c})" if c in ["trip_distance"] + TRIP_MONEY_COLUMNS else "")
    for c in TRIP_COLUMNS
)


def _harmonized_sql(service: str) -> str:
    p = SERVICE_PREFIXES[service]
    return (
        f"SELECT * EXCLUDE ({p}pickup_datetime, {p}dropoff_datetime), {p}pickup_datetime AS pickup_datetime, "
        f"{p}dropoff_datetime AS dropoff_datetime FROM {service}_trips"
    )


def _clean_sql(service: str) -> str:
    return f"""SELECT DISTINCT {_SHARED}, '{service}' AS service_type FROM ({_harmonized_sql(service)})
WHERE {_FILLED} AND dropoff_datetime > pickup_datetime AND passenger_count > 0
  AND payment_type BETWEEN 1 AND 6 AND RatecodeID BETWEEN 1 AND 6 AND VendorID IN (1, 2)
  AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265 AND {_NON_NEG}"""


CLEAN_TRIPS_GREEN_SQL = _clean_sql("green")
CLEAN_TRIPS_YELLOW_SQL = _clean_sql("yellow")
CLEAN_TRIPS_ALL_SQL = f"{CLEAN_TRIPS_GREEN_SQL}\nUNION ALL\n{CLEAN_TRIPS_YELLOW_SQL}"


def _rejections_sql(service: str) -> str:
    return f"""SELECT * FROM (SELECT {_SHARED}, '{service}' AS service_type, CASE
    WHEN NOT coalesce({_FILLED}, false) THEN 'missing'
    WHEN NOT coalesce(dropoff_datetime > pickup_datetime, false) THEN 'time_order'
    WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers'
    WHEN NOT coalesce(payment_type BETWEEN 1 AND 6, false) THEN 'payment_type'
    WHEN NOT coalesce(RatecodeID BETWEEN 1 AND 6, false) THEN 'ratecode'
    WHEN NOT coalesce(VendorID IN (1, 2), false) THEN 'vendor'
    WHEN NOT coalesce(PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265, false) THEN 'location'
    WHEN NOT coalesce({_NON_NEG}, false) THEN 'negative_amount' END AS reason
  FROM ({_harmonized_sql(service)})) WHERE reason IS NOT NULL"""


TRIP_REJECTIONS_SQL = f"{_rejections_sql('green')}\nUNION ALL\n{_rejections_sql('yellow')}"

_T = f"WITH trips AS ({CLEAN_TRIPS_ALL_SQL})"

TRIP_REVENUE_BY_MONTH_SQL = f"""{_T}
SELECT service_type, CAST(year(pickup_datetime) AS INT) AS year, CAST(month(pickup_datetime) AS INT) AS month,
  count(*) AS trips, CAST(sum(passenger_count) AS BIGINT) AS passengers, sum(fare_amount) AS fare_total,
  sum(tip_amount) AS tip_total, sum(total_amount) AS revenue_total, avg(trip_distance) AS avg_distance
FROM trips GROUP BY ALL"""

ZONE_PAIR_FLOWS_SQL = f"""{_T}
SELECT CAST(row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID) AS INT) AS rank,
  PULocationID, DOLocationID, trips, avg_total
FROM (SELECT PULocationID, DOLocationID, count(*) AS trips, avg(total_amount) AS avg_total FROM trips GROUP BY ALL)
ORDER BY trips DESC, PULocationID, DOLocationID LIMIT 50"""

TIP_RATE_BY_PAYMENT_SQL = f"""{_T}
SELECT service_type, payment_type, count(*) AS trips, sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM trips WHERE fare_amount > 0 GROUP BY ALL"""

HOURLY_PICKUPS_SQL = f"""{_T}
SELECT service_type, CAST(isodow(pickup_datetime) AS INT) AS weekday, CAST(hour(pickup_datetime) AS INT) AS hour,
  count(*) AS trips, avg(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0 AS avg_duration_min
FROM trips GROUP BY ALL"""
