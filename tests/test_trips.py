"""Taxi-trip cleaning, quarantine and reports against reference SQL and their laws."""

import datetime as dt

import pytest

from airledger.jobs import trips as jobs
from airledger.plans import trips as plan
from tests.oracle import assert_same_rows

ORACLES = [
    ("clean_trips_green", plan.CLEAN_TRIPS_GREEN_SQL),
    ("clean_trips_yellow", plan.CLEAN_TRIPS_YELLOW_SQL),
    ("clean_trips_all", plan.CLEAN_TRIPS_ALL_SQL),
    ("trip_rejections", plan.TRIP_REJECTIONS_SQL),
    ("trip_revenue_by_month", plan.TRIP_REVENUE_BY_MONTH_SQL),
    ("zone_pair_flows", plan.ZONE_PAIR_FLOWS_SQL),
    ("tip_rate_by_payment", plan.TIP_RATE_BY_PAYMENT_SQL),
    ("hourly_pickups", plan.HOURLY_PICKUPS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


def test_unknown_table_name_is_rejected(spark, sf001):
    with pytest.raises(ValueError):
        jobs.clean_trips_named(spark, sf001, "purple_trips")


def test_cleaning_twice_changes_nothing(spark, sf01):
    once = jobs.clean_trips_green(spark, sf01)
    raw_like = once.drop("service_type").withColumnsRenamed(
        {"pickup_datetime": "lpep_pickup_datetime", "dropoff_datetime": "lpep_dropoff_datetime"}
    )
    twice = plan.clean_trips(raw_like, "green")
    assert once.count() == twice.count() and once.exceptAll(twice).count() == 0


def test_each_rule_rejects_its_row(spark):
    good = dict(
        VendorID=1, lpep_pickup_datetime=dt.datetime(2020, 1, 1, 8), lpep_dropoff_datetime=dt.datetime(2020, 1, 1, 8, 20),
        store_and_fwd_flag="N", RatecodeID=1, PULocationID=10, DOLocationID=20, passenger_count=1, trip_distance=2.0,
        fare_amount=10.0, extra=0.5, mta_tax=0.5, tip_amount=1.0, tolls_amount=0.0, improvement_surcharge=0.3,
        total_amount=12.3, payment_type=1, congestion_surcharge=2.5,
    )
    broken = {
        "missing": {"fare_amount": float("nan")},
        "time_order": {"lpep_dropoff_datetime": dt.datetime(2020, 1, 1, 8)},
        "passengers": {"passenger_count": 0},
        "payment_type": {"payment_type": 0},
        "ratecode": {"RatecodeID": 99},
        "vendor": {"VendorID": 6},
        "location": {"DOLocationID": 266},
        "negative_amount": {"tip_amount": -1.0},
    }
    rows = [good, good] + [{**good, **change} for change in broken.values()]
    cols = list(good)
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], (
        "VendorID long, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
        "RatecodeID long, PULocationID long, DOLocationID long, passenger_count long, trip_distance double, "
        "fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
        "improvement_surcharge double, total_amount double, payment_type long, congestion_surcharge double"))
    assert plan.clean_trips(df, "green").count() == 1
    yellow_empty = df.limit(0).withColumnsRenamed(
        {"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"})
    reasons = sorted(r["reason"] for r in plan.trip_rejections(df, yellow_empty).collect())
    assert reasons == sorted(broken)
