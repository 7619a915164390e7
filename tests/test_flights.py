"""Flight cleaning, reports and the star schema against reference SQL and against their laws."""

import pytest
from pyspark.sql import functions as F

from airledger.jobs import flights as jobs
from airledger.plans import dimensions as dims
from airledger.plans import facts
from airledger.plans import flight_reports as reports
from airledger.plans import flights as plan
from airledger.schemas import FLIGHT_RECORD_COLUMNS, FLIGHT_RECORD_SCHEMA
from tests.oracle import assert_same_rows

ORACLES = [
    ("flight_rejections", plan.FLIGHT_REJECTIONS_SQL),
    ("reconcile_flight_counts", plan.RECONCILE_COUNTS_SQL),
    ("airline_yearly_delays", reports.AIRLINE_YEARLY_DELAYS_SQL),
    ("traffic_delay_summary", reports.TRAFFIC_DELAY_SUMMARY_SQL),
    ("route_frequency", reports.ROUTE_FREQUENCY_SQL),
    ("on_time_rate", reports.ON_TIME_RATE_SQL),
    ("delay_cause_totals", reports.DELAY_CAUSE_TOTALS_SQL),
    ("cancellation_reasons", reports.CANCELLATION_REASONS_SQL),
    ("tail_number_activity", reports.TAIL_NUMBER_ACTIVITY_SQL),
    ("distinct_tails_by_year", reports.DISTINCT_TAILS_BY_YEAR_SQL),
    ("busiest_routes_by_year", reports.BUSIEST_ROUTES_BY_YEAR_SQL),
    ("carrier_market_share", reports.CARRIER_MARKET_SHARE_SQL),
    ("worst_delay_airports", reports.WORST_DELAY_AIRPORTS_SQL),
    ("weekday_delay_profile", reports.WEEKDAY_DELAY_PROFILE_SQL),
    ("calendar_mismatches", reports.CALENDAR_MISMATCHES_SQL),
    ("diversion_airports", reports.DIVERSION_AIRPORTS_SQL),
    ("aircraft_rotations", reports.AIRCRAFT_ROTATIONS_SQL),
    ("airport_versions", reports.AIRPORT_VERSIONS_SQL),
    ("dim_time", dims.DIM_TIME_SQL),
    ("dim_airport", dims.DIM_AIRPORT_SQL),
    ("dim_airline", dims.DIM_AIRLINE_SQL),
    ("dim_delay", dims.DIM_DELAY_SQL),
    ("dim_cancel", dims.DIM_CANCEL_SQL),
    ("dimension_key_conflicts", dims.DIMENSION_KEY_CONFLICTS_SQL),
    ("fact_flights", facts.FACT_FLIGHTS_SQL),
    ("fact_flights_narrow", facts.FACT_FLIGHTS_NARROW_SQL),
    ("incremental_fact_by_month", facts.INCREMENTAL_FACT_SQL),
    (
        "fact_flights_with_ids",
        facts.fact_with_ids_sql(dims.DIM_TIME_SQL, dims.DIM_AIRPORT_SQL, dims.DIM_AIRLINE_SQL, dims.DIM_DELAY_SQL, dims.DIM_CANCEL_SQL),
    ),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_flights_matches_sql_and_counts(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    n = assert_same_rows(jobs.clean_flights(spark, base), base, plan.CLEANED_FLIGHTS_SQL)
    counts = jobs.reconcile_flight_counts(spark, base).first()
    assert counts["cleaned_rows"] == n


def test_counts_of_distinct_rows_use_as_many_tasks_as_the_rows_need(spark, monkeypatch):
    empty = dict.fromkeys(FLIGHT_RECORD_COLUMNS)
    changes = [{}, {}, {"Origin": "A"}, {"Dest": "A"}, {"DepDelay": 0.0}, {"DepDelay": -0.0}, {"DepDelay": float("nan")}, {"DepDelay": float("nan")}, {"Origin": ""}]
    raw = spark.createDataFrame([tuple((empty | c).values()) for c in changes], FLIGHT_RECORD_SCHEMA)
    monkeypatch.setattr(plan, "ROWS_A_TASK", 2)
    counted = plan.reconcile_counts(raw)
    assert tuple(counted.first()) == (9, 0, 9, 6)
    assert "REPARTITION_BY_NUM" in counted._jdf.queryExecution().toString()


def test_cleaning_is_idempotent(spark, sf01):
    once = jobs.clean_flights(spark, sf01)
    twice = plan.clean_flights(once)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0


def test_rejections_and_cleaned_partition_the_input(spark, odd):
    raw = plan.read_flight_records(spark, f"{odd}/flight_records.parquet")
    rejected = plan.flight_rejections(raw)
    cleaned = plan.clean_flights(raw)
    assert rejected.count() + cleaned.count() == raw.count()


def test_quantiles_are_within_rank_error(spark, sf01):
    got = {r[0]: r for r in jobs.arrival_delay_quantiles(spark, sf01).collect()}
    cleaned = plan.clean_flights(plan.read_flight_records(spark, f"{sf01}/flight_records.parquet"))
    base = plan.operated(cleaned).filter(F.col("ArrDelay").isNotNull())
    by_airline = {}
    for row in base.select("IATA_CODE_Reporting_Airline", "ArrDelay").collect():
        by_airline.setdefault(row[0], []).append(row[1])
    assert set(got) == set(by_airline)
    for airline, values in by_airline.items():
        values.sort()
        n = len(values)
        assert got[airline]["flights"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[airline][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert v in values
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_dense_ids_are_one_to_n_under_any_partitioning(spark):
    from airledger.operators.dense_ids import assign_dense_ids

    rows = [(i % 7 if i % 5 else None, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(13)
    for parts in (1, 3, 16):
        out = assign_dense_ids(df, ["a", "b"], "id", num_partitions=parts).collect()
        ids = sorted(r["id"] for r in out)
        assert ids == list(range(1, 501))
        ordered = sorted(out, key=lambda r: r["id"])
        keys = [(r["a"] is not None, r["a"] if r["a"] is not None else 0, r["b"]) for r in ordered]
        assert keys == sorted(keys)


def test_build_dimensions_rejects_unknown_names(spark, sf001):
    with pytest.raises(ValueError):
        jobs.build_dimensions(spark, sf001, ["time", "planes"])


def test_build_dimensions_reports_rows(spark, sf001):
    out = {r["dimension"]: r["row_count"] for r in jobs.build_dimensions(spark, sf001, ["time", "all"]).collect()}
    assert set(out) == {"time", "airport", "airline", "delay", "cancel"}
    assert out["time"] == jobs.dim_time(spark, sf001).count()
    only = jobs.build_dimensions(spark, sf001, ["airline"]).collect()
    assert [r["dimension"] for r in only] == ["airline"]


def test_incremental_load_replaces_only_the_month(spark, sf001, tmp_path):
    records = f"{sf001}/flight_records.parquet"
    path = str(tmp_path / "fact")
    jobs.load_fact_months(spark, records, path)
    before = spark.read.parquet(path).count()
    jobs.load_fact_months(spark, records, path, [(2006, 5)])
    jobs.load_fact_months(spark, records, path, [(2006, 5)])
    assert spark.read.parquet(path).count() == before


def test_a_month_without_flights_any_more_is_emptied(spark, sf001, tmp_path):
    records = spark.read.parquet(f"{sf001}/flight_records.parquet")
    path, day = str(tmp_path / "fact"), F.col("FlightDate")
    jobs.load_fact_months(spark, f"{sf001}/flight_records.parquet", path)
    before = spark.read.parquet(path)
    year, month, n = before.groupBy("year", "month").count().orderBy("year", "month").first()
    total = before.count()
    records.filter((F.year(day) != year) | (F.month(day) != month)).write.parquet(str(tmp_path / "records"))
    jobs.load_fact_months(spark, str(tmp_path / "records"), path, [(year, month)])
    after = spark.read.parquet(path)
    assert after.count() == total - n and after.filter((F.col("year") == year) & (F.col("month") == month)).count() == 0
