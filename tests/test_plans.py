"""Physical plans: pruned and filtered scans, broadcast lookups, partial top-k, shared shuffles."""

import re

from airledger.jobs import flights, live, messages
from airledger.plans import facts


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scan_is_pruned_and_filtered(spark, sf001):
    plan = _plan(flights.airline_yearly_delays(spark, sf001))
    assert "PushedFilters: [IsNotNull(FlightDate)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ["TaxiOut", "AirTime", "Div1Airport", "OriginCityName", "CarrierDelay"]:
        assert unused not in read_schema


def test_route_cap_limits_before_the_shuffle(spark, sf001):
    plan = messages.filter_events(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_lookups_are_broadcast_and_keyed_tables_shuffled_once(spark, sf001):
    df = flights.fact_flights_with_ids(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") >= 4
    assert df.count() == flights.fact_flights(spark, sf001).count()
    assert df.columns[-len(facts.ID_COLUMNS):] == facts.ID_COLUMNS


def test_facts_are_shuffled_by_their_key_alone(spark, sf001):
    plan = _plan(flights.fact_flights_with_ids(spark, sf001))
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert shuffles and all(len(keys.split(", ")) == 2 for keys in shuffles)  # a column and the number of partitions
    assert sum(keys.startswith("_jk#") for keys in shuffles) == 1


def test_sequences_start_from_numbered_rows_and_not_from_the_input(spark, sf001):
    for report in (flights.aircraft_rotations, live.flight_status_timeline):
        plan = _plan(report(spark, sf001))
        assert "FileScan" not in plan and "ExistingRDD" in plan and "SortMergeJoin" in plan
        assert "Aggregate" not in plan  # the last row of each bucket tells its count


def test_a_month_is_loaded_by_a_range_of_dates(spark, sf001):
    january = spark.read.parquet(f"{sf001}/flight_records.parquet").filter(flights.in_months([(2023, 12)]))
    pushed = _plan(january).split("PushedFilters: ")[1].split("\n")[0]
    assert "GreaterThanOrEqual(FlightDate,2023-12-01)" in pushed and "LessThan(FlightDate,2024-01-01)" in pushed


def test_hinted_fact_has_the_same_rows_and_a_merge_join(spark, sf001):
    plain = flights.fact_flights_with_ids(spark, sf001)
    hinted = flights.fact_flights_hinted(spark, sf001)
    assert hinted.count() == plain.count() and hinted.exceptAll(plain).count() == 0
    assert "SortMergeJoin" in hinted._jdf.queryExecution().sparkPlan().toString()


def test_published_messages_carry_a_correlation_header(spark, sf001, tmp_path):
    from airledger.sinks.messages import publish_messages

    encoded = messages.encode_rides(spark, sf001)
    publish_messages(encoded, "rides", folder=str(tmp_path))
    back = spark.read.parquet(str(tmp_path / "rides"))
    rows = back.collect()
    assert len(rows) == encoded.count()
    assert all(r["headers"][0]["key"] == "correlation_id" and len(bytes(r["headers"][0]["value"])) == 36 for r in rows)
    assert len({bytes(r["headers"][0]["value"]) for r in rows}) == len(rows)
