"""Live flight messages: parsing, quarantine, current status and reports against reference SQL."""

import pytest
from pyspark.sql import functions as F

from airledger.jobs import live as jobs
from airledger.plans import live as plan
from airledger.plans.flights import CLEANED_FLIGHTS_SQL
from tests.oracle import assert_same_rows

ORACLES = [
    ("parse_flight_messages", plan.PARSE_FLIGHT_MESSAGES_SQL),
    ("message_parse_failures", plan.MESSAGE_PARSE_FAILURES_SQL),
    ("latest_flight_status", plan.LATEST_FLIGHT_STATUS_SQL),
    ("flight_status_timeline", plan.FLIGHT_STATUS_TIMELINE_SQL),
    ("late_poll_report", plan.LATE_POLL_REPORT_SQL),
    ("live_departures_hourly", plan.LIVE_DEPARTURES_HOURLY_SQL),
    ("live_delay_by_airport", plan.LIVE_DELAY_BY_AIRPORT_SQL),
    ("duplicate_deliveries", plan.DUPLICATE_DELIVERIES_SQL),
    ("route_delay_benchmark", plan.route_delay_benchmark_sql(CLEANED_FLIGHTS_SQL)),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, base), base, sql)


def test_bad_messages_never_raise_and_keep_their_row(spark):
    # Made-up messages for the test: broken JSON, a NULL value, a NULL flight and odd delays.
    rows = [
        (b"{'flight_id': 'a'}", b'{"flight_date": "2026-05-01", "departure": {"delay": "7.9", "scheduled": "2026-05-01T10:00:00"}}'),
        (b'{"flight_id": "b"}', b'{"flight_date": "2026-05-0'),
        (None, None),
        (b"not json", b'{"flight": null, "departure": {"delay": " n/a "}}'),
        (b'{"flight_id": "c"}', b'{"departure": {"delay": 12, "actual": "unknown", "estimated": "2026-05-01T10:00:00-01:00"}, "aircraft": {}}'),
    ]
    df = spark.createDataFrame(
        [(k, v, "flights", 0, i) for i, (k, v) in enumerate(rows)], "key binary, value binary, topic string, partition int, offset long"
    )
    out = {r["flight_id"]: r for r in plan.parse_flight_messages(df).collect() if r["flight_id"]}
    assert len(plan.parse_flight_messages(df).collect()) == 5
    assert out["a"]["departure_delay"] == 7
    assert str(out["a"]["departure_scheduled"]) == "2026-05-01 10:00:00"
    assert out["b"]["flight_date"] is None
    assert out["c"]["departure_delay"] == 12 and out["c"]["departure_actual"] is None
    assert str(out["c"]["departure_estimated"]) == "2026-05-01 11:00:00"


def test_incremental_merge_equals_batch(spark, sf01):
    parsed = plan.parse_flight_messages(spark.read.parquet(f"{sf01}/flight_messages.parquet"), keep=plan.MESSAGE_META)
    early = parsed.filter(F.col("timestamp") < F.lit("2026-06-15").cast("timestamp"))
    late = parsed.filter(F.col("timestamp") >= F.lit("2026-06-15").cast("timestamp"))
    merged = plan.latest_flight_status(plan.merge_latest(plan.latest_state(early), late))
    full = plan.latest_flight_status(plan.latest_state(parsed))
    assert merged.count() == full.count()
    assert merged.exceptAll(full).count() == 0


def test_iso_times_mean_utc_whatever_the_session_time_zone(spark):
    from airledger.functions.parsing import iso_instant
    from airledger.plans.rides import type_ride_fields
    from airledger.schemas import RIDE_FIELDS

    want = {
        "2026-05-01T10:00": 1777629600, "2026-05-01": 1777593600, "2026-05": None, "10:00:00": None,
        "2026-05-01T10:00:00.5+02:00": 1777622400, "2026-05-01T10:00-01:00": 1777633200, "2026-05-01T10:00:00z": 1777629600,
        "2026-13-01": None, "": None,
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        texts = spark.createDataFrame([(t,) for t in want], "t string")
        got = {r.t: r.s for r in texts.select("t", F.unix_seconds(iso_instant(F.col("t"))).alias("s")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want
    day_only = spark.range(1).select(*type_ride_fields([F.lit("2020-01-01")] * len(RIDE_FIELDS))).first()
    times = [name for name, dtype in RIDE_FIELDS if dtype.simpleString() == "timestamp_ntz"]
    assert times and all(day_only[name] is None for name in times)
