"""Jobs that write run without an output folder being set, as they do on a cluster: below the warehouse folder."""

import pytest

from airledger import session
from airledger.jobs import flights, landing, live, messages, refresh, streams, trips

JOBS = [
    trips.clean_trips_green,
    flights.clean_flights,
    trips.clean_trips_all,
    trips.clean_trips_yellow,
    landing.compact_csv_folder,
    streams.compact_live_files,
    messages.encode_flight_messages,
    messages.encode_rides,
    flights.fact_flights,
    flights.fact_flights_hinted,
    flights.incremental_fact_by_month,
    flights.fact_flights_with_ids,
    landing.ingest_monthly_archives,
    live.latest_flight_status,
    streams.live_departures_hourly_stream,
    live.predict_live_arrival_delays,
    flights.publish_outputs,
    refresh.refresh_warehouse,
    streams.stream_fan_out,
    streams.stream_flights_to_files,
    streams.stream_flights_to_table,
    streams.stream_flights_with_cities,
]


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch):
    """A session that takes its executors for other processes and has no output folder."""
    session.ensure_checkpoint_dir(spark)
    before = spark.conf.get(session.OUTPUT_DIR_CONF, None)
    spark.conf.unset(session.OUTPUT_DIR_CONF)
    spark.conf.set("spark.airledger.warehouse", str(tmp_path))
    monkeypatch.setattr(session, "WAREHOUSE_DIR_CONF", "spark.airledger.warehouse", raising=False)
    monkeypatch.setattr(session, "_is_local", lambda _: False)
    yield
    spark.conf.unset("spark.airledger.warehouse")
    if before:
        spark.conf.set(session.OUTPUT_DIR_CONF, before)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_needs_no_output_folder(spark, sf001, warehouse, job):
    assert job(spark, sf001).count() > 0
    assert spark.conf.get(session.OUTPUT_DIR_CONF, None) is None  # no folder of this process alone was taken
