"""The command-line refresh through a second table format, airport importance, cities and expected delays."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from airledger.jobs import flights, landing, live, refresh, streams, trips
from airledger.operators.importance import node_importance
from airledger.plans import delay_model, dimensions, facts
from airledger.plans.flight_reports import airports_by_code
from airledger.plans.flights import clean_flights
from airledger.schemas import FLIGHT_RECORD_COLUMNS


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_writes_and_reads_all_tables_through_a_named_format(spark, sf001, tmp_path):
    where = ["--format", "orc", "--option", f"path={tmp_path}/{{table}}", "--option", "compression=zlib"]
    first = {r.table_name: r.row_count for r in refresh.main([sf001, *where]).collect()}
    assert list(first) == [*(f"dim_{n}" for n in dimensions.DIMENSION_BUILDERS), "fact_table", "green_trips_cleaned", "yellow_trips_cleaned", "trips_cleaned"]
    assert {r.table_name: r.row_count for r in refresh.main([sf001, *where]).collect()} == first
    stored = {name: spark.read.orc(f"{tmp_path}/{name}") for name in first}
    assert {name: df.count() for name, df in stored.items()} == first

    archived = landing.ingest_monthly_archives(spark, sf001)
    archived.sparkSession.conf.set("spark.sql.caseSensitive", "true")
    archived.select(*FLIGHT_RECORD_COLUMNS).write.parquet(str(tmp_path / "_archived"))
    cleaned = clean_flights(spark.read.parquet(str(tmp_path / "_archived")))
    built = {name: build(cleaned) for name, build in dimensions.DIMENSION_BUILDERS.items()}
    for name, df in built.items():
        _same(stored[f"dim_{name}"], df)
    _same(stored["fact_table"], facts.fact_flights_with_ids(facts.fact_flights(cleaned), *(built[n] for n in ("time", "airport", "airline", "delay", "cancel"))))
    _same(stored["trips_cleaned"], trips.all_cleaned_trips(spark, sf001))


def test_refresh_rejects_unknown_names_before_writing(spark, sf001, tmp_path):
    where = ["--option", f"path={tmp_path}/{{table}}"]
    for wrong in (["--dims", "time", "weather"], ["--trips", "purple_trips"]):
        with pytest.raises(ValueError):
            refresh.main([sf001, *where, *wrong])
    assert not list(tmp_path.iterdir())
    chosen = refresh.main([sf001, *where, "--dims", "time", "--trips", "green_trips"])
    assert [r.table_name for r in chosen.collect()] == ["dim_time", "green_trips_cleaned"]


def exact_importance(links):
    names = sorted({n for a, b, _ in links for n in (a, b)})
    at, n = {x: i for i, x in enumerate(names)}, len(names)
    flow = np.zeros((n, n))
    for a, b, w in links:
        flow[at[b], at[a]] += w
    out = flow.sum(axis=0)
    flow = np.where(out > 0, flow / np.where(out > 0, out, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * flow, np.full(n, 0.15 / n))))


def test_importance_equals_an_exact_solve(spark):
    draw = random.Random(2)
    chain = [("a", "b", 3), ("b", "c", 1), ("c", "a", 2), ("a", "a", 5), ("c", "end", 7), ("two", "way", 1), ("way", "two", 1)]
    for links in (chain, [("x", "y", 1)], [("self", "self", 2)], [(f"n{draw.randrange(40)}", f"n{draw.randrange(60)}", draw.randint(1, 90)) for _ in range(300)]):
        df, want = spark.createDataFrame(links, "source string, target string, weight long"), exact_importance(links)
        for rows in (df, df.union(df)):
            got = {r.node: r.score for r in node_importance(rows).collect()}
            assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-9
            assert all(abs(got[n] / want[n] - 1) < 1e-4 for n in want)
    assert node_importance(df.limit(0)).count() == 0


def test_every_message_keeps_one_row_with_its_cities(spark, odd):
    got = streams.stream_flights_with_cities(spark, odd)
    messages = spark.read.parquet(f"{odd}/flight_messages.parquet").where("topic = 'flights'")
    _same(got.select("partition", "offset"), messages.select("partition", "offset"))
    _same(got.select("flight_id", "departure_iata", "arrival_delay"), live.parse_flight_messages(spark, odd).select("flight_id", "departure_iata", "arrival_delay"))
    names = {r.AirportCode: r for r in airports_by_code(flights.cleaned_flights(spark, odd)).collect()}
    latest = flights.airport_versions(spark, odd).where("AirportCode is not null").groupBy("AirportCode").agg(F.max("valid_to").alias("valid_to"))
    in_use = flights.airport_versions(spark, odd).join(latest, ["AirportCode", "valid_to"])
    assert {(r.AirportCode, r.CityName) for r in in_use.collect()} >= {(c, r.CityName) for c, r in names.items()} and len(names) == latest.count()
    for r in got.collect():
        assert (r.departure_city, r.arrival_state) == (getattr(names.get(r.departure_iata), "CityName", None), getattr(names.get(r.arrival_iata), "StateName", None))


def test_expected_delays_follow_departure_delays_alone(spark, sf001, tmp_path, monkeypatch):
    draw = random.Random(5)
    flown = [(float(d), f"A{i % 4}", f"P{i % 9}", d + draw.gauss(0, 4)) for i in range(800) for d in [draw.choice([-3, 0, 20, 90])]]
    history = spark.createDataFrame(flown, "departure_delay double, airline string, airport string, label double")
    rows = [(str(i), draw.choice(["landed", None, "cancelled"]), d, d + 1, f"A{i % 6}", f"P{i % 12}") for i, d in enumerate([0, 20, 90, 5, 60] * 20)] + [("bare", None, None, None, None, None)]
    current = spark.createDataFrame(rows, "flight_id string, flight_status string, departure_delay int, arrival_delay int, airline_id string, departure_iata string")
    model = delay_model.delay_model(spark, history, str(tmp_path / "model"))
    got = delay_model.predict_arrival_delays(current, model).collect()
    assert len(got) == sum(r[1] != "cancelled" for r in rows)
    assert all(r.predicted_arrival_delay is not None and np.isfinite(r.predicted_arrival_delay) for r in got)
    judged, mean = [r for r in got if r.arrival_delay is not None], float(np.mean([r[3] for r in flown]))
    error = lambda guess: np.mean([abs(guess(r) - r.arrival_delay) for r in judged])
    assert error(lambda r: r.predicted_arrival_delay) < 0.3 * error(lambda r: mean)

    monkeypatch.setattr(delay_model, "fit_delay_model", lambda _: 1 / 0)  # a second run must not learn again
    again = delay_model.delay_model(spark, history, str(tmp_path / "model"))
    blind = delay_model.predict_arrival_delays(current.withColumn("arrival_delay", F.lit(999)), again).collect()
    assert {r.flight_id: r.predicted_arrival_delay for r in blind} == {r.flight_id: r.predicted_arrival_delay for r in got}
    assert delay_model.delay_model(spark, history.limit(0), str(tmp_path / "none")) is None
