"""Tables that the live stream keeps: any arrival order, small batches, restarts, compaction and stopped runs."""

import random

import pyarrow.parquet as pq

from airledger.plans import live as plan
from airledger.sinks.compaction import compact_live_files, compacted_flights
from airledger.streaming import flights_stream as stream
from airledger.streaming.hourly_departures import hourly_table, start_hourly_departures


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land(table, rows, path):
    pq.write_table(table.take(rows), path)


def test_hourly_departures_hold_under_any_order_and_restarts(spark, odd, tmp_path):
    table, landing = pq.read_table(f"{odd}/flight_messages.parquet"), tmp_path / "landing"
    landing.mkdir()
    order = list(range(table.num_rows))
    random.Random(1).shuffle(order)
    schema, root = spark.read.parquet(f"{odd}/flight_messages.parquet").schema, str(tmp_path / "table")
    for run in range(2):  # each run continues where the last one stopped
        for i in range(2):
            part = 2 * run + i
            _land(table, order[part::4], landing / f"part-{part}.parquet")
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        start_hourly_departures(messages, root, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    got = hourly_table(spark, root)
    assert len(got.versions()) == 4
    want = plan.live_departures_hourly(plan.parse_flight_messages(spark.read.parquet(f"{odd}/flight_messages.parquet")))
    assert want.count() > 50
    _same(got.read(), want)
    # a batch that runs again after it was put in place changes nothing
    got.upsert(want.selectExpr("window_start", "departure_iata", "0L as flights", "0L as polls"), 3, lambda old, new: new)
    _same(got.read(), want)


def test_upserts_rewrite_only_their_parts_and_leave_few_files(spark, tmp_path):
    root = tmp_path / "table"
    table, replace = hourly_table(spark, str(root)), lambda old, new: old.join(new, ["window_start", "departure_iata"], "left_anti").unionByName(new)
    row = lambda day, n: spark.sql(f"SELECT timestamp'2026-05-01 03:00:00' + make_dt_interval({day}) AS window_start, 'AAA' AS departure_iata, {n}L AS flights, {n}L AS polls")
    table.upsert(row(0, 1).union(row(1, 1)), 0, replace)
    first = table.current()
    for version in range(1, 8):
        table.upsert(row(1, version), version, replace)
    now = table.current()
    assert len(first) == 2 and len(set(map(str, first.values())) & set(map(str, now.values()))) == 1
    assert sorted(r.flights for r in table.read().collect()) == [1, 7]
    assert len(list(root.glob("data/*/*/*.parquet"))) == 3  # two current parts and the one just replaced


def test_compaction_follows_new_messages_and_survives_a_stop(spark, odd, tmp_path, monkeypatch):
    table, landing = pq.read_table(f"{odd}/flight_messages.parquet"), tmp_path / "landing"
    landing.mkdir()
    schema = spark.read.parquet(f"{odd}/flight_messages.parquet").schema
    live, copy = str(tmp_path / "live"), str(tmp_path / "copy")

    def take_in(part, rows):
        _land(table, rows, landing / f"part-{part}.parquet")
        messages = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        stream.start_file_sink(stream.parsed_flight_stream(messages), live, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()

    half = table.num_rows // 2
    take_in(0, list(range(half)))
    take_in(1, list(range(half, table.num_rows - 3)))
    first = compact_live_files(spark, live, copy)
    _same(compacted_flights(spark, copy).read().select(*stream.LIVE_FLIGHT_COLUMNS), stream.read_flight_files(spark, live))
    counts = stream.read_flight_files(spark, live).selectExpr("nullif(flight_date, '') as flight_date").groupBy("flight_date").count()
    _same(first, counts.selectExpr("flight_date", "count", "1L"))
    before = compacted_flights(spark, copy).current()
    _same(compact_live_files(spark, live, copy), first)
    assert compacted_flights(spark, copy).current() == before

    take_in(2, list(range(table.num_rows - 3, table.num_rows)))
    with monkeypatch.context() as stopped:
        stopped.setattr("airledger.sinks.parts.PartedTable.publish", lambda *_: 1 / 0)
        try:
            compact_live_files(spark, live, copy)
        except ZeroDivisionError:
            pass
    assert compacted_flights(spark, copy).read().count() == table_rows(first)
    again = compact_live_files(spark, live, copy)
    after = compacted_flights(spark, copy).current()
    assert 0 < sum(before.get(k) != v for k, v in after.items()) <= 3
    _same(again, compact_live_files(spark, live, str(tmp_path / "anew")))
    small = compact_live_files(spark, live, str(tmp_path / "small"), target_bytes=5_000)
    assert max(r.files for r in small.collect()) > 1
    _same(small.select("flight_date", "row_count"), again.select("flight_date", "row_count"))


def table_rows(report) -> int:
    return sum(r.row_count for r in report.collect())


def test_text_after_a_json_object_is_no_object(spark):
    # made-up broken values next to sound ones
    rows = [('{"a": 1}', True), (' \n{"a": {"b": "}"}} \n', True), ("{}", True), ('{"a": 1} junk', False), ('{"a": 1}{"b": 2}', False), ('{"a": 1}, "b": 2', False), ('{"a": 1', False), ("[1]", False), ("1", False), ("", False), (None, False)]
    got = spark.createDataFrame(rows, "t string, ok boolean").select(plan.is_json_object(plan.F.col("t")).alias("got"), "ok", "t").collect()
    assert [(r.t, r.got) for r in got] == rows
