"""Streaming sinks: equal to the batch parse, and no loss or repeats across a restart."""

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from airledger.jobs import live, streams
from airledger.plans.live import parse_flight_messages
from airledger.streaming import flights_stream as stream


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_file_and_table_sinks_equal_batch_parse(spark, sf01):
    batch = live.parse_flight_messages(spark, sf01)
    _same(streams.stream_flights_to_files(spark, sf01), batch)
    _same(streams.stream_flights_to_table(spark, sf01), batch)
    _same(streams.stream_fan_out(spark, sf01), batch)


def test_restart_from_checkpoint_loses_and_repeats_nothing(spark, sf01, tmp_path):
    table = pq.read_table(f"{sf01}/flight_messages.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), landing / "part-0.parquet")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run_once():
        msgs = spark.readStream.schema(spark.read.parquet(f"{sf01}/flight_messages.parquet").schema).parquet(str(landing))
        stream.start_file_sink(stream.parsed_flight_stream(msgs), out, ckpt, available_now=True).awaitTermination()

    run_once()
    pq.write_table(table.slice(half), landing / "part-1.parquet")
    run_once()
    run_once()
    _same(stream.read_flight_files(spark, out), parse_flight_messages(spark.read.parquet(f"{sf01}/flight_messages.parquet")))


def test_streamed_upserts_equal_the_batch_current_status(spark, sf01, tmp_path):
    from airledger.plans import live as plan
    from airledger.streaming import current_status

    table = pq.read_table(f"{sf01}/flight_messages.parquet")
    landing = tmp_path / "landing"
    landing.mkdir()
    third = table.num_rows // 3
    schema = spark.read.parquet(f"{sf01}/flight_messages.parquet").schema
    state_root, ckpt = str(tmp_path / "state"), str(tmp_path / "ckpt")
    for i, part in enumerate([table.slice(0, third), table.slice(third, third), table.slice(2 * third)]):
        pq.write_table(part, landing / f"part-{i}.parquet")
        msgs = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(landing))
        current_status.start_current_status_stream(msgs, state_root, ckpt, available_now=True).awaitTermination()
    state = current_status.status_table(spark, state_root)
    parsed = plan.parse_flight_messages(spark.read.parquet(f"{sf01}/flight_messages.parquet"), keep=plan.MESSAGE_META)
    want = plan.latest_flight_status(plan.latest_state(parsed))
    assert len(state.versions()) == 3
    current_status.upsert_batch(state, parsed, 1)  # this batch is in place already
    _same(plan.latest_flight_status(state.read()), want)
    _same(live.latest_flight_status(spark, sf01), want)


def test_a_small_batch_rewrites_only_its_buckets_and_disk_stays_bounded(spark, sf001, tmp_path):
    from airledger.plans import live as plan
    from airledger.streaming import current_status

    parsed = plan.parse_flight_messages(spark.read.parquet(f"{sf001}/flight_messages.parquet"), keep=plan.MESSAGE_META).where("flight_id IS NOT NULL").cache()
    state = current_status.status_table(spark, str(tmp_path), buckets=4)
    current_status.upsert_batch(state, parsed, 0)
    first, one = state.current(), parsed.orderBy("flight_id", "timestamp", "partition", "offset").limit(1).cache()
    for batch in range(1, 11):
        current_status.upsert_batch(state, one, batch)
    now = state.current()
    assert len(now) == 4 and sum(now[k] != first[k] for k in now) == 1
    assert len(list(tmp_path.glob("data/*/*/*.parquet"))) <= 6
    polls = parsed.groupBy("flight_id").count().join(one.select("flight_id", F.lit(10).alias("more")), "flight_id", "left")
    _same(state.read().select("flight_id", "polls"), polls.select("flight_id", F.col("count") + F.coalesce("more", F.lit(0))))


def test_continuous_fan_out_waits_for_its_own_sinks(spark, sf001, tmp_path):
    import threading
    import time

    messages = stream.message_stream_from_files(spark, f"{sf001}/flight_messages.parquet")
    stream.start_file_sink(stream.parsed_flight_stream(messages), str(tmp_path / "a"), str(tmp_path / "b"), True).awaitTermination()
    stopped = []

    def stop_one():
        while len(spark.streams.active) < 2:
            time.sleep(0.2)
        time.sleep(3)
        stopped.append(True)
        spark.streams.active[0].stop()

    thread = threading.Thread(target=stop_one)
    thread.start()
    queries = stream.run_fan_out(spark, messages, str(tmp_path / "files"), "fan_out_waits", str(tmp_path / "checkpoints"))
    assert stopped
    thread.join()
    for query in queries:
        query.stop()
