"""Saved responses and ride messages: ids, filters, encoding round trips, against SQL and brute force."""

import csv
import decimal
import io

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from airledger.functions.keys import flight_id_route
from airledger.jobs import landing, messages
from airledger.plans import live, responses, rides
from airledger.schemas import RIDE_FIELDS
from tests.oracle import assert_same_rows, normalize

ORACLES = [
    ("flight_id_route", responses.FLIGHT_ID_ROUTE_SQL),
    ("flight_id_schedule", responses.FLIGHT_ID_SCHEDULE_SQL),
    ("filter_events", responses.FILTER_EVENTS_LANDED_SQL),
    ("decode_rides", rides.DECODE_RIDES_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES, ids=[n for n, _ in ORACLES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = f"{data_root}/{folder}"
    assert_same_rows(getattr(messages, name)(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encoded_flight_messages_parse_back_to_the_events(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    encoded = messages.encode_flight_messages(spark, base)
    as_messages = encoded.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    parsed = live.parse_flight_messages(as_messages)
    flights = responses.scan_api_responses(spark.read.parquet(f"{base}/api_responses.parquet"))
    direct = flights.select(*live.flatten_event(responses.normalize_event(F.col("event")), flight_id_route(F.col("event"))))
    assert parsed.count() == direct.count()
    assert parsed.exceptAll(direct).count() == 0
    keys = encoded.select(F.get_json_object("key", "$.flight_id").alias("k"), "flight_id").collect()
    assert all(r["k"] == r["flight_id"] for r in keys)


def _brute_rides(base):
    table = pq.read_table(f"{base}/raw_files.parquet").to_pylist()
    out = []
    for row in table:
        if "landing/rides/" not in row["path"] or not row["path"].lower().endswith(".csv"):
            continue
        reader = csv.reader(io.StringIO(row["content"].decode("utf-8")))
        next(reader)
        for fields in reader:
            if not fields:
                continue
            fields = fields + [""] * (18 - len(fields))
            typed = []
            for text, (name, dtype) in zip(fields, RIDE_FIELDS):
                t = dtype.simpleString()
                if text == "":
                    typed.append(None)
                elif t == "string":
                    typed.append(text)
                elif t == "int":
                    try:
                        typed.append(int(text.strip()))
                    except ValueError:
                        typed.append(None)
                elif t.startswith("decimal"):
                    try:
                        typed.append(decimal.Decimal(text.strip()).quantize(decimal.Decimal("0.01"), decimal.ROUND_HALF_UP))
                    except decimal.InvalidOperation:
                        typed.append(None)
                else:
                    import datetime as dt

                    try:
                        typed.append(dt.datetime.strptime(text.strip(), "%Y-%m-%d %H:%M:%S"))
                    except ValueError:
                        typed.append(None)
            out.append(tuple(typed))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scan_rides_matches_brute_force(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = normalize([tuple(r) for r in landing.scan_rides(spark, base).collect()])
    assert got == normalize(_brute_rides(base))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_reverses_encode(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    scanned = landing.scan_rides(spark, base)
    encoded = messages.encode_rides(spark, base)
    decoded = rides.decode_rides(encoded).drop("key")
    assert decoded.count() == scanned.count()
    assert decoded.exceptAll(scanned).count() == 0
    keys = [r["key"] for r in rides.decode_rides(encoded).select("key").collect()]
    assert keys == [r["pu_location_id"] for r in scanned.select("pu_location_id").collect()]
