"""Live flight messages: parsing to the flat 31-column table, quarantine, current status and reports.

Parsing is one stateless projection (decode, parse JSON by the declared schema, flatten, cast),
so the same function serves a batch read of the message log and a Structured Streaming source.
Every conversion is lenient: bad input gives NULLs and the row stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from airledger.functions.parsing import iso_instant, lenient_int, utc_date, utc_hour_start
from airledger.operators.sequences import sequence_in_groups
from airledger.schemas import (
    ARRIVAL_LEAVES,
    DEPARTURE_LEAVES,
    FLIGHT_EVENT_SCHEMA,
    LIVE_FLIGHT_COLUMNS,
    MESSAGE_KEY_SCHEMA,
    TIME_LEAVES,
)

FLIGHTS_TOPIC = "flights"
RIDES_TOPIC = "rides"
MESSAGE_META = ["timestamp", "partition", "offset"]


def utf8(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def key_flight_id(key: Column) -> Column:
    """flight_id from a message key holding a JSON object (single or double quotes)."""
    return F.from_json(utf8(key), MESSAGE_KEY_SCHEMA)["flight_id"]


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object (NULL, broken or further text gives false).

    The parser stops at the object's end, so the text is read as a value that something else follows.
    """
    followed = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"whole":1}')))
    return F.coalesce(text.rlike(r"^\s*\{") & (followed == F.array(F.lit("value"), F.lit("whole"))), F.lit(False))


def parse_event(value: Column) -> Column:
    """The value parsed by the declared event schema; NULL unless it is a complete JSON object."""
    text = utf8(value)
    return F.when(is_json_object(text), F.from_json(text, FLIGHT_EVENT_SCHEMA))


def _leaf(side: str, leaf: str, ev: Column) -> Column:
    v = ev[side][leaf]
    if leaf == "delay":
        return lenient_int(v)
    if leaf in TIME_LEAVES:
        return iso_instant(v)
    return v


def flatten_event(ev: Column, flight_id: Column) -> list[Column]:
    """The 31 flat live-flight columns of a parsed event, in table order."""
    return (
        [flight_id.alias("flight_id"), ev["flight_date"].alias("flight_date"), ev["flight_status"].alias("flight_status")]
        + [_leaf("departure", leaf, ev).alias(f"departure_{leaf}") for leaf in DEPARTURE_LEAVES]
        + [_leaf("arrival", leaf, ev).alias(f"arrival_{leaf}") for leaf in ARRIVAL_LEAVES]
        + [
            ev["airline"]["iata"].alias("airline_id"),
            ev["flight"]["number"].alias("flight_number"),
            ev["flight"]["codeshared"]["flight_iata"].alias("codeshared_flight_id"),
        ]
    )


def parse_flight_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Flight-topic messages to flat live flights, one row per message; ``keep`` adds message columns."""
    flights = messages.filter(F.col("topic") == FLIGHTS_TOPIC) if "topic" in messages.columns else messages
    parsed = flights.select(
        *(keep or []), key_flight_id(F.col("key")).alias("_fid"), parse_event(F.col("value")).alias("_ev")
    )
    return parsed.select(*flatten_event(F.col("_ev"), F.col("_fid")), *(keep or []))


def message_parse_failures(messages: DataFrame) -> DataFrame:
    """Flight messages whose value or key cannot be used, with the first reason in rule order."""
    text = utf8("value")
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~is_json_object(text), "bad_json")
        .when(F.get_json_object(text, "$.flight").isNull(), "no_flight")
        .when(F.col("key").isNull() | key_flight_id(F.col("key")).isNull(), "bad_key")
    )
    return (
        messages.filter(F.col("topic") == FLIGHTS_TOPIC)
        .select("partition", "offset", "timestamp", reason.alias("reason"), text.alias("value_text"))
        .filter(F.col("reason").isNotNull())
    )


def _recency() -> Column:
    """Which message is newer: later timestamp, then higher partition, then higher offset."""
    return F.struct(F.col("timestamp"), F.col("partition"), F.col("offset"))


def latest_state(parsed_with_meta: DataFrame) -> DataFrame:
    """Per flight_id: the newest message's row, when it was seen, and how many polls there were.

    ``max_by`` is a mergeable aggregate, combined map-side, so a flight polled very often does
    not load one task, and merging a newer batch into an existing state is the same aggregate.
    """
    rows = parsed_with_meta.filter(F.col("flight_id").isNotNull())
    payload = F.struct(*[F.col(c) for c in LIVE_FLIGHT_COLUMNS if c != "flight_id"], *[F.col(c) for c in MESSAGE_META])
    polls = F.col("polls") if "polls" in rows.columns else F.lit(1)
    agg = rows.groupBy("flight_id").agg(
        F.max_by(payload, _recency()).alias("_row"), F.sum(polls).cast("bigint").alias("polls")
    )
    return agg.select("flight_id", "_row.*", "polls")


def merge_latest(state: DataFrame, newer: DataFrame) -> DataFrame:
    """Upsert: fold a batch of newly parsed messages (with meta) into an existing state."""
    incoming = latest_state(newer)
    return latest_state(state.unionByName(incoming))


def latest_flight_status(state: DataFrame) -> DataFrame:
    """The current-status table as published: 31 columns, last_seen and polls."""
    return state.select(*LIVE_FLIGHT_COLUMNS, F.col("timestamp").alias("last_seen"), "polls")


def flight_status_timeline(parsed_with_meta: DataFrame) -> DataFrame:
    """Each flight's status changes in message-time order; the first poll always counts.

    Polls are sequenced per (flight, UTC hour of the message) and stitched across hours, so a
    flight polled far more often than the rest is still spread over many tasks. Only the change
    rows, a few per flight, are then numbered per flight.
    """
    rows = parsed_with_meta.filter(F.col("flight_id").isNotNull() & F.col("flight_status").isNotNull())
    order = ["timestamp", "partition", "offset"]
    rows = rows.withColumn("_msg_hour", F.floor(F.unix_seconds("timestamp") / F.lit(3600)))
    sequenced = sequence_in_groups(rows, ["flight_id"], "_msg_hour", order, ["flight_status"], ["flight_id", "flight_status", "timestamp"], "_pos")
    changes = sequenced.filter(
        F.col("prev_flight_status").isNull() | (F.col("prev_flight_status") != F.col("flight_status"))
    )
    w = Window.partitionBy("flight_id").orderBy("_pos")
    return changes.select(
        "flight_id",
        F.row_number().over(w).alias("seq"),
        F.col("prev_flight_status").alias("from_status"),
        F.col("flight_status").alias("to_status"),
        F.col("timestamp").alias("changed_at"),
    )


def late_poll_report(parsed_with_meta: DataFrame) -> DataFrame:
    """Per UTC message date: messages, those more than 24 h after scheduled departure, worst lag."""
    rows = parsed_with_meta.filter(F.col("departure_scheduled").isNotNull())
    lag_us = F.unix_micros("timestamp") - F.unix_micros("departure_scheduled")
    return rows.groupBy(utc_date(F.col("timestamp")).alias("message_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("messages"),
        F.count(F.when(lag_us > F.lit(24 * 3600 * 1_000_000), 1)).cast("bigint").alias("late"),
        (F.max(lag_us) / F.lit(3600 * 1_000_000.0)).alias("max_lag_hours"),
    )


def live_departures_hourly(parsed: DataFrame, distinct=F.countDistinct) -> DataFrame:
    """Distinct flights and polls per departure airport and UTC hour of scheduled departure.

    ``distinct`` counts the distinct values of a column; a stream needs one that it can keep as state.
    """
    rows = parsed.filter(
        F.col("flight_id").isNotNull() & F.col("departure_iata").isNotNull() & F.col("departure_scheduled").isNotNull()
    )
    return rows.groupBy(utc_hour_start(F.col("departure_scheduled")).alias("window_start"), "departure_iata").agg(
        distinct("flight_id").cast("bigint").alias("flights"), F.count(F.lit(1)).cast("bigint").alias("polls")
    )


CITY_COLUMNS = [
    "partition", "offset", "flight_id", "flight_date", "flight_status", "airline_id", "flight_number",
    *[f"{side}_{c}" for side in ("departure", "arrival") for c in ("iata", "city", "state", "scheduled", "delay")],
]


def flights_with_cities(parsed: DataFrame, airports: DataFrame) -> DataFrame:
    """Add city and state of both airports; ``airports`` has one row for each code, so no row is added or dropped.

    The world's airports bound the lookup, so it is broadcast.
    """
    for side in ("departure", "arrival"):
        named = airports.select(F.col("AirportCode").alias(f"{side}_iata"), F.col("CityName").alias(f"{side}_city"), F.col("StateName").alias(f"{side}_state"))
        parsed = parsed.join(F.broadcast(named), f"{side}_iata", "left")
    return parsed.select(*CITY_COLUMNS)


def live_delay_by_airport(current: DataFrame) -> DataFrame:
    """Current delay picture per departure airport from one row per flight."""
    return (
        current.filter(F.col("departure_iata").isNotNull())
        .groupBy("departure_iata")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("flights"),
            F.count(F.when(F.col("departure_delay") > 15, 1)).cast("bigint").alias("delayed"),
            F.avg("departure_delay").alias("avg_delay"),
            F.max("departure_delay").alias("max_delay"),
        )
    )


def route_delay_benchmark(current: DataFrame, cleaned_flights: DataFrame) -> DataFrame:
    """Live departure delay per route beside the route's historical mean from cleaned flights.

    Both sides are aggregated to one row per route before the join, so the join size is bounded
    by the number of routes, not by the flights.
    """
    live = (
        current.filter(F.col("departure_iata").isNotNull() & F.col("arrival_iata").isNotNull())
        .groupBy("departure_iata", "arrival_iata")
        .agg(F.count(F.lit(1)).cast("bigint").alias("live_flights"), F.avg("departure_delay").alias("live_avg_delay"))
    )
    hist = (
        cleaned_flights.filter(F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("DepDelay").isNotNull())
        .groupBy(F.col("Origin").alias("departure_iata"), F.col("Dest").alias("arrival_iata"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("hist_flights"), F.avg("DepDelay").alias("hist_avg_delay"))
    )
    return live.join(hist, ["departure_iata", "arrival_iata"], "left").select(
        "departure_iata", "arrival_iata", "live_flights", "live_avg_delay",
        F.coalesce("hist_flights", F.lit(0)).cast("bigint").alias("hist_flights"), "hist_avg_delay",
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Flight messages delivered more than once with identical key and value bytes.

    Groups on the key and a SHA-256 digest of the value, so each message ships a fixed 32 bytes
    through the shuffle instead of its whole body.
    """
    rows = messages.filter((F.col("topic") == FLIGHTS_TOPIC) & F.col("value").isNotNull())
    first = F.min_by(F.struct("partition", "offset"), F.struct("timestamp", "partition", "offset"))
    groups = rows.groupBy("key", F.sha2(F.col("value"), 256).alias("_digest"), F.length("value").alias("_len")).agg(
        F.count(F.lit(1)).cast("bigint").alias("copies"), first.alias("_first")
    )
    return groups.filter(F.col("copies") > 1).select(
        key_flight_id(F.col("key")).alias("flight_id"),
        "copies",
        F.col("_first.partition").alias("first_offset_partition"),
        F.col("_first.offset").alias("first_offset"),
    )


# ---------------------------------------------------------------------------------------------
# The same results as plain SQL over flight_messages: the reference answers for tests. The key
# is a printed dict with single quotes, which the SQL engine reads after swapping the quotes.


def _leaf_sql(side: str, leaf: str) -> str:
    raw = f"json_extract_string(j, '$.{side}.{leaf}')"
    if leaf == "delay":
        return (
            f"CASE WHEN regexp_matches(trim({raw}), '^[+-]?[0-9]+([.][0-9]*)?$') "
            f"THEN try_cast(regexp_extract(trim({raw}), '^([+-]?[0-9]+)', 1) AS INTEGER) END"
        )
    if leaf in TIME_LEAVES:
        return f"try_cast(trim({raw}) AS TIMESTAMPTZ)"
    return raw


_FLAT_SQL_COLUMNS = ",\n  ".join(
    ["fid AS flight_id", "json_extract_string(j, '$.flight_date') AS flight_date",
     "json_extract_string(j, '$.flight_status') AS flight_status"]
    + [f"{_leaf_sql('departure', leaf)} AS departure_{leaf}" for leaf in DEPARTURE_LEAVES]
    + [f"{_leaf_sql('arrival', leaf)} AS arrival_{leaf}" for leaf in ARRIVAL_LEAVES]
    + ["json_extract_string(j, '$.airline.iata') AS airline_id",
       "json_extract_string(j, '$.flight.number') AS flight_number",
       "json_extract_string(j, '$.flight.codeshared.flight_iata') AS codeshared_flight_id"]
)

_PARSED_MESSAGES_CTE = f"""
m AS (
  SELECT partition, "offset", timestamp, key, value, decode(key) AS k, decode(value) AS v
  FROM flight_messages WHERE topic = 'flights'),
p AS (
  SELECT *, CASE WHEN json_type(try_cast(v AS JSON)) = 'OBJECT' THEN try_cast(v AS JSON) END AS j,
    json_extract_string(CASE WHEN json_type(try_cast(replace(k, '''', '"') AS JSON)) = 'OBJECT'
      THEN try_cast(replace(k, '''', '"') AS JSON) END, '$.flight_id') AS fid
  FROM m),
parsed AS (
  SELECT {_FLAT_SQL_COLUMNS},
  timestamp, partition, "offset"
  FROM p)"""

PARSE_FLIGHT_MESSAGES_SQL = f"""WITH {_PARSED_MESSAGES_CTE}
SELECT {", ".join(LIVE_FLIGHT_COLUMNS)} FROM parsed"""

MESSAGE_PARSE_FAILURES_SQL = f"""WITH {_PARSED_MESSAGES_CTE}
SELECT partition, "offset", timestamp, reason, v AS value_text FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
    WHEN j IS NULL THEN 'bad_json'
    WHEN json_extract(j, '$.flight') IS NULL OR json_type(json_extract(j, '$.flight')) = 'NULL' THEN 'no_flight'
    WHEN fid IS NULL THEN 'bad_key' END AS reason
  FROM p) WHERE reason IS NOT NULL"""

_LATEST_SQL = f"""WITH {_PARSED_MESSAGES_CTE},
latest AS (
  SELECT {", ".join(LIVE_FLIGHT_COLUMNS)}, timestamp AS last_seen, polls FROM (
    SELECT *, count(*) OVER (PARTITION BY flight_id) AS polls,
      row_number() OVER (PARTITION BY flight_id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM parsed WHERE flight_id IS NOT NULL) WHERE rn = 1)"""

LATEST_FLIGHT_STATUS_SQL = f"{_LATEST_SQL}\nSELECT * FROM latest"

FLIGHT_STATUS_TIMELINE_SQL = f"""WITH {_PARSED_MESSAGES_CTE},
ordered AS (
  SELECT flight_id, lag(flight_status) OVER w AS from_status, flight_status AS to_status, timestamp AS changed_at,
    row_number() OVER w AS pos
  FROM parsed WHERE flight_id IS NOT NULL AND flight_status IS NOT NULL
  WINDOW w AS (PARTITION BY flight_id ORDER BY timestamp, partition, "offset"))
SELECT flight_id, CAST(row_number() OVER (PARTITION BY flight_id ORDER BY pos) AS INT) AS seq, from_status, to_status,
  changed_at
FROM ordered WHERE from_status IS NULL OR from_status <> to_status"""

LATE_POLL_REPORT_SQL = f"""WITH {_PARSED_MESSAGES_CTE}
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS message_date, count(*) AS messages,
  count(*) FILTER (WHERE epoch_us(timestamp) - epoch_us(departure_scheduled) > 86400000000) AS late,
  max(epoch_us(timestamp) - epoch_us(departure_scheduled)) / 3600000000.0 AS max_lag_hours
FROM parsed WHERE departure_scheduled IS NOT NULL GROUP BY 1"""

LIVE_DEPARTURES_HOURLY_SQL = f"""WITH {_PARSED_MESSAGES_CTE}
SELECT date_trunc('hour', timezone('UTC', departure_scheduled)) AS window_start, departure_iata,
  count(DISTINCT flight_id) AS flights, count(*) AS polls
FROM parsed WHERE flight_id IS NOT NULL AND departure_iata IS NOT NULL AND departure_scheduled IS NOT NULL
GROUP BY ALL"""

LIVE_DELAY_BY_AIRPORT_SQL = f"""{_LATEST_SQL}
SELECT departure_iata, count(*) AS flights, count(*) FILTER (WHERE departure_delay > 15) AS delayed,
  avg(departure_delay) AS avg_delay, max(departure_delay) AS max_delay
FROM latest WHERE departure_iata IS NOT NULL GROUP BY ALL"""

DUPLICATE_DELIVERIES_SQL = f"""WITH {_PARSED_MESSAGES_CTE}
SELECT any_value(fid) AS flight_id, count(*) AS copies,
  arg_min(partition, (timestamp, partition, "offset")) AS first_offset_partition,
  arg_min("offset", (timestamp, partition, "offset")) AS first_offset
FROM p WHERE value IS NOT NULL GROUP BY key, value HAVING count(*) > 1"""


def route_delay_benchmark_sql(cleaned_flights_sql: str) -> str:
    return f"""{_LATEST_SQL},
cleaned AS ({cleaned_flights_sql}),
live AS (SELECT departure_iata, arrival_iata, count(*) AS live_flights, avg(departure_delay) AS live_avg_delay
  FROM latest WHERE departure_iata IS NOT NULL AND arrival_iata IS NOT NULL GROUP BY ALL),
hist AS (SELECT Origin, Dest, count(*) AS hist_flights, avg(DepDelay) AS hist_avg_delay
  FROM cleaned WHERE Origin IS NOT NULL AND Dest IS NOT NULL AND DepDelay IS NOT NULL GROUP BY ALL)
SELECT departure_iata, arrival_iata, live_flights, live_avg_delay, coalesce(hist_flights, 0) AS hist_flights,
  hist_avg_delay
FROM live LEFT JOIN hist ON Origin = departure_iata AND Dest = arrival_iata"""
