"""Ride records: the ride sample CSV typed by position, and ride messages encoded and decoded.

Messages carry the two times as one-element arrays of text and decimals as text; decoding
reverses that exactly, so decode(encode(rides)) returns the rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from airledger.functions.parsing import try_cast
from airledger.plans.live import RIDES_TOPIC, is_json_object, utf8
from airledger.schemas import RIDE_FIELDS

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_RAW_SCHEMA = ", ".join(f"`f{i}` STRING" for i in range(len(RIDE_FIELDS)))


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.TimestampNTZType):
        return try_cast(F.when(F.trim(text).rlike(_TIME_PATTERN), F.trim(text)), "timestamp_ntz")
    return try_cast(F.trim(text), dtype.simpleString())


def type_ride_fields(fields: list[Column]) -> list[Column]:
    """Text fields in ride order to the typed ride columns (unparsable text gives NULL)."""
    return [_typed(f, dtype).alias(name) for f, (name, dtype) in zip(fields, RIDE_FIELDS)]


def rides_from_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Ride CSV data lines (header already dropped) bound by position; empty fields are NULL."""
    parsed = lines.select(F.from_csv(F.col(line_col), _RAW_SCHEMA, {"mode": "PERMISSIVE"}).alias("_r"))
    return parsed.select(*type_ride_fields([F.col(f"_r.f{i}") for i in range(len(RIDE_FIELDS))]))


def encode_rides(rides: DataFrame) -> DataFrame:
    """Ride messages: key is the pickup zone as text; value is JSON with times as one-element arrays
    and decimals as two-decimal text."""
    parts = []
    for name, dtype in RIDE_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.TimestampNTZType):
            c = F.when(c.isNotNull(), F.array(F.date_format(c, TIME_FORMAT)))
        elif isinstance(dtype, T.DecimalType):
            c = c.cast("string")
        parts.append(c.alias(name))
    return rides.select(
        F.col("pu_location_id").cast("string").alias("key"),
        F.to_json(F.struct(*parts), {"ignoreNullFields": "false"}).alias("value"),
    )


_MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField(name, T.ArrayType(T.StringType()) if isinstance(dtype, T.TimestampNTZType) else T.StringType())
        for name, dtype in RIDE_FIELDS
    ]
)


def decode_rides(messages: DataFrame, key_col: str = "key", value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Ride messages back to typed rides; a bad value gives NULL fields and the row stays."""
    rides = messages.filter(F.col("topic") == RIDES_TOPIC) if "topic" in messages.columns else messages
    parsed = rides.select(
        *(keep or []),
        try_cast(F.trim(utf8(key_col)), "int").alias("key"),
        F.when(is_json_object(utf8(value_col)), F.from_json(utf8(value_col), _MESSAGE_SCHEMA)).alias("_v"),
    )
    fields = []
    for name, dtype in RIDE_FIELDS:
        v = F.col("_v")[name]
        fields.append(F.get(v, 0) if isinstance(dtype, T.TimestampNTZType) else v)
    return parsed.select(*(keep or []), "key", *type_ride_fields(fields))


# Ride messages decoded as plain SQL over flight_messages: the reference answer for tests.
_DECODE_COLUMNS = ",\n  ".join(
    (
        f"try_cast(trim(json_extract_string(j, '$.{n}[0]')) AS TIMESTAMP) AS {n}"
        if isinstance(t, T.TimestampNTZType)
        else f"json_extract_string(j, '$.{n}') AS {n}"
        if isinstance(t, T.StringType)
        else f"try_cast(trim(json_extract_string(j, '$.{n}')) AS {'DECIMAL(10,2)' if isinstance(t, T.DecimalType) else 'INTEGER'}) AS {n}"
    )
    for n, t in RIDE_FIELDS
)
DECODE_RIDES_SQL = f"""
SELECT partition, "offset", try_cast(trim(decode(key)) AS INTEGER) AS key,
  {_DECODE_COLUMNS}
FROM (SELECT *, CASE WHEN json_type(try_cast(decode(value) AS JSON)) = 'OBJECT' THEN try_cast(decode(value) AS JSON) END AS j
      FROM flight_messages WHERE topic = 'rides')"""
