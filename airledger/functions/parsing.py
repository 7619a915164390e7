"""Lenient text parsing that never fails under ANSI mode, and UTC calendar helpers.

A bad value in a message or a file must give NULL, not stop a job or a stream, so every
conversion here goes through ``try_cast`` or a pattern check first.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A whole number with an optional sign and an optional fraction; group 1 is the integer part.
_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?$"
# A trailing UTC designator or numeric offset on an ISO-8601 time.
_ZONE_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"
# A date, alone or with a time to the minute or finer and an optional offset.
_ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"


def lenient_int(text: Column) -> Column:
    """Integer part of a trimmed number text ('7.9' gives 7, ' 12 ' gives 12); else NULL ('n/a')."""
    t = F.trim(text.cast("string"))
    whole = F.when(t.rlike(_NUMBER_PATTERN), F.regexp_extract(t, _NUMBER_PATTERN, 1))
    return whole.try_cast("int")


def try_cast(col: Column, type_name: str) -> Column:
    """``try_cast`` as a column function: NULL instead of an error on a bad value."""
    return col.try_cast(type_name)


def iso_instant(text: Column) -> Column:
    """ISO-8601 text to a timestamp instant: an offset or 'Z' is honoured; no offset means UTC.

    Seconds may be missing, and a date alone is its midnight in UTC. Anything else gives NULL, such
    as a month without a day or a time without a date.
    """
    t = F.upper(F.trim(text))
    to_second = (
        F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00")))
        .when(F.substring(t, 17, 1) == ":", t)
        .otherwise(F.concat(F.substring(t, 1, 16), F.lit(":00"), F.substring(t, 17, 6)))
    )
    with_zone = F.when(to_second.rlike(_ZONE_PATTERN), to_second).otherwise(F.concat(to_second, F.lit("Z")))
    return F.when(t.rlike(_ISO_PATTERN), with_zone).try_cast("timestamp")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """An instant truncated to the start of its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def iso_weekday(d: Column) -> Column:
    """Weekday with Monday = 1 through Sunday = 7."""
    return F.weekday(d) + F.lit(1)
