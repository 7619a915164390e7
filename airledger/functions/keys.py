"""Key-building column functions for flights and live flight events."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from airledger.schemas import CARRIER, FLIGHT_NO


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fact_key(
    date: str | Column = "FlightDate",
    carrier: str | Column = CARRIER,
    flight_no: str | Column = FLIGHT_NO,
    origin: str | Column = "Origin",
    dest: str | Column = "Dest",
) -> Column:
    """``{yyyy-MM-dd}_{carrier}{flight number}_{origin}_{dest}``; NULL when any part is NULL.

    It carries no time of day, so it is not unique: two legs of one flight number on one day
    between the same airports share it.
    """
    return F.concat(
        F.date_format(as_col(date), "yyyy-MM-dd"),
        F.lit("_"),
        as_col(carrier),
        as_col(flight_no).cast("string"),
        F.lit("_"),
        as_col(origin),
        F.lit("_"),
        as_col(dest),
    )


def _joined_parts(parts: list[Column], sep: str = "_") -> Column:
    """Join parts with ``sep``, a missing part being empty text so every separator appears."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def flight_id_route(event: Column) -> Column:
    """Route-style live flight id: ``{flight_date}_{flight iata}_{departure iata}_{arrival iata}``."""
    return _joined_parts(
        [event["flight_date"], event["flight"]["iata"], event["departure"]["iata"], event["arrival"]["iata"]]
    )


def flight_id_schedule(event: Column) -> Column:
    """Schedule-style live flight id: ``{flight_date}_{flight number}_{departure scheduled text}``."""
    return _joined_parts([event["flight_date"], event["flight"]["number"], event["departure"]["scheduled"]])
