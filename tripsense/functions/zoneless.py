"""Arithmetic on zoneless timestamps that never consults the session time zone.

Spark's ``timestamp_diff`` converts ``timestamp_ntz`` values through the
session time zone, so a difference across a daylight-saving change comes out
an hour off outside UTC. These helpers count microseconds from the calendar
fields instead: days since 1970-01-01 plus the time of day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, read as wall-clock time."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * MICROS_PER_DAY
        + F.hour(ts).cast("bigint") * MICROS_PER_HOUR
        + F.minute(ts).cast("bigint") * MICROS_PER_MINUTE
        + (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("bigint")
    )


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds, zoneless."""
    return epoch_micros(end) - epoch_micros(start)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """``end - start`` in whole minutes (truncated toward zero), zoneless."""
    return F.call_function("div", micros_between(start, end), F.lit(MICROS_PER_MINUTE))


def sub_second_micros(ts: Column) -> Column:
    """The microseconds within the second of a zoneless timestamp."""
    return (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("bigint") % MICROS_PER_SECOND
