"""Parsing of the month-first trip time texts (``MM-dd-yyyy HH:mm``).

The landing files carry the start and end of a trip as text. Producers pad
inconsistently, sometimes add seconds or a leading space, and sometimes write
junk. The rule implemented here: drop leading spaces, then read a 1-2 digit
month, ``-``, a 1-2 digit day, ``-``, a 4-digit year, one space, a 1-2 digit
hour (0-23), ``:`` and a 1-2 digit minute (0-59); whatever follows is ignored.
Anything else, or a date that does not exist, gives NULL. No time zone applies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted prefix: month-day-year hour:minute, after optional leading spaces.
TRIP_TIME_PREFIX = r"^ *(\d{1,2})-(\d{1,2})-(\d{4}) (\d{1,2}):(\d{1,2})"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(text: Column | str) -> Column:
    """Month-first trip time text -> ``timestamp_ntz`` (NULL when unreadable).

    One regular-expression match extracts the accepted prefix; a split on its
    separators yields month, day, year, hour and minute; the timestamp is built
    only when hour and minute are in range and the date exists. The split parts
    are the argument of a function, so that they are found once, not once per part.
    """
    found = F.split(F.ltrim(F.regexp_extract(_as_col(text), TRIP_TIME_PREFIX, 0)), "[- :]")

    def made(parts: Column) -> Column:
        month, day, year, hour, minute = (F.get(parts, F.lit(i)).try_cast("int") for i in range(5))
        return F.when((hour <= 23) & (minute <= 59), F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)))

    return F.get(F.transform(F.array(found), made), F.lit(0))


def trip_day(text: Column | str) -> Column:
    """Calendar day of a trip time text, NULL when the text is unreadable."""
    return F.to_date(parse_trip_time(text))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date column."""
    return F.trunc(_as_col(day), "month")
