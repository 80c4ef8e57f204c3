"""Validation and parsing of device wall-clock times.

Pumps export times as 12-hour text such as ``3/7/2021 2:21:18 AM``. A value is
valid when it matches the pattern below exactly (case-sensitive, untrimmed) and
names a real calendar time. The parsed value is a zone-less ``timestamp_ntz``
built from the text's own fields, so it never moves with the session time zone
(device clocks repeat or skip an hour on clock-change days; we keep the wall
time as written).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted device-time text: month/day/year hour:minute:second AM|PM. The end
# is \z, since $ would also accept a trailing line break.
DEVICE_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} [AP]M\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_device_pattern(text: Column | str) -> Column:
    """True when the text has the device-time shape; NULL for NULL input."""
    return _as_col(text).rlike(DEVICE_TIME_PATTERN)


def parse_device_time(text: Column | str) -> Column:
    """Parse device-time text to ``timestamp_ntz``; NULL when invalid.

    Hours must be 1 to 12, minutes and seconds 0 to 59, and the date must
    exist (``2/30`` and ``2/29`` of a common year give NULL).
    """
    t = _as_col(text)
    # Once the text has the device-time shape, every field sits between fixed
    # separators, so plain substring slicing (no further regex) extracts it.
    date_part = F.substring_index(t, " ", 1)
    time_part = F.substring_index(F.substring_index(t, " ", 2), " ", -1)

    def between_separators(s: Column, sep: str, i: int, n: int) -> Column:
        if i == 1:
            piece = F.substring_index(s, sep, 1)
        elif i == n:
            piece = F.substring_index(s, sep, -1)
        else:
            piece = F.substring_index(F.substring_index(s, sep, i), sep, -1)
        return piece.try_cast("int")

    month, day, year = (between_separators(date_part, "/", i, 3) for i in (1, 2, 3))
    hour12, minute, second = (between_separators(time_part, ":", i, 3) for i in (1, 2, 3))
    hour24 = (hour12 % 12) + F.when(F.substring(t, -2, 1) == "P", F.lit(12)).otherwise(F.lit(0))
    in_range = hour12.between(1, 12) & minute.between(0, 59) & second.between(0, 59)
    built = F.try_make_timestamp_ntz(year, month, day, hour24, minute, second)
    return F.when(matches_device_pattern(t) & in_range, built)


def start_of_hour(ts_ntz: Column | str) -> Column:
    """The hour a wall-clock time lies in, built from its own fields so that no time zone moves it."""
    t = _as_col(ts_ntz)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def reject_reason(text: Column | str, parsed: Column | str) -> Column:
    """Why a device time is rejected: 'null', 'pattern' or 'calendar'; NULL when valid."""
    t = _as_col(text)
    return (
        F.when(t.isNull(), F.lit("null"))
        .when(~matches_device_pattern(t), F.lit("pattern"))
        .when(_as_col(parsed).isNull(), F.lit("calendar"))
    )


def event_time(ts_ntz: Column | str) -> Column:
    """A wall-clock ``timestamp_ntz`` as a ``timestamp`` instant, reading the wall time as UTC.

    Watermarks need ``timestamp`` columns. Reading the wall time as UTC keeps the
    conversion independent of the session time zone, so one-day event-time
    windows start at device-clock midnight.
    """
    t = _as_col(ts_ntz)
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), t)
    return F.timestamp_micros(micros)
