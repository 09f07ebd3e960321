"""Timestamp parsing and clock arithmetic on wall-clock (zone-less) times.

Logger exports write times as month/day/year hour:minute with no zone. The
values are kept as TIMESTAMP_NTZ and every field is built explicitly, so the
Spark session time zone can never shift a reading (``date_trunc`` and
``to_timestamp`` both consult it).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day of 1-2 digits, one separator used twice, a 4- or 2-digit year,
# hour:minute with a 2-digit minute and an optional 12-hour AM/PM marker.
MDY_HM_PATTERN = r"^(\d{1,2})([/.-])(\d{1,2})\2(\d{4}|\d{2})\s+(\d{1,2}):(\d{2})(\s+[AP]M)?$"

# Two-digit years from 69 are 19xx; below 69 they are 20xx.
_CENTURY_PIVOT = 69

# The matched fields, rewritten as month/day/year/hour/minute/marker.
_FIELDS = "$1/$3/$4/$5/$6/$7"


def parse_mdy_hm(text: Column) -> Column:
    """Parse month-day-year hour:minute text into a TIMESTAMP_NTZ, NULL when invalid.

    Accepts ``5/1/2021 13:05``, ``05/01/2021 13:05``, ``5-1-2021 13:05``,
    ``5.1.2021 13:05``, ``5/1/21 13:05`` and ``5/1/2021 1:05 PM``. Seconds,
    ISO dates, impossible dates and times, and empty text give NULL.

    One regex rewrite lays the fields out between fixed separators; the rest
    is integer arithmetic, and the timestamp is assembled from its fields, so
    the session time zone never takes part. Text that does not match is left
    unchanged by the rewrite, while matching text loses its ``:``, so "the
    rewrite changed the text" is the match test and the regex runs once (the
    rewrite is a shared subexpression of every field). A 12-hour clock needs
    an hour of 1 to 12, a 24-hour clock 0 to 23; an impossible date or minute
    makes the constructor return NULL.
    """
    t = F.trim(text)
    rewritten = F.regexp_replace(t, MDY_HM_PATTERN, _FIELDS)
    matched = rewritten != t
    fields = F.split(rewritten, "/")

    def num(i: int) -> Column:
        return F.get(fields, i).try_cast("int")

    yy = num(2)
    year = F.when(F.length(F.get(fields, 2)) == 2, yy + F.when(yy >= _CENTURY_PIVOT, 1900).otherwise(2000)).otherwise(yy)
    h = num(3)
    marker = F.trim(F.get(fields, 5))
    hour = (
        F.when(marker == "", F.when(h <= 23, h))
        .when(marker == "AM", F.when(h.between(1, 12), h % 12))
        .when(marker == "PM", F.when(h.between(1, 12), h % 12 + 12))
    )
    return F.try_make_timestamp_ntz(
        years=F.when(matched & (year >= 1), year),
        months=num(0),
        days=num(1),
        hours=hour,
        mins=num(4),
        secs=F.lit(0),
    )


def floor_hour(ts: Column) -> Column:
    """Floor a TIMESTAMP_NTZ to the start of its clock hour, independent of the session zone."""
    return F.make_timestamp_ntz(
        years=F.year(ts),
        months=F.month(ts),
        days=F.dayofmonth(ts),
        hours=F.hour(ts),
        mins=F.lit(0),
        secs=F.lit(0),
    )


def utc_date(local_ts: Column, tz: Column | str | None) -> Column:
    """UTC calendar date of a wall-clock time read in zone ``tz``.

    At clock changes a local time that is skipped or repeated is read with the
    earlier offset. With no zone, or UTC, this is the plain date.
    """
    if tz is None:
        return F.to_date(local_ts)
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.to_date(F.convert_timezone(zone, F.lit("UTC"), local_ts))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, as BIGINT.

    Built from the date and the time fields, so clock-change days in the
    session zone do not fold two wall-clock hours together (``timestamp_diff``
    and casts to TIMESTAMP do).
    """
    minutes = (F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    micros_in_minute = (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
    return minutes * 60_000_000 + micros_in_minute


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end`` on the wall clock, as BIGINT."""
    return F.floor((wall_clock_micros(end) - wall_clock_micros(start)) / 3_600_000_000).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end`` on the wall clock, as BIGINT."""
    return F.floor((wall_clock_micros(end) - wall_clock_micros(start)) / 60_000_000).cast("long")
