"""Parsing of raw text fields and of scheduler encodings, all as Spark expressions.

Spark runs with ANSI casts, which raise on dirty text, so every parser here checks
the shape with a pattern first and yields null for anything that does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.text import col_, file_date_text

# Clock time written as H:mm or HH:mm with hour 0-23 and minute 0-59.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])\z"
# Whole number with optional surrounding blanks.
INT_PATTERN = r"^ *[0-9]+ *\z"
# Amount: optional minus, digits, optionally a point and one or two digits.
CHARGE_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Eight digits, as a yyyyMMdd date is written.
DATE8_PATTERN = r"^[0-9]{8}\z"


def time_is_valid(c: str | Column) -> Column:
    return col_(c).rlike(TIME_PATTERN)


def parse_clock(c: str | Column) -> Column:
    """H:mm / HH:mm text as HH:mm:ss, or null when it is not a valid clock time."""
    c = col_(c)
    hour = F.regexp_extract(c, TIME_PATTERN, 1)
    minute = F.regexp_extract(c, TIME_PATTERN, 2)
    return F.when(time_is_valid(c),
                  F.concat(F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":00")))


def int_is_valid(c: str | Column) -> Column:
    return col_(c).rlike(INT_PATTERN)


def parse_int(c: str | Column, type_: str = "bigint") -> Column:
    """Integer text with optional surrounding blanks; null if unparsable or too large."""
    c = col_(c)
    return F.when(int_is_valid(c), F.trim(c).try_cast(type_))


def charge_is_valid(c: str | Column) -> Column:
    return col_(c).rlike(CHARGE_PATTERN)


def parse_charge(c: str | Column, type_: str = "decimal(18,2)") -> Column:
    """Amount text as an exact decimal, or null if it has another shape."""
    c = col_(c)
    return F.when(charge_is_valid(c), c.try_cast(type_))


def parse_yyyymmdd(c: str | Column) -> Column:
    """yyyyMMdd text (or int) as a date; null when it is not a real calendar day."""
    s = col_(c).cast("string")
    return F.when(s.rlike(DATE8_PATTERN), F.try_to_date(s, "yyyyMMdd"))


def file_date(path: str | Column) -> Column:
    """The date a drop file is named for, or null if its first 8 characters are no date."""
    return parse_yyyymmdd(file_date_text(path))


def date_plus_clock(d: str | Column, hhmmss: str | Column) -> Column:
    """Timestamp (no zone) from a date and an HH:mm:ss text."""
    d, t = col_(d), col_(hhmmss)
    return F.try_make_timestamp_ntz(
        F.year(d), F.month(d), F.dayofmonth(d),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 4, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"))


def packed_datetime(run_date: str | Column, run_time: str | Column) -> Column:
    """Scheduler run stamp: yyyyMMdd and HHmmss integers (no leading zeros) to a timestamp."""
    d, t = col_(run_date), col_(run_time)
    return F.try_make_timestamp_ntz(
        F.floor(d / 10000).cast("int"), (F.floor(d / 100) % 100).cast("int"), (d % 100).cast("int"),
        F.floor(t / 10000).cast("int"), (F.floor(t / 100) % 100).cast("int"), (t % 100).cast("int"))


def packed_duration_seconds(c: str | Column) -> Column:
    """Duration packed as HHmmss (130 is 1 min 30 s) unpacked to seconds."""
    c = col_(c)
    return (F.floor(c / 10000) * 3600 + (F.floor(c / 100) % 100) * 60 + c % 100).cast("int")


def clock_hour(c: str | Column) -> Column:
    """Hour of an HH:mm:ss text."""
    return F.split(col_(c), ":").getItem(0).try_cast("int")


def clock_seconds(c: str | Column) -> Column:
    """Seconds since midnight of an HH:mm:ss text, or null if it is none."""
    part = [F.substring(col_(c), at, 2).cast("int") for at in (1, 4, 7)]
    return F.when(col_(c).rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"), part[0] * 3600 + part[1] * 60 + part[2])


def shift_hours(start: str | Column, end: str | Column) -> Column:
    """Hours worked in a shift counted on hour boundaries, wrapping past midnight.

    Minutes are ignored; a zero or negative difference adds 24 (09:45-17:15 is 8,
    21:00-05:00 is 8, 08:00-08:30 is 24).
    """
    d = clock_hour(end) - clock_hour(start)
    return F.when(d > 0, d).otherwise(d + 24).cast("int")
