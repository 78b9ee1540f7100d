"""The calendar dimension and date-key arithmetic.

The calendar has one row per day from ``start`` to ``end`` inclusive; a day's key is
the number of days since ``start`` plus one (2000-01-01 is 1, 2010-01-02 is 3655 for
the default start). Because the key is arithmetic, facts resolve their date keys with
an expression and a range check instead of a join against the calendar.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.text import col_


@dataclass(frozen=True)
class Calendar:
    start: dt.date = dt.date(2000, 1, 1)
    end: dt.date = dt.date(2030, 12, 31)

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1

    def key_of_date(self, d: str | Column) -> Column:
        """Date key of a date, null outside the calendar."""
        d = col_(d)
        k = F.datediff(d, F.lit(self.start)) + 1
        return F.when((k >= 1) & (k <= self.days), k.cast("int"))

    def key_of_day(self, ts: str | Column) -> Column:
        """Date key of the calendar day of a timestamp (any time of day)."""
        return self.key_of_date(F.to_date(col_(ts)))

    def key_of_midnight(self, ts: str | Column) -> Column:
        """Date key only when the timestamp equals a calendar day exactly (midnight)."""
        ts = col_(ts)
        return F.when(ts == F.date_trunc("day", ts), self.key_of_day(ts))

    def date_of_key(self, key: str | Column) -> Column:
        return F.date_add(F.lit(self.start), (col_(key) - 1).cast("int"))

    def in_range(self, d: str | Column) -> Column:
        d = col_(d)
        return (d >= F.lit(self.start)) & (d <= F.lit(self.end))


DEFAULT_CALENDAR = Calendar()


def date_dimension(spark: SparkSession, calendar: Calendar = DEFAULT_CALENDAR) -> DataFrame:
    """One row per day: key, midnight timestamp, and day, month and year labels.

    ``full_date_name`` reads like 'Saturday, 01-02-2010', ``month_id`` is yyyyMM,
    ``month_name`` like 'January - 2010'.
    """
    days = spark.range(0, calendar.days, numPartitions=max(1, calendar.days // 4096))
    d = F.date_add(F.lit(calendar.start), F.col("id").cast("int"))
    return days.select(
        (F.col("id") + 1).cast("int").alias("date_key"),
        d.cast("timestamp_ntz").alias("full_date"),
        F.date_format(d, "EEEE, MM-dd-yyyy").alias("full_date_name"),
        (F.year(d) * 100 + F.month(d)).cast("int").alias("month_id"),
        F.date_format(d, "MMMM - yyyy").alias("month_name"),
        F.year(d).cast("int").alias("year_id"),
        F.year(d).cast("string").alias("year_name"),
    )
