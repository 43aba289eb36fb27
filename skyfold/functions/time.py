"""Minute keys and calendar attributes of TIMESTAMP_NTZ values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: str | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal from ``yyyy-MM-dd HH:mm:ss`` text or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.to_timestamp_ntz(F.lit(value), F.lit("yyyy-MM-dd HH:mm:ss"))


def minute_key(col: str | Column) -> Column:
    """Truncate a timestamp to its minute; the warehouse's time key.

    Booking, departure and arrival times are stored at minute grain so that
    every key finds its calendar row whatever its seconds.  The key is built
    from the wall-clock fields, so no session time zone (and no
    daylight-saving gap) can shift it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.make_timestamp_ntz(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.lit(0)
    )


def day_of_week(col: Column, week_start: str = "sunday") -> Column:
    """Day of week 1..7, starting the week on Sunday (default) or Monday."""
    if week_start == "sunday":
        return F.dayofweek(col)
    if week_start == "monday":
        return F.weekday(col) + F.lit(1)
    raise ValueError(f"week_start must be 'sunday' or 'monday', not {week_start!r}")


def weekend_flag(col: Column) -> Column:
    """1 on Saturday and Sunday, else 0, independent of the week numbering."""
    return F.when(F.dayofweek(col).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def calendar_attributes(col: str | Column, week_start: str = "sunday") -> list[Column]:
    """The calendar row of a minute key: day of year/month/week, month, year,
    weekend flag, hour and minute, all as integers."""
    c = F.col(col) if isinstance(col, str) else col
    return [
        F.dayofyear(c).cast("int").alias("zi_an"),
        F.dayofmonth(c).cast("int").alias("zi_luna"),
        day_of_week(c, week_start).cast("int").alias("zi_saptamana"),
        F.month(c).cast("int").alias("luna"),
        F.year(c).cast("int").alias("an"),
        weekend_flag(c).cast("int").alias("weekend"),
        F.hour(c).cast("int").alias("ora"),
        F.minute(c).cast("int").alias("minut"),
    ]
