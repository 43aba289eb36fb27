"""Minute-grain calendar: generation and extension.

The calendar (time dimension) has one row per minute keyed by the minute
itself.  It is generated in parallel from ``spark.range`` - no driver loop,
no shuffle - and extended with the minutes that fact time keys use outside
the generated span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import calendar_attributes, minute_key, ts_literal


def calendar(
    spark: SparkSession,
    start: dt.datetime,
    end: dt.datetime,
    step_minutes: int = 1,
    week_start: str = "sunday",
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per ``step_minutes`` from ``start`` to ``end``, both included."""
    if end < start:
        return with_calendar_attributes(
            spark.range(0).select(ts_literal(start).alias("timp_id")), week_start
        )
    count = int((end - start).total_seconds() // 60 // step_minutes) + 1
    ids = spark.range(0, count, 1, num_partitions) if num_partitions else spark.range(0, count)
    minutes = ids.select(
        F.timestamp_add("MINUTE", F.col("id") * F.lit(step_minutes), ts_literal(start)).alias(
            "timp_id"
        )
    )
    return with_calendar_attributes(minutes, week_start)


def year_calendar(spark: SparkSession, year: int, week_start: str = "sunday") -> DataFrame:
    """Every minute of one calendar year (525,600 or 527,040 rows)."""
    return calendar(
        spark,
        dt.datetime(year, 1, 1, 0, 0),
        dt.datetime(year, 12, 31, 23, 59),
        week_start=week_start,
    )


def with_calendar_attributes(minutes: DataFrame, week_start: str = "sunday") -> DataFrame:
    """Attach the calendar attributes to a ``timp_id`` column of minute keys."""
    return minutes.select("timp_id", *calendar_attributes("timp_id", week_start))


def used_minutes(df: DataFrame, time_columns: list[str]) -> DataFrame:
    """Distinct minutes used by any of ``time_columns``, as ``timp_id``.

    Values are truncated to the minute first, so a time with seconds maps to
    the row of its minute.  The distinct is a partial (map-side) aggregate;
    its output is bounded by the minutes in the data's time span.
    """
    exploded = df.select(
        F.explode(F.array(*[minute_key(c) for c in time_columns])).alias("timp_id")
    )
    return exploded.filter(F.col("timp_id").isNotNull()).distinct()


def extend_calendar(
    existing: DataFrame, df: DataFrame, time_columns: list[str], week_start: str = "sunday"
) -> DataFrame:
    """Calendar rows for minutes used in ``df`` that ``existing`` lacks.

    Existence is tested on the minute itself, so the returned rows are new
    minutes only, each once.
    """
    new_minutes = used_minutes(df, time_columns).join(
        existing.select("timp_id"), "timp_id", "left_anti"
    )
    return with_calendar_attributes(new_minutes, week_start)
