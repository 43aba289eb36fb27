"""Column statistics that can be added up.

Each group of rows keeps, per column, its NULLs, smallest and largest value
and a sketch of its distinct values.  Statistics of more rows follow from
those of their parts, so new rows are taken in without reading old ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

#: Sketches of 2**14 registers are off by about 1 in 100.
_SKETCH_BITS = 14


def _names(column: str) -> list[str]:
    return [f"{column}_{part}" for part in ("nulls", "min", "max", "sketch")]


def partial_statistics(df: DataFrame, columns: list[str], group: Column) -> DataFrame:
    """One row per value of ``group`` (as ``part``) with the addable statistics of ``columns``."""
    out = [F.count("*").alias("rows")]
    for c in columns:
        value = F.col(c)
        if isinstance(df.schema[c].dataType, TimestampNTZType):
            value = F.unix_micros(value.cast("timestamp"))
        measured = F.count_if(F.col(c).isNull()), F.min(c), F.max(c), F.hll_sketch_agg(value, F.lit(_SKETCH_BITS))
        out += [m.alias(name) for m, name in zip(measured, _names(c))]
    return df.groupBy(group.alias("part")).agg(*out)


def add_statistics(parts: DataFrame, columns: list[str], by_part: bool = True) -> DataFrame:
    """Add up partial statistics of the same ``part``, or of all parts (``part`` is then NULL)."""
    out = [F.sum("rows").alias("rows")]
    for c in columns:
        nulls, low, high, sketch = _names(c)
        out += [F.sum(nulls).alias(nulls), F.min(low).alias(low), F.max(high).alias(high), F.hll_union_agg(sketch).alias(sketch)]
    if by_part:
        return parts.groupBy("part").agg(*out)
    return parts.groupBy(F.lit(None).cast(parts.schema["part"].dataType).alias("part")).agg(*out)


def statistics_report(parts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per part and column: row and NULL counts, about how many distinct values, smallest and largest as text."""
    frames = []
    for c in columns:
        nulls, low, high, sketch = _names(c)
        frames.append(F.struct(
            F.lit(c).alias("column_name"), F.col("rows").alias("row_count"), F.col(nulls).alias("null_count"),
            F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_distinct"),
            F.col(low).cast("string").alias("min_value"), F.col(high).cast("string").alias("max_value"),
        ))
    return parts.select("part", F.inline(F.array(*frames)))


def refresh_statistics(stored: DataFrame, new_rows: DataFrame, columns: list[str], group: Column) -> DataFrame:
    """Stored partial statistics with those of ``new_rows`` added; only the new rows are read."""
    return add_statistics(reduce(DataFrame.unionByName, [stored, partial_statistics(new_rows, columns, group)]), columns)
