"""Column statistics of a table, whole or per partition.

Statistics are gathered with aggregates over the data (the equivalent of
``ANALYZE ... COMPUTE STATISTICS``) and can be stored next to the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType


def _as_text(col: Column, dtype) -> Column:
    if isinstance(dtype, (TimestampNTZType, TimestampType)):
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, StringType):
        return col
    return col.cast("string")


def column_statistics(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: row_count, null_count, distinct_count, min_value,
    max_value (min and max as text, compared in the column's own type;
    strings by code point).

    Counts, minima and maxima come from one aggregate pass.  Exact distinct
    counts unpivot the columns to (column, value) pairs and count distinct
    pairs with a map-side-combined aggregate, avoiding one distinct
    aggregate (and one copy of every row) per column.
    """
    cols = list(columns or df.columns)
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            _as_text(F.min(F.col(c)), dtypes[c]).alias(f"lo{i}"),
            _as_text(F.max(F.col(c)), dtypes[c]).alias(f"hi{i}"),
        ]
    summary = df.agg(*aggs)
    stacked = summary.select(
        F.col("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("non_null"),
                        F.col(f"lo{i}").alias("min_value"),
                        F.col(f"hi{i}").alias("max_value"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s"),
    ).select(
        "s.column_name",
        "row_count",
        (F.col("row_count") - F.col("s.non_null")).alias("null_count"),
        "s.min_value",
        "s.max_value",
    )
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    # a plain cast is exact (microseconds kept) and cheaper than formatting
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    distinct = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return (
        stacked.join(distinct, "column_name", "left")
        .select(
            "column_name",
            "row_count",
            "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


def approx_column_statistics(
    df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01
) -> DataFrame:
    """One row per column: exact row_count and null_count and an
    approx_distinct (HyperLogLog++, relative standard deviation ``rsd``)
    from a single aggregate pass with no shuffle of values."""
    cols = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("row_count")]
    for i, c in enumerate(cols):
        aggs += [
            F.count(F.col(c)).alias(f"n{i}"),
            F.approx_count_distinct(F.col(c), rsd).alias(f"d{i}"),
        ]
    summary = df.agg(*aggs)
    return summary.select(
        F.col("row_count"),
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").alias("non_null"),
                        F.col(f"d{i}").cast("double").alias("approx_distinct"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("s"),
    ).select(
        "s.column_name",
        "row_count",
        (F.col("row_count") - F.col("s.non_null")).alias("null_count"),
        "s.approx_distinct",
    )


def partition_statistics(
    df: DataFrame, by: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    """Statistics per partition: ``rows`` plus the given aggregates."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *aggregates)

