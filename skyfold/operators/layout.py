"""Partitioned table layouts: range, list and range-list copies.

A layout assigns every row a partition name from declared bounds or value
lists, writes the copy with ``partitionBy`` on those names and reads it back
with a partition predicate derived from a row predicate, so the scan touches
only the folders that can hold matching rows (``PartitionFilters`` in the
plan).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import ts_literal


@dataclass(frozen=True)
class RangeLayout:
    """Range partitions on ``column``: ``names[i]`` holds values below
    ``bounds[i]``; the last name holds everything else, NULL included."""

    column: str
    bounds: tuple[dt.datetime, ...]
    names: tuple[str, ...]
    partition_column: str = "range_partition"

    def __post_init__(self):
        if len(self.names) != len(self.bounds) + 1:
            raise ValueError("a range layout needs one more name than bounds")
        if list(self.bounds) != sorted(self.bounds):
            raise ValueError("range bounds must ascend")

    def assign(self) -> Column:
        c = F.col(self.column)
        expr = None
        for bound, name in zip(self.bounds, self.names):
            cond = c < ts_literal(bound)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        last = F.lit(self.names[-1])
        return last if expr is None else expr.otherwise(last)

    def names_overlapping(self, low: dt.datetime | None, high: dt.datetime | None) -> list[str]:
        """Partitions that can hold values in ``[low, high]`` (None = open)."""
        edges: list[dt.datetime | None] = [None, *self.bounds, None]
        out = []
        for i, name in enumerate(self.names):
            lo_edge, hi_edge = edges[i], edges[i + 1]
            if high is not None and lo_edge is not None and lo_edge > high:
                continue
            if low is not None and hi_edge is not None and hi_edge <= low:
                continue
            out.append(name)
        return out


@dataclass(frozen=True)
class ListLayout:
    """List partitions on ``column``: ``prefix + lower(value)`` for each listed
    value (exact match), ``prefix + default`` for any other value or NULL."""

    column: str
    values: tuple[str, ...]
    prefix: str = ""
    default: str = "rest"
    partition_column: str = "list_partition"

    def suffix(self) -> Column:
        c = F.col(self.column)
        return F.when(c.isin(*self.values), F.lower(c)).otherwise(F.lit(self.default))

    def assign(self) -> Column:
        return F.concat(F.lit(self.prefix), self.suffix())

    def name_for(self, value: str | None) -> str:
        if value is not None and value in self.values:
            return self.prefix + value.lower()
        return self.prefix + self.default

    def names_for(self, values: Sequence[str]) -> list[str]:
        return sorted({self.name_for(v) for v in values})


def with_partitions(df: DataFrame, layouts: Sequence[RangeLayout | ListLayout]) -> DataFrame:
    for layout in layouts:
        df = df.withColumn(layout.partition_column, layout.assign())
    return df


def write_partitioned(
    df: DataFrame,
    path: str,
    layouts: Sequence[RangeLayout | ListLayout],
    cluster_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write ``df`` partitioned by the layouts' partition names.

    Rows are rebalanced on the partition names before the write: small
    partitions share a task, and one that holds a fifth of all rows (one
    airline, the open-ended last range) is cut into many by its measured
    size.  So each folder gets few files, without a pass to sample the rows
    first.  Rows inside a file are sorted by ``cluster_by``, so Parquet
    min/max statistics skip row groups.
    """
    parts = [layout.partition_column for layout in layouts]
    tagged = with_partitions(df, layouts)
    (
        tagged.hint("rebalance", *map(F.col, parts))
        .sortWithinPartitions(*parts, *cluster_by)
        .write.mode(mode)
        .partitionBy(*parts)
        .parquet(path)
    )


def read_partitions(
    spark: SparkSession,
    path: str,
    partition_filter: dict[str, Sequence[str]],
    row_filter: Column | None = None,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Read a partitioned copy, pruning to the named partitions first.

    ``partition_filter`` maps a partition column to the names that can match;
    the exact ``row_filter`` then runs on the surviving rows only.  ``drop``
    lists partition columns to leave out of the result.
    """
    df = spark.read.parquet(path)
    for column, names in partition_filter.items():
        df = df.filter(F.col(column).isin(*names))
    if row_filter is not None:
        df = df.filter(row_filter)
    return df.drop(*[c for c in drop if c in df.columns])
