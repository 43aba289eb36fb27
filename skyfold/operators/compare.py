"""Compare two keyed tables row by row."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_differences(
    left: DataFrame, right: DataFrame, key: str, left_name: str, right_name: str
) -> DataFrame:
    """Keys only in ``left`` (side ``left_name``), only in ``right``
    (``right_name``) or in both with any differing value (``differs``).

    A full outer join on the key; values compare NULL-safely.
    """
    columns = [c for c in left.columns if c != key]
    a = left.select(key, *[F.col(c).alias(f"_l_{c}") for c in columns], F.lit(True).alias("_in_l"))
    b = right.select(key, *[F.col(c).alias(f"_r_{c}") for c in columns], F.lit(True).alias("_in_r"))
    joined = a.join(b, key, "full_outer")
    differs = reduce(
        lambda x, y: x | y,
        [~F.col(f"_l_{c}").eqNullSafe(F.col(f"_r_{c}")) for c in columns],
        F.lit(False),
    )
    side = (
        F.when(F.col("_in_r").isNull(), F.lit(left_name))
        .when(F.col("_in_l").isNull(), F.lit(right_name))
        .when(differs, F.lit("differs"))
    )
    return joined.select(key, side.alias("side")).filter(F.col("side").isNotNull())
