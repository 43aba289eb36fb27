"""Reduce repeated feed deliveries to one row per business key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    count_column: str | None = None,
) -> DataFrame:
    """One row per ``key``: the row that sorts first on ``order_by``.

    Ties on ``order_by`` are broken by the remaining columns, so the result
    does not depend on file or partition order.  Implemented as a
    ``min(struct(...))`` aggregate, which combines map-side: a key delivered
    many times costs one row per task before the shuffle.  ``count_column``
    adds the number of rows per key.
    """
    rest = [c for c in df.columns if c != key and c not in order_by]
    ordered = F.struct(*[F.col(c) for c in [*order_by, *rest]])
    aggs = [F.min(ordered).alias("_first")]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    out = df.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [
        F.col("_first").getField(c).alias(c) for c in df.columns if c != key
    ]
    if count_column:
        cols.append(F.col(count_column))
    return out.select(*cols)
