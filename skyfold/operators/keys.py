"""Surrogate keys that continue a sequence without gaps.

A global ``row_number()`` over an unpartitioned window moves every row into
one task.  Instead rows are range-partitioned on the ordering (sampled
bounds split large runs of equal leading values), numbered inside each
partition, and shifted by the row counts of all earlier partitions - a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfold.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    start: int | Column,
    key_column: str = "new_id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start``, ``start + 1``, ... in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be
    deterministic.  The range-partitioned, sorted rows are checkpointed to
    the shared checkpoint folder so that the per-partition counts and the
    numbering see the same partitioning, also after a lost executor.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_part"), _LOCAL_BITS))
        .drop("_mid")
        .checkpoint(eager=True)
    )
    # One row per partition: its size and the rows of all partitions before it.
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_size"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_size").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(key_column, (base + F.col("_offset") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_offset")
    )
