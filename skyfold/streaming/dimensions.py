"""Insert streams for the flight dimension and the copied dimensions.

The dimension streams append the rows they have not seen before through
the Parquet file sink, whose commit log makes every micro-batch visible
exactly once: a replayed batch rewrites nothing, and a restart continues
from the checkpoint.  Repeated deliveries are dropped by a stateful
``dropDuplicates`` on the row's key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyfold.schemas import FLIGHT_DIMENSION_COLUMNS


def append_new_rows(
    stream: DataFrame,
    key: Sequence[str],
    columns: Sequence[str],
    table_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each new ``key`` of ``stream`` once, projected to ``columns``."""
    writer = (
        stream.dropDuplicates(list(key))
        .select(*columns)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_flight_stream(
    flight_feed: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """New flights from the flight feed into the flight dimension (six columns)."""
    return append_new_rows(
        flight_feed, ["zbor_id"], FLIGHT_DIMENSION_COLUMNS, table_path, checkpoint, available_now
    )


def start_dimension_stream(
    inserts: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Inserted rows of a copied dimension (airlines, airports, cabin classes,
    payment methods) into its warehouse copy, unchanged.  A row is new unless
    an identical row was delivered before."""
    return append_new_rows(
        inserts, inserts.columns, inserts.columns, table_path, checkpoint, available_now
    )


def read_sink(spark: SparkSession, table_path: str) -> DataFrame:
    """Rows committed to a file-sink table (uncommitted files are ignored)."""
    return spark.read.parquet(table_path)
