"""Table sinks and snapshot publishing.

A warehouse load writes every table into a new snapshot folder and then
publishes the snapshot by appending one manifest file that lists its
tables.  Readers resolve the latest published snapshot from the manifest,
so a half-written load is never visible and a rerun replaces, never
appends to, the previous tables.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, MapType, StringType, StructField, StructType, TimestampNTZType

MANIFEST_SCHEMA = StructType(
    [
        StructField("snapshot_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("path", StringType(), False),
        StructField("rows", LongType(), False),
        StructField("published_at", TimestampNTZType(), False),
        # the full load that the snapshot builds on, and the last micro-batch it holds of each stream
        StructField("loaded_snapshot_id", StringType(), False),
        StructField("stream_batches", MapType(StringType(), LongType()), False),
    ]
)


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame reading the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_tables(tables: dict[str, tuple[DataFrame, str]], max_parallel: int = 4) -> dict[str, DataFrame]:
    """Write independent tables as concurrent Spark jobs; return their reads.

    Each write is its own job; submitting them from a few threads lets the
    scheduler run small writes side by side instead of leaving most task
    slots idle between them.
    """
    if not tables:
        return {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tables))) as pool:
        futures = {name: pool.submit(write_table, df, path) for name, (df, path) in tables.items()}
        return {name: future.result() for name, future in futures.items()}


def new_snapshot_id() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_dir(root: str, snapshot_id: str) -> str:
    return f"{root.rstrip('/')}/snapshots/{snapshot_id}"


def publish_snapshot(
    spark: SparkSession,
    root: str,
    snapshot_id: str,
    tables: list[str],
    loaded_snapshot_id: str | None = None,
    stream_batches: dict[str, int] | None = None,
) -> DataFrame:
    """Publish a fully written snapshot; returns its manifest rows.

    Row counts come from the written files' footers.  The manifest rows of
    one snapshot go into one file, appended in one commit.  A snapshot that
    adds streamed rows to a full load names that load and the last
    micro-batch it holds of each stream.
    """
    base = snapshot_dir(root, snapshot_id)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    with ThreadPoolExecutor(max_workers=min(8, len(tables))) as pool:
        counts = list(pool.map(lambda name: spark.read.parquet(f"{base}/{name}").count(), tables))
    origin = (loaded_snapshot_id or snapshot_id, stream_batches or {})
    rows = [(snapshot_id, name, f"{base}/{name}", n, now, *origin) for name, n in zip(tables, counts)]
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/manifest")
    return manifest


def current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the latest published snapshot."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/manifest")
    latest = manifest.agg(F.max(F.struct("published_at", "snapshot_id")).alias("m")).select(
        F.col("m.snapshot_id").alias("snapshot_id")
    )
    return manifest.join(latest, "snapshot_id", "left_semi")


def compare_snapshots(spark: SparkSession, root: str, before: str, after: str) -> DataFrame:
    """``table_name, rows_before, rows_after`` of the tables of two published snapshots."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/manifest")

    def counts(snapshot_id: str, name: str) -> DataFrame:
        return manifest.filter(F.col("snapshot_id") == snapshot_id).select("table_name", F.col("rows").alias(name))

    return counts(before, "rows_before").join(counts(after, "rows_after"), "table_name", "full")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one table of the latest published snapshot."""
    row = current_snapshot(spark, root).filter(F.col("table_name") == table).select("path").first()
    if row is None:
        raise LookupError(f"no published table {table!r} under {root}")
    return spark.read.parquet(row["path"])


def register_snapshot_views(spark: SparkSession, root: str) -> list[str]:
    """Register every table of the latest published snapshot as a temporary
    view under its warehouse name, for SQL users; returns the names."""
    rows = current_snapshot(spark, root).select("table_name", "path").collect()
    for row in rows:
        spark.read.parquet(row["path"]).createOrReplaceTempView(row["table_name"])
    return sorted(row["table_name"] for row in rows)


def save_as_table(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> DataFrame:
    """Create (``overwrite``) or extend (``append``) a named table stored at
    ``path``: the create-table-as-select and insert-select sinks.  The table
    is registered in the session catalog as an external table, so its data
    outlives the catalog entry."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)


def analyze_table(spark: SparkSession, name: str, columns: list[str] | None = None) -> DataFrame:
    """Compute and store catalog statistics of a named table (row count, size
    and, per column, min, max, NULLs and distinct values), which the
    cost-based optimizer uses for join order and build sides.  Returns the
    table's column statistics as (column_name, statistic, value) rows."""
    cols = columns or spark.table(name).columns
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR COLUMNS {', '.join(cols)}")
    rows = []
    for column in cols:
        for info in spark.sql(f"DESCRIBE EXTENDED {name} {column}").collect():
            if info.info_name not in ("col_name", "data_type", "comment"):
                rows.append((column, info.info_name, info.info_value))
    return spark.createDataFrame(rows, "column_name string, statistic string, value string")


def save_bucketed_table(
    df: DataFrame, name: str, path: str, key: str, buckets: int, mode: str = "overwrite"
) -> DataFrame:
    """Write a named table hash-bucketed and sorted on ``key``.

    Two tables bucketed on their join key into the same number of buckets
    join without shuffling either side (each task reads one bucket of
    each), e.g. the booking fact and the flight dimension on ``zbor_id``.
    Rows are brought together by bucket first, so each bucket is one file.
    """
    (
        df.repartition(buckets, key)
        .write.mode(mode)
        .format("parquet")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .saveAsTable(name)
    )
    return df.sparkSession.table(name)
