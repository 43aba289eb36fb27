"""The current warehouse: the last full load plus everything streamed since.

Streamed rows lie in tables of their own, from which compaction folds them
into a new snapshot.  The snapshot's manifest names the full load it builds
on and the last micro-batch it holds of each stream.  Every compaction
starts again from that load and takes each streamed id once, so no row is
added twice, and a delivery that arrives late but came first replaces what
an earlier compaction took.  Readers use the published snapshot if nothing
has been streamed since, and otherwise merge at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.calendar import extend_calendar
from skyfold.operators.sketches import add_statistics, partial_statistics, refresh_statistics, statistics_report
from skyfold.plans.warehouse import (
    ALL_SOURCES_CTE_SQL,
    TIME_KEYS,
    WAREHOUSE_TABLES,
    flight_dimension,
    keyed_fact_sql,
    load_warehouse,
    table_rows_sql,
)
from skyfold.schemas import CALENDAR, FACT_COLUMNS
from skyfold.session import run_dir
from skyfold.sources.sinks import (
    MANIFEST_SCHEMA,
    current_snapshot,
    new_snapshot_id,
    publish_snapshot,
    read_published,
    snapshot_dir,
    write_table,
    write_tables,
)
from skyfold.streaming.bookings import BookingStreamTables, complete_batches, stream_fact, stream_flights
from skyfold.streaming.jobs import run_booking_stream


def _not_loaded(streamed: DataFrame, loaded: DataFrame, key: str) -> DataFrame:
    """Streamed rows whose id the full load lacks.

    The few streamed ids are looked up among the loaded ones, so these need
    no shuffle while the streamed side is small enough to broadcast.
    """
    known = loaded.select(key).join(streamed.select(key), key, "left_semi")
    return streamed.join(known, key, "left_anti")


def _manifest_row(spark: SparkSession, root: str) -> Row:
    return current_snapshot(spark, root).select("snapshot_id", "loaded_snapshot_id", "stream_batches").first()


def _streamed_fact(
    spark: SparkSession, tables: BookingStreamTables, batches: dict[str, int], loaded: str, path: str
) -> DataFrame:
    """New fact rows up to the given micro-batches, written to ``path`` as they are read more than once."""
    streamed = write_table(stream_fact(spark, tables, batches), path)
    waiting = spark.read.parquet(f"{loaded}/rezervare_waiting").select("rezervare_id")
    settled = spark.read.parquet(f"{loaded}/rezervare_ids").join(waiting, "rezervare_id", "left_anti")
    return _not_loaded(streamed, settled, "rezervare_id").select(*FACT_COLUMNS)


def current_fact(spark: SparkSession, root: str, tables: BookingStreamTables) -> DataFrame:
    """The fact with all complete micro-batches, compacted or not."""
    published, batches = _manifest_row(spark, root), complete_batches(spark, tables)
    if published["stream_batches"] == batches:
        return read_published(spark, root, "rezervare")
    loaded = snapshot_dir(root, published["loaded_snapshot_id"])
    added = _streamed_fact(spark, tables, batches, loaded, f"{run_dir(spark, 'streamed-fact')}/rezervare")
    return spark.read.parquet(f"{loaded}/rezervare").unionByName(added)


def compact_warehouse(spark: SparkSession, root: str, tables: BookingStreamTables) -> DataFrame:
    """Fold the complete micro-batches into a new published snapshot; returns its manifest rows.

    All tables are written before the snapshot is published, so readers see
    the old or the new one.  Without new micro-batches nothing is written.
    """
    published, batches = _manifest_row(spark, root), complete_batches(spark, tables)
    if published["stream_batches"] == batches:
        return current_snapshot(spark, root)
    loaded = snapshot_dir(root, published["loaded_snapshot_id"])
    sid = new_snapshot_id()
    base = snapshot_dir(root, sid)
    old = {name: spark.read.parquet(f"{loaded}/{name}") for name in WAREHOUSE_TABLES}
    added = _streamed_fact(spark, tables, batches, loaded, f"{base}/rezervare_streamed")
    flights = _not_loaded(flight_dimension(stream_flights(spark, tables, batches)), old["zbor"], "zbor_id")
    minutes = extend_calendar(old["timp"], added, TIME_KEYS)
    new = {"rezervare": added, "zbor": flights, "timp": minutes.select(*CALENDAR.fieldNames())}
    write_tables({name: (df.unionByName(new[name]) if name in new else df, f"{base}/{name}") for name, df in old.items()})
    return publish_snapshot(spark, root, sid, WAREHOUSE_TABLES, published["loaded_snapshot_id"], batches)


def streamed_rows(spark: SparkSession, root: str) -> DataFrame:
    """``table_name, rows, streamed_rows`` of the published snapshot: its rows, and those the full load lacks."""
    current = current_snapshot(spark, root).select("table_name", "rows", F.col("loaded_snapshot_id").alias("snapshot_id"))
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{root.rstrip('/')}/manifest")
    loaded = manifest.select("snapshot_id", "table_name", F.col("rows").alias("loaded_rows"))
    return current.join(loaded, ["snapshot_id", "table_name"]).select(
        "table_name", "rows", (F.col("rows") - F.col("loaded_rows")).alias("streamed_rows")
    )


def revenue_by_airline(fact: DataFrame) -> DataFrame:
    """Bookings, passengers and revenue per departure month and airline code."""
    month = F.trunc(F.col("data_plecare_id").cast("date"), "month").alias("month")
    return fact.groupBy(month, "operator_id").agg(
        F.count("*").alias("bookings"), F.sum("nr_pasageri").alias("passengers"), F.sum("suma_totala").alias("revenue")
    )


# Jobs over a source folder.


def streamed_warehouse(spark: SparkSession, sf_dir: str) -> tuple[str, BookingStreamTables]:
    """A full load of the snapshot tables, and both feeds streamed since."""
    root = run_dir(spark, "warehouse")
    load_warehouse(spark, sf_dir, root)
    loaded = snapshot_dir(root, _manifest_row(spark, root)["snapshot_id"])
    calendar = read_published(spark, root, "timp")
    return root, run_booking_stream(spark, sf_dir, calendar, f"{loaded}/rezervare_waiting")


def compact_streamed_warehouse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fold the streamed feeds into the full load; rows of each table of the new snapshot."""
    root, tables = streamed_warehouse(spark, sf_dir)
    compact_warehouse(spark, root, tables)
    return streamed_rows(spark, root)


def report_current_revenue_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monthly revenue per airline from the published warehouse and what was streamed since."""
    root, tables = streamed_warehouse(spark, sf_dir)
    return revenue_by_airline(current_fact(spark, root, tables))


def refresh_fact_statistics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Column statistics per departure month and for the whole fact, kept with
    the load and refreshed from the rows streamed since."""
    root, tables = streamed_warehouse(spark, sf_dir)
    loaded = snapshot_dir(root, _manifest_row(spark, root)["snapshot_id"])
    month = F.trunc(F.col("data_plecare_id").cast("date"), "month")
    stored = write_table(partial_statistics(read_published(spark, root, "rezervare"), FACT_COLUMNS, month), f"{loaded}/rezervare_statistics")
    out = run_dir(spark, "fact-statistics")
    added = _streamed_fact(spark, tables, complete_batches(spark, tables), loaded, f"{out}/rezervare")
    months = write_table(refresh_statistics(stored, added, FACT_COLUMNS, month), f"{out}/rezervare_statistics")
    whole = add_statistics(months, FACT_COLUMNS, by_part=False)
    return statistics_report(months.unionByName(whole), FACT_COLUMNS).withColumnRenamed("part", "month")


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

REPORT_CURRENT_REVENUE_SQL = ALL_SOURCES_CTE_SQL + f"""
SELECT CAST(date_trunc('month', data_plecare_id) AS DATE) AS month, operator_id,
       count(*) AS bookings, sum(nr_pasageri) AS passengers, sum(suma_totala) AS revenue
FROM ({keyed_fact_sql("all_bookings", "all_flights")}) GROUP BY ALL
"""


COMPACT_STREAMED_WAREHOUSE_SQL = ALL_SOURCES_CTE_SQL + f"""
SELECT table_name, a.rows, a.rows - b.rows AS streamed_rows
FROM ({table_rows_sql("all_bookings", "all_flights")}) a JOIN ({table_rows_sql("bookings", "flights")}) b USING (table_name)
"""

#: Statistics of the fact by month and column, and by column alone, with exact distinct counts.
FACT_STATISTICS_SQL = ALL_SOURCES_CTE_SQL + f"""
, facts AS (SELECT *, CAST(date_trunc('month', data_plecare_id) AS DATE) AS month FROM ({keyed_fact_sql("all_bookings", "all_flights")}))
""" + " UNION ALL ".join(
    f"""SELECT month, '{c}' AS column_name, count(*) AS row_count, count(*) - count({c}) AS null_count,
    count(DISTINCT {c})::DOUBLE AS approx_distinct, min({c})::VARCHAR AS min_value, max({c})::VARCHAR AS max_value
    FROM facts GROUP BY GROUPING SETS ((month), ())"""
    for c in FACT_COLUMNS
)
