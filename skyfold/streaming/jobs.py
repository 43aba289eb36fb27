"""Streaming jobs over a source folder.

Each job reads the insert feed of the folder as a stream (only the feed's
files are picked up), runs it to the end of the available input with an
``availableNow`` trigger into a fresh folder under the shared checkpoint
folder, and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.operators.calendar import extend_calendar, year_calendar
from skyfold.operators.compare import keyed_differences
from skyfold.plans.warehouse import (
    ALL_SOURCES_CTE_SQL,
    CALENDAR_ATTRIBUTES_SQL,
    CALENDAR_YEAR,
    TIME_KEYS,
    booking_fact,
    booking_rejects,
    distinct_bookings,
    distinct_flights,
    keyed_fact_sql,
    waiting_bookings,
)
from skyfold.schemas import BOOKINGS
from skyfold.session import run_dir
from skyfold.sources.sinks import write_table
from skyfold.sources.tables import read_feed_stream, read_sources
from skyfold.streaming.bookings import (
    BookingStreamTables,
    prepare_booking_tables,
    start_booking_stream,
    start_delivery_log,
    stream_calendar_rows,
    stream_fact,
    stream_flights,
    stream_quarantine,
    with_loaded,
)
from skyfold.streaming.dimensions import read_sink, start_flight_stream


def run_booking_stream(
    spark: SparkSession, sf_dir: str, calendar: DataFrame | None = None, waiting: str | None = None
) -> BookingStreamTables:
    """Both feeds as streams, read to their end.

    ``calendar`` is the time dimension that they extend, by default the one
    of a full load of the snapshot; ``waiting`` is the folder of the bookings
    that the full load found no flight for.
    """
    if calendar is None:
        src = read_sources(spark, sf_dir)
        bulk = year_calendar(spark, CALENDAR_YEAR)
        calendar = bulk.unionByName(extend_calendar(bulk, booking_fact(src.bookings, src.flights), TIME_KEYS))
    tables = BookingStreamTables(run_dir(spark, "booking-stream"))
    prepare_booking_tables(spark, tables, calendar)
    bookings, *flights = [read_feed_stream(spark, sf_dir, name) for name in ("booking_feed", "flight_feed", "flights")]
    if waiting:
        bookings = with_loaded(spark.readStream.schema(BOOKINGS).parquet(waiting), bookings)
    for query in start_booking_stream(spark, bookings, *flights, tables):
        query.awaitTermination()
    return tables


def stream_bookings_to_fact_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows the booking stream adds, one per feed booking id."""
    return stream_fact(spark, run_booking_stream(spark, sf_dir))


def stream_booking_quarantine_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed bookings the stream keeps out of the fact, with every reason."""
    return stream_quarantine(spark, run_booking_stream(spark, sf_dir))


def stream_calendar_extension_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows the booking stream adds."""
    return stream_calendar_rows(spark, run_booking_stream(spark, sf_dir))


def stream_flights_to_dimension_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed flights appended to the flight dimension by the flight stream."""
    out = run_dir(spark, "flight-stream")
    query = start_flight_stream(
        read_feed_stream(spark, sf_dir, "flight_feed"), f"{out}/zbor", f"{out}/_checkpoints/flights"
    )
    query.awaitTermination()
    return read_sink(spark, f"{out}/zbor")


def stream_flight_lookup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Feed flights with every source column, as the booking stream keeps them:
    each flight once, its earliest delivery."""
    tables = BookingStreamTables(run_dir(spark, "flight-log-stream"))
    prepare_booking_tables(spark, tables, year_calendar(spark, CALENDAR_YEAR).limit(0))
    start_delivery_log(spark, read_feed_stream(spark, sf_dir, "flight_feed"), tables, "flights").awaitTermination()
    return stream_flights(spark, tables)


def incremental_matches_full_load_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot load plus streamed feed against one full load of all rows;
    returns the booking ids that differ (none when the two agree)."""
    src = read_sources(spark, sf_dir)
    flights = distinct_flights(src.flights, src.flight_feed)
    rejects = booking_rejects(src.bookings, src.flights)
    path = f"{run_dir(spark, 'incremental')}/rezervare_waiting"
    waiting = write_table(waiting_bookings(src.bookings, rejects), path).select("rezervare_id")
    streamed = stream_fact(spark, run_booking_stream(spark, sf_dir, waiting=path))
    loaded = src.bookings.select("rezervare_id").join(waiting, "rezervare_id", "left_anti")
    incremental = booking_fact(src.bookings, src.flights, keep_booking_id=True).unionByName(
        streamed.join(loaded, "rezervare_id", "left_anti")
    )
    full = booking_fact(distinct_bookings(src.bookings, src.booking_feed), flights, keep_booking_id=True)
    return keyed_differences(incremental, full, "rezervare_id", "only_incremental", "only_full")



# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

_REASON_SQL = """
    SELECT rezervare_id, 'ck_rezervare_client_id' AS reason FROM feed_bookings WHERE client_id IS NULL
    UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri' FROM feed_bookings
    WHERE NOT coalesce(nr_pasageri BETWEEN 1 AND 10, false)
    UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_femei' FROM feed_bookings
    WHERE NOT coalesce(nr_pasageri_femei BETWEEN 0 AND 10, false)
    UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_barbati' FROM feed_bookings
    WHERE NOT coalesce(nr_pasageri_barbati BETWEEN 0 AND 10, false)
"""

STREAM_BOOKINGS_TO_FACT_SQL = ALL_SOURCES_CTE_SQL + keyed_fact_sql("feed_bookings", "all_flights")

STREAM_BOOKING_QUARANTINE_SQL = ALL_SOURCES_CTE_SQL + """
SELECT DISTINCT rezervare_id, reason FROM (
    SELECT rezervare_id, 'null_flight' AS reason FROM feed_bookings WHERE zbor_id IS NULL
    UNION ALL
    SELECT b.rezervare_id, 'unknown_flight' FROM feed_bookings b
    WHERE b.zbor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM all_flights f WHERE f.zbor_id = b.zbor_id)
    UNION ALL
""" + _REASON_SQL + ")"

STREAM_CALENDAR_EXTENSION_SQL = ALL_SOURCES_CTE_SQL + f"""
, snapshot_fact AS ({keyed_fact_sql("bookings", "flights")}),
feed_fact AS ({keyed_fact_sql("feed_bookings", "all_flights")}),
snapshot_minutes AS (
    SELECT data_rezervare_id AS ts FROM snapshot_fact
    UNION SELECT data_plecare_id FROM snapshot_fact
    UNION SELECT data_sosire_id FROM snapshot_fact
), feed_minutes AS (
    SELECT data_rezervare_id AS ts FROM feed_fact
    UNION SELECT data_plecare_id FROM feed_fact
    UNION SELECT data_sosire_id FROM feed_fact
)
SELECT {CALENDAR_ATTRIBUTES_SQL}
FROM feed_minutes
WHERE ts IS NOT NULL
  AND NOT (ts >= TIMESTAMP '2015-01-01 00:00:00' AND ts < TIMESTAMP '2016-01-01 00:00:00')
  AND ts NOT IN (SELECT ts FROM snapshot_minutes WHERE ts IS NOT NULL)
"""

STREAM_FLIGHT_LOOKUP_SQL = """
SELECT zbor_id, operator_id, aeronava_id, durata, distanta, total_locuri, anulat,
       data_plecare, data_sosire, locatie_plecare_id, locatie_sosire_id
FROM (SELECT *, row_number() OVER (PARTITION BY zbor_id ORDER BY received_at, batch_id) AS rn
      FROM flight_feed)
WHERE rn = 1
"""

STREAM_FLIGHTS_TO_DIMENSION_SQL = """
SELECT DISTINCT zbor_id, aeronava_id, durata, distanta, total_locuri, anulat FROM flight_feed
"""

_COMPARED = [
    "nr_pasageri", "nr_pasageri_femei", "nr_pasageri_barbati", "suma_totala", "client_id",
    "data_rezervare_id", "data_plecare_id", "data_sosire_id", "locatie_plecare_id",
    "locatie_sosire_id", "operator_id", "zbor_id", "clasa_zbor_id", "metoda_plata_id",
]

INCREMENTAL_MATCHES_FULL_LOAD_SQL = ALL_SOURCES_CTE_SQL + f"""
, incremental AS (
    {keyed_fact_sql("bookings", "all_flights")}
    UNION ALL
    {keyed_fact_sql("new_bookings", "all_flights")}
), full_load AS ({keyed_fact_sql("all_bookings", "all_flights")})
SELECT coalesce(a.rezervare_id, b.rezervare_id) AS rezervare_id,
       CASE WHEN b.rezervare_id IS NULL THEN 'only_incremental'
            WHEN a.rezervare_id IS NULL THEN 'only_full'
            ELSE 'differs' END AS side
FROM incremental a FULL OUTER JOIN full_load b ON a.rezervare_id = b.rezervare_id
WHERE a.rezervare_id IS NULL OR b.rezervare_id IS NULL
   OR {" OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _COMPARED)}
"""
