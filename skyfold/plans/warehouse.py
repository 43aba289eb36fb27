"""The star schema: flight dimension, booking fact, copied dimensions, calendar.

The booking fact is one row per accepted booking.  It carries the
booking's measures and keys plus the operator, airports and minute-grain
times of its flight (denormalised so reports need no flight join), and no
booking id.  A booking is accepted when its flight exists and it passes the
warehouse rules; every other booking is a reject with its reasons.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import minute_key, ts_literal
from skyfold.operators.calendar import used_minutes, with_calendar_attributes, year_calendar
from skyfold.operators.dedupe import first_delivery
from skyfold.operators.quality import Rule, between, not_null, passes
from skyfold.schemas import BOOKINGS, FACT_COLUMNS, FLIGHT_DIMENSION_COLUMNS, FLIGHTS
from skyfold.session import run_dir
from skyfold.sources.sinks import (
    current_snapshot,
    new_snapshot_id,
    publish_snapshot,
    read_published,
    save_bucketed_table,
    snapshot_dir,
    write_table,
    write_tables,
)
from skyfold.sources.tables import Sources, read_sources

#: Warehouse rules a booking must pass to enter the fact (check constraints
#: of the warehouse booking table); a NULL count does not pass.  The sum of
#: women and men is not checked.
FACT_RULES: list[Rule] = [
    not_null("ck_rezervare_client_id", "client_id"),
    between("ck_rezervare_nr_pasageri", "nr_pasageri", 1, 10, null_passes=False),
    between("ck_rezervare_nr_pasageri_femei", "nr_pasageri_femei", 0, 10, null_passes=False),
    between("ck_rezervare_nr_pasageri_barbati", "nr_pasageri_barbati", 0, 10, null_passes=False),
]

#: The fact's time keys and the source times they are truncated from.
TIME_KEYS = ["data_rezervare_id", "data_plecare_id", "data_sosire_id"]

#: The calendar year the bulk load generates minute by minute.
CALENDAR_YEAR = 2015

BOOKING_MEASURES = [
    "nr_pasageri",
    "nr_pasageri_femei",
    "nr_pasageri_barbati",
    "suma_totala",
    "client_id",
    "zbor_id",
    "clasa_zbor_id",
    "metoda_plata_id",
]


#: Seed rows of the source system, numbered from 1 in this order.
CABIN_CLASS_SEED = ("FIRST", "BUSINESS", "ECONOMY")
PAYMENT_METHOD_SEED = ("CASH", "CARD", "TRANSFER BANCAR")


def seed_dimension(spark: SparkSession, key: str, labels: Sequence[str], start: int = 1) -> DataFrame:
    """A small lookup table numbering ``labels`` from ``start`` (``key``, ``denumire``)."""
    rows = [(start + i, label) for i, label in enumerate(labels)]
    return spark.createDataFrame(rows, f"{key} int, denumire string")


def flight_dimension(flights: DataFrame) -> DataFrame:
    """The flight dimension: six of the eleven flight columns, unchanged."""
    return flights.select(*FLIGHT_DIMENSION_COLUMNS)


def flight_lookup(flights: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The flight attributes a booking takes over: operator, airports and
    minute keys of departure and arrival (plus ``extra`` columns)."""
    return flights.select(
        "zbor_id",
        "operator_id",
        "locatie_plecare_id",
        "locatie_sosire_id",
        minute_key("data_plecare").alias("data_plecare_id"),
        minute_key("data_sosire").alias("data_sosire_id"),
        *extra,
    )


def _booking_side(bookings: DataFrame, keep_booking_id: bool) -> DataFrame:
    cols = (["rezervare_id"] if keep_booking_id else []) + BOOKING_MEASURES
    return bookings.select(*cols, minute_key("data_rezervare").alias("data_rezervare_id"))


def _time_range(col: str, window: tuple[dt.datetime, dt.datetime] | None):
    """``lo <= col < hi`` on a raw timestamp column (None: no filter).

    Truncation to the minute is monotonic, so a minute-key range with
    minute-aligned ends maps to this raw range, which Parquet scans can use
    (pushed filters, row-group skipping by min/max).
    """
    if window is None:
        return F.lit(True)
    lo, hi = window
    return (F.col(col) >= ts_literal(lo)) & (F.col(col) < ts_literal(hi))


def booking_fact(
    bookings: DataFrame,
    flights: DataFrame,
    keep_booking_id: bool = False,
    flight_columns: Sequence[str] = (),
    booked: tuple[dt.datetime, dt.datetime] | None = None,
    departs: tuple[dt.datetime, dt.datetime] | None = None,
) -> DataFrame:
    """The booking fact.

    The warehouse rules filter bookings before the join (they reach the
    Parquet scan as pushed filters); the inner equi-join on ``zbor_id`` then
    drops NULL and unknown flights.  Bookings and flights both grow with
    the data, so this is a shuffle join; adaptive execution broadcasts the
    flight side at runtime only when it is measured small, and splits the
    partitions of very popular flights.  ``flight_columns`` carries extra
    flight attributes (e.g. ``anulat``) onto the fact in the same join.
    ``booked`` and ``departs`` optionally narrow the scans to booking or
    departure times ``lo <= t < hi`` (minute-aligned ends) for jobs that
    read one period only.
    """
    accepted = _booking_side(
        bookings.filter(passes(FACT_RULES) & _time_range("data_rezervare", booked)), keep_booking_id
    )
    lookup = flight_lookup(flights.filter(_time_range("data_plecare", departs)), flight_columns)
    fact = accepted.join(lookup, "zbor_id", "inner")
    cols = (["rezervare_id"] if keep_booking_id else []) + FACT_COLUMNS + list(flight_columns)
    return fact.select(*cols)


def booking_rejects(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """Bookings kept out of the fact, one row per (rezervare_id, reason).

    Rule reasons come from the booking row alone.  Flight reasons need only
    the booking and flight ids: NULL flights are picked by a filter (their
    key would pile into one shuffle partition), unknown flights by an anti
    join of the narrow id pairs.  Rejects are few, so the final distinct
    is cheap.
    """
    rules = bookings.select(
        "rezervare_id",
        F.explode(
            F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in FACT_RULES]))
        ).alias("reason"),
    )
    null_flight = bookings.filter(F.col("zbor_id").isNull()).select(
        "rezervare_id", F.lit("null_flight").alias("reason")
    )
    unknown_flight = (
        bookings.filter(F.col("zbor_id").isNotNull())
        .select("rezervare_id", "zbor_id")
        .join(flights.select("zbor_id"), "zbor_id", "left_anti")
        .select("rezervare_id", F.lit("unknown_flight").alias("reason"))
    )
    return rules.unionByName(null_flight).unionByName(unknown_flight).distinct()


def waiting_bookings(bookings: DataFrame, rejects: DataFrame) -> DataFrame:
    """The bookings that were rejected because their flight is unknown."""
    unknown = rejects.filter(F.col("reason") == "unknown_flight").select("rezervare_id")
    return bookings.join(unknown, "rezervare_id", "left_semi")


def copy_dimensions(src: Sources) -> dict[str, DataFrame]:
    """The four dimensions copied unchanged, under their warehouse names."""
    return {
        "operator_zbor": src.airlines,
        "destinatie": src.airports,
        "clasa_zbor": src.cabin_classes,
        "metoda_plata": src.payment_methods,
    }


def dimension_rows(dimensions: dict[str, DataFrame]) -> DataFrame:
    """The copied dimensions as one (dimension, id, label, state) listing."""
    shapes = {
        "operator_zbor": ("operator_id", "nume", None),
        "destinatie": ("destinatie_id", "oras", "stat"),
        "clasa_zbor": ("clasa_zbor_id", "denumire", None),
        "metoda_plata": ("metoda_plata_id", "denumire", None),
    }
    frames = []
    for name, df in dimensions.items():
        key, label, state = shapes[name]
        frames.append(
            df.select(
                F.lit(name).alias("dimension"),
                F.col(key).cast("string").alias("id"),
                F.col(label).alias("label"),
                (F.col(state) if state else F.lit(None).cast("string")).alias("state"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def warehouse_calendar(
    spark: SparkSession, fact: DataFrame, year: int = CALENDAR_YEAR
) -> tuple[DataFrame, DataFrame]:
    """(bulk calendar of ``year``, rows for other minutes the fact uses).

    The bulk calendar holds every minute of the year, so the minutes it
    lacks are exactly those outside the year: a range filter on the fact's
    distinct minutes, with no join against the generated rows.
    """
    bulk = year_calendar(spark, year)
    minutes = used_minutes(fact, TIME_KEYS)
    outside = (F.col("timp_id") < ts_literal(dt.datetime(year, 1, 1))) | (
        F.col("timp_id") >= ts_literal(dt.datetime(year + 1, 1, 1))
    )
    return bulk, with_calendar_attributes(minutes.filter(outside))


def _with_feed(loaded: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Loaded rows plus each new id of the feed, as its first delivery; a loaded id keeps its row."""
    new = first_delivery(feed, key, ["received_at", "batch_id"]).select(*loaded.columns)
    return loaded.unionByName(new.join(loaded.select(key), key, "left_anti").select(*loaded.columns))


def distinct_flights(flights: DataFrame, flight_feed: DataFrame) -> DataFrame:
    """Snapshot flights plus feed flights, each flight once."""
    return _with_feed(flights.select(*FLIGHTS.fieldNames()), flight_feed, "zbor_id")


def distinct_bookings(bookings: DataFrame, booking_feed: DataFrame) -> DataFrame:
    """Snapshot bookings plus feed bookings, each new booking once."""
    return _with_feed(bookings.select(*BOOKINGS.fieldNames()), booking_feed, "rezervare_id")


WAREHOUSE_TABLES = [
    "zbor",
    "rezervare",
    "operator_zbor",
    "destinatie",
    "clasa_zbor",
    "metoda_plata",
    "timp",
]


class RejectedBookings(ValueError):
    """A strict load found bookings that break the warehouse rules."""


def load_warehouse(spark: SparkSession, source: str | Sources, root: str, strict: bool = False) -> DataFrame:
    """Full load of the source snapshot into a new, published warehouse snapshot.

    Writes the seven warehouse tables and the rejected bookings into a new
    snapshot folder, then publishes it.  Next to the fact, which has no
    booking ids, lie the ids of all source bookings, and the bookings whose
    flight may still arrive in the flight feed.  Returns (table_name, rows).  By
    default rejected bookings are quarantined next to the fact; ``strict``
    fails the load instead (before publishing) when there are any.
    """
    src = read_sources(spark, source) if isinstance(source, str) else source
    sid = new_snapshot_id()
    base = snapshot_dir(root, sid)
    side_tables = {
        "zbor": (flight_dimension(src.flights), f"{base}/zbor"),
        "rezervare_ids": (src.bookings.select("rezervare_id"), f"{base}/rezervare_ids"),
    }
    side_tables.update(
        {name: (df.coalesce(1), f"{base}/{name}") for name, df in copy_dimensions(src).items()}
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        # the small tables are written while the fact is built
        side = pool.submit(write_tables, side_tables)
        fact = write_table(booking_fact(src.bookings, src.flights), f"{base}/rezervare")
        bulk, extra = warehouse_calendar(spark, fact)
        # rejects and the calendar depend on the sources and the written fact only
        after_fact = write_tables(
            {
                "rezervare_rejects": (booking_rejects(src.bookings, src.flights), f"{base}/rezervare_rejects"),
                "timp": (bulk.unionByName(extra), f"{base}/timp"),
            }
        )
        side.result()
    write_table(waiting_bookings(src.bookings, after_fact["rezervare_rejects"]), f"{base}/rezervare_waiting")
    if strict and not after_fact["rezervare_rejects"].isEmpty():
        raise RejectedBookings(f"bookings break the warehouse rules; see {base}/rezervare_rejects")
    manifest = publish_snapshot(spark, root, sid, WAREHOUSE_TABLES)
    return manifest.select("table_name", "rows")


def bucketed_warehouse(
    spark: SparkSession, root: str, buckets: int, prefix: str = ""
) -> dict[str, DataFrame]:
    """Catalog copies of the published fact and flight dimension, both
    bucketed and sorted on ``zbor_id`` into ``buckets`` buckets, so reports
    that join them (cancelled flights, distances) shuffle neither side.

    The tables are named ``<prefix>rezervare`` and ``<prefix>zbor`` and
    stored under the snapshot root.
    """
    snapshot = current_snapshot(spark, root).select("snapshot_id").first()["snapshot_id"]
    base = f"{root.rstrip('/')}/bucketed/{snapshot}"
    return {
        name: save_bucketed_table(
            read_published(spark, root, name), f"{prefix}{name}", f"{base}/{name}", "zbor_id", buckets
        )
        for name in ("rezervare", "zbor")
    }


# Jobs over a source folder.


def load_warehouse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Full load into a fresh warehouse folder; rows per warehouse table."""
    return load_warehouse(spark, sf_dir, run_dir(spark, "warehouse"))


def source_fact(spark: SparkSession, sf_dir: str, **kwargs) -> DataFrame:
    """The booking fact of a source folder's snapshot."""
    src = read_sources(spark, sf_dir)
    return booking_fact(src.bookings, src.flights, **kwargs)


def build_flight_dimension_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the flight dimension and return it."""
    src = read_sources(spark, sf_dir)
    return write_table(flight_dimension(src.flights), f"{run_dir(spark, 'flight-dimension')}/zbor")


def build_booking_fact_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the booking fact and its rejects; return the fact."""
    src = read_sources(spark, sf_dir)
    out = run_dir(spark, "booking-fact")
    fact = write_table(booking_fact(src.bookings, src.flights), f"{out}/rezervare")
    write_table(booking_rejects(src.bookings, src.flights), f"{out}/rezervare_rejects")
    return fact


def booking_fact_rejects_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot bookings kept out of the fact, with every reason."""
    src = read_sources(spark, sf_dir)
    return booking_rejects(src.bookings, src.flights)


def copy_dimensions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four copied dimensions; list their rows."""
    src = read_sources(spark, sf_dir)
    out = run_dir(spark, "dimensions")
    written = {
        name: write_table(df.coalesce(1), f"{out}/{name}") for name, df in copy_dimensions(src).items()
    }
    return dimension_rows(written)


def extend_calendar_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows for fact minutes outside 2015; appended to the time dimension."""
    fact = source_fact(spark, sf_dir)
    bulk, extra = warehouse_calendar(spark, fact)
    out = f"{run_dir(spark, 'calendar')}/timp"
    bulk.write.mode("overwrite").parquet(out)
    extra.write.mode("append").parquet(out)
    added = (F.col("timp_id") < ts_literal(dt.datetime(CALENDAR_YEAR, 1, 1))) | (
        F.col("timp_id") >= ts_literal(dt.datetime(CALENDAR_YEAR + 1, 1, 1))
    )
    return spark.read.parquet(out).filter(added)


def read_sources_typed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row counts of every source table read with its declared schema."""
    src = read_sources(spark, sf_dir)
    names = ["airlines", "airports", "cabin_classes", "payment_methods", "travellers", "flights", "bookings"]
    rows = [(name, src[name].count()) for name in names]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def apply_booking_delta(
    fact_with_ids: DataFrame, delta_bookings: DataFrame, flights: DataFrame
) -> DataFrame:
    """Add the fact rows of ``delta_bookings`` not already present by booking id.

    Re-applying the same delta adds nothing: ids that the fact holds are
    dropped from the delta first, and only the rest looks its flights up.
    """
    fresh = delta_bookings.join(fact_with_ids.select("rezervare_id"), "rezervare_id", "left_anti")
    return fact_with_ids.unionByName(booking_fact(fresh, flights, keep_booking_id=True))


def apply_booking_delta_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact over snapshot plus de-duplicated feed bookings, keyed by booking id."""
    src = read_sources(spark, sf_dir)
    flights = distinct_flights(src.flights, src.flight_feed)
    # no fact is written yet: add the new bookings to the old ones and look all flights up at once
    return booking_fact(distinct_bookings(src.bookings, src.booking_feed), flights, keep_booking_id=True)


def january_2015() -> tuple[dt.datetime, dt.datetime]:
    """The reports' "January": departures 1 Jan 00:00 to 31 Jan 00:00, inclusive."""
    return dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 31)


# Reference SQL (standard SQL as DuckDB runs it, over the source tables
# registered as views under their names).  Tests compare the jobs with these.

#: The booking fact as a common table expression named ``fact``.
FACT_CTE_SQL = """
WITH fact AS (
    SELECT b.nr_pasageri, b.nr_pasageri_femei, b.nr_pasageri_barbati, b.suma_totala, b.client_id,
           date_trunc('minute', b.data_rezervare) AS data_rezervare_id,
           date_trunc('minute', f.data_plecare) AS data_plecare_id,
           date_trunc('minute', f.data_sosire) AS data_sosire_id,
           f.locatie_plecare_id, f.locatie_sosire_id, f.operator_id,
           b.zbor_id, b.clasa_zbor_id, b.metoda_plata_id
    FROM bookings b
    JOIN flights f ON b.zbor_id = f.zbor_id
    WHERE b.client_id IS NOT NULL
      AND b.nr_pasageri BETWEEN 1 AND 10
      AND b.nr_pasageri_femei BETWEEN 0 AND 10
      AND b.nr_pasageri_barbati BETWEEN 0 AND 10
)
"""

#: Calendar attributes of a minute ``ts`` (DuckDB numbers Sunday as 0).
CALENDAR_ATTRIBUTES_SQL = """
    ts AS timp_id,
    dayofyear(ts)::INTEGER AS zi_an,
    day(ts)::INTEGER AS zi_luna,
    (dayofweek(ts) + 1)::INTEGER AS zi_saptamana,
    month(ts)::INTEGER AS luna,
    year(ts)::INTEGER AS an,
    CASE WHEN dayofweek(ts) IN (0, 6) THEN 1 ELSE 0 END AS weekend,
    hour(ts)::INTEGER AS ora,
    minute(ts)::INTEGER AS minut
"""

#: Every minute of 2015.
CALENDAR_2015_SQL = f"""
SELECT {CALENDAR_ATTRIBUTES_SQL}
FROM generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2015-12-31 23:59:00',
                     INTERVAL 1 MINUTE) AS t(ts)
"""

#: Minutes used by a fact time key outside 2015, as ``extra_minutes(ts)``.
EXTRA_MINUTES_CTE_SQL = """
, used AS (
    SELECT data_rezervare_id AS ts FROM fact
    UNION SELECT data_plecare_id FROM fact
    UNION SELECT data_sosire_id FROM fact
), extra_minutes AS (
    SELECT ts FROM used
    WHERE ts IS NOT NULL
      AND NOT (ts >= TIMESTAMP '2015-01-01 00:00:00' AND ts < TIMESTAMP '2016-01-01 00:00:00')
)
"""

BUILD_FLIGHT_DIMENSION_SQL = """
SELECT zbor_id, aeronava_id, durata, distanta, total_locuri, anulat FROM flights
"""

BUILD_BOOKING_FACT_SQL = FACT_CTE_SQL + "SELECT * FROM fact"

BOOKING_FACT_REJECTS_SQL = """
SELECT DISTINCT rezervare_id, reason FROM (
    SELECT rezervare_id, 'null_flight' AS reason FROM bookings WHERE zbor_id IS NULL
    UNION ALL
    SELECT b.rezervare_id, 'unknown_flight' FROM bookings b
    WHERE b.zbor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.zbor_id = b.zbor_id)
    UNION ALL
    SELECT rezervare_id, 'ck_rezervare_client_id' FROM bookings WHERE client_id IS NULL
    UNION ALL
    SELECT rezervare_id, 'ck_rezervare_nr_pasageri' FROM bookings
    WHERE NOT coalesce(nr_pasageri BETWEEN 1 AND 10, false)
    UNION ALL
    SELECT rezervare_id, 'ck_rezervare_nr_pasageri_femei' FROM bookings
    WHERE NOT coalesce(nr_pasageri_femei BETWEEN 0 AND 10, false)
    UNION ALL
    SELECT rezervare_id, 'ck_rezervare_nr_pasageri_barbati' FROM bookings
    WHERE NOT coalesce(nr_pasageri_barbati BETWEEN 0 AND 10, false)
)
"""

COPY_DIMENSIONS_SQL = """
SELECT 'operator_zbor' AS dimension, operator_id AS id, nume AS label, NULL::VARCHAR AS state FROM airlines
UNION ALL SELECT 'destinatie', destinatie_id, oras, stat FROM airports
UNION ALL SELECT 'clasa_zbor', clasa_zbor_id::VARCHAR, denumire, NULL FROM cabin_classes
UNION ALL SELECT 'metoda_plata', metoda_plata_id::VARCHAR, denumire, NULL FROM payment_methods
"""

BUILD_CALENDAR_2015_SQL = CALENDAR_2015_SQL

EXTEND_CALENDAR_SQL = (
    FACT_CTE_SQL + EXTRA_MINUTES_CTE_SQL + f"SELECT {CALENDAR_ATTRIBUTES_SQL} FROM extra_minutes"
)

READ_SOURCES_TYPED_SQL = """
SELECT 'airlines' AS table_name, count(*)::BIGINT AS rows FROM airlines
UNION ALL SELECT 'airports', count(*) FROM airports
UNION ALL SELECT 'cabin_classes', count(*) FROM cabin_classes
UNION ALL SELECT 'payment_methods', count(*) FROM payment_methods
UNION ALL SELECT 'travellers', count(*) FROM travellers
UNION ALL SELECT 'flights', count(*) FROM flights
UNION ALL SELECT 'bookings', count(*) FROM bookings
"""

LOAD_WAREHOUSE_SQL = (
    FACT_CTE_SQL
    + EXTRA_MINUTES_CTE_SQL
    + """
SELECT 'zbor' AS table_name, count(*)::BIGINT AS rows FROM flights
UNION ALL SELECT 'rezervare', count(*) FROM fact
UNION ALL SELECT 'operator_zbor', count(*) FROM airlines
UNION ALL SELECT 'destinatie', count(*) FROM airports
UNION ALL SELECT 'clasa_zbor', count(*) FROM cabin_classes
UNION ALL SELECT 'metoda_plata', count(*) FROM payment_methods
UNION ALL SELECT 'timp', 525600 + (SELECT count(*) FROM extra_minutes)
"""
)

#: Snapshot plus feed sources, each feed flight and booking once (its first
#: delivery), as ``all_flights``, ``feed_bookings`` and ``all_bookings``.
ALL_SOURCES_CTE_SQL = """
WITH all_flights AS (
    SELECT zbor_id, operator_id, aeronava_id, durata, distanta, total_locuri, anulat,
           data_plecare, data_sosire, locatie_plecare_id, locatie_sosire_id FROM flights
    UNION ALL
    SELECT zbor_id, operator_id, aeronava_id, durata, distanta, total_locuri, anulat,
           data_plecare, data_sosire, locatie_plecare_id, locatie_sosire_id
    FROM (SELECT *, row_number() OVER (PARTITION BY zbor_id ORDER BY received_at, batch_id) AS rn
          FROM flight_feed) AS flight_feed
    WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.zbor_id = flight_feed.zbor_id)
), feed_bookings AS (
    SELECT rezervare_id, nr_pasageri, nr_pasageri_femei, nr_pasageri_barbati, data_rezervare,
           suma_totala, client_id, zbor_id, clasa_zbor_id, metoda_plata_id
    FROM (SELECT *, row_number() OVER (PARTITION BY rezervare_id ORDER BY received_at, batch_id) AS rn
          FROM booking_feed)
    WHERE rn = 1
), new_bookings AS (
    SELECT * FROM feed_bookings n WHERE NOT EXISTS (SELECT 1 FROM bookings b WHERE b.rezervare_id = n.rezervare_id)
), all_bookings AS (
    SELECT rezervare_id, nr_pasageri, nr_pasageri_femei, nr_pasageri_barbati, data_rezervare,
           suma_totala, client_id, zbor_id, clasa_zbor_id, metoda_plata_id FROM bookings
    UNION ALL SELECT * FROM new_bookings
)
"""


def keyed_fact_sql(bookings: str, flights: str) -> str:
    """SQL of the fact with booking ids over the named booking and flight relations."""
    return f"""
    SELECT b.rezervare_id, b.nr_pasageri, b.nr_pasageri_femei, b.nr_pasageri_barbati, b.suma_totala,
           b.client_id, date_trunc('minute', b.data_rezervare) AS data_rezervare_id,
           date_trunc('minute', f.data_plecare) AS data_plecare_id,
           date_trunc('minute', f.data_sosire) AS data_sosire_id,
           f.locatie_plecare_id, f.locatie_sosire_id, f.operator_id,
           b.zbor_id, b.clasa_zbor_id, b.metoda_plata_id
    FROM {bookings} b JOIN {flights} f ON b.zbor_id = f.zbor_id
    WHERE b.client_id IS NOT NULL
      AND b.nr_pasageri BETWEEN 1 AND 10
      AND b.nr_pasageri_femei BETWEEN 0 AND 10
      AND b.nr_pasageri_barbati BETWEEN 0 AND 10
    """


def table_rows_sql(bookings: str, flights: str, cabin_classes: str = "cabin_classes") -> str:
    """Rows of each warehouse table after a full load of the named relations."""
    fact = keyed_fact_sql(bookings, flights)
    minutes = " UNION ".join(f"SELECT {key} AS t FROM ({fact})" for key in TIME_KEYS)
    copied = {"operator_zbor": "airlines", "destinatie": "airports", "clasa_zbor": cabin_classes, "metoda_plata": "payment_methods"}
    rows = [f"SELECT '{name}' AS table_name, count(*) AS rows FROM {table}" for name, table in {**copied, "zbor": flights}.items()]
    rows.append(f"SELECT 'rezervare', count(*) FROM ({fact})")
    rows.append(f"SELECT 'timp', 365 * 24 * 60 + count(*) FROM ({minutes}) WHERE year(t) <> 2015")
    return " UNION ALL ".join(rows)


APPLY_BOOKING_DELTA_SQL = ALL_SOURCES_CTE_SQL + keyed_fact_sql("all_bookings", "all_flights")
