"""Source maintenance: cascading deletes, feed de-duplication, new booking ids."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.cascade import ForeignKey, cascade_delete
from skyfold.operators.dedupe import first_delivery
from skyfold.operators.keys import assign_keys
from skyfold.plans.warehouse import load_warehouse, table_rows_sql
from skyfold.session import run_dir
from skyfold.sources.sinks import compare_snapshots, current_snapshot, write_table, write_tables
from skyfold.sources.tables import read_sources

#: Cascading foreign keys of the source system (ON DELETE CASCADE).
SOURCE_FOREIGN_KEYS = [
    ForeignKey("airlines", "operator_id", "flights", ("operator_id",)),
    ForeignKey("airports", "destinatie_id", "flights", ("locatie_plecare_id", "locatie_sosire_id")),
    ForeignKey("travellers", "client_id", "bookings", ("client_id",)),
    ForeignKey("flights", "zbor_id", "bookings", ("zbor_id",)),
    ForeignKey("cabin_classes", "clasa_zbor_id", "bookings", ("clasa_zbor_id",)),
    ForeignKey("payment_methods", "metoda_plata_id", "bookings", ("metoda_plata_id",)),
]


def removed_rows(removed: dict[str, DataFrame]) -> DataFrame:
    """Removed rows as (table_name, row_id): the first column as text."""
    frames = [
        df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_id"))
        for name, df in removed.items()
    ]
    return reduce(DataFrame.unionByName, frames)


def delete_with_cascade(
    spark: SparkSession,
    sf_dir: str,
    root: str,
    root_filter: Column,
    tables: list[str],
    out: str,
) -> DataFrame:
    """Delete from ``root`` and its dependants; write the remaining rows of
    every touched table and the removed rows under ``out``; return the
    removed rows."""
    src = read_sources(spark, sf_dir)
    result = cascade_delete({t: src[t] for t in tables}, root, root_filter, SOURCE_FOREIGN_KEYS)
    for name in tables:
        result.remaining[name].write.mode("overwrite").parquet(f"{out}/{name}")
    removed_rows(result.removed).write.mode("overwrite").parquet(f"{out}/removed")
    return spark.read.parquet(f"{out}/removed")


def busiest_departure_airport(flights: DataFrame, airports: DataFrame) -> Column:
    """The airport in ``airports`` that is the departure of most flights (ties:
    smallest code), as a literal; a one-row aggregate."""
    known = airports.select(F.col("destinatie_id").alias("locatie_plecare_id"))
    row = (
        flights.groupBy("locatie_plecare_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(known, "locatie_plecare_id", "left_semi")
        .orderBy(F.desc("n"), F.asc("locatie_plecare_id"))
        .first()
    )
    return F.lit(row["locatie_plecare_id"] if row else None).cast("string")


def cascade_delete_airport_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete the busiest departure airport, its flights and their bookings."""
    src = read_sources(spark, sf_dir)
    airport = busiest_departure_airport(src.flights, src.airports)
    return delete_with_cascade(
        spark, sf_dir, "airports", F.col("destinatie_id") == airport,
        ["airports", "flights", "bookings"], run_dir(spark, "delete-airport"),
    )


def cascade_delete_airline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete airline HA, its flights and their bookings."""
    return delete_with_cascade(
        spark, sf_dir, "airlines", F.col("operator_id") == "HA",
        ["airlines", "flights", "bookings"], run_dir(spark, "delete-airline"),
    )


def cascade_delete_traveller_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete traveller 1 and its bookings."""
    return delete_with_cascade(
        spark, sf_dir, "travellers", F.col("client_id") == 1,
        ["travellers", "bookings"], run_dir(spark, "delete-traveller"),
    )


def cascade_delete_payment_method_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete payment method 3 and the bookings paid with it."""
    return delete_with_cascade(
        spark, sf_dir, "payment_methods", F.col("metoda_plata_id") == 3,
        ["payment_methods", "bookings"], run_dir(spark, "delete-payment-method"),
    )


def withdraw_cabin_class(spark: SparkSession, sf_dir: str, cabin_class: int, root: str) -> DataFrame:
    """Delete a cabin class and its bookings, and reload the warehouse without them.

    The remaining source rows are written under ``root`` and loaded into a
    new published snapshot.  Returns its table counts next to those of the
    snapshot before.
    """
    src = read_sources(spark, sf_dir)
    load_warehouse(spark, src, root)
    before = current_snapshot(spark, root).select("snapshot_id").first()[0]
    tables = {name: src[name] for name in ("cabin_classes", "bookings")}
    left = cascade_delete(tables, "cabin_classes", F.col("clasa_zbor_id") == cabin_class, SOURCE_FOREIGN_KEYS).remaining
    written = write_tables({name: (rows, f"{root}/source/{name}.parquet") for name, rows in left.items()})
    load_warehouse(spark, src.replaced(written), root)
    after = current_snapshot(spark, root).select("snapshot_id").first()[0]
    return compare_snapshots(spark, root, before, after)


def withdraw_cabin_class_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Withdraw cabin class 1 (first class); rows of each warehouse table before and after."""
    return withdraw_cabin_class(spark, sf_dir, 1, run_dir(spark, "withdraw-class"))


def duplicate_travellers(travellers: DataFrame) -> DataFrame:
    """``client_id, kept_client_id`` of travellers registered again under a larger id.

    People are the same if names and e-mail agree but for case and outer spaces.
    """
    person = [F.lower(F.trim(c)).alias(c) for c in ("nume", "prenume", "email")]
    people = travellers.select("client_id", F.xxhash64(*person).alias("bucket"), F.struct(*person).alias("person"))
    kept = people.groupBy("bucket", "person").agg(F.min("client_id").alias("kept_client_id"), F.count("*").alias("n")).filter("n > 1")
    return people.join(kept, ["bucket", "person"]).filter("client_id > kept_client_id").select("client_id", "kept_client_id")


def merge_duplicate_travellers(travellers: DataFrame, bookings: DataFrame, out: str) -> DataFrame:
    """Write travellers without the repeated ones, and all bookings with the ids that stay.

    Returns ``client_id, kept_client_id, moved_bookings`` of each traveller
    merged away.  Only bookings of those travellers change; an account with
    very many bookings meets at most one row of the merged ids, so its part
    of the join can be split.
    """
    merged = write_table(duplicate_travellers(travellers), f"{out}/merged")
    gone = merged.select("client_id").distinct()
    moved = bookings.join(merged.distinct(), "client_id", "left").withColumn("client_id", F.coalesce("kept_client_id", "client_id"))
    write_tables({
        "travellers": (travellers.join(gone, "client_id", "left_anti").select(*travellers.columns), f"{out}/travellers.parquet"),
        "bookings": (moved.select(*bookings.columns), f"{out}/bookings.parquet"),
    })
    counts = bookings.groupBy("client_id").agg(F.count("*").alias("moved_bookings"))
    return merged.join(counts, "client_id", "left").fillna(0, ["moved_bookings"])


def merge_duplicate_travellers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge travellers registered more than once and move their bookings."""
    src = read_sources(spark, sf_dir)
    return merge_duplicate_travellers(src.travellers, src.bookings, run_dir(spark, "merge-travellers"))


def dedupe_booking_feed(feed: DataFrame) -> DataFrame:
    """One row per booking id: its earliest delivery, with the delivery count."""
    first = first_delivery(feed, "rezervare_id", ["received_at", "batch_id"], count_column="deliveries")
    return first.select(
        "rezervare_id",
        *[c for c in feed.columns if c != "rezervare_id"],
        F.col("deliveries").cast("long").alias("deliveries"),
    )


def dedupe_booking_feed_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The booking feed reduced to one row per booking (first delivery)."""
    return dedupe_booking_feed(read_sources(spark, sf_dir).booking_feed)


def assign_booking_ids(bookings: DataFrame, booking_feed: DataFrame) -> DataFrame:
    """New consecutive ids for feed bookings, continuing after the largest
    snapshot id, in order of first arrival (ties by feed id)."""
    first_seen = booking_feed.groupBy("rezervare_id").agg(F.min("received_at").alias("first_received"))
    top = bookings.agg(F.max("rezervare_id").alias("m")).first()["m"] or 0
    numbered = assign_keys(first_seen, ["first_received", "rezervare_id"], start=top + 1)
    return numbered.select("rezervare_id", "new_id")


def assign_flight_ids(flights: DataFrame, flight_feed: DataFrame) -> DataFrame:
    """New consecutive ids for feed flights, continuing after the largest
    snapshot flight id, in order of first arrival (ties by feed id)."""
    first_seen = flight_feed.groupBy("zbor_id").agg(F.min("received_at").alias("first_received"))
    top = flights.agg(F.max("zbor_id").alias("m")).first()["m"] or 0
    numbered = assign_keys(first_seen, ["first_received", "zbor_id"], start=top + 1)
    return numbered.select("zbor_id", "new_id")


def assign_flight_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surrogate ids for feed flights continuing the flight id sequence."""
    src = read_sources(spark, sf_dir)
    return assign_flight_ids(src.flights, src.flight_feed)


def assign_booking_ids_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Surrogate ids for feed bookings continuing the booking id sequence."""
    src = read_sources(spark, sf_dir)
    return assign_booking_ids(src.bookings, src.booking_feed)


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

CASCADE_DELETE_AIRPORT_SQL = """
WITH target AS (
    SELECT locatie_plecare_id AS airport FROM flights WHERE locatie_plecare_id IN (SELECT destinatie_id FROM airports)
    GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
), gone_flights AS (
    SELECT zbor_id FROM flights
    WHERE locatie_plecare_id IN (SELECT airport FROM target)
       OR locatie_sosire_id IN (SELECT airport FROM target)
)
SELECT 'airports' AS table_name, destinatie_id AS row_id FROM airports
WHERE destinatie_id IN (SELECT airport FROM target)
UNION ALL SELECT 'flights', zbor_id::VARCHAR FROM gone_flights
UNION ALL SELECT 'bookings', rezervare_id::VARCHAR FROM bookings
WHERE zbor_id IN (SELECT zbor_id FROM gone_flights)
"""

CASCADE_DELETE_AIRLINE_SQL = """
WITH gone_flights AS (SELECT zbor_id FROM flights WHERE operator_id = 'HA')
SELECT 'airlines' AS table_name, operator_id AS row_id FROM airlines WHERE operator_id = 'HA'
UNION ALL SELECT 'flights', zbor_id::VARCHAR FROM gone_flights
UNION ALL SELECT 'bookings', rezervare_id::VARCHAR FROM bookings
WHERE zbor_id IN (SELECT zbor_id FROM gone_flights)
"""

CASCADE_DELETE_TRAVELLER_SQL = """
SELECT 'travellers' AS table_name, client_id::VARCHAR AS row_id FROM travellers WHERE client_id = 1
UNION ALL SELECT 'bookings', rezervare_id::VARCHAR FROM bookings WHERE client_id = 1
"""

CASCADE_DELETE_PAYMENT_METHOD_SQL = """
SELECT 'payment_methods' AS table_name, metoda_plata_id::VARCHAR AS row_id FROM payment_methods
WHERE metoda_plata_id = 3
UNION ALL SELECT 'bookings', rezervare_id::VARCHAR FROM bookings WHERE metoda_plata_id = 3
"""

DEDUPE_BOOKING_FEED_SQL = """
SELECT rezervare_id, batch_id, received_at, nr_pasageri, nr_pasageri_femei, nr_pasageri_barbati,
       data_rezervare, suma_totala, client_id, zbor_id, clasa_zbor_id, metoda_plata_id, deliveries
FROM (
    SELECT *,
           row_number() OVER (PARTITION BY rezervare_id ORDER BY received_at, batch_id) AS rn,
           count(*) OVER (PARTITION BY rezervare_id)::BIGINT AS deliveries
    FROM booking_feed
)
WHERE rn = 1
"""

ASSIGN_BOOKING_IDS_SQL = """
WITH first_seen AS (
    SELECT rezervare_id, min(received_at) AS first_received FROM booking_feed GROUP BY rezervare_id
)
SELECT rezervare_id,
       ((SELECT max(rezervare_id) FROM bookings)
        + row_number() OVER (ORDER BY first_received, rezervare_id))::BIGINT AS new_id
FROM first_seen
"""

ASSIGN_FLIGHT_IDS_SQL = """
WITH first_seen AS (
    SELECT zbor_id, min(received_at) AS first_received FROM flight_feed GROUP BY zbor_id
)
SELECT zbor_id,
       ((SELECT max(zbor_id) FROM flights)
        + row_number() OVER (ORDER BY first_received, zbor_id))::BIGINT AS new_id
FROM first_seen
"""

MERGE_DUPLICATE_TRAVELLERS_SQL = """
WITH people AS (
    SELECT client_id, min(client_id) OVER (PARTITION BY lower(trim(nume, ' ')), lower(trim(prenume, ' ')), lower(trim(email, ' '))) AS kept_client_id
    FROM travellers
)
SELECT client_id, kept_client_id, (SELECT count(*) FROM bookings b WHERE b.client_id = people.client_id) AS moved_bookings
FROM people WHERE client_id > kept_client_id
"""

WITHDRAW_CABIN_CLASS_SQL = f"""
WITH left_classes AS (SELECT * FROM cabin_classes WHERE clasa_zbor_id <> 1),
left_bookings AS (SELECT * FROM bookings WHERE clasa_zbor_id IS DISTINCT FROM 1)
SELECT table_name, b.rows AS rows_before, a.rows AS rows_after
FROM ({table_rows_sql("bookings", "flights")}) b JOIN ({table_rows_sql("left_bookings", "flights", "left_classes")}) a USING (table_name)
"""
