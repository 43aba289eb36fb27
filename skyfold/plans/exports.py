"""Readable extracts for one airline, and the flights of each aircraft in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.plans.layouts import AIRLINE_LIST, write_layout
from skyfold.plans.warehouse import FACT_CTE_SQL, booking_fact
from skyfold.session import run_dir
from skyfold.sources.tables import read_sources


def airline_bookings(by_airline: DataFrame, airlines: DataFrame, airports: DataFrame, classes: DataFrame, name: str) -> DataFrame:
    """All bookings of the airline called ``name``, under all its codes, with labels for airports and classes.

    ``by_airline`` is the fact copy partitioned by airline.  The chosen codes
    are known only when the query runs; joining on the partition name as well
    lets the scan skip the folders that cannot hold them.
    """
    part = AIRLINE_LIST.partition_column
    chosen = airlines.filter(F.col("nume") == name).select("operator_id", AIRLINE_LIST.assign().alias(part))
    rows = by_airline.join(chosen, ["operator_id", part])
    for side in ("plecare", "sosire"):
        city = airports.select(F.col("destinatie_id").alias(f"locatie_{side}_id"), F.col("oras").alias(f"city_{side}"))
        rows = rows.join(city, f"locatie_{side}_id", "left")
    return rows.join(classes, "clasa_zbor_id", "left").select(
        "operator_id", "zbor_id", "client_id", F.col("data_rezervare_id").alias("booked_at"), F.col("data_plecare_id").alias("departure"),
        F.col("city_plecare").alias("departure_city"), F.col("city_sosire").alias("arrival_city"), F.col("denumire").alias("class_label"),
        F.col("nr_pasageri").alias("passengers"), F.col("suma_totala").alias("amount"),
    )


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each flight with its aircraft's flight before, and why the aircraft cannot have flown both.

    ``problem`` is ``overlap`` if the flight before was still in the air, or
    ``elsewhere`` if it landed at another airport.  Cancelled flights and
    flights without an aircraft are left out.
    """
    flown = flights.filter(F.coalesce(F.col("anulat") != 1, F.lit(True)) & F.col("aeronava_id").isNotNull())
    before = F.lag(F.struct("zbor_id", "data_sosire", "locatie_sosire_id")).over(
        Window.partitionBy("aeronava_id").orderBy("data_plecare", "zbor_id")
    )
    problem = F.when(F.col("before.data_sosire") > F.col("data_plecare"), "overlap").when(
        F.col("before.locatie_sosire_id") != F.col("locatie_plecare_id"), "elsewhere"
    )
    return flown.withColumn("before", before).select(
        "zbor_id", "aeronava_id", F.col("before.zbor_id").alias("previous_zbor_id"), problem.alias("problem")
    )


def export_airline_bookings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings of Kestrel Regional from the fact copy partitioned by airline."""
    src = read_sources(spark, sf_dir)
    path = f"{run_dir(spark, 'airline-export')}/rezervare_list"
    write_layout(booking_fact(src.bookings, src.flights), path, "list")
    return airline_bookings(spark.read.parquet(path), src.airlines, src.airports, src.cabin_classes, "Kestrel Regional")


def trace_aircraft_rotations_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Follow each aircraft from flight to flight."""
    return aircraft_rotations(read_sources(spark, sf_dir).flights)


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

EXPORT_AIRLINE_BOOKINGS_SQL = FACT_CTE_SQL + """
SELECT f.operator_id, zbor_id, client_id, data_rezervare_id AS booked_at, data_plecare_id AS departure, p.oras AS departure_city,
       s.oras AS arrival_city, c.denumire AS class_label, nr_pasageri AS passengers, suma_totala AS amount
FROM fact f JOIN (SELECT operator_id FROM airlines WHERE nume = 'Kestrel Regional') a ON a.operator_id = f.operator_id
LEFT JOIN airports p ON p.destinatie_id = f.locatie_plecare_id LEFT JOIN airports s ON s.destinatie_id = f.locatie_sosire_id
LEFT JOIN cabin_classes c ON c.clasa_zbor_id = f.clasa_zbor_id
"""

TRACE_AIRCRAFT_ROTATIONS_SQL = """
SELECT zbor_id, aeronava_id, lag(zbor_id) OVER w AS previous_zbor_id,
       CASE WHEN lag(data_sosire) OVER w > data_plecare THEN 'overlap'
            WHEN lag(locatie_sosire_id) OVER w <> locatie_plecare_id THEN 'elsewhere' END AS problem
FROM flights WHERE anulat IS DISTINCT FROM 1 AND aeronava_id IS NOT NULL
WINDOW w AS (PARTITION BY aeronava_id ORDER BY data_plecare, zbor_id)
"""
