"""Point lookups and counts on the unpartitioned fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.plans.layouts import departure_between, operator_is
from skyfold.plans.reports import cancelled_flights
from skyfold.plans.warehouse import FACT_CTE_SQL, booking_fact, january_2015
from skyfold.sources.tables import read_sources


def find_bookings(fact: DataFrame, **equals: object) -> DataFrame:
    """Every fact row whose columns equal the given values (duplicates kept)."""
    cond = F.lit(True)
    for column, value in equals.items():
        cond = cond & (F.col(column) == F.lit(value))
    return fact.filter(cond)


def count_bookings(fact: DataFrame, condition, count_column: str | None = None) -> DataFrame:
    """One-row count of fact rows meeting ``condition`` (of a non-NULL
    ``count_column`` if given)."""
    counted = F.count(F.col(count_column)) if count_column else F.count(F.lit(1))
    return fact.filter(condition).agg(counted.cast("long").alias("bookings"))


def count_cancelled(fact: DataFrame, flights: DataFrame, payment_method: int = 2) -> DataFrame:
    """Bookings paid with ``payment_method`` on cancelled flights."""
    return (
        fact.filter(F.col("metoda_plata_id") == payment_method)
        .join(cancelled_flights(flights), "zbor_id", "left_semi")
        .agg(F.count(F.lit(1)).cast("long").alias("bookings"))
    )


def find_bookings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact rows of client 1 on flight 2, class 1, amount 6000, payment 1."""
    src = read_sources(spark, sf_dir)
    return find_bookings(
        booking_fact(src.bookings, src.flights),
        client_id=1, zbor_id=2, clasa_zbor_id=1, suma_totala=6000, metoda_plata_id=1,
    )


def count_ha_january_bookings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HA bookings departing in January 2015 (non-NULL booking times)."""
    src = read_sources(spark, sf_dir)
    low, high = january_2015()
    return count_bookings(
        booking_fact(src.bookings, src.flights, departs=(low, high + dt.timedelta(minutes=1))),
        operator_is("HA") & departure_between(*january_2015()),
        count_column="data_rezervare_id",
    )


def count_cancelled_card_bookings_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Card-paid bookings on cancelled flights; the fact carries each flight's
    cancelled flag from its one flight join."""
    src = read_sources(spark, sf_dir)
    fact = booking_fact(src.bookings, src.flights, flight_columns=["anulat"])
    return count_bookings(fact, (F.col("metoda_plata_id") == 2) & (F.col("anulat") == 1))


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

FIND_BOOKINGS_SQL = FACT_CTE_SQL + """
SELECT * FROM fact
WHERE client_id = 1 AND zbor_id = 2 AND clasa_zbor_id = 1 AND suma_totala = 6000 AND metoda_plata_id = 1
"""

COUNT_HA_JANUARY_BOOKINGS_SQL = FACT_CTE_SQL + """
SELECT count(data_rezervare_id)::BIGINT AS bookings FROM fact
WHERE operator_id = 'HA'
  AND data_plecare_id BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-01-31 00:00:00'
"""
