"""Seats of flights: how full they are, and where cancelled passengers can go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfold.operators.quality import passes
from skyfold.plans.warehouse import FACT_RULES
from skyfold.sources.tables import read_sources


def flight_passengers(bookings: DataFrame) -> DataFrame:
    """``zbor_id, passengers`` of each flight id with bookings that the fact accepts."""
    accepted = bookings.filter(passes(FACT_RULES) & F.col("zbor_id").isNotNull())
    return accepted.groupBy("zbor_id").agg(F.sum("nr_pasageri").alias("passengers"))


def seat_occupancy(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Flights, seats, passengers and overbooked flights per departure month and airline, without cancelled flights."""
    flown = flights.filter(F.coalesce(F.col("anulat") != 1, F.lit(True))).select(
        "zbor_id", "operator_id", "total_locuri", F.trunc(F.col("data_plecare").cast("date"), "month").alias("month")
    )
    filled = flown.join(flight_passengers(bookings), "zbor_id", "left").fillna(0, ["passengers"])
    totals = filled.groupBy("month", "operator_id").agg(
        F.count("*").alias("flights"), F.sum("total_locuri").alias("seats"), F.sum("passengers").alias("passengers"),
        F.count_if(F.col("passengers") > F.col("total_locuri")).alias("overbooked_flights"),
    )
    return totals.withColumn("occupancy", F.try_divide(F.col("passengers").cast("double"), F.col("seats").cast("double")))


def _node(level: int, value: Column) -> Column:
    """The range of ``2**level`` seat numbers that holds ``value``."""
    return F.struct(F.lit(level).alias("level"), F.shiftright(value, level).alias("place"))


def _ranges_with(seats: Column, levels: int) -> Column:
    """The ranges that hold a number of free seats and are ever asked for."""
    upper = [F.when(F.shiftright(seats, k).bitwiseAND(F.lit(1)) == 1, _node(k, seats)) for k in range(1, levels)]
    return F.array_compact(F.array(_node(0, seats), *upper))


def _ranges_from(needed: Column, levels: int) -> Column:
    """The few ranges that together hold all numbers from ``needed`` on."""
    upper = [
        F.when(F.shiftright(needed, k).bitwiseAND(F.lit(1)) == 0, _node(k, needed + F.lit(1 << k))) for k in range(levels)
    ]
    return F.array_compact(F.array(_node(0, needed), *upper))


def next_flight_with_seats(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """``zbor_id, next`` of each wanted row that some offered flight can take; ``next`` has ``departure`` and ``zbor_id``.

    Both have ``zbor_id, origin, destination, departure, seats``: seats needed
    or free.  The next flight leaves later on the same route and has enough
    free seats; of equal departures the smaller id counts.

    No flights are paired on a route.  "At least n seats" is a handful of
    ranges of seat numbers, and within one range every flight fits, so the
    next one is found by a single sweep in time.  The sweeps go by route,
    range and day; only the first flight of each day is swept across days.
    """
    levels = int(offered.agg(F.coalesce(F.max("seats"), F.lit(0))).first()[0]).bit_length()
    flight = F.struct("departure", "zbor_id")
    place = ["origin", "destination", "range", "day"]

    def listed(rows: DataFrame, ranges: Column, found: Column) -> DataFrame:
        return rows.select(
            "origin", "destination", F.col("departure").cast("date").alias("day"), "departure", "zbor_id",
            F.explode(ranges).alias("range"), found.alias("flight"),
        )

    seats = F.col("seats").cast("bigint")
    free = listed(offered.filter("seats > 0"), _ranges_with(seats, levels), flight)
    need = listed(wanted.filter(seats < (1 << levels)), _ranges_from(seats, levels), F.lit(None).cast(free.schema["flight"].dataType))
    # from the last departure to the first; a flight of the same moment comes after the row that looks for one
    sweep = Window.partitionBy(*place).orderBy(F.desc("departure"), F.col("flight").isNotNull(), F.desc("zbor_id")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    same_day = free.unionByName(need).withColumn("next", F.last("flight", ignorenulls=True).over(sweep)).filter("flight is null")
    days = free.groupBy(*place).agg(F.min("flight").alias("first")).unionByName(
        need.select(*place).distinct(), allowMissingColumns=True
    ).groupBy(*place).agg(F.min("first").alias("first"))
    later = Window.partitionBy(*place[:-1]).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(*place, F.last("first", ignorenulls=True).over(later).alias("later"))
    found = same_day.join(days, place).select("zbor_id", F.coalesce("next", "later").alias("next"))
    return found.groupBy("zbor_id").agg(F.min("next").alias("next")).filter("next is not null")


def rebook_cancelled_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """The next flight with seats for all passengers of each cancelled flight, if there is one."""
    known = flights.join(flight_passengers(bookings), "zbor_id", "left").select(
        "zbor_id", "anulat", "passengers", F.col("locatie_plecare_id").alias("origin"), F.col("locatie_sosire_id").alias("destination"),
        F.col("data_plecare").alias("departure"), (F.col("total_locuri") - F.coalesce("passengers", F.lit(0))).alias("free"),
    )
    cancelled = known.filter("anulat = 1 and passengers is not null")
    on_route = F.col("origin").isNotNull() & F.col("destination").isNotNull()
    found = next_flight_with_seats(
        cancelled.filter(on_route).withColumn("seats", F.col("passengers")),
        known.filter(on_route & (F.col("anulat") == 0)).withColumn("seats", F.col("free")),
    )
    return cancelled.join(found, "zbor_id", "left").select(
        "zbor_id", "passengers", F.col("next.zbor_id").alias("new_zbor_id"), F.col("next.departure").alias("new_departure")
    )


def seat_overbooked_flights(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Which bookings of overbooked flights keep their seats: first come, first served.

    A booking too large for the seats left is turned away, and smaller ones
    after it may still be seated.  Free seats never grow, so once a booking of
    some size is turned away, all later ones of that size are.  The n-th
    booking of p passengers can thus only be seated if n * p seats exist.
    Those few are served one after the other; all others only look up the
    seats that were left when their turn came.
    """
    overbooked = (
        flights.filter(F.coalesce(F.col("anulat") != 1, F.lit(True))).join(flight_passengers(bookings), "zbor_id")
        .filter("passengers > total_locuri").select("zbor_id", F.col("total_locuri").cast("bigint").alias("seats"))
    )
    served = bookings.filter(passes(FACT_RULES)).join(overbooked, "zbor_id").select(
        "rezervare_id", "zbor_id", "nr_pasageri", "seats", F.struct("data_rezervare", "rezervare_id").alias("turn")
    )
    most = int(overbooked.agg(F.coalesce(F.max("seats"), F.lit(0))).first()[0])
    number = F.row_number().over(Window.partitionBy("zbor_id", "nr_pasageri").orderBy("turn"))
    # the fixed limit lets Spark drop rows before the shuffle, the exact one follows
    able = served.withColumn("number", number).filter(F.col("number") <= most).filter("number * nr_pasageri <= seats")
    queues = able.groupBy("zbor_id", "seats").agg(F.sort_array(F.collect_list(F.struct("turn", "nr_pasageri"))).alias("queue"))
    nobody = F.array().cast(f"array<struct<turn:{served.schema['turn'].dataType.simpleString()},free:bigint>>")

    def serve(state: Column, booking: Column) -> Column:
        free = state["free"] - booking["nr_pasageri"]
        seated = F.concat(state["seated"], F.array(F.struct(booking["turn"].alias("turn"), free.alias("free"))))
        return F.when(free >= 0, F.struct(free.alias("free"), seated.alias("seated"))).otherwise(state)

    start = F.struct(F.col("seats").alias("free"), nobody.alias("seated"))
    seated = queues.select("zbor_id", F.aggregate("queue", start, serve)["seated"].alias("seated"))
    before = F.filter("seated", lambda earlier: earlier["turn"] < F.col("turn"))
    return served.join(seated, "zbor_id", "left").select(
        "rezervare_id", "zbor_id", "nr_pasageri", F.coalesce(F.try_element_at(before, F.lit(-1))["free"], "seats").alias("free_seats")
    ).withColumn("seated", F.col("nr_pasageri") <= F.col("free_seats"))


def seat_occupancy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seats offered and filled per airline and departure month."""
    src = read_sources(spark, sf_dir)
    return seat_occupancy(src.flights, src.bookings)


def rebook_cancelled_flights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the passengers of each cancelled flight can go."""
    src = read_sources(spark, sf_dir)
    return rebook_cancelled_flights(src.flights, src.bookings)


def seat_overbooked_flights_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Who keeps a seat on each overbooked flight, and who is turned away."""
    src = read_sources(spark, sf_dir)
    return seat_overbooked_flights(src.flights, src.bookings)


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

_PASSENGERS_SQL = """
WITH filled AS (
    SELECT zbor_id, sum(nr_pasageri) AS passengers FROM bookings
    WHERE client_id IS NOT NULL AND nr_pasageri BETWEEN 1 AND 10
      AND nr_pasageri_femei BETWEEN 0 AND 10 AND nr_pasageri_barbati BETWEEN 0 AND 10
    GROUP BY zbor_id
), known AS (SELECT f.*, p.passengers, coalesce(p.passengers, 0) AS seated FROM flights f LEFT JOIN filled p USING (zbor_id))
"""

SEAT_OCCUPANCY_SQL = _PASSENGERS_SQL + """
SELECT CAST(date_trunc('month', data_plecare) AS DATE) AS month, operator_id, count(*) AS flights, sum(total_locuri) AS seats,
       sum(seated) AS passengers, count(*) FILTER (seated > total_locuri) AS overbooked_flights,
       sum(seated)::DOUBLE / nullif(sum(total_locuri), 0) AS occupancy
FROM known WHERE anulat IS DISTINCT FROM 1 GROUP BY ALL
"""

REBOOK_CANCELLED_FLIGHTS_SQL = _PASSENGERS_SQL + """
SELECT c.zbor_id, c.passengers, arg_min(n.zbor_id, (n.data_plecare, n.zbor_id)) AS new_zbor_id, min(n.data_plecare) AS new_departure
FROM known c LEFT JOIN known n
  ON n.anulat = 0 AND n.locatie_plecare_id = c.locatie_plecare_id AND n.locatie_sosire_id = c.locatie_sosire_id
 AND n.data_plecare > c.data_plecare AND n.total_locuri - n.seated >= c.passengers
WHERE c.anulat = 1 AND c.passengers IS NOT NULL GROUP BY c.zbor_id, c.passengers
"""
