"""Hand-built rows for the warehouse's tricky semantics.

All names, ids and amounts below are made up for the tests.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from skyfold.operators.calendar import calendar, extend_calendar, year_calendar
from skyfold.plans import audits, layouts, lookups, maintenance, warehouse
from skyfold.plans.layouts import AIRLINE_LIST, AIRLINE_SUBLIST, DEPARTURE_RANGES
from skyfold.operators.layout import with_partitions
from skyfold.schemas import FACT
from skyfold.sources.tables import read_sources
from tests.helpers import ts, write_sources

CLASSES = [(1, "FIRST"), (2, "BUSINESS"), (3, "ECONOMY")]
METHODS = [(1, "CASH"), (2, "CARD"), (3, "BANK TRANSFER")]
AIRLINES = [("UA", "Blue Line"), ("HA", "Palm Air"), ("MQ", "Twin Air"), ("Z7", "Twin Air")]
AIRPORTS = [("AAA", "Alpha", "S1"), ("BBB", "Beta", "S1"), ("CCC", "Beta", "S2"), ("DDD", "Delta", "S1")]


def flight(fid, op="UA", dep="2015-02-10 10:00", dur=60, dist=500, cancelled=0, frm="AAA", to="BBB"):
    d = ts(dep)
    return (fid, op, "N1", dur, dist, 180, cancelled, d, d + dt.timedelta(minutes=dur), frm, to)


def booking(bid, fid, amount=100, pax=1, women=0, men=1, at="2015-01-05 10:00", client=10, cls=3, pay=2):
    return (bid, pax, women, men, ts(at), amount, client, fid, cls, pay)


def sources(spark, flights, bookings, **extra):
    tables = {
        "airlines": AIRLINES,
        "airports": AIRPORTS,
        "cabin_classes": CLASSES,
        "payment_methods": METHODS,
        "flights": flights,
        "bookings": bookings,
    }
    tables.update(extra)
    return write_sources(spark, tables)


def test_weekend_under_both_week_numberings(spark):
    for week_start, days in (("sunday", [6, 7, 1, 2]), ("monday", [5, 6, 7, 1])):
        rows = (
            calendar(spark, dt.datetime(2015, 1, 2), dt.datetime(2015, 1, 5), step_minutes=1440, week_start=week_start)
            .orderBy("timp_id")
            .collect()
        )
        assert [r.weekend for r in rows] == [0, 1, 1, 0]
        assert [r.zi_saptamana for r in rows] == days


def test_year_calendar_has_every_minute(spark):
    cal = year_calendar(spark, 2015)
    assert cal.count() == 525600
    assert cal.select("timp_id").distinct().count() == 525600


def test_minute_keys_always_find_their_calendar_row(spark):
    folder = sources(
        spark,
        [flight(1, dep="2015-03-01 09:00"), flight(2, dep="2016-01-20 08:00")],
        [
            booking(1, 1, at="2015-03-01 10:00:30"),
            booking(2, 2, at="2016-01-05 10:00:00"),
            booking(3, 2, at="2016-01-05 10:00:30"),
        ],
    )
    src = read_sources(spark, folder)
    fact = warehouse.booking_fact(src.bookings, src.flights)
    bulk = year_calendar(spark, 2015)
    extra = extend_calendar(bulk, fact, warehouse.TIME_KEYS)
    minutes = sorted(r.timp_id for r in extra.collect())
    # one row for the two 2016 bookings in the same minute, plus the 2016 flight's times
    assert dt.datetime(2016, 1, 5, 10, 0) in minutes
    assert len([m for m in minutes if m.date() == dt.date(2016, 1, 5)]) == 1
    full = bulk.unionByName(extra)
    assert audits.time_orphans(fact, full).count() == 0
    assert fact.join(full.select(F.col("timp_id").alias("data_rezervare_id")), "data_rezervare_id").count() == 3


def test_booking_without_flight_is_rejected(spark):
    folder = sources(spark, [flight(1)], [booking(1, None), booking(2, 99), booking(3, 1)])
    src = read_sources(spark, folder)
    rejects = {(r.rezervare_id, r.reason) for r in warehouse.booking_rejects(src.bookings, src.flights).collect()}
    assert rejects == {(1, "null_flight"), (2, "unknown_flight")}
    assert warehouse.booking_fact(src.bookings, src.flights).count() == 1


def test_cascade_delete_arrival_airport(spark):
    folder = sources(
        spark,
        [flight(1, frm="AAA", to="DDD"), flight(2, frm="DDD", to="BBB"), flight(3, frm=None, to=None), flight(4)],
        [booking(1, 1), booking(2, 2), booking(3, 3), booking(4, None)],
    )
    out = maintenance.delete_with_cascade(
        spark, folder, "airports", F.col("destinatie_id") == "DDD", ["airports", "flights", "bookings"],
        f"{folder}/deleted",
    )
    removed = {(r.table_name, r.row_id) for r in out.collect()}
    assert removed == {("airports", "DDD"), ("flights", "1"), ("flights", "2"), ("bookings", "1"), ("bookings", "2")}
    kept_flights = {r.zbor_id for r in spark.read.parquet(f"{folder}/deleted/flights").collect()}
    assert kept_flights == {3, 4}
    kept_bookings = {r.rezervare_id for r in spark.read.parquet(f"{folder}/deleted/bookings").collect()}
    assert kept_bookings == {3, 4}


def test_warehouse_rules(spark):
    folder = sources(
        spark,
        [flight(1), flight(2, cancelled=None)],
        [
            booking(1, 1, pax=0, men=0),
            booking(2, 1, pax=10, women=5, men=5),
            booking(3, 1, pax=11, women=5, men=6),
            booking(4, 2),
            booking(5, 1, client=None),
        ],
    )
    src = read_sources(spark, folder)
    broken = {(r.rezervare_id, r.constraint_name) for r in audits.warehouse_rule_violations(src.bookings, src.flights).collect()}
    assert broken == {
        (1, "ck_rezervare_nr_pasageri"),
        (3, "ck_rezervare_nr_pasageri"),
        (5, "ck_rezervare_client_id"),
    }


def test_novalidate_checks_new_rows_only(spark):
    folder = sources(
        spark,
        [flight(1, op="XX")],
        [booking(1, 1)],
        booking_feed=[(1, ts("2015-11-01 10:00"), *booking(2, 1, pay=7))],
    )
    out = {(r.rezervare_id, r.constraint_name) for r in audits.enforce_novalidate_constraints_job(spark, folder).collect()}
    # the history booking's unknown airline is not reported; the new booking's is, with its payment
    assert out == {(2, "fk_rezervare_operator_id"), (2, "fk_rezervare_metoda_plata")}


def test_hierarchy_of_two_years(spark):
    jan = calendar(spark, dt.datetime(2015, 1, 30), dt.datetime(2015, 1, 31), step_minutes=1440)
    jan2 = calendar(spark, dt.datetime(2016, 1, 30), dt.datetime(2016, 1, 31), step_minutes=1440)
    cal = jan.unionByName(jan2)
    bad = audits.time_hierarchy_violations(cal)
    assert {r.rule for r in bad.collect()} == {"luna_an"}
    assert bad.count() == 4
    assert audits.time_hierarchy_violations_year_month(cal).count() == 0
    assert audits.hierarchy_exception_count(cal, bad).first().exceptions == 4


def test_partition_names(spark):
    rows = [
        ("UA", ts("2014-12-31 10:00")),
        ("UA", ts("2015-02-01 00:00")),
        ("ZZ", ts("2016-01-01 00:00")),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "operator_id string, data_plecare_id timestamp_ntz")
    named = with_partitions(df, [DEPARTURE_RANGES, AIRLINE_LIST, AIRLINE_SUBLIST]).collect()
    assert [r.range_partition for r in named] == [
        "rezervari_jan2015", "rezervari_feb2015", "rezervari_mar2015", "rezervari_mar2015",
    ]
    assert [r.list_partition for r in named] == ["rezervari_ua", "rezervari_ua", "rezervari_rest", "rezervari_rest"]
    assert DEPARTURE_RANGES.names_overlapping(dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 31)) == ["rezervari_jan2015"]
    assert DEPARTURE_RANGES.names_overlapping(dt.datetime(2015, 1, 20), dt.datetime(2015, 2, 1)) == [
        "rezervari_jan2015", "rezervari_feb2015",
    ]


def test_january_stops_at_midnight_of_the_31st(spark):
    folder = sources(
        spark,
        [flight(1, op="HA", dep="2015-01-31 00:00"), flight(2, op="HA", dep="2015-01-31 00:01")],
        [booking(1, 1), booking(2, 2)],
    )
    assert lookups.count_ha_january_bookings_job(spark, folder).first().bookings == 1
    sub = layouts.count_ha_january_on_composite_layout_job(spark, folder).first()
    assert (sub.ha_january, sub.subpartition_rows) == (1, 2)


def test_fact_rows_are_never_deduplicated(spark):
    folder = sources(spark, [flight(1)], [booking(1, 1), booking(2, 1)])
    src = read_sources(spark, folder)
    fact = warehouse.booking_fact(src.bookings, src.flights)
    assert fact.count() == 2 and fact.distinct().count() == 1
    assert fact.schema == FACT
    dup = audits.check_fact_key_duplicates_job(spark, folder).collect()
    assert len(dup) == 1 and dup[0].rows == 2


def test_seeded_dimensions(spark):
    classes = warehouse.seed_dimension(spark, "clasa_zbor_id", warehouse.CABIN_CLASS_SEED)
    assert [tuple(r) for r in classes.orderBy("clasa_zbor_id").collect()] == [(1, "FIRST"), (2, "BUSINESS"), (3, "ECONOMY")]
    methods = warehouse.seed_dimension(spark, "metoda_plata_id", warehouse.PAYMENT_METHOD_SEED)
    assert methods.count() == 3


def test_constraint_modes_pick_the_rows_they_check(spark):
    history = spark.createDataFrame([(1, "XX")], "rezervare_id bigint, operator_id string")
    new = spark.createDataFrame([(2, "YY"), (3, "UA")], "rezervare_id bigint, operator_id string")
    parents = {"airlines": spark.createDataFrame(AIRLINES, "operator_id string, nume string")}
    fk = audits.FACT_FOREIGN_KEYS[2]
    cases = {
        "ENABLE VALIDATE": {(1, fk.name), (2, fk.name)},
        "ENABLE NOVALIDATE": {(2, fk.name)},
        "DISABLE VALIDATE": {(1, fk.name)},
        "RELY DISABLE NOVALIDATE": set(),
    }
    for mode, expected in cases.items():
        moded = audits.ForeignKeyConstraint(fk.name, fk.column, fk.parent_table, fk.parent_key, fk.parent_constraint, mode)
        got = {tuple(r) for r in audits.enforce_foreign_keys(history, new, parents, [moded]).collect()}
        assert got == expected, mode


def test_reapplying_a_delta_changes_nothing(spark):
    folder = sources(spark, [flight(1)], [booking(1, 1)])
    src = read_sources(spark, folder)
    base = warehouse.booking_fact(src.bookings, src.flights, keep_booking_id=True)
    delta = spark.createDataFrame([booking(2, 1, amount=5), booking(3, 1, client=None)], src.bookings.schema)
    once = warehouse.apply_booking_delta(base, delta, src.flights)
    twice = warehouse.apply_booking_delta(once, delta, src.flights)
    assert sorted(r.rezervare_id for r in once.collect()) == [1, 2]
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in once.collect())
