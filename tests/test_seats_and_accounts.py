"""Rebooking, seat occupancy, staged constraints, merged accounts and a withdrawn class."""

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from skyfold.operators import sketches
from skyfold.plans import enforcement, exports, maintenance, seats
from skyfold.session import run_dir
from skyfold.sources.tables import read_sources
from tests.helpers import rows_of
from tests.rows import booking, delivered, flight, sources


def test_next_flight_with_seats_equals_a_search_of_all_pairs(spark):
    draw = random.Random(8)
    start = dt.datetime(2015, 3, 1)
    columns = "zbor_id bigint, origin string, destination string, departure timestamp_ntz, seats bigint"

    def rows(ids, most):
        # most flights are on one route, and many leave at the same moment
        return [
            (i, draw.choice("AAAAB"), "C", start + dt.timedelta(hours=draw.randrange(0, 120, 3), microseconds=draw.randrange(2)), draw.randrange(-3, most))
            for i in ids
        ]

    offered, wanted = rows(range(600), 40), [r for r in rows(range(1000, 1200), 60) if r[4] > 0]
    got = seats.next_flight_with_seats(spark.createDataFrame(wanted, columns), spark.createDataFrame(offered, columns)).collect()
    expected = {}
    for i, origin, _, departure, needed in wanted:
        later = [(o[3], o[0]) for o in offered if o[1] == origin and o[3] > departure and o[4] >= needed]
        if later:
            expected[i] = min(later)
    assert {r.zbor_id: tuple(r.next) for r in got} == expected and 50 < len(expected) < len(wanted)


def test_rebooking_and_occupancy(spark):
    folder = sources(
        spark,
        flights=[
            flight(1, cancelled=1, dep="2015-02-01 10:00"), flight(2, dep="2015-02-01 10:00"), flight(3, dep="2015-02-02 10:00", seats=5),
            flight(4, dep="2015-02-05 10:00", op="HA"), flight(5, cancelled=1, frm=None), flight(6, cancelled=1),
            flight(7, cancelled=None, dep="2015-02-01 11:00", seats=0), flight(8, cancelled=1, dep="2015-02-06 10:00"),
        ],
        bookings=[booking(1, 1, pax=4), booking(2, 3, pax=2), booking(3, 5), booking(4, 6, client=None), booking(5, 8), booking(6, 7)],
    )
    assert rows_of(seats.rebook_cancelled_flights_job(spark, folder)) == [
        (1, 4, 4, dt.datetime(2015, 2, 5, 10)), (5, 1, None, None), (8, 1, None, None),
    ]
    month = dt.date(2015, 2, 1)
    assert rows_of(seats.seat_occupancy_job(spark, folder)) == [(month, "HA", 1, 180, 0, 0, 0.0), (month, "UA", 3, 185, 3, 1, round(3 / 185, 6))]


def test_overbooked_flights_are_seated_in_order(spark):
    draw = random.Random(3)
    flights = [(1, 40, 0), (2, 25, None), (3, 30, 1), (4, 900, 0), (5, 0, 0), (6, 3, 0)]
    start = dt.datetime(2015, 1, 1)
    rows = [
        (i, draw.choice([1, 1, 2, 3, 4, 5]), start + dt.timedelta(microseconds=draw.randrange(60)), draw.choice([1, 2, 3, 5, 9, 10, 11]), 1, 1, draw.choice([7, 7, 7, None]))
        for i in range(300)
    ] + [(900, 6, start, 4, 1, 1, 7), (901, 6, start, 3, 1, 1, 7), (902, None, start, 3, 1, 1, 7), (903, 77, start, 3, 1, 1, 7)]
    columns = "rezervare_id bigint, zbor_id bigint, data_rezervare timestamp_ntz, nr_pasageri int, nr_pasageri_femei int, nr_pasageri_barbati int, client_id bigint"
    expected = set()
    for flight_id, free, cancelled in flights:
        queue = sorted((r[2], r[0], r[3]) for r in rows if r[1] == flight_id and r[3] <= 10 and r[6] is not None)
        if cancelled == 1 or sum(n for *_, n in queue) <= free:
            continue
        for _, booking_id, n in queue:
            expected.add((booking_id, flight_id, n, free, n <= free))
            free -= n if n <= free else 0
    offered = spark.createDataFrame(flights, "zbor_id bigint, total_locuri int, anulat int")
    found = seats.seat_overbooked_flights(offered, spark.createDataFrame(rows, columns)).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected
    assert {r.zbor_id for r in found} == {1, 2, 5, 6}


def test_constraints_in_stages_on_old_and_new_rows(spark):
    folder = sources(
        spark, flights=[flight(1), flight(2, op="QQ")], flight_feed=[delivered(1, flight(9, to="ZZZ"))],
        bookings=[
            booking(1, 1, pax=11), booking(2, 1, pay=None), booking(3, 1), booking(4, 1, at="2015-12-01 07:59:50"), booking(5, 2), booking(6, 9),
            booking(7, 1, client=None, pay=None),
        ],
        booking_feed=[
            delivered(1, booking(3, 2)), delivered(1, booking(20, 2, pay=None)), delivered(1, booking(21, 9)), delivered(1, booking(22, 1)),
            delivered(1, booking(23, 2, client=None)), delivered(2, booking(20, 1)),
        ],
    )
    assert rows_of(enforcement.enforce_fact_constraints_job(spark, folder)) == [
        (1, "ck_rezervare_nr_pasageri", "old"),
        (2, "pk_rezervare", "old"), (3, "pk_rezervare", "old"), (4, "pk_rezervare", "old"),
        (7, "ck_rezervare_client_id", "old"),
        (20, "fk_rezervare_operator_id", "new"), (21, "fk_rezervare_locatie_sosire", "new"), (23, "ck_rezervare_client_id", "new"),
    ]


def test_every_mode_of_every_constraint(spark, tmp_path):
    folder = sources(spark, flights=[flight(1, op="QQ")], bookings=[booking(1, 1, pax=0), booking(2, 1), booking(3, 1)])
    src = read_sources(spark, folder)
    kept = enforcement.CHECKS
    for mode, ages in (("ENABLE VALIDATE", ["new", "old"]), ("ENABLE NOVALIDATE", ["new"]), ("DISABLE VALIDATE", ["old"]), ("DISABLE NOVALIDATE", [])):
        rows = None
        for age in ("old", "new"):
            part = spark.createDataFrame(
                [(i, pax, "QQ", age) for i, pax in ((1, 0), (2, 1), (3, 1))], "rezervare_id bigint, nr_pasageri int, operator_id string, row_age string"
            )
            rows = part if rows is None else rows.union(part)
        check = {rule: mode for rule in kept if rule.column == "nr_pasageri"}
        fk = next(k for k in enforcement.FACT_FOREIGN_KEYS if k.column == "operator_id")
        moded = type(fk)(fk.name, fk.column, fk.parent_table, fk.parent_key, fk.parent_constraint, mode)
        got = rows_of(enforcement.enforce_constraints(
            rows, {"airlines": src.airlines}, str(tmp_path / mode.replace(" ", "")), check, ("pk", ["nr_pasageri", "row_age"], mode), [moded]
        ))
        passed = {age: [2, 3] if age in ages else [] for age in ("old", "new")}
        expected = [(1, "ck_rezervare_nr_pasageri", a) for a in ages]
        expected += [(i, c, a) for a in ages for i in passed[a] for c in ("pk", fk.name)]
        assert got == sorted(expected), mode


def test_merged_travellers_keep_all_bookings(spark, tmp_path):
    people = [
        (1, "Pop", "Ana", "ana@x.y", "1"), (5, " POP ", "ana", "ANA@x.y ", "2"), (9, "pop", "Ana", "ana@x.y", "3"), (6, "Pop", "An a", "ana@x.y", "1"),
        (7, "ȘERBAN", "É", "s@x.y", "1"), (8, "șerban", "é", "s@x.y", "1"),
    ]
    folder = sources(spark, travellers=people, bookings=[booking(i, 1, client=c) for i, c in enumerate([1, 5, 5, 9, None, 77, 6])])
    src = read_sources(spark, folder)
    out = str(tmp_path)
    assert rows_of(maintenance.merge_duplicate_travellers(src.travellers, src.bookings, out)) == [(5, 1, 2), (8, 7, 0), (9, 1, 1)]
    again = read_sources(spark, out)
    assert [r[0] for r in rows_of(again.travellers)] == [1, 6, 7]
    assert [r.client_id for r in again.bookings.orderBy("rezervare_id").collect()] == [1, 1, 1, 1, None, 77, 6]
    assert maintenance.merge_duplicate_travellers(again.travellers, again.bookings, out + "/again").count() == 0


def test_withdrawn_class_leaves_the_warehouse(spark):
    folder = sources(
        spark, flights=[flight(1), flight(2, dep="2016-03-01 10:00")],
        bookings=[booking(1, 1, cls=1), booking(2, 1), booking(3, 1, cls=None), booking(4, 2, cls=1)],
    )
    root = run_dir(spark, "withdraw-test")
    year = 365 * 24 * 60
    counts = {r[0]: r[1:] for r in rows_of(maintenance.withdraw_cabin_class(spark, folder, 1, root))}
    assert counts["rezervare"] == (4, 2) and counts["clasa_zbor"] == (3, 2) and counts["zbor"] == (2, 2)
    assert counts["timp"] == (year + 4, year + 2)
    # the rows left behind have nothing more to lose
    left = sources(spark, flights=[flight(1), flight(2)], cabin_classes=[(2, "BUSINESS")], bookings=[booking(2, 1)])
    assert all(before == after for _, before, after in rows_of(maintenance.withdraw_cabin_class(spark, left, 1, run_dir(spark, "withdraw-test"))))


def test_rotations_and_an_export_that_reads_only_its_airline(spark):
    def leg(fid, dep, to, frm="AAA", **more):
        return flight(fid, dep=f"2015-02-01 {dep}", frm=frm, to=to, **more)

    folder = sources(
        spark, airlines=[("UA", "Kestrel Regional"), ("Z7", "Kestrel Regional"), ("HA", "Palm Air")],
        flights=[
            leg(1, "10:00", "BBB"), leg(2, "10:30", "CCC"), leg(3, "12:00", "AAA", frm="BBB", op="Z7"), leg(4, "14:00", None, op="HA"),
            leg(5, "16:00", "DDD", frm="CCC"), leg(6, "16:30", "DDD", cancelled=1),
        ],
        bookings=[booking(1, 1), booking(1, 1), booking(2, 3, cls=9), booking(3, 4), booking(4, 5, client=None)],
    )
    assert rows_of(exports.trace_aircraft_rotations_job(spark, folder)) == [
        (1, "N1", None, None), (2, "N1", 1, "overlap"), (3, "N1", 2, "elsewhere"), (4, "N1", 3, None), (5, "N1", 4, None),
    ]
    export = exports.export_airline_bookings_job(spark, folder)
    assert [(r[0], r[1], r[5], r[6], r[7]) for r in rows_of(export)] == [
        ("UA", 1, "Alpha", "Beta", "ECONOMY"), ("UA", 1, "Alpha", "Beta", "ECONOMY"), ("Z7", 3, "Beta", "Alpha", None),
    ]
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        export.explain()
    assert "dynamicpruning" in plan.getvalue()


def test_statistics_of_parts_add_up(spark):
    part = F.col("id") % 3
    rows = spark.range(30_000).select("id", (F.col("id") % 7000).alias("v"), F.when(F.col("id") % 5 > 0, F.col("id").cast("string")).alias("s"))
    old, new = rows.filter("id < 20000"), rows.filter("id >= 20000")
    added = sketches.refresh_statistics(sketches.partial_statistics(old, ["v", "s"], part), new, ["v", "s"], part)
    parts = sketches.statistics_report(added, ["v", "s"])
    assert rows_of(parts.drop("approx_distinct")) == rows_of(
        sketches.statistics_report(sketches.partial_statistics(rows, ["v", "s"], part), ["v", "s"]).drop("approx_distinct")
    )
    whole = {r.column_name: r for r in sketches.statistics_report(sketches.add_statistics(added, ["v", "s"], by_part=False), ["v", "s"]).collect()}
    assert (whole["v"].row_count, whole["v"].min_value, whole["v"].max_value, whole["s"].null_count) == (30_000, "0", "6999", 6000)
    assert abs(whole["v"].approx_distinct - 7000) < 350 and abs(whole["s"].approx_distinct - 24_000) < 1200
