"""Feeds stored as folders, part files of another type, partitioned copies and refund counts.

All names, ids and amounts below are made up for the tests.
"""

import glob

import pytest
from pyspark.sql import functions as F

from skyfold.operators import quality
from skyfold.plans import audits, layouts
from skyfold.schemas import ALL_SCHEMAS
from skyfold.session import run_dir
from skyfold.sources.sinks import save_bucketed_table
from skyfold.sources.tables import SchemaMismatch, read_table
from skyfold.streaming import jobs
from tests.helpers import rows_of, ts
from tests.test_edge_cases import booking, flight, sources


def delivered(row):
    return (1, ts("2015-11-01 00:00"), *row)


@pytest.fixture(scope="module")
def folder(spark):
    flights = [
        flight(1, op="HA", dep="2015-01-10 10:00", cancelled=1),
        flight(2, op="UA", dep="2015-02-10 10:00", cancelled=1),
        flight(3, op="UA", dep="2015-03-10 10:00"),
    ]
    bookings = [
        booking(1, 1, amount=10, pax=2, pay=2), booking(2, 1, amount=20, pay=1), booking(3, 2, amount=40, pay=2, cls=1), booking(4, 3, amount=80, pay=2)
    ]
    feed = [delivered(booking(n, 3)) for n in (10, 11, 11)]
    return sources(spark, flights, bookings, booking_feed=feed, flight_feed=[delivered(flight(9))])


def test_streams_read_feeds_stored_as_folders(spark, folder):
    assert sorted(r.rezervare_id for r in jobs.stream_bookings_to_fact_job(spark, folder).collect()) == [10, 11]
    assert [r.zbor_id for r in jobs.stream_flights_to_dimension_job(spark, folder).collect()] == [9]


def test_one_part_file_of_another_type_fails_the_read(spark):
    path, schema = run_dir(spark, "types"), ALL_SCHEMAS["cabin_classes"]
    spark.createDataFrame([(1, "FIRST")], schema).coalesce(1).write.parquet(path)
    assert read_table(spark, path, schema).count() == 1
    spark.createDataFrame([(2, "BUSINESS")], "clasa_zbor_id bigint, denumire string").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, schema)


def test_copies_hold_each_booking_in_its_partition(spark, folder):
    def counts(df):
        return {tuple(r)[:-1]: tuple(r)[-1] for r in df.collect() if tuple(r)[-1]}

    assert sorted(counts(layouts.partition_fact_by_departure_job(spark, folder)).values()) == [1, 1, 2]
    assert sorted(counts(layouts.partition_fact_by_airline_job(spark, folder)).values()) == [2, 2]
    assert sorted(counts(layouts.partition_fact_by_departure_and_airline_job(spark, folder)).values()) == [1, 1, 2]


def test_a_bucket_is_one_file(spark):
    path = run_dir(spark, "buckets")
    rows = spark.range(1000).repartition(6)
    saved = save_bucketed_table(rows, "bucketed_numbers", path, "id", 4)
    assert len(glob.glob(f"{path.removeprefix('file:')}/*.parquet")) == 4
    assert rows_of(saved) == rows_of(rows)


def test_more_bookings_are_dealt_to_more_tasks_when_fact_keys_are_checked(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 10)
    twice = [booking(2 * i + copy, i) for i in range(60) for copy in (0, 1)]
    folder = sources(spark, flights=[flight(i) for i in range(60)], bookings=twice)
    found = audits.check_fact_key_duplicates_job(spark, folder).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.zbor_id, r.rows) for r in found) == [(i, 2) for i in range(60)]
    assert len({r.task for r in found}) > 6
