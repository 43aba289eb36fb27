"""Streaming maintenance: late flights, repeated and reordered deliveries, restarts, replays and compaction."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skyfold.operators.calendar import calendar
from skyfold.plans import audits, warehouse
from skyfold.schemas import BOOKING_FEED, FLIGHT_FEED, FLIGHTS
from skyfold.session import run_dir
from skyfold.sources.sinks import current_snapshot, read_published
from skyfold.sources.tables import read_feed_stream, read_sources
from skyfold.streaming import compaction, jobs
from skyfold.streaming.bookings import (
    BookingStreamTables,
    match_deliveries,
    prepare_booking_tables,
    process_matches,
    start_booking_stream,
    stream_calendar_rows,
    stream_fact,
    stream_flights,
    stream_quarantine,
    with_loaded,
)
from skyfold.streaming.dimensions import read_sink, start_flight_stream
from tests.helpers import rows_of
from tests.rows import booking, delivered, flight, sources

_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "timestamp_ntz": pa.timestamp("us")}


def write_file(path, schema, rows):
    """One Parquet file, as a feed delivers it."""
    arrow = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields])
    cols = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    pq.write_table(pa.table([pa.array(c, type=t.type) for c, t in zip(cols, arrow)], schema=arrow), path)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """State stores cost time for each partition; the rows here need no more than two."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


class Feeds:
    """A folder that feed files land in, and the tables of the stream that reads it."""

    def __init__(self, spark, loaded=(flight(1),)):
        self.spark, self.files, self.inbox = spark, 0, tempfile.mkdtemp(prefix="skyfold-inbox-")
        write_file(f"{self.inbox}/flights.parquet", FLIGHTS, loaded)
        self.tables = self.fresh()

    def fresh(self):
        tables = BookingStreamTables(run_dir(self.spark, "stream-test"))
        prepare_booking_tables(self.spark, tables, calendar(self.spark, dt.datetime(2015, 12, 1), dt.datetime(2015, 12, 31, 23, 59)))
        return tables

    def deliver(self, bookings=(), flights=()):
        self.files += 1
        write_file(f"{self.inbox}/booking_feed_{self.files}.parquet", BOOKING_FEED, bookings)
        write_file(f"{self.inbox}/flight_feed_{self.files}.parquet", FLIGHT_FEED, flights)

    def run(self, tables=None):
        feeds = [read_feed_stream(self.spark, self.inbox, name) for name in ("booking_feed", "flight_feed", "flights")]
        for query in start_booking_stream(self.spark, *feeds, tables or self.tables):
            query.awaitTermination()

    def results(self, tables=None):
        return [rows_of(f(self.spark, tables or self.tables)) for f in (stream_fact, stream_quarantine, stream_calendar_rows, stream_flights)]

    def amounts(self):
        return {r.rezervare_id: r.suma_totala for r in stream_fact(self.spark, self.tables).collect()}


def test_late_flights_release_their_bookings_and_redeliveries_add_nothing(spark):
    feeds = Feeds(spark)
    waiting = booking(10, 100)
    feeds.deliver([delivered(1, waiting), delivered(1, booking(11, 1)), delivered(1, booking(11, 1)), delivered(1, booking(12, None))])
    feeds.run()
    assert feeds.amounts().keys() == {11}
    assert rows_of(stream_quarantine(spark, feeds.tables)) == [(10, "unknown_flight"), (12, "null_flight")]

    late = flight(100, dep="2016-02-01 06:00")
    feeds.deliver([delivered(2880, booking(11, 1)), delivered(2881, booking(13, 1, client=None))], [delivered(2000, late), delivered(2000, late)])
    feeds.run()
    fact = stream_fact(spark, feeds.tables)
    assert feeds.amounts().keys() == {10, 11}
    assert rows_of(stream_quarantine(spark, feeds.tables)) == [(12, "null_flight"), (13, "ck_rezervare_client_id")]
    # every fact time key has a calendar row (2015 plus what the stream added)
    minutes = spark.read.parquet(feeds.tables.calendar).select("timp_id")
    for key in warehouse.TIME_KEYS:
        assert fact.join(minutes, fact[key] == minutes["timp_id"], "left_anti").count() == 0
    assert stream_calendar_rows(spark, feeds.tables).filter(F.year("timp_id") == 2016).count() == 4


def test_the_first_delivery_counts_in_whatever_order_files_are_read(spark):
    feeds = Feeds(spark)
    # read first, delivered last: other amounts, another flight, a flight that moves by a day
    feeds.deliver(
        [delivered(90, booking(20, 1, amount=100)), delivered(90, booking(21, 1)), delivered(90, booking(22, 1)),
         delivered(90, booking(23, None)), delivered(5, booking(24, 200))],
        [delivered(90, flight(200, dep="2016-01-20 10:00"))],
    )
    feeds.run()
    assert feeds.amounts() == {20: 100, 21: 100, 22: 100, 24: 100}
    feeds.deliver(
        [delivered(10, booking(20, 1, amount=50)), delivered(10, booking(21, 999)), delivered(10, booking(22, 1, client=None)),
         delivered(10, booking(23, 1, amount=7)), delivered(95, booking(20, 1, amount=1))],
        [delivered(10, flight(200, dep="2016-01-19 10:00")), delivered(99, flight(1, op="HA"))],
    )
    feeds.run()
    assert feeds.amounts() == {20: 50, 23: 7, 24: 100}
    assert rows_of(stream_quarantine(spark, feeds.tables)) == [(21, "unknown_flight"), (22, "ck_rezervare_client_id")]
    fact = {r.rezervare_id: r for r in stream_fact(spark, feeds.tables).collect()}
    assert fact[24].data_plecare_id.day == 19 and fact[20].operator_id == "UA"

    # one uninterrupted run over the same files gives the same tables
    once = feeds.fresh()
    feeds.run(once)
    assert feeds.results(once) == feeds.results()


def test_replayed_batch_changes_nothing(spark):
    feeds = Feeds(spark)
    bookings = spark.createDataFrame([delivered(1, booking(21, 1)), delivered(1, booking(22, 1, client=None))], BOOKING_FEED)
    none = spark.createDataFrame([], FLIGHT_FEED)
    matches = match_deliveries(with_loaded(spark.createDataFrame([flight(1)], FLIGHTS), none), bookings)
    written = [feeds.tables.fact, feeds.tables.quarantine, feeds.tables.calendar]
    process_matches(spark, matches, 0, feeds.tables)
    before = [rows_of(spark.read.parquet(p)) for p in written]
    process_matches(spark, matches, 0, feeds.tables)
    assert [rows_of(spark.read.parquet(p)) for p in written] == before


def test_flight_stream_appends_each_flight_once(spark):
    root = tempfile.mkdtemp(prefix="skyfold-stream-")
    os.makedirs(f"{root}/inbox")
    for number, rows in enumerate([[delivered(1, flight(7)), delivered(1, flight(7)), delivered(2, flight(8))], [delivered(3, flight(7))]]):
        write_file(f"{root}/inbox/flight_feed_{number}.parquet", FLIGHT_FEED, rows)
        query = start_flight_stream(read_feed_stream(spark, f"{root}/inbox", "flight_feed"), f"{root}/zbor", f"{root}/ck")
        query.awaitTermination()
    assert sorted(r.zbor_id for r in read_sink(spark, f"{root}/zbor").collect()) == [7, 8]


@pytest.fixture(scope="module")
def repeated_ids(spark):
    """Feeds that deliver a flight and a booking of the snapshot again, with other values."""
    return sources(
        spark, flights=[flight(1), flight(2, op="QQ")], bookings=[booking(1, 1), booking(2, 1), booking(3, 50)],
        flight_feed=[delivered(1, flight(1, op="HA", to="ZZZ")), delivered(2, flight(50, op="HA"))],
        booking_feed=[delivered(1, booking(1, 1, amount=999)), delivered(2, booking(4, 1, cls=9)), delivered(3, booking(5, 50)), delivered(3, booking(6, 2))],
    )


def test_ids_of_the_snapshot_keep_their_rows(spark, repeated_ids):
    fact = {r.rezervare_id: r for r in warehouse.apply_booking_delta_job(spark, repeated_ids).collect()}
    assert sorted(fact) == [1, 2, 3, 4, 5, 6] and fact[1].suma_totala == 100 and fact[4].operator_id == "UA"
    assert warehouse.apply_booking_delta_job(spark, repeated_ids).count() == 6
    assert jobs.incremental_matches_full_load_job(spark, repeated_ids).count() == 0
    streamed = jobs.stream_bookings_to_fact_job(spark, repeated_ids).collect()
    assert sorted(r.rezervare_id for r in streamed) == [1, 4, 5, 6]
    assert rows_of(audits.enforce_novalidate_constraints_job(spark, repeated_ids)) == [(4, "fk_rezervare_clasa_id"), (6, "fk_rezervare_operator_id")]


def test_compaction_takes_each_delivery_once_and_readers_see_the_same(spark):
    feeds = Feeds(spark)
    folder = sources(spark, flights=[flight(1)], bookings=[booking(1, 1), booking(2, None)])
    root = run_dir(spark, "compaction-test")
    warehouse.load_warehouse(spark, folder, root)

    def revenue():
        return rows_of(compaction.revenue_by_airline(compaction.current_fact(spark, root, feeds.tables)))

    def snapshot():
        return current_snapshot(spark, root).first()["snapshot_id"]

    def rows():
        return {r.table_name: (r.rows, r.streamed_rows) for r in compaction.streamed_rows(spark, root).collect()}

    assert rows()["rezervare"] == (1, 0)
    # ids 1 and 2 are in the source of the full load, though 2 is not in its fact
    feeds.deliver([delivered(9, booking(i, 1, amount=10 * i)) for i in (1, 2, 3, 4)], [delivered(9, flight(1, op="HA")), delivered(9, flight(5))])
    feeds.run()
    before = revenue()
    assert [r[2:] for r in before] == [(3, 3, 170)]
    compaction.compact_warehouse(spark, root, feeds.tables)
    first = snapshot()
    assert revenue() == before and rows()["rezervare"] == (3, 2) and rows()["zbor"] == (2, 1)
    compaction.compact_warehouse(spark, root, feeds.tables)
    assert snapshot() == first

    # an earlier delivery of booking 3 arrives after it was compacted
    feeds.deliver([delivered(1, booking(3, 1, amount=5)), delivered(20, booking(7, 5))])
    feeds.run()
    before = revenue()
    assert [r[2:] for r in before] == [(4, 4, 245)]
    assert read_published(spark, root, "rezervare").count() == 3
    compaction.compact_warehouse(spark, root, feeds.tables)
    assert snapshot() != first and revenue() == before and rows()["rezervare"] == (4, 3)
    minutes = read_published(spark, root, "timp")
    assert minutes.count() == minutes.select("timp_id").distinct().count() == rows()["timp"][0]


@pytest.mark.parametrize("made_up", [True, False])
def test_compacted_warehouse_equals_one_full_load(spark, small_dir, repeated_ids, made_up):
    folder = repeated_ids if made_up else small_dir
    src = read_sources(spark, folder)
    root, tables = compaction.streamed_warehouse(spark, folder)
    compaction.compact_warehouse(spark, root, tables)
    everything = src.replaced({
        "flights": warehouse.distinct_flights(src.flights, src.flight_feed),
        "bookings": warehouse.distinct_bookings(src.bookings, src.booking_feed),
    })
    full = run_dir(spark, "full-load")
    warehouse.load_warehouse(spark, everything, full)
    for name in warehouse.WAREHOUSE_TABLES:
        ours, theirs = read_published(spark, root, name), read_published(spark, full, name)
        assert ours.exceptAll(theirs).isEmpty() and theirs.exceptAll(ours).isEmpty(), name
