"""Keep the booking fact current from the flight and booking insert feeds.

Both feeds meet in one stream-to-stream join on the flight id.  Its state, in
the checkpoint, holds the flights and bookings delivered so far, so a
booking that arrives before its flight waits there and is released by the
flight; no micro-batch reads flights or waiting bookings again.  The flights
of the last full load enter the same way, as a stream of their own.

Feeds deliver rows repeatedly, late and in any order.  The delivery of an id
that came first by ``received_at`` counts, even if it is read last.  So
every delivery leaves a mark in ``received``, every match of a booking
delivery with a flight delivery becomes a row of ``fact``, and readers
take for each id the match of its first delivery.  Reading needs one
aggregation of the streamed rows; ``skyfold.streaming.compaction`` folds them
into a warehouse snapshot from time to time.

Each micro-batch writes partitions of its own (``epoch``), calendar rows
before the fact rows that use them, and last a mark that it is complete.  A
replayed batch overwrites just these, and readers leave out what has no mark
yet.  Rows of any age are accepted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from skyfold.functions.time import minute_key
from skyfold.operators.calendar import extend_calendar, used_minutes
from skyfold.operators.dedupe import first_delivery
from skyfold.plans.warehouse import FACT_RULES, TIME_KEYS, flight_lookup
from skyfold.schemas import BOOKINGS, CALENDAR, FACT, FACT_COLUMNS, FLIGHT_FEED, FLIGHTS
from skyfold.sources.tables import table_exists

FACT_WITH_ID = ["rezervare_id", *FACT_COLUMNS]
#: What makes a delivery come first.
DELIVERY = ["received_at", "batch_id"]
_FLIGHT_DELIVERY = ["flight_received_at", "flight_batch_id"]
#: Rows of the full load come before every delivery.
_LOADED = dt.datetime(1900, 1, 1)


@dataclass(frozen=True)
class BookingStreamTables:
    """Folders of the tables the booking stream maintains."""

    root: str

    @property
    def fact(self) -> str:
        return f"{self.root}/rezervare"

    @property
    def received(self) -> str:
        return f"{self.root}/rezervare_received"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/rezervare_quarantine"

    @property
    def flights(self) -> str:
        return f"{self.root}/zbor_received"

    @property
    def calendar(self) -> str:
        return f"{self.root}/timp"

    def complete(self, stream: str) -> str:
        return f"{self.root}/_complete/{stream}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"


#: The streams and the tables that they write.
STREAMS = {"flights": ("flights",), "bookings": ("received",), "matches": ("fact", "quarantine", "calendar")}


def _write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/epoch={epoch}")


def complete_batches(spark: SparkSession, tables: BookingStreamTables) -> dict[str, int]:
    """The last complete micro-batch of each stream (-1: none yet)."""
    return {name: spark.read.parquet(tables.complete(name)).agg(F.max("epoch")).first()[0] for name in STREAMS}


def _read(spark: SparkSession, tables: BookingStreamTables, table: str, batches: dict[str, int] | None = None) -> DataFrame:
    """Streamed rows of a table up to the given, or else the last complete, micro-batches."""
    stream = next(name for name, written in STREAMS.items() if table in written)
    last = (batches or complete_batches(spark, tables))[stream]
    return spark.read.parquet(getattr(tables, table)).filter(F.col("epoch").between(0, last)).drop("epoch")


def prepare_booking_tables(spark: SparkSession, tables: BookingStreamTables, calendar: DataFrame) -> None:
    """Create the stream's tables; ``calendar`` is the time dimension it extends.

    Existing tables are kept, so preparing again before a restart is safe.
    """
    delivery = [StructField("received_at", TimestampNTZType()), StructField("batch_id", LongType())]
    match = [
        BOOKINGS["rezervare_id"], *delivery,
        StructField("flight_received_at", TimestampNTZType()), StructField("flight_batch_id", LongType()),
    ]
    reasons = StructType.fromDDL("reasons array<string>").fields
    empty = {
        "flights": FLIGHT_FEED.fields,
        "received": [BOOKINGS["rezervare_id"], *delivery, BOOKINGS["zbor_id"], *reasons],
        "fact": [*match, *FACT.fields],
        "quarantine": [*match, *reasons],
    }
    for name, fields in empty.items():
        if not table_exists(spark, getattr(tables, name)):
            _write_epoch(spark.createDataFrame([], StructType(fields)), getattr(tables, name), -1)
    if not table_exists(spark, tables.calendar):
        _write_epoch(calendar.select(*CALENDAR.fieldNames()), tables.calendar, -1)
    for name in STREAMS:
        if not table_exists(spark, tables.complete(name)):
            _write_epoch(spark.range(1), tables.complete(name), -1)


def _rule_reasons() -> Column:
    return F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in FACT_RULES]))


def with_loaded(loaded: DataFrame, feed: DataFrame) -> DataFrame:
    """Rows of the full load, which come first, and of the feed, as one stream."""
    first = loaded.withColumns({"received_at": F.lit(_LOADED).cast("timestamp_ntz"), "batch_id": F.lit(-1).cast("bigint")})
    return first.select(*feed.columns).unionByName(feed)


def match_deliveries(flights: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every booking delivery with every delivery of its flight; the inputs may be streams."""
    named = [F.col(c).alias(f"flight_{c}") for c in DELIVERY]
    booked = bookings.withColumns({"reasons": _rule_reasons(), "data_rezervare_id": minute_key("data_rezervare")})
    return booked.filter(F.col("zbor_id").isNotNull()).join(flight_lookup(flights, named), "zbor_id")


def process_matches(spark: SparkSession, matches: DataFrame, epoch: int, tables: BookingStreamTables) -> None:
    """Write one micro-batch of matches: calendar rows, then fact rows and quarantined ones."""
    matches = matches.persist()
    try:
        accepted = matches.filter(F.size("reasons") == 0)
        times = [f(c) for c in TIME_KEYS for f in (F.min, F.max)]
        ends = [t for t in accepted.agg(*times).first() if t is not None]
        known = spark.read.parquet(tables.calendar).filter(F.col("epoch") < epoch)
        if ends:
            # only this part of the calendar can hold the batch's minutes
            known = known.filter(F.col("timp_id").between(F.lit(min(ends)), F.lit(max(ends))))
        _write_epoch(extend_calendar(known, accepted, TIME_KEYS), tables.calendar, epoch)
        delivery = ["rezervare_id", *DELIVERY, *_FLIGHT_DELIVERY]
        _write_epoch(accepted.select(*delivery, *FACT_COLUMNS), tables.fact, epoch)
        _write_epoch(matches.filter(F.size("reasons") > 0).select(*delivery, "reasons"), tables.quarantine, epoch)
        _write_epoch(spark.range(1), tables.complete("matches"), epoch)
    finally:
        matches.unpersist()


def _start(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], tables: BookingStreamTables, name: str, available_now: bool
) -> StreamingQuery:
    writer = stream.writeStream.queryName(f"{name} {tables.root}").foreachBatch(handle).option("checkpointLocation", tables.checkpoint(name))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def start_delivery_log(
    spark: SparkSession, feed: DataFrame, tables: BookingStreamTables, name: str, available_now: bool = True
) -> StreamingQuery:
    """Keep what the feed ``flights`` or ``bookings`` delivers: flights whole, of bookings what makes them count."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if name == "bookings":
            batch = batch.select("rezervare_id", *DELIVERY, "zbor_id", _rule_reasons().alias("reasons"))
        _write_epoch(batch, getattr(tables, STREAMS[name][0]), epoch)
        _write_epoch(spark.range(1), tables.complete(name), epoch)

    return _start(feed, handle, tables, name, available_now)


def start_booking_stream(
    spark: SparkSession,
    booking_feed: DataFrame,
    flight_feed: DataFrame,
    loaded_flights: DataFrame,
    tables: BookingStreamTables,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start the streams that keep the fact current; all inputs are streams.

    Bookings that the full load could not find a flight for may be put
    before the booking feed by ``with_loaded``.
    """
    matches = match_deliveries(with_loaded(loaded_flights, flight_feed), booking_feed)
    return [
        start_delivery_log(spark, flight_feed, tables, "flights", available_now),
        start_delivery_log(spark, booking_feed, tables, "bookings", available_now),
        _start(matches, lambda batch, epoch: process_matches(spark, batch, epoch, tables), tables, "matches", available_now),
    ]


# Results.


def stream_fact(spark: SparkSession, tables: BookingStreamTables, batches: dict[str, int] | None = None) -> DataFrame:
    """Fact rows the stream has added, one per booking id: the match of its first delivery.

    ``batches`` limits the rows to those of earlier micro-batches.
    """
    batches = batches or complete_batches(spark, tables)
    match = F.struct(*DELIVERY, *_FLIGHT_DELIVERY, *FACT_COLUMNS)
    matched = _read(spark, tables, "fact", batches).select("rezervare_id", *DELIVERY, match.alias("match"))
    received = _read(spark, tables, "received", batches).select("rezervare_id", *DELIVERY, F.lit(None).alias("match"))
    chosen = matched.unionByName(received).groupBy("rezervare_id").agg(
        F.min(F.struct(*DELIVERY)).alias("first"), F.min("match").alias("match")
    )
    # of a booking whose first delivery has no match, no other delivery counts
    same = (F.col("match.received_at") == F.col("first.received_at")) & (F.col("match.batch_id") == F.col("first.batch_id"))
    return chosen.filter(same).select("rezervare_id", *[F.col(f"match.{c}").alias(c) for c in FACT_COLUMNS])


def stream_flights(spark: SparkSession, tables: BookingStreamTables, batches: dict[str, int] | None = None) -> DataFrame:
    """Flights of the feed, one row per id with all source columns: its first delivery."""
    return first_delivery(_read(spark, tables, "flights", batches), "zbor_id", DELIVERY).select(*FLIGHTS.fieldNames())


def stream_quarantine(spark: SparkSession, tables: BookingStreamTables) -> DataFrame:
    """Feed bookings kept out of the fact, one row per (booking, reason).

    Bookings whose flight has still not arrived are reported as
    ``unknown_flight`` together with any rule they break.
    """
    batches = complete_batches(spark, tables)
    found = [
        _read(spark, tables, t, batches).select("rezervare_id", F.struct(*DELIVERY).alias("found"), F.lit(None).alias("delivery"))
        for t in ("fact", "quarantine")
    ]
    delivery = F.struct(*DELIVERY, F.col("zbor_id").isNull().alias("no_flight"), "reasons")
    received = _read(spark, tables, "received", batches).select("rezervare_id", F.lit(None).alias("found"), delivery.alias("delivery"))
    first = received.unionByName(found[0]).unionByName(found[1]).groupBy("rezervare_id").agg(
        F.min("delivery").alias("delivery"), F.min("found").alias("found")
    )
    has_flight = F.coalesce(F.col("found") == F.struct(*[F.col(f"delivery.{c}") for c in DELIVERY]), F.lit(False))
    flight = F.when(F.col("delivery.no_flight"), F.array(F.lit("null_flight"))).when(~has_flight, F.array(F.lit("unknown_flight")))
    none = F.array().cast("array<string>")
    return first.filter(F.col("delivery").isNotNull()).select(
        "rezervare_id", F.explode(F.concat(F.coalesce(flight, none), "delivery.reasons")).alias("reason")
    )


def stream_calendar_rows(spark: SparkSession, tables: BookingStreamTables) -> DataFrame:
    """Calendar rows the stream has added for the fact rows that count."""
    used = used_minutes(stream_fact(spark, tables), TIME_KEYS)
    added = _read(spark, tables, "calendar").select(*CALENDAR.fieldNames())
    return added.join(used, "timp_id", "left_semi")
