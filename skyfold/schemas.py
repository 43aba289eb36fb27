"""Declared schemas of the source system, its insert feeds and the warehouse.

Nothing is inferred: every reader checks stored files against these.
Column names keep the source system's Romanian names:

* ``rezervare`` booking, ``zbor`` flight, ``client`` traveller,
  ``destinatie`` airport, ``operator_zbor`` airline, ``metoda_plata``
  payment method, ``clasa_zbor`` cabin class, ``timp`` calendar.
* ``nr_pasageri`` passengers (``_femei`` women, ``_barbati`` men),
  ``suma_totala`` amount, ``data_rezervare`` booked at, ``durata``
  duration, ``distanta`` distance, ``total_locuri`` seats, ``anulat``
  cancelled, ``data_plecare``/``data_sosire`` departure/arrival time,
  ``locatie_plecare_id``/``locatie_sosire_id`` departure/arrival airport.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, TS = StringType(), IntegerType(), LongType(), TimestampNTZType()

AIRLINES = _schema(("operator_id", S), ("nume", S))
AIRPORTS = _schema(("destinatie_id", S), ("oras", S), ("stat", S))
CABIN_CLASSES = _schema(("clasa_zbor_id", I), ("denumire", S))
PAYMENT_METHODS = _schema(("metoda_plata_id", I), ("denumire", S))
TRAVELLERS = _schema(
    ("client_id", L), ("nume", S), ("prenume", S), ("email", S), ("numar_telefon", S)
)
FLIGHTS = _schema(
    ("zbor_id", L),
    ("operator_id", S),
    ("aeronava_id", S),
    ("durata", I),
    ("distanta", I),
    ("total_locuri", I),
    ("anulat", I),
    ("data_plecare", TS),
    ("data_sosire", TS),
    ("locatie_plecare_id", S),
    ("locatie_sosire_id", S),
)
BOOKINGS = _schema(
    ("rezervare_id", L),
    ("nr_pasageri", I),
    ("nr_pasageri_femei", I),
    ("nr_pasageri_barbati", I),
    ("data_rezervare", TS),
    ("suma_totala", L),
    ("client_id", L),
    ("zbor_id", L),
    ("clasa_zbor_id", I),
    ("metoda_plata_id", I),
)
_FEED_HEADER = (("batch_id", L), ("received_at", TS))
FLIGHT_FEED = _schema(*_FEED_HEADER, *((f.name, f.dataType) for f in FLIGHTS.fields))
BOOKING_FEED = _schema(*_FEED_HEADER, *((f.name, f.dataType) for f in BOOKINGS.fields))

#: Source snapshot tables, in load order.
SOURCE_SCHEMAS: dict[str, StructType] = {
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "cabin_classes": CABIN_CLASSES,
    "payment_methods": PAYMENT_METHODS,
    "travellers": TRAVELLERS,
    "flights": FLIGHTS,
    "bookings": BOOKINGS,
}
FEED_SCHEMAS: dict[str, StructType] = {
    "flight_feed": FLIGHT_FEED,
    "booking_feed": BOOKING_FEED,
}
ALL_SCHEMAS: dict[str, StructType] = {**SOURCE_SCHEMAS, **FEED_SCHEMAS}

#: Primary key column of each source table and feed.
PRIMARY_KEYS: dict[str, str] = {
    "airlines": "operator_id",
    "airports": "destinatie_id",
    "cabin_classes": "clasa_zbor_id",
    "payment_methods": "metoda_plata_id",
    "travellers": "client_id",
    "flights": "zbor_id",
    "bookings": "rezervare_id",
    "flight_feed": "zbor_id",
    "booking_feed": "rezervare_id",
}

# Warehouse tables.

#: Columns of the booking fact, in table order.  The fact has no booking id.
FACT_COLUMNS: list[str] = [
    "nr_pasageri",
    "nr_pasageri_femei",
    "nr_pasageri_barbati",
    "suma_totala",
    "client_id",
    "data_rezervare_id",
    "data_plecare_id",
    "data_sosire_id",
    "locatie_plecare_id",
    "locatie_sosire_id",
    "operator_id",
    "zbor_id",
    "clasa_zbor_id",
    "metoda_plata_id",
]

#: Declared types of the fact columns.
FACT = _schema(
    ("nr_pasageri", I),
    ("nr_pasageri_femei", I),
    ("nr_pasageri_barbati", I),
    ("suma_totala", L),
    ("client_id", L),
    ("data_rezervare_id", TS),
    ("data_plecare_id", TS),
    ("data_sosire_id", TS),
    ("locatie_plecare_id", S),
    ("locatie_sosire_id", S),
    ("operator_id", S),
    ("zbor_id", L),
    ("clasa_zbor_id", I),
    ("metoda_plata_id", I),
)

#: The fact's ten-column composite key (pk_rezervare).
FACT_KEY: list[str] = [
    "client_id",
    "data_rezervare_id",
    "data_plecare_id",
    "data_sosire_id",
    "locatie_plecare_id",
    "locatie_sosire_id",
    "operator_id",
    "zbor_id",
    "clasa_zbor_id",
    "metoda_plata_id",
]

#: Columns of the flight dimension: six of the eleven source columns.
FLIGHT_DIMENSION_COLUMNS: list[str] = [
    "zbor_id",
    "aeronava_id",
    "durata",
    "distanta",
    "total_locuri",
    "anulat",
]

#: Columns of the minute-grain calendar (time dimension).
CALENDAR = _schema(
    ("timp_id", TS),
    ("zi_an", I),
    ("zi_luna", I),
    ("zi_saptamana", I),
    ("luna", I),
    ("an", I),
    ("weekend", I),
    ("ora", I),
    ("minut", I),
)

#: Warehouse names of the four copied dimensions and their source tables.
COPIED_DIMENSIONS: dict[str, str] = {
    "operator_zbor": "airlines",
    "destinatie": "airports",
    "clasa_zbor": "cabin_classes",
    "metoda_plata": "payment_methods",
}
