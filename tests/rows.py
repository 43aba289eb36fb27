"""Rows of the flight-booking tables; all names, ids and amounts are made up."""

import datetime as dt

from tests.helpers import ts, write_sources

CLASSES = [(1, "FIRST"), (2, "BUSINESS"), (3, "ECONOMY")]
METHODS = [(1, "CASH"), (2, "CARD"), (3, "BANK TRANSFER")]
AIRLINES = [("UA", "Blue Line"), ("HA", "Palm Air"), ("MQ", "Twin Air"), ("Z7", "Twin Air")]
AIRPORTS = [("AAA", "Alpha", "S1"), ("BBB", "Beta", "S1"), ("CCC", "Beta", "S2"), ("DDD", "Delta", "S1")]
T0 = dt.datetime(2015, 12, 1, 8, 0)


def flight(fid, op="UA", dep="2016-01-10 10:00", cancelled=0, frm="AAA", to="BBB", seats=180):
    d = ts(dep)
    return (fid, op, "N1", 60, 500, seats, cancelled, d, d + dt.timedelta(minutes=60), frm, to)


def booking(bid, fid, amount=100, pax=1, at="2015-12-01 07:59:30", client=10, cls=3, pay=2):
    return (bid, pax, 0, min(pax, 10), ts(at), amount, client, fid, cls, pay)


def delivered(minutes, row, batch=None):
    """A feed row: ``row`` as it arrives some minutes after the first one."""
    return (minutes if batch is None else batch, T0 + dt.timedelta(minutes=minutes), *row)


def sources(spark, **tables):
    """A source folder with these rows, the usual small tables, and nothing else."""
    usual = {"airlines": AIRLINES, "airports": AIRPORTS, "cabin_classes": CLASSES, "payment_methods": METHODS}
    return write_sources(spark, usual | tables)
