"""Property tests: calendar attributes, range overlap, order independence."""

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyfold.functions.time import calendar_attributes, minute_key
from skyfold.operators.dedupe import first_delivery
from skyfold.plans.layouts import DEPARTURE_RANGES


def test_calendar_attributes_match_python(spark):
    rng = random.Random(11)
    start = dt.datetime(2010, 1, 1)
    stamps = [start + dt.timedelta(seconds=rng.randint(0, 20 * 365 * 86400), microseconds=rng.randint(0, 999999)) for _ in range(2000)]
    stamps += [dt.datetime(2016, 2, 29, 23, 59, 59), dt.datetime(2015, 12, 31, 23, 59, 30), dt.datetime(2015, 1, 4, 0, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "t timestamp_ntz").select(
        "t", minute_key("t").alias("m")
    ).select("t", "m", *calendar_attributes("m"))
    for r in df.collect():
        m = r.t.replace(second=0, microsecond=0)
        assert r.m == m
        assert (r.zi_an, r.zi_luna, r.luna, r.an, r.ora, r.minut) == (
            m.timetuple().tm_yday, m.day, m.month, m.year, m.hour, m.minute,
        )
        assert r.zi_saptamana == m.isoweekday() % 7 + 1  # Sunday = 1
        assert r.weekend == (1 if m.isoweekday() >= 6 else 0)


def _name_of(t):
    if t is None:
        return DEPARTURE_RANGES.names[-1]
    for bound, name in zip(DEPARTURE_RANGES.bounds, DEPARTURE_RANGES.names):
        if t < bound:
            return name
    return DEPARTURE_RANGES.names[-1]


minutes = st.integers(min_value=0, max_value=200 * 24 * 60).map(
    lambda m: dt.datetime(2014, 12, 1) + dt.timedelta(minutes=m)
)


@settings(max_examples=300, deadline=None)
@given(minutes, minutes)
def test_range_overlap_is_exactly_the_partitions_that_can_match(a, b):
    lo, hi = min(a, b), max(a, b)
    got = set(DEPARTURE_RANGES.names_overlapping(lo, hi))
    # brute force over the interval's ends and every bound inside it
    probes = [lo, hi] + [x for x in DEPARTURE_RANGES.bounds if lo <= x <= hi]
    probes += [x - dt.timedelta(minutes=1) for x in DEPARTURE_RANGES.bounds if lo <= x - dt.timedelta(minutes=1) <= hi]
    assert got == {_name_of(p) for p in probes}


def test_first_delivery_ignores_row_and_partition_order(spark):
    rng = random.Random(5)
    t0 = dt.datetime(2015, 11, 1)
    rows = []
    for key in range(300):
        for _ in range(rng.randint(1, 4)):
            rows.append((key, t0 + dt.timedelta(minutes=rng.randint(0, 5000)), rng.randint(0, 9)))
    results = []
    for seed in (1, 2, 3):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k long, received_at timestamp_ntz, v int").repartition(seed * 3)
        results.append(sorted(tuple(r) for r in first_delivery(df, "k", ["received_at", "v"]).collect()))
    assert results[0] == results[1] == results[2]
    expected = {}
    for k, t, v in rows:
        expected[k] = min(expected.get(k, (t, v)), (t, v))
    assert {r[0]: (r[1], r[2]) for r in results[0]} == expected


def test_minute_key_is_monotonic_for_range_hints(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2015, 2, 28, 23, 59, 59, 999999),), (dt.datetime(2015, 3, 1, 0, 0),)], "t timestamp_ntz"
    )
    keys = [r.k for r in df.select(minute_key("t").alias("k")).orderBy("t").collect()]
    assert keys == [dt.datetime(2015, 2, 28, 23, 59), dt.datetime(2015, 3, 1, 0, 0)]
    assert df.filter(F.col("t") < dt.datetime(2015, 3, 1)).count() == 1


def test_minute_keys_and_calendar_ignore_the_session_time_zone(spark):
    from skyfold.operators.calendar import calendar

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = dt.datetime(2015, 3, 8, 2, 30, 45)  # inside the spring-forward gap there
        df = spark.createDataFrame([(gap,)], "t timestamp_ntz")
        assert df.select(minute_key("t").alias("k")).first().k == dt.datetime(2015, 3, 8, 2, 30)
        cal = calendar(spark, dt.datetime(2015, 3, 8, 1, 0), dt.datetime(2015, 3, 8, 3, 59))
        minutes = [r.timp_id for r in cal.orderBy("timp_id").collect()]
        assert len(minutes) == 180 and dt.datetime(2015, 3, 8, 2, 30) in minutes
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
