"""Generic operators against brute-force versions, exact round trips and plans."""

import contextlib
import datetime as dt
import decimal
import io
import re
import random
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyfold.functions.numeric import rounded_ratio
from skyfold.operators.cascade import ForeignKey, cascade_delete
from skyfold.operators.compare import keyed_differences
from skyfold.operators.dedupe import first_delivery
from skyfold.operators.keys import assign_keys
from skyfold.operators.quality import key_violations, orphans
from skyfold.operators.statistics import approx_column_statistics, column_statistics
from skyfold.plans import layouts
from skyfold.schemas import AIRLINES, AIRPORTS, BOOKINGS
from skyfold.sources.files import read_dimension_csv
from skyfold.sources.tables import SchemaMismatch, read_table


def test_assign_keys_matches_a_global_row_number(spark):
    rng = random.Random(7)
    base = dt.datetime(2015, 11, 1)
    # a third of the rows share one arrival time: a hot value the ranges must split
    rows = [(i * 7 + 3, base if i % 3 == 0 else base + dt.timedelta(seconds=rng.randint(0, 10**6))) for i in range(3000)]
    df = spark.createDataFrame(rows, "rezervare_id long, first_received timestamp_ntz")
    got = {r.rezervare_id: r.new_id for r in assign_keys(df, ["first_received", "rezervare_id"], 1001, num_partitions=7).collect()}
    expected = df.withColumn(
        "n", F.row_number().over(Window.orderBy("first_received", "rezervare_id")) + 1000
    )
    assert got == {r.rezervare_id: r.n for r in expected.collect()}
    assert sorted(got.values()) == list(range(1001, 4001))


@pytest.mark.parametrize("scale", [2, 6])
def test_rounded_ratio_is_exact_half_away_from_zero(spark, scale):
    rng = random.Random(scale)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**5)) for _ in range(300)]
    pairs += [(5, 1000), (-5, 1000), (15, 1000), (1, 3), (2, 3), (0, 7), (7, 0), (None, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.q for r in df.select(rounded_ratio(F.col("n"), F.col("d"), scale).alias("q")).collect()]
    for (n, d), q in zip(pairs, got):
        if n is None or d == 0:
            assert q is None
            continue
        with decimal.localcontext() as ctx:
            ctx.prec = 60
            exact = (decimal.Decimal(n) / decimal.Decimal(d)).quantize(
                decimal.Decimal(1).scaleb(-scale), rounding=decimal.ROUND_HALF_UP
            )
        assert q == float(exact)


def test_first_delivery_keeps_the_earliest_and_counts(spark):
    t = dt.datetime(2015, 11, 1)
    rows = [(1, t + dt.timedelta(hours=2), "late"), (1, t, "early"), (2, t, "only"), (1, t + dt.timedelta(hours=1), "mid")]
    df = spark.createDataFrame(rows, "k long, received_at timestamp_ntz, v string")
    got = {r.k: (r.v, r.n) for r in first_delivery(df, "k", ["received_at"], count_column="n").collect()}
    assert got == {1: ("early", 3), 2: ("only", 1)}


def test_key_violations_and_orphans(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "k long, v string")
    got = {(r.k, r.rows) for r in key_violations(df, ["k"]).collect()}
    assert got == {(1, 2), (None, 1)}
    parent = spark.createDataFrame([(1,)], "k long")
    assert {(r.k, r.rows) for r in orphans(df, "k", parent, "k").collect()} == {(2, 1)}


def test_cascade_over_a_two_column_key(spark):
    airports = spark.createDataFrame([("A",), ("B",)], "id string")
    flights = spark.createDataFrame([(1, "A", "B"), (2, "B", "A"), (3, "B", "B"), (4, None, None)], "f long, src string, dst string")
    bookings = spark.createDataFrame([(10, 1), (11, 2), (12, 3), (13, None)], "b long, f long")
    result = cascade_delete(
        {"airports": airports, "flights": flights, "bookings": bookings},
        "airports",
        F.col("id") == "A",
        [ForeignKey("airports", "id", "flights", ("src", "dst")), ForeignKey("flights", "f", "bookings", ("f",))],
    )
    assert sorted(r.f for r in result.removed["flights"].collect()) == [1, 2]
    assert sorted(r.f for r in result.remaining["flights"].collect()) == [3, 4]
    assert sorted(r.b for r in result.removed["bookings"].collect()) == [10, 11]
    assert sorted(r.b or 0 for r in result.remaining["bookings"].collect()) == [12, 13]


def test_keyed_differences(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y"), (3, None)], "k long, v string")
    b = spark.createDataFrame([(1, "x"), (2, "z"), (4, "w"), (3, None)], "k long, v string")
    got = {(r.k, r.side) for r in keyed_differences(a, b, "k", "left", "right").collect()}
    assert got == {(2, "differs"), (4, "right")}


def test_statistics_against_brute_force(spark):
    rows = [(1, "b ", dt.datetime(2015, 1, 1, 10)), (1, "B", None), (None, "é", dt.datetime(2014, 5, 1)), (30, None, dt.datetime(2015, 1, 1, 10))]
    df = spark.createDataFrame(rows, "n int, s string, t timestamp_ntz")
    stats = {r.column_name: r for r in column_statistics(df).collect()}
    assert (stats["n"].null_count, stats["n"].distinct_count, stats["n"].min_value, stats["n"].max_value) == (1, 2, "1", "30")
    assert (stats["s"].distinct_count, stats["s"].min_value, stats["s"].max_value) == (3, "B", "é")
    assert (stats["t"].distinct_count, stats["t"].min_value) == (2, "2014-05-01 00:00:00")
    approx = {r.column_name: r for r in approx_column_statistics(df).collect()}
    assert approx["s"].approx_distinct == 3.0 and approx["n"].null_count == 1


def test_declared_schema_rejects_a_changed_type(spark):
    folder = tempfile.mkdtemp(prefix="skyfold-test-")
    spark.createDataFrame([(1, "x")], "operator_id long, nume string").write.parquet(f"{folder}/airlines.parquet")
    with pytest.raises(SchemaMismatch):
        read_table(spark, f"{folder}/airlines.parquet", AIRLINES)


def test_dimension_csv_round_trip_and_bad_lines(spark):
    folder = tempfile.mkdtemp(prefix="skyfold-test-")
    # made-up rows: a comma, a quote, a line break, blanks and non-ASCII text
    text = (
        "destinatie_id,oras,stat\n"
        'AAA,"Port, North",S1\n'
        'BBB,"The ""Old"" Town",S2\n'
        'CCC,"Two\nLines",S3\n'
        "DDD, Spaced ,S4\n"
        "EEE,Brașov,S5\n"
        "FFF,,S6\n"
        "GGG,Too,Many,Fields\n"
        "HHH,Short\n"
    )
    with open(f"{folder}/airports.csv", "w", encoding="utf-8") as fh:
        fh.write(text)
    rows = {tuple(r) for r in read_dimension_csv(spark, f"{folder}/airports.csv", AIRPORTS).collect()}
    assert rows == {
        ("AAA", "Port, North", "S1"),
        ("BBB", 'The "Old" Town', "S2"),
        ("CCC", "Two\nLines", "S3"),
        ("DDD", " Spaced ", "S4"),
        ("EEE", "Brașov", "S5"),
    }


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_pruned_read_filters_partitions(spark, small_dir):
    _, path = layouts._copy(spark, small_dir, "range_list", "plan-check")
    df = layouts.read_pruned(spark, path, "range_list", departure=(dt.datetime(2015, 1, 1), dt.datetime(2015, 1, 31)), operator="HA")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(range_partition" in plan, plan
    line = next(x for x in plan.splitlines() if "PartitionFilters" in x)
    assert re.search(r"range_partition#\d+ = rezervari_jan2015\)", line), line
    assert re.search(r"airline_subpartition#\d+ = ha\)", line), line


def test_fact_plan_pushes_rules_and_uses_no_python(spark, small_dir):
    from skyfold.plans.warehouse import source_fact

    plan = _plan(source_fact(spark, small_dir))
    assert "PushedFilters: [IsNotNull(client_id)" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<rezervare_id" not in plan  # the booking id is pruned


def test_booking_schema_is_declared():
    assert BOOKINGS.fieldNames()[0] == "rezervare_id"


def test_subpartition_read_prunes_both_levels(spark, small_dir):
    _, path = layouts._copy(spark, small_dir, "range_list", "plan-check")
    plan = _plan(layouts.read_subpartition(spark, path, "rezervari_jan2015", "ha"))
    line = next(x for x in plan.splitlines() if "PartitionFilters" in x)
    assert re.search(r"range_partition#\d+ = rezervari_jan2015\)", line), line
    assert re.search(r"airline_subpartition#\d+ = ha\)", line), line
