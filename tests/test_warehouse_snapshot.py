"""The published warehouse snapshot: reruns, SQL views and reports on it."""

import pytest

from skyfold.operators.statistics import approx_column_statistics, column_statistics
from skyfold.plans import warehouse
from skyfold.schemas import FACT_COLUMNS
from skyfold.session import run_dir
from skyfold.sources.tables import read_sources


def test_strict_load_fails_on_rejects(spark, small_dir):
    with pytest.raises(warehouse.RejectedBookings):
        warehouse.load_warehouse(spark, small_dir, run_dir(spark, "strict"), strict=True)


def test_approximate_distinct_counts_are_within_five_percent(spark, data_root):
    src = read_sources(spark, f"{data_root}/sf0.01")
    fact = warehouse.booking_fact(src.bookings, src.flights)
    exact = {r.column_name: r.distinct_count for r in column_statistics(fact, FACT_COLUMNS).collect()}
    for row in approx_column_statistics(fact, FACT_COLUMNS).collect():
        assert abs(row.approx_distinct - exact[row.column_name]) <= 0.05 * exact[row.column_name]


def test_named_table_sinks(spark):
    from skyfold.sources.sinks import save_as_table

    path = f"{run_dir(spark, 'named-table')}/dims"
    rows = spark.createDataFrame([(1, "FIRST"), (2, "BUSINESS")], "clasa_zbor_id int, denumire string")
    assert save_as_table(rows, "clasa_zbor_copy", path).count() == 2
    assert save_as_table(rows.limit(1), "clasa_zbor_copy", path, mode="append").count() == 3
    assert save_as_table(rows, "clasa_zbor_copy", path).count() == 2
    spark.sql("DROP TABLE clasa_zbor_copy")


def test_catalog_statistics(spark):
    from skyfold.sources.sinks import analyze_table, save_as_table

    rows = spark.createDataFrame([(1, "a"), (2, None), (2, "b")], "k int, s string")
    save_as_table(rows, "stats_probe", f"{run_dir(spark, 'stats')}/t")
    stats = {(r.column_name, r.statistic): r.value for r in analyze_table(spark, "stats_probe").collect()}
    assert stats[("k", "distinct_count")] == "2" and stats[("s", "num_nulls")] == "1"
    assert (stats[("k", "min")], stats[("k", "max")]) == ("1", "2")
    spark.sql("DROP TABLE stats_probe")


def test_bucketed_fact_and_flights_join_without_a_shuffle(spark, small_dir):
    import contextlib
    import io

    from skyfold.plans.warehouse import booking_fact, flight_dimension
    from skyfold.sources.sinks import save_bucketed_table

    src = read_sources(spark, small_dir)
    base = run_dir(spark, "bucketed")
    fact = save_bucketed_table(booking_fact(src.bookings, src.flights), "rezervare_b", f"{base}/rezervare", "zbor_id", 8)
    zbor = save_bucketed_table(flight_dimension(src.flights), "zbor_b", f"{base}/zbor", "zbor_id", 8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = fact.join(zbor, "zbor_id")
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
        plan = out.getvalue()
        assert "SortMergeJoin" in plan and "Exchange" not in plan, plan
        assert joined.count() == fact.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        spark.sql("DROP TABLE rezervare_b")
        spark.sql("DROP TABLE zbor_b")
