"""Every job against its reference SQL (run by DuckDB) on the smallest data set."""

import os

import pytest

from skyfold.plans import  warehouse
from skyfold.streaming import compaction
from tests.helpers import duckdb_rows, rows_of


def test_bulk_calendar_matches_reference_sql(spark, small_dir):
    from skyfold.operators.calendar import year_calendar

    cols, expected = duckdb_rows(small_dir, warehouse.BUILD_CALENDAR_2015_SQL)
    assert rows_of(year_calendar(spark, 2015)) == expected


def test_refreshed_statistics_match_reference_sql(spark, small_dir):
    """Distinct counts are sketched, all else is exact."""
    def split(rows):
        return {r[:2]: (*r[2:4], *r[5:]) for r in rows}, {r[:2]: r[4] for r in rows}

    exact, distinct = split(duckdb_rows(small_dir, compaction.FACT_STATISTICS_SQL)[1])
    got, about = split(rows_of(compaction.refresh_fact_statistics_job(spark, small_dir)))
    assert got == exact
    assert all(abs(about[k] - n) <= 0.05 * n for k, n in distinct.items())
