"""Partitioned copies of the booking fact and the queries that read them.

Three copies: by departure range (before February 2015, February, later),
by a list of fourteen airline codes plus a default partition, and by both
(45 subpartitions).  Reads derive partition predicates from row
predicates, so only partitions that can hold matching rows are scanned.
A fourth copy carries each flight's cancelled flag so cancelled-flight
counts need no join.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import ts_literal
from skyfold.operators.layout import (
    ListLayout,
    RangeLayout,
    read_partitions,
    with_partitions,
    write_partitioned,
)
from skyfold.operators.statistics import (
    approx_column_statistics,
    column_statistics,
    partition_statistics,
)
from skyfold.plans.reports import refund_exposure
from skyfold.plans.warehouse import FACT_CTE_SQL, booking_fact, january_2015
from skyfold.schemas import FACT_COLUMNS
from skyfold.session import run_dir
from skyfold.sources.sinks import write_table
from skyfold.sources.tables import read_sources

#: Departure ranges: names of the partitions below each bound, then the rest.
DEPARTURE_RANGES = RangeLayout(
    column="data_plecare_id",
    bounds=(dt.datetime(2015, 2, 1), dt.datetime(2015, 3, 1)),
    names=("rezervari_jan2015", "rezervari_feb2015", "rezervari_mar2015"),
)

#: Airline codes with a list partition of their own; others share "rest".
LISTED_AIRLINES = ("UA", "AA", "US", "F9", "B6", "OO", "AS", "NK", "WN", "DL", "EV", "HA", "MQ", "VX")

AIRLINE_LIST = ListLayout(column="operator_id", values=LISTED_AIRLINES, prefix="rezervari_")
#: The list level of the range-list copy: the bare suffix (``ha``, ``rest``).
AIRLINE_SUBLIST = ListLayout(
    column="operator_id", values=LISTED_AIRLINES, partition_column="airline_subpartition"
)

LAYOUTS = {
    "range": [DEPARTURE_RANGES],
    "list": [AIRLINE_LIST],
    "range_list": [DEPARTURE_RANGES, AIRLINE_SUBLIST],
}


def partition_name(layout: str) -> Column:
    """The partition (or subpartition) name of a row of a written copy."""
    if layout == "range":
        return F.col(DEPARTURE_RANGES.partition_column)
    if layout == "list":
        return F.col(AIRLINE_LIST.partition_column)
    return F.concat_ws(
        "_", F.col(DEPARTURE_RANGES.partition_column), F.col(AIRLINE_SUBLIST.partition_column)
    )


def write_layout(fact: DataFrame, path: str, layout: str) -> None:
    """Write one partitioned copy, files clustered by departure then flight.

    Booking time and client close the range keys, so even a single flight
    holding a large share of all bookings is cut into several tasks.
    """
    write_partitioned(
        fact, path, LAYOUTS[layout],
        cluster_by=("data_plecare_id", "zbor_id", "data_rezervare_id", "client_id"),
    )


def write_all_layouts(fact: DataFrame, out: str) -> dict[str, str]:
    """Write the three partitioned copies of a written fact as concurrent jobs."""
    paths = {layout: f"{out}/rezervare_{layout}" for layout in LAYOUTS}
    with ThreadPoolExecutor(max_workers=len(paths)) as pool:
        for future in [pool.submit(write_layout, fact, path, layout) for layout, path in paths.items()]:
            future.result()
    return paths


def _partition_columns(layout: str) -> list[str]:
    return [lv.partition_column for lv in LAYOUTS[layout]]


def partition_counts(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Rows per non-empty partition of a written copy."""
    return (
        spark.read.parquet(path)
        .groupBy(partition_name(layout).alias("partition_name"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def departure_between(low: dt.datetime, high: dt.datetime) -> Column:
    return F.col("data_plecare_id").between(ts_literal(low), ts_literal(high))


def operator_is(code: str) -> Column:
    return F.col("operator_id") == F.lit(code)


def read_pruned(
    spark: SparkSession,
    path: str,
    layout: str,
    departure: tuple[dt.datetime, dt.datetime] | None = None,
    operator: str | None = None,
) -> DataFrame:
    """Rows of a copy with departure in ``departure`` (inclusive) and/or the
    given airline, reading only partitions that can hold them."""
    partition_filter: dict[str, list[str]] = {}
    row_filter = F.lit(True)
    if departure is not None:
        row_filter = row_filter & departure_between(*departure)
        if layout in ("range", "range_list"):
            partition_filter[DEPARTURE_RANGES.partition_column] = DEPARTURE_RANGES.names_overlapping(
                *departure
            )
    if operator is not None:
        row_filter = row_filter & operator_is(operator)
        if layout == "list":
            partition_filter[AIRLINE_LIST.partition_column] = [AIRLINE_LIST.name_for(operator)]
        if layout == "range_list":
            partition_filter[AIRLINE_SUBLIST.partition_column] = [AIRLINE_SUBLIST.name_for(operator)]
    return read_partitions(spark, path, partition_filter, row_filter, drop=_partition_columns(layout))


def read_subpartition(spark: SparkSession, path: str, range_name: str, list_suffix: str) -> DataFrame:
    """Every row of one named subpartition of the range-list copy."""
    return read_partitions(
        spark,
        path,
        {
            DEPARTURE_RANGES.partition_column: [range_name],
            AIRLINE_SUBLIST.partition_column: [list_suffix],
        },
        drop=_partition_columns("range_list"),
    )


def _source_fact_written(spark: SparkSession, sf_dir: str, out: str, **kwargs) -> DataFrame:
    """Build the fact once and write it, so several copies read it back."""
    src = read_sources(spark, sf_dir)
    return write_table(booking_fact(src.bookings, src.flights, **kwargs), f"{out}/rezervare")


def _copy(spark: SparkSession, sf_dir: str, layout: str, job: str) -> tuple[str, str]:
    out, src = run_dir(spark, job), read_sources(spark, sf_dir)
    path = f"{out}/rezervare_{layout}"
    write_layout(booking_fact(src.bookings, src.flights), path, layout)
    return out, path


# Jobs over a source folder.


def partition_fact_by_departure_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the departure-range copy; rows per partition."""
    _, path = _copy(spark, sf_dir, "range", "fact-range")
    return partition_counts(spark, path, "range")


def partition_fact_by_airline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the airline-list copy; rows per partition."""
    _, path = _copy(spark, sf_dir, "list", "fact-list")
    return partition_counts(spark, path, "list")


def partition_fact_by_departure_and_airline_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the range-list copy; rows per subpartition."""
    _, path = _copy(spark, sf_dir, "range_list", "fact-range-list")
    return partition_counts(spark, path, "range_list")


def lay_out_fact_partitions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all three partitioned copies; rows per partition of each."""
    out = run_dir(spark, "fact-layouts")
    paths = write_all_layouts(_source_fact_written(spark, sf_dir, out), out)
    counts = [
        partition_counts(spark, path, layout).select(F.lit(layout).alias("layout"), "*")
        for layout, path in paths.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def read_fact_pruned_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """January HA bookings from the range-list copy, pruned to one subpartition."""
    _, path = _copy(spark, sf_dir, "range_list", "fact-range-list")
    return read_pruned(spark, path, "range_list", departure=january_2015(), operator="HA").select(
        *FACT_COLUMNS
    )


def read_subpartition_jan_ha_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole January/HA subpartition of the range-list copy."""
    _, path = _copy(spark, sf_dir, "range_list", "fact-range-list")
    return read_subpartition(spark, path, "rezervari_jan2015", "ha").select(*FACT_COLUMNS)


def count_january_on_range_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """January bookings and January HA bookings on the departure-range copy."""
    _, path = _copy(spark, sf_dir, "range", "fact-range")
    january = read_pruned(spark, path, "range", departure=january_2015())
    return january.agg(
        F.count(F.lit(1)).alias("january"), F.count_if(operator_is("HA")).alias("january_ha")
    )


def count_ha_on_list_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """HA bookings and HA bookings departing in January on the airline-list copy."""
    _, path = _copy(spark, sf_dir, "list", "fact-list")
    ha = read_pruned(spark, path, "list", operator="HA")
    return ha.agg(
        F.count(F.lit(1)).alias("ha"),
        F.count_if(departure_between(*january_2015())).alias("ha_january"),
    )


def count_ha_january_on_composite_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """January HA bookings by filter, and the whole January/HA subpartition."""
    _, path = _copy(spark, sf_dir, "range_list", "fact-range-list")
    sub = read_subpartition(spark, path, "rezervari_jan2015", "ha")
    return sub.agg(
        F.count_if(operator_is("HA") & departure_between(*january_2015())).alias("ha_january"),
        F.count(F.lit(1)).alias("subpartition_rows"),
    )


LAYOUT_FILTERS = {
    "all": lambda: F.lit(True),
    "january": lambda: departure_between(*january_2015()),
    "ha": lambda: operator_is("HA"),
    "january_ha": lambda: departure_between(*january_2015()) & operator_is("HA"),
}


def layout_counts(df: DataFrame, layout: str) -> DataFrame:
    """Rows per named filter, one scan with conditional counts."""
    counts = df.agg(
        *[F.count_if(F.coalesce(cond(), F.lit(False))).alias(name) for name, cond in LAYOUT_FILTERS.items()]
    )
    return counts.select(
        F.lit(layout).alias("layout"),
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("filter"), F.col(name).cast("long").alias("rows"))
                    for name in LAYOUT_FILTERS
                ]
            )
        ).alias("c"),
    ).select("layout", "c.filter", "c.rows")


def layout_counts_agree_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The same four counts from the fact and each of its partitioned copies."""
    out = run_dir(spark, "fact-layouts")
    fact = _source_fact_written(spark, sf_dir, out)
    frames = [layout_counts(fact, "base")]
    for layout, path in write_all_layouts(fact, out).items():
        frames.append(layout_counts(spark.read.parquet(path), layout))
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result


def refund_exposure_on_range_layout_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refund exposure read from the February range partition only."""
    src = read_sources(spark, sf_dir)
    _, path = _copy(spark, sf_dir, "range", "fact-range")
    february = (dt.datetime(2015, 2, 1), dt.datetime(2015, 2, 28))
    fact = read_pruned(spark, path, "range", departure=february)
    return refund_exposure(fact, src.flights, src.cabin_classes, *february)


# The cancelled-flag copy.


def write_prejoined(fact_with_flag: DataFrame, path: str, num_partitions: int | None = None) -> DataFrame:
    """Write the fact copy carrying ``anulat``, clustered on (anulat,
    metoda_plata_id) so equal values sit together in few files and row
    groups.  Range partitioning on a third, high-cardinality column splits
    the dominant (not cancelled) values across many tasks."""
    spark = fact_with_flag.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        fact_with_flag.repartitionByRange(
            n, "anulat", "metoda_plata_id", "zbor_id", "data_rezervare_id", "client_id"
        )
        .sortWithinPartitions("anulat", "metoda_plata_id")
        .write.mode("overwrite")
        .parquet(path)
    )
    return spark.read.parquet(path)


def prejoin_cancelled_flag_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the fact copy that carries each flight's cancelled flag."""
    out = run_dir(spark, "fact-prejoined")
    src = read_sources(spark, sf_dir)
    fact = booking_fact(src.bookings, src.flights, flight_columns=["anulat"])
    return write_prejoined(fact, f"{out}/rezervare_anulat")


def cancelled_count_prejoined_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Card-paid bookings on cancelled flights, read from the prejoined copy."""
    copy = prejoin_cancelled_flag_job(spark, sf_dir)
    return copy.filter((F.col("anulat") == 1) & (F.col("metoda_plata_id") == 2)).agg(
        F.count(F.lit(1)).alias("bookings")
    )


def refund_exposure_prejoined(fact_with_flag: DataFrame, classes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Refund exposure from the copy carrying ``anulat``: no flight join."""
    cancelled = fact_with_flag.filter(F.col("anulat") == 1).drop("anulat")
    return refund_exposure(cancelled, None, classes, start, end, flights_are_cancelled=True)


def refund_exposure_prejoined_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refund exposure for February 2015 read from the cancelled-flag copy."""
    src = read_sources(spark, sf_dir)
    copy = prejoin_cancelled_flag_job(spark, sf_dir)
    return refund_exposure_prejoined(copy, src.cabin_classes, dt.datetime(2015, 2, 1), dt.datetime(2015, 2, 28))


# Statistics.


def table_statistics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-column statistics of the fact, stored next to the fact table."""
    out = run_dir(spark, "fact-statistics")
    fact = _source_fact_written(spark, sf_dir, out)
    return write_table(column_statistics(fact, FACT_COLUMNS).coalesce(1), f"{out}/rezervare_statistics")


def approx_table_statistics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-column fact statistics with approximate distinct counts."""
    src = read_sources(spark, sf_dir)
    return approx_column_statistics(booking_fact(src.bookings, src.flights), FACT_COLUMNS)


def partition_statistics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics per subpartition of the range-list copy."""
    _, path = _copy(spark, sf_dir, "range_list", "fact-range-list")
    copy = spark.read.parquet(path).withColumn("partition_name", partition_name("range_list"))
    return partition_statistics(
        copy,
        ["partition_name"],
        [
            F.count_distinct("client_id").alias("clients"),
            F.min("data_plecare_id").alias("first_departure"),
            F.max("data_plecare_id").alias("last_departure"),
            F.sum("suma_totala").cast("long").alias("amount"),
        ],
    )


# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

_RANGE_NAME_SQL = """CASE WHEN data_plecare_id < TIMESTAMP '2015-02-01 00:00:00' THEN 'rezervari_jan2015'
     WHEN data_plecare_id < TIMESTAMP '2015-03-01 00:00:00' THEN 'rezervari_feb2015'
     ELSE 'rezervari_mar2015' END"""
_LIST_SUFFIX_SQL = """CASE WHEN operator_id IN ('UA', 'AA', 'US', 'F9', 'B6', 'OO', 'AS', 'NK', 'WN', 'DL',
                              'EV', 'HA', 'MQ', 'VX') THEN lower(operator_id) ELSE 'rest' END"""
_JANUARY_SQL = (
    "data_plecare_id BETWEEN TIMESTAMP '2015-01-01 00:00:00' AND TIMESTAMP '2015-01-31 00:00:00'"
)
_PARTITIONED_CTE_SQL = FACT_CTE_SQL + f"""
, named AS (
    SELECT *, {_RANGE_NAME_SQL} AS range_name, {_LIST_SUFFIX_SQL} AS list_suffix FROM fact
)
"""

PARTITION_FACT_BY_DEPARTURE_SQL = _PARTITIONED_CTE_SQL + """
SELECT range_name AS partition_name, count(*)::BIGINT AS rows FROM named GROUP BY 1
"""

PARTITION_FACT_BY_AIRLINE_SQL = _PARTITIONED_CTE_SQL + """
SELECT 'rezervari_' || list_suffix AS partition_name, count(*)::BIGINT AS rows FROM named GROUP BY 1
"""

PARTITION_FACT_BY_DEPARTURE_AND_AIRLINE_SQL = _PARTITIONED_CTE_SQL + """
SELECT range_name || '_' || list_suffix AS partition_name, count(*)::BIGINT AS rows FROM named GROUP BY 1
"""

LAY_OUT_FACT_PARTITIONS_SQL = _PARTITIONED_CTE_SQL + """
SELECT 'range' AS layout, range_name AS partition_name, count(*)::BIGINT AS rows FROM named GROUP BY 2
UNION ALL
SELECT 'list', 'rezervari_' || list_suffix, count(*)::BIGINT FROM named GROUP BY 2
UNION ALL
SELECT 'range_list', range_name || '_' || list_suffix, count(*)::BIGINT FROM named GROUP BY 2
"""

READ_FACT_PRUNED_SQL = FACT_CTE_SQL + f"""
SELECT * FROM fact WHERE operator_id = 'HA' AND {_JANUARY_SQL}
"""

READ_SUBPARTITION_JAN_HA_SQL = FACT_CTE_SQL + """
SELECT * FROM fact WHERE operator_id = 'HA' AND data_plecare_id < TIMESTAMP '2015-02-01 00:00:00'
"""

COUNT_JANUARY_ON_RANGE_LAYOUT_SQL = FACT_CTE_SQL + f"""
SELECT count(*) FILTER (WHERE {_JANUARY_SQL})::BIGINT AS january,
       count(*) FILTER (WHERE {_JANUARY_SQL} AND operator_id = 'HA')::BIGINT AS january_ha
FROM fact
"""

COUNT_HA_ON_LIST_LAYOUT_SQL = FACT_CTE_SQL + f"""
SELECT count(*) FILTER (WHERE operator_id = 'HA')::BIGINT AS ha,
       count(*) FILTER (WHERE operator_id = 'HA' AND {_JANUARY_SQL})::BIGINT AS ha_january
FROM fact
"""

COUNT_HA_JANUARY_ON_COMPOSITE_LAYOUT_SQL = FACT_CTE_SQL + f"""
SELECT count(*) FILTER (WHERE operator_id = 'HA' AND {_JANUARY_SQL})::BIGINT AS ha_january,
       count(*) FILTER (WHERE operator_id = 'HA'
                        AND data_plecare_id < TIMESTAMP '2015-02-01 00:00:00')::BIGINT AS subpartition_rows
FROM fact
"""

LAYOUT_COUNTS_AGREE_SQL = FACT_CTE_SQL + f"""
, counts AS (
    SELECT 'all' AS filter, count(*)::BIGINT AS rows FROM fact
    UNION ALL SELECT 'january', count(*) FILTER (WHERE {_JANUARY_SQL}) FROM fact
    UNION ALL SELECT 'ha', count(*) FILTER (WHERE operator_id = 'HA') FROM fact
    UNION ALL SELECT 'january_ha', count(*) FILTER (WHERE {_JANUARY_SQL} AND operator_id = 'HA') FROM fact
), layouts AS (
    SELECT * FROM (VALUES ('base'), ('range'), ('list'), ('range_list')) AS t(layout)
)
SELECT l.layout, c.filter, c.rows FROM layouts l CROSS JOIN counts c
"""

PREJOIN_CANCELLED_FLAG_SQL = FACT_CTE_SQL + """
SELECT r.*, z.anulat FROM fact r JOIN flights z ON r.zbor_id = z.zbor_id
"""


def _column_statistics_sql(column: str, kind: str) -> str:
    text = {
        "number": "{}::VARCHAR",
        "time": "strftime({}, '%Y-%m-%d %H:%M:%S')",
        "text": "{}",
    }[kind]
    return (
        f"SELECT '{column}' AS column_name, count(*)::BIGINT AS row_count, "
        f"(count(*) - count({column}))::BIGINT AS null_count, "
        f"count(DISTINCT {column})::BIGINT AS distinct_count, "
        f"{text.format(f'min({column})')} AS min_value, {text.format(f'max({column})')} AS max_value "
        "FROM fact"
    )


_FACT_COLUMN_KINDS = {
    **{c: "number" for c in ("nr_pasageri", "nr_pasageri_femei", "nr_pasageri_barbati", "suma_totala",
                             "client_id", "zbor_id", "clasa_zbor_id", "metoda_plata_id")},
    **{c: "time" for c in ("data_rezervare_id", "data_plecare_id", "data_sosire_id")},
    **{c: "text" for c in ("locatie_plecare_id", "locatie_sosire_id", "operator_id")},
}

TABLE_STATISTICS_SQL = FACT_CTE_SQL + "\nUNION ALL\n".join(
    _column_statistics_sql(c, _FACT_COLUMN_KINDS[c]) for c in FACT_COLUMNS
)

PARTITION_STATISTICS_SQL = _PARTITIONED_CTE_SQL + """
SELECT range_name || '_' || list_suffix AS partition_name, count(*)::BIGINT AS rows,
       count(DISTINCT client_id)::BIGINT AS clients,
       min(data_plecare_id) AS first_departure, max(data_plecare_id) AS last_departure,
       sum(suma_totala)::BIGINT AS amount
FROM named GROUP BY 1
"""


__all__ = [
    "AIRLINE_LIST",
    "AIRLINE_SUBLIST",
    "DEPARTURE_RANGES",
    "LAYOUTS",
    "LISTED_AIRLINES",
    "with_partitions",
]
