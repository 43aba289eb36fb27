"""Integrity audits of the sources and the warehouse.

Declared constraints - NOT NULL and CHECK rules, type limits, primary and
foreign keys, the calendar hierarchy - are run as jobs that return the
offending rows or values.  A constraint's mode decides which rows are
checked: ``ENABLE VALIDATE`` history and new rows, ``ENABLE NOVALIDATE``
new rows only, ``DISABLE VALIDATE`` history only, ``RELY DISABLE
NOVALIDATE`` none (the report still measures them).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.operators.calendar import year_calendar
from skyfold.operators.dedupe import first_delivery
from skyfold.operators.quality import (
    Level,
    Rule,
    at_least,
    between,
    deal_by_key,
    greater_than,
    hierarchy_violations,
    key_violations,
    limit_quarantine,
    limit_violations,
    not_null,
    one_of,
    orphans_by_constraint,
    split_valid,
)
from skyfold.plans.warehouse import (
    ALL_SOURCES_CTE_SQL,
    CALENDAR_2015_SQL,
    CALENDAR_ATTRIBUTES_SQL,
    CALENDAR_YEAR,
    EXTRA_MINUTES_CTE_SQL,
    FACT_CTE_SQL,
    TIME_KEYS,
    booking_fact,
    distinct_flights,
    warehouse_calendar,
)
from skyfold.schemas import BOOKINGS, FACT_KEY, PRIMARY_KEYS
from skyfold.session import run_dir
from skyfold.sources.sinks import write_table, write_tables
from skyfold.sources.tables import read_sources

# Source system rules (NOT NULL and CHECK constraints of the source tables).

_FLIGHT_RULES = [
    *(not_null(f"nn_{c}", c) for c in ("durata", "distanta", "total_locuri", "data_plecare", "data_sosire")),
    one_of("ck_anulat", "anulat", (0, 1)),
]
_BOOKING_RULES = [
    not_null("nn_nr_pasageri", "nr_pasageri"),
    greater_than("ck_nr_pasageri", "nr_pasageri", 0),
    not_null("nn_nr_pasageri_femei", "nr_pasageri_femei"),
    at_least("ck_nr_pasageri_femei", "nr_pasageri_femei", 0),
    not_null("nn_nr_pasageri_barbati", "nr_pasageri_barbati"),
    at_least("ck_nr_pasageri_barbati", "nr_pasageri_barbati", 0),
    not_null("nn_data_rezervare", "data_rezervare"),
    not_null("nn_suma_totala", "suma_totala"),
    at_least("ck_suma_totala", "suma_totala", 0),
]

#: Source rules per table: (row id column, rules).
SOURCE_RULES: dict[str, tuple[str, list[Rule]]] = {
    "travellers": (
        "client_id",
        [not_null(f"nn_{c}", c) for c in ("nume", "prenume", "email", "numar_telefon")],
    ),
    "airports": ("destinatie_id", [not_null(f"nn_{c}", c) for c in ("oras", "stat")]),
    "flights": ("zbor_id", _FLIGHT_RULES),
    "flight_feed": ("zbor_id", _FLIGHT_RULES),
    "bookings": ("rezervare_id", _BOOKING_RULES),
    "booking_feed": ("rezervare_id", _BOOKING_RULES),
}

#: Warehouse CHECK constraints on bookings joined to their flights.
WAREHOUSE_RULES: list[Rule] = [
    between("ck_rezervare_nr_pasageri", "nr_pasageri", 1, 10),
    between("ck_rezervare_nr_pasageri_femei", "nr_pasageri_femei", 0, 10),
    between("ck_rezervare_nr_pasageri_barbati", "nr_pasageri_barbati", 0, 10),
    not_null("ck_rezervare_suma_totala", "suma_totala"),
    not_null("ck_rezervare_client_id", "client_id"),
    one_of("ck_zbor_anulat", "anulat", (0, 1)),
]

#: Declared sizes: string limits in UTF-8 bytes and integer limits in digits.
TYPE_LIMITS: dict[str, tuple[dict[str, int], dict[str, int]]] = {
    "airlines": ({"operator_id": 3, "nume": 50}, {}),
    "airports": ({"destinatie_id": 4, "oras": 60, "stat": 5}, {}),
    "travellers": ({"nume": 20, "prenume": 30, "email": 40, "numar_telefon": 30}, {}),
    "flights": (
        {"operator_id": 3, "aeronava_id": 7, "locatie_plecare_id": 4, "locatie_sosire_id": 4},
        {"durata": 4, "distanta": 4, "total_locuri": 4, "anulat": 1},
    ),
    "bookings": (
        {},
        {
            "nr_pasageri": 2,
            "nr_pasageri_femei": 2,
            "nr_pasageri_barbati": 2,
            "clasa_zbor_id": 2,
            "metoda_plata_id": 2,
            "suma_totala": 8,
        },
    ),
}


def source_rule_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per distinct (table_name, row_id, column_name) breaking a
    source rule; repeated feed deliveries give one row."""
    frames = []
    for name, (id_col, rules) in SOURCE_RULES.items():
        if name not in tables:
            continue
        broken = tables[name].select(
            F.col(id_col).cast("string").alias("row_id"),
            F.explode(
                F.array_compact(F.array(*[F.when(r.broken(), F.lit(r.column)) for r in rules]))
            ).alias("column_name"),
        )
        frames.append(broken.select(F.lit(name).alias("table_name"), "row_id", "column_name"))
    return reduce(DataFrame.unionByName, frames).distinct()


def warehouse_rule_split(bookings: DataFrame, flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bookings joined to their flights, split into (valid, quarantined with
    an ``errors`` array of constraint names)."""
    joined = bookings.join(flights.select("zbor_id", "anulat"), "zbor_id", "inner")
    return split_valid(joined, WAREHOUSE_RULES)


def warehouse_rule_violations(bookings: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per (rezervare_id, constraint_name) broken."""
    _, quarantined = warehouse_rule_split(bookings, flights)
    return quarantined.select("rezervare_id", F.explode("errors").alias("constraint_name"))


def type_limit_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values beyond declared digits and string lengths."""
    frames = []
    for name, (strings, integers) in TYPE_LIMITS.items():
        df = tables[name]
        frames.append(
            limit_violations(df, df.columns[0], strings, integers).select(
                F.lit(name).alias("table_name"), "row_id", "column_name"
            )
        )
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL or repeated primary key values per table (feed deliveries count as rows)."""
    frames = []
    for name, key in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        frames.append(
            key_violations(tables[name], [key]).select(
                F.lit(name).alias("table_name"),
                F.col(key).cast("string").alias("key_value"),
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, frames)


@dataclass(frozen=True)
class ForeignKeyConstraint:
    name: str
    column: str
    parent_table: str
    parent_key: str
    parent_constraint: str
    mode: str


#: Foreign keys of the booking fact.
FACT_FOREIGN_KEYS = [
    ForeignKeyConstraint("fk_rezervare_locatie_plecare", "locatie_plecare_id", "airports", "destinatie_id", "pk_destinatie", "ENABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_locatie_sosire", "locatie_sosire_id", "airports", "destinatie_id", "pk_destinatie", "ENABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_operator_id", "operator_id", "airlines", "operator_id", "pk_operator_zbor", "ENABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_zbor_id", "zbor_id", "flights", "zbor_id", "pk_zbor", "ENABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_clasa_id", "clasa_zbor_id", "cabin_classes", "clasa_zbor_id", "pk_clasa_zbor", "ENABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_metoda_plata", "metoda_plata_id", "payment_methods", "metoda_plata_id", "pk_metoda_plata", "ENABLE NOVALIDATE"),
]
#: Foreign keys of the fact's time keys to the calendar.
TIME_FOREIGN_KEYS = [
    ForeignKeyConstraint("fk_rezervare_data_rezervare", "data_rezervare_id", "timp", "timp_id", "pk_timp", "RELY DISABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_data_plecare", "data_plecare_id", "timp", "timp_id", "pk_timp", "RELY DISABLE NOVALIDATE"),
    ForeignKeyConstraint("fk_rezervare_data_sosire", "data_sosire_id", "timp", "timp_id", "pk_timp", "RELY DISABLE NOVALIDATE"),
]
#: Primary keys of the warehouse: (name, table, key columns, mode).
WAREHOUSE_PRIMARY_KEYS = [
    ("pk_rezervare", "rezervare", FACT_KEY, "DISABLE VALIDATE"),
    ("pk_destinatie", "airports", ["destinatie_id"], "ENABLE VALIDATE"),
    ("pk_operator_zbor", "airlines", ["operator_id"], "ENABLE VALIDATE"),
    ("pk_zbor", "flights", ["zbor_id"], "ENABLE VALIDATE"),
    ("pk_clasa_zbor", "cabin_classes", ["clasa_zbor_id"], "ENABLE VALIDATE"),
    ("pk_metoda_plata", "payment_methods", ["metoda_plata_id"], "ENABLE VALIDATE"),
    ("pk_timp", "timp", ["timp_id"], "RELY DISABLE NOVALIDATE"),
]


def foreign_key_orphans(
    fact: DataFrame, parents: dict[str, DataFrame], constraints: list[ForeignKeyConstraint]
) -> DataFrame:
    """One row per (constraint, orphan value) with the fact rows carrying it;
    all constraints in one pass over the fact."""
    checks = [(fk.name, fk.column, parents[fk.parent_table], fk.parent_key) for fk in constraints]
    return orphans_by_constraint(fact, checks).select(
        "constraint_name", F.col("value").alias("orphan_value"), "rows"
    )


def row_orphans(
    rows: DataFrame, parents: dict[str, DataFrame], constraints: list[ForeignKeyConstraint]
) -> DataFrame:
    """One row per (rezervare_id, constraint) for rows whose non-NULL foreign
    key has no parent.

    All keys are checked in one pass: each row lists its key values, and
    those among the parents' keys are taken out by one anti join.  Values
    compare as text, which is exact for ids and codes.
    """
    def value(name: str, column: Column) -> Column:
        return F.struct(F.lit(name).alias("constraint_name"), column.cast("string").alias("value"))

    listed = rows.select("rezervare_id", F.inline(F.array(*[value(fk.name, F.col(fk.column)) for fk in constraints])))
    keys = [parents[fk.parent_table].select(F.inline(F.array(value(fk.name, F.col(fk.parent_key))))) for fk in constraints]
    orphans = listed.filter(F.col("value").isNotNull()).join(
        reduce(DataFrame.unionByName, keys), ["constraint_name", "value"], "left_anti"
    )
    return orphans.select("rezervare_id", "constraint_name")


#: Which rows a constraint mode checks: (existing rows, newly added rows).
MODE_CHECKS: dict[str, tuple[bool, bool]] = {
    "ENABLE VALIDATE": (True, True),
    "ENABLE NOVALIDATE": (False, True),
    "DISABLE VALIDATE": (True, False),
    "DISABLE NOVALIDATE": (False, False),
    "RELY DISABLE NOVALIDATE": (False, False),
}


def enforce_foreign_keys(
    history: DataFrame | None,
    new_rows: DataFrame,
    parents: dict[str, DataFrame],
    constraints: list[ForeignKeyConstraint],
) -> DataFrame:
    """Foreign keys checked on the rows their mode covers, one row per
    (rezervare_id, constraint_name) broken.  Rows a mode leaves unchecked are
    never read."""
    frames = []
    for rows, age in ((history, 0), (new_rows, 1)):
        checked = [fk for fk in constraints if MODE_CHECKS[fk.mode][age]]
        if rows is not None and checked:
            frames.append(row_orphans(rows, parents, checked))
    if not frames:
        spark = new_rows.sparkSession
        return spark.createDataFrame([], "rezervare_id bigint, constraint_name string")
    return reduce(DataFrame.unionByName, frames)


def time_orphans(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Fact time keys missing from ``calendar``: (constraint, orphan_time, rows),
    the three keys in one pass over the fact."""
    checks = [(fk.name, fk.column, calendar, "timp_id") for fk in TIME_FOREIGN_KEYS]
    return orphans_by_constraint(fact, checks, value_type="timestamp_ntz").select(
        "constraint_name", F.col("value").alias("orphan_time"), "rows"
    )


def constraint_report(
    fact: DataFrame, calendar: DataFrame, tables: dict[str, DataFrame]
) -> DataFrame:
    """Every warehouse key constraint with its type, parent, mode and the
    number of rows violating it (whatever the mode)."""
    all_tables = {**tables, "rezervare": fact, "timp": calendar}
    frames = []
    for name, table, key, mode in WAREHOUSE_PRIMARY_KEYS:
        rows = deal_by_key(fact, key, fact.count()) if table == "rezervare" else all_tables[table]
        v = key_violations(rows, key).agg(F.sum("rows").alias("violations"))
        frames.append(v.select(F.lit(name).alias("constraint_name"), "violations"))
    fks = FACT_FOREIGN_KEYS + TIME_FOREIGN_KEYS

    def checks(group):
        return [(fk.name, fk.column, all_tables[fk.parent_table], fk.parent_key) for fk in group]

    # codes and ids compare as text; time keys keep their type (no per-row casts)
    orphan_rows = (
        orphans_by_constraint(fact, checks(FACT_FOREIGN_KEYS)).select("constraint_name", "rows")
        .unionByName(
            orphans_by_constraint(fact, checks(TIME_FOREIGN_KEYS), value_type="timestamp_ntz").select(
                "constraint_name", "rows"
            )
        )
        .groupBy("constraint_name")
        .agg(F.sum("rows").alias("violations"))
    )
    measured = reduce(DataFrame.unionByName, frames).unionByName(orphan_rows)
    spark = fact.sparkSession
    meta = spark.createDataFrame(
        [(n, "P", None, m) for n, _, _, m in WAREHOUSE_PRIMARY_KEYS]
        + [(fk.name, "R", fk.parent_constraint, fk.mode) for fk in fks],
        "constraint_name string, constraint_type string, parent string, mode string",
    )
    return meta.join(measured, "constraint_name", "left").select(
        "constraint_name",
        "constraint_type",
        "parent",
        "mode",
        F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
    )


# Calendar hierarchy.

TIME_LEVELS = [Level("timp", ("timp_id",)), Level("luna", ("luna",)), Level("an", ("an",))]
TIME_LEVELS_YEAR_MONTH = [
    Level("timp", ("timp_id",)),
    Level("month", ("an", "luna")),
    Level("an", ("an",)),
]
TIME_ATTRIBUTES = {"timp": ("zi_saptamana", "zi_luna", "zi_an")}


def time_hierarchy_violations(calendar: DataFrame) -> DataFrame:
    """Calendar rows offending minute -> month number -> year."""
    return hierarchy_violations(
        calendar,
        TIME_LEVELS,
        TIME_ATTRIBUTES,
        rule_names={"timp_luna": "timp_luna", "luna_an": "luna_an"},
        carry=("timp_id", "luna", "an"),
    )


def time_hierarchy_violations_year_month(calendar: DataFrame) -> DataFrame:
    """Calendar rows offending minute -> (year, month) -> year."""
    return hierarchy_violations(
        calendar,
        TIME_LEVELS_YEAR_MONTH,
        TIME_ATTRIBUTES,
        rule_names={"timp_month": "timp_month", "month_an": "month_year"},
        carry=("timp_id", "luna", "an"),
    )


def hierarchy_exception_count(calendar: DataFrame, violations: DataFrame) -> DataFrame:
    """Number of calendar rows flagged by a validation, each row once."""
    flagged = violations.select("timp_id").filter(F.col("timp_id").isNotNull()).distinct()
    rows = calendar.join(flagged, "timp_id", "left_semi").unionByName(
        calendar.filter(F.col("timp_id").isNull())
    )
    return rows.agg(F.count(F.lit(1)).cast("long").alias("exceptions"))


# Jobs over a source folder.


def _source_tables(spark: SparkSession, sf_dir: str, names) -> dict[str, DataFrame]:
    src = read_sources(spark, sf_dir)
    return {name: src[name] for name in names}


def full_load_calendar(spark: SparkSession, fact: DataFrame) -> DataFrame:
    bulk, extra = warehouse_calendar(spark, fact)
    return bulk.unionByName(extra)


def check_source_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source and feed rows breaking the source NOT NULL and CHECK rules."""
    return source_rule_violations(_source_tables(spark, sf_dir, SOURCE_RULES))


def check_warehouse_rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bookings on existing flights breaking the warehouse CHECK constraints.

    Both halves are written: the valid bookings, and the quarantined ones
    with the names of the constraints they break, from which the report is read.
    """
    src = read_sources(spark, sf_dir)
    out = run_dir(spark, "warehouse-rules")
    halves = dict(zip(("valid", "quarantined"), warehouse_rule_split(src.bookings, src.flights)))
    written = write_tables({name: (rows, f"{out}/{name}") for name, rows in halves.items()})
    return written["quarantined"].select("rezervare_id", F.explode("errors").alias("constraint_name"))


def conform_source_types_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source values beyond their declared digits or string lengths.

    Offending rows are written, whole, to a quarantine table per source
    table; the report is read from the quarantine.
    """
    tables = _source_tables(spark, sf_dir, TYPE_LIMITS)
    out = run_dir(spark, "conform")
    frames = []
    for name, (strings, integers) in TYPE_LIMITS.items():
        df = tables[name]
        quarantined = write_table(limit_quarantine(df, strings, integers), f"{out}/quarantine/{name}")
        frames.append(
            quarantined.select(
                F.lit(name).alias("table_name"),
                F.col(df.columns[0]).cast("string").alias("row_id"),
                F.explode("errors").alias("column_name"),
            )
        )
    return reduce(DataFrame.unionByName, frames)


def check_primary_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """NULL or repeated primary keys in the source tables and feeds."""
    return primary_key_violations(_source_tables(spark, sf_dir, PRIMARY_KEYS))


def check_fact_key_duplicates_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact composite-key values with a NULL or shared by several rows.

    Rows of one key have one flight, so bookings and flights dealt by flight
    are joined and grouped where they are.
    """
    src = read_sources(spark, sf_dir)
    rows = src.bookings.count()
    bookings, flights = (deal_by_key(table, ["zbor_id"], rows) for table in (src.bookings, src.flights))
    return key_violations(booking_fact(bookings, flights), FACT_KEY)


def _written_fact(spark: SparkSession, sf_dir: str, job: str) -> DataFrame:
    """Build the fact once and write it, for jobs that read it several times."""
    src = read_sources(spark, sf_dir)
    return write_table(booking_fact(src.bookings, src.flights), f"{run_dir(spark, job)}/rezervare")


def check_foreign_keys_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact foreign-key values without a parent row."""
    src = read_sources(spark, sf_dir)
    fact = booking_fact(src.bookings, src.flights)
    parents = {n: src[n] for n in ("airports", "airlines", "flights", "cabin_classes", "payment_methods")}
    return foreign_key_orphans(fact, parents, FACT_FOREIGN_KEYS)


def check_time_orphans_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fact time keys the bulk 2015 calendar lacks."""
    src = read_sources(spark, sf_dir)
    fact = booking_fact(src.bookings, src.flights)
    return time_orphans(fact, year_calendar(spark, CALENDAR_YEAR))


def constraint_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Warehouse key constraints with mode and measured violations after a full load."""
    src = read_sources(spark, sf_dir)
    out = run_dir(spark, "constraint-report")
    fact = write_table(booking_fact(src.bookings, src.flights), f"{out}/rezervare")
    calendar = write_table(full_load_calendar(spark, fact), f"{out}/timp")
    tables = {n: src[n] for n in ("airports", "airlines", "flights", "cabin_classes", "payment_methods")}
    return constraint_report(fact, calendar, tables)


def enforce_novalidate_constraints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ENABLE NOVALIDATE foreign keys checked on new (feed) fact rows only."""
    src = read_sources(spark, sf_dir)
    flights = distinct_flights(src.flights, src.flight_feed)
    feed = first_delivery(src.booking_feed, "rezervare_id", ["received_at", "batch_id"]).select(
        *BOOKINGS.fieldNames()
    )
    new_rows = booking_fact(feed, flights, keep_booking_id=True)
    history = booking_fact(src.bookings, src.flights, keep_booking_id=True)
    parents = {n: src[n] for n in ("airports", "airlines", "cabin_classes", "payment_methods")}
    checked = [fk for fk in FACT_FOREIGN_KEYS if fk.mode == "ENABLE NOVALIDATE" and fk.parent_table != "flights"]
    return enforce_foreign_keys(history, new_rows, parents, checked)


def _full_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The full-load calendar, written once: the validations read it several times."""
    src = read_sources(spark, sf_dir)
    calendar = full_load_calendar(spark, booking_fact(src.bookings, src.flights).select(*TIME_KEYS))
    return write_table(calendar, f"{run_dir(spark, 'calendar')}/timp")


def validate_time_hierarchy_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows offending minute -> month number -> year, per rule."""
    return time_hierarchy_violations(_full_calendar(spark, sf_dir))


def validate_time_hierarchy_year_month_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows offending minute -> (year, month) -> year, per rule."""
    return time_hierarchy_violations_year_month(_full_calendar(spark, sf_dir))


def count_hierarchy_exceptions_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calendar rows flagged by the minute -> month number -> year validation."""
    calendar = _full_calendar(spark, sf_dir)
    return hierarchy_exception_count(calendar, time_hierarchy_violations(calendar))



# Reference SQL (DuckDB over the source tables); tests compare the jobs with it.

CHECK_SOURCE_RULES_SQL = """
SELECT DISTINCT table_name, row_id, column_name FROM (
    SELECT 'travellers' AS table_name, client_id::VARCHAR AS row_id, 'nume' AS column_name
    FROM travellers WHERE nume IS NULL
    UNION ALL SELECT 'travellers', client_id::VARCHAR, 'prenume' FROM travellers WHERE prenume IS NULL
    UNION ALL SELECT 'travellers', client_id::VARCHAR, 'email' FROM travellers WHERE email IS NULL
    UNION ALL SELECT 'travellers', client_id::VARCHAR, 'numar_telefon' FROM travellers WHERE numar_telefon IS NULL
    UNION ALL SELECT 'airports', destinatie_id, 'oras' FROM airports WHERE oras IS NULL
    UNION ALL SELECT 'airports', destinatie_id, 'stat' FROM airports WHERE stat IS NULL
""" + "".join(
    f"""    UNION ALL SELECT '{t}', zbor_id::VARCHAR, '{c}' FROM {t} WHERE {c} IS NULL
"""
    for t in ("flights", "flight_feed")
    for c in ("durata", "distanta", "total_locuri", "data_plecare", "data_sosire")
) + "".join(
    f"""    UNION ALL SELECT '{t}', zbor_id::VARCHAR, 'anulat' FROM {t} WHERE anulat NOT IN (0, 1)
"""
    for t in ("flights", "flight_feed")
) + "".join(
    f"""    UNION ALL SELECT '{t}', rezervare_id::VARCHAR, 'nr_pasageri' FROM {t}
        WHERE nr_pasageri IS NULL OR nr_pasageri <= 0
    UNION ALL SELECT '{t}', rezervare_id::VARCHAR, 'nr_pasageri_femei' FROM {t}
        WHERE nr_pasageri_femei IS NULL OR nr_pasageri_femei < 0
    UNION ALL SELECT '{t}', rezervare_id::VARCHAR, 'nr_pasageri_barbati' FROM {t}
        WHERE nr_pasageri_barbati IS NULL OR nr_pasageri_barbati < 0
    UNION ALL SELECT '{t}', rezervare_id::VARCHAR, 'data_rezervare' FROM {t} WHERE data_rezervare IS NULL
    UNION ALL SELECT '{t}', rezervare_id::VARCHAR, 'suma_totala' FROM {t}
        WHERE suma_totala IS NULL OR suma_totala < 0
"""
    for t in ("bookings", "booking_feed")
) + ")"

CHECK_WAREHOUSE_RULES_SQL = """
WITH j AS (SELECT b.*, f.anulat FROM bookings b JOIN flights f ON b.zbor_id = f.zbor_id)
SELECT rezervare_id, 'ck_rezervare_nr_pasageri' AS constraint_name FROM j WHERE NOT (nr_pasageri BETWEEN 1 AND 10)
UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_femei' FROM j WHERE NOT (nr_pasageri_femei BETWEEN 0 AND 10)
UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_barbati' FROM j WHERE NOT (nr_pasageri_barbati BETWEEN 0 AND 10)
UNION ALL SELECT rezervare_id, 'ck_rezervare_suma_totala' FROM j WHERE suma_totala IS NULL
UNION ALL SELECT rezervare_id, 'ck_rezervare_client_id' FROM j WHERE client_id IS NULL
UNION ALL SELECT rezervare_id, 'ck_zbor_anulat' FROM j WHERE anulat NOT IN (0, 1)
"""


def _limit_sql(table: str, key: str, strings: dict, integers: dict) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, {key}::VARCHAR AS row_id, '{c}' AS column_name "
        f"FROM {table} WHERE strlen({c}) > {n}"
        for c, n in strings.items()
    ] + [
        f"SELECT '{table}', {key}::VARCHAR, '{c}' FROM {table} WHERE abs({c}::HUGEINT) >= {10**n}"
        for c, n in integers.items()
    ]
    return "\nUNION ALL ".join(parts)


CONFORM_SOURCE_TYPES_SQL = "\nUNION ALL ".join(
    _limit_sql(t, k, *TYPE_LIMITS[t])
    for t, k in (
        ("airlines", "operator_id"),
        ("airports", "destinatie_id"),
        ("travellers", "client_id"),
        ("flights", "zbor_id"),
        ("bookings", "rezervare_id"),
    )
)

CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, {k}::VARCHAR AS key_value, count(*)::BIGINT AS rows "
    f"FROM {t} GROUP BY {k} HAVING count(*) > 1 OR {k} IS NULL"
    for t, k in PRIMARY_KEYS.items()
)

CHECK_FACT_KEY_DUPLICATES_SQL = FACT_CTE_SQL + f"""
SELECT {", ".join(FACT_KEY)}, count(*)::BIGINT AS rows
FROM fact
GROUP BY {", ".join(FACT_KEY)}
HAVING count(*) > 1 OR {" OR ".join(f"{c} IS NULL" for c in FACT_KEY)}
"""

_PARENT_SQL = {
    "airports": "airports",
    "airlines": "airlines",
    "flights": "flights",
    "cabin_classes": "cabin_classes",
    "payment_methods": "payment_methods",
}


def _orphans_sql(fk: ForeignKeyConstraint, parent: str) -> str:
    return (
        f"SELECT '{fk.name}' AS constraint_name, {fk.column}::VARCHAR AS orphan_value, "
        f"count(*)::BIGINT AS rows FROM fact "
        f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
        f"(SELECT {fk.parent_key} FROM {parent} WHERE {fk.parent_key} IS NOT NULL) "
        f"GROUP BY {fk.column}"
    )


CHECK_FOREIGN_KEYS_SQL = FACT_CTE_SQL + "\nUNION ALL ".join(
    _orphans_sql(fk, _PARENT_SQL[fk.parent_table]) for fk in FACT_FOREIGN_KEYS
)

CHECK_TIME_ORPHANS_SQL = FACT_CTE_SQL + "\nUNION ALL ".join(
    f"SELECT '{fk.name}' AS constraint_name, {fk.column} AS orphan_time, count(*)::BIGINT AS rows "
    f"FROM fact WHERE {fk.column} IS NOT NULL AND NOT ({fk.column} >= TIMESTAMP '2015-01-01 00:00:00' "
    f"AND {fk.column} < TIMESTAMP '2016-01-01 00:00:00') GROUP BY {fk.column}"
    for fk in TIME_FOREIGN_KEYS
)

#: The full-load calendar (2015 plus other used minutes) as ``calendar``.
_FULL_CALENDAR_CTE_SQL = FACT_CTE_SQL + EXTRA_MINUTES_CTE_SQL + f"""
, calendar AS (
    {CALENDAR_2015_SQL}
    UNION ALL
    SELECT {CALENDAR_ATTRIBUTES_SQL} FROM extra_minutes
)
"""


def _pk_violations_sql(name: str, table: str, key: list, mode: str) -> str:
    cols = ", ".join(key)
    nulls = " OR ".join(f"{c} IS NULL" for c in key)
    return (
        f"SELECT '{name}' AS constraint_name, 'P' AS constraint_type, NULL::VARCHAR AS parent, "
        f"'{mode}' AS mode, coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {table} "
        f"GROUP BY {cols} HAVING count(*) > 1 OR {nulls})), 0)::BIGINT AS violations"
    )


def _fk_violations_sql(fk: ForeignKeyConstraint, parent: str) -> str:
    return (
        f"SELECT '{fk.name}', 'R', '{fk.parent_constraint}', '{fk.mode}', "
        f"(SELECT count(*) FROM fact WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
        f"(SELECT {fk.parent_key} FROM {parent} WHERE {fk.parent_key} IS NOT NULL))::BIGINT"
    )


_REPORT_TABLES_SQL = {**_PARENT_SQL, "rezervare": "fact", "timp": "calendar"}

CONSTRAINT_REPORT_SQL = _FULL_CALENDAR_CTE_SQL + "\nUNION ALL ".join(
    [_pk_violations_sql(n, _REPORT_TABLES_SQL[t], k, m) for n, t, k, m in WAREHOUSE_PRIMARY_KEYS]
    + [_fk_violations_sql(fk, _REPORT_TABLES_SQL[fk.parent_table]) for fk in FACT_FOREIGN_KEYS + TIME_FOREIGN_KEYS]
)

ENFORCE_NOVALIDATE_CONSTRAINTS_SQL = ALL_SOURCES_CTE_SQL + """
, new_rows AS (
    SELECT b.rezervare_id, f.locatie_plecare_id, f.locatie_sosire_id, f.operator_id,
           b.clasa_zbor_id, b.metoda_plata_id
    FROM feed_bookings b JOIN all_flights f ON b.zbor_id = f.zbor_id
    WHERE b.client_id IS NOT NULL AND b.nr_pasageri BETWEEN 1 AND 10
      AND b.nr_pasageri_femei BETWEEN 0 AND 10 AND b.nr_pasageri_barbati BETWEEN 0 AND 10
)
""" + "\nUNION ALL ".join(
    f"SELECT rezervare_id, '{fk.name}' AS constraint_name FROM new_rows "
    f"WHERE {fk.column} IS NOT NULL AND {fk.column} NOT IN "
    f"(SELECT {fk.parent_key} FROM {fk.parent_table} WHERE {fk.parent_key} IS NOT NULL)"
    for fk in FACT_FOREIGN_KEYS
    if fk.parent_table != "flights"
)

_TIME_ATTRIBUTE_RULE_SQL = """
    SELECT timp_id, luna, an, 'timp_attributes' FROM calendar WHERE timp_id IN (
        SELECT timp_id FROM calendar GROUP BY timp_id
        HAVING count(DISTINCT zi_saptamana) > 1 OR count(DISTINCT zi_luna) > 1 OR count(DISTINCT zi_an) > 1)
    UNION ALL
    SELECT timp_id, luna, an, 'null_level' FROM calendar WHERE timp_id IS NULL OR luna IS NULL OR an IS NULL
"""

_LUNA_AN_RULES_SQL = """
SELECT timp_id, luna, an, 'luna_an' AS rule FROM calendar WHERE luna IN (
    SELECT luna FROM calendar GROUP BY luna HAVING count(DISTINCT an) > 1)
UNION ALL
SELECT timp_id, luna, an, 'timp_luna' FROM calendar WHERE timp_id IN (
    SELECT timp_id FROM calendar GROUP BY timp_id HAVING count(DISTINCT luna) > 1)
UNION ALL
""" + _TIME_ATTRIBUTE_RULE_SQL

VALIDATE_TIME_HIERARCHY_SQL = _FULL_CALENDAR_CTE_SQL + _LUNA_AN_RULES_SQL

VALIDATE_TIME_HIERARCHY_YEAR_MONTH_SQL = _FULL_CALENDAR_CTE_SQL + """
, months AS (
    SELECT an, luna FROM calendar GROUP BY an, luna HAVING count(DISTINCT an) > 1
), minutes AS (
    SELECT timp_id FROM calendar GROUP BY timp_id
    HAVING count(DISTINCT an) > 1 OR count(DISTINCT luna) > 1
)
SELECT c.timp_id, c.luna, c.an, 'month_year' AS rule
FROM calendar c JOIN months m ON c.an = m.an AND c.luna = m.luna
UNION ALL
SELECT timp_id, luna, an, 'timp_month' FROM calendar WHERE timp_id IN (SELECT timp_id FROM minutes)
UNION ALL
""" + _TIME_ATTRIBUTE_RULE_SQL

COUNT_HIERARCHY_EXCEPTIONS_SQL = _FULL_CALENDAR_CTE_SQL + (
    ", flagged AS (" + _LUNA_AN_RULES_SQL + ")\n"
    "SELECT count(*)::BIGINT AS exceptions FROM calendar "
    "WHERE timp_id IN (SELECT timp_id FROM flagged) OR timp_id IS NULL"
)
