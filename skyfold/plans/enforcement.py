"""Constraints of the booking fact, enforced in stages on old and new rows.

A constraint's mode says whether it holds for the rows that were loaded
before, for those that arrive, or for both.  Check rules come first, and only
rows that pass them reach the keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.functions.time import minute_key
from skyfold.operators.dedupe import first_delivery
from skyfold.operators.quality import Rule
from skyfold.plans.audits import (
    FACT_FOREIGN_KEYS,
    MODE_CHECKS,
    WAREHOUSE_RULES,
    ForeignKeyConstraint,
    row_orphans,
)
from skyfold.plans.warehouse import ALL_SOURCES_CTE_SQL, distinct_flights, flight_lookup
from skyfold.schemas import BOOKINGS, FACT_KEY
from skyfold.session import run_dir
from skyfold.sources.sinks import write_table
from skyfold.sources.tables import read_sources

#: Check rules on the booking itself, which hold for all rows.
CHECKS = {rule: "ENABLE VALIDATE" for rule in WAREHOUSE_RULES if rule.column != "anulat"}
PRIMARY_KEY = ("pk_rezervare", FACT_KEY, "DISABLE VALIDATE")


def _covers(mode: str) -> Column:
    """Whether a mode checks a row of this ``row_age``."""
    old, new = MODE_CHECKS[mode]
    return F.when(F.col("row_age") == "old", F.lit(old)).otherwise(F.lit(new))


def _broken_keys(rows: DataFrame, name: str, key: list[str]) -> DataFrame:
    """Rows with a NULL in the key, and those that share their key with another row.

    Keys are counted first, so a key that very many rows share is no burden,
    and only the few repeated ones are joined back.
    """
    no_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
    repeated = rows.filter(no_null).groupBy(*key).count().filter("count > 1").select(*key)
    broken = rows.filter(~no_null).unionByName(rows.filter(no_null).join(repeated, key, "left_semi"))
    return broken.select("rezervare_id", F.lit(name).alias("constraint_name"), "row_age")


def enforce_constraints(
    rows: DataFrame,
    parents: dict[str, DataFrame],
    work_dir: str,
    checks: dict[Rule, str] = CHECKS,
    primary_key: tuple[str, list[str], str] = PRIMARY_KEY,
    foreign_keys: list[ForeignKeyConstraint] = FACT_FOREIGN_KEYS,
) -> DataFrame:
    """``rezervare_id, constraint_name, row_age`` for each constraint that a row breaks under its mode.

    ``rows`` are fact rows with ``rezervare_id`` and ``row_age`` (``old`` or
    ``new``).  They are checked against the rules and written to
    ``work_dir`` once; the keys then read only what passed.
    """
    errors = F.array_compact(F.array(*[F.when(_covers(mode) & rule.broken(), F.lit(rule.name)) for rule, mode in checks.items()]))
    checked = write_table(rows.withColumn("errors", errors), f"{work_dir}/checked")
    passed = checked.filter(F.size("errors") == 0)
    name, key, mode = primary_key
    found = [
        checked.select("rezervare_id", F.explode("errors").alias("constraint_name"), "row_age"),
        _broken_keys(passed.filter(_covers(mode)), name, key),
    ]
    for number, age in enumerate(("old", "new")):
        held = [fk for fk in foreign_keys if MODE_CHECKS[fk.mode][number]]
        if held:
            orphans = row_orphans(passed.filter(F.col("row_age") == age), parents, held)
            found.append(orphans.withColumn("row_age", F.lit(age)))
    return reduce(DataFrame.unionByName, found).distinct()


def enforce_fact_constraints_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Constraints of the fact on snapshot rows (old) and rows that only the feeds have (new)."""
    src = read_sources(spark, sf_dir)
    new = first_delivery(src.booking_feed, "rezervare_id", ["received_at", "batch_id"]).select(*BOOKINGS.fieldNames())
    new = new.join(src.bookings.select("rezervare_id"), "rezervare_id", "left_anti")

    def fact_rows(bookings: DataFrame, flights: DataFrame, age: str) -> DataFrame:
        booked = bookings.withColumns({"data_rezervare_id": minute_key("data_rezervare"), "row_age": F.lit(age)})
        return booked.join(flight_lookup(flights), "zbor_id")

    rows = fact_rows(src.bookings, src.flights, "old").unionByName(
        fact_rows(new, distinct_flights(src.flights, src.flight_feed), "new")
    )
    # a row has its flight by the join, so that key needs no check
    keys = [fk for fk in FACT_FOREIGN_KEYS if fk.parent_table != "flights"]
    parents = {fk.parent_table: src[fk.parent_table] for fk in keys}
    return enforce_constraints(rows, parents, run_dir(spark, "constraints"), foreign_keys=keys)


# Reference SQL (DuckDB over the source tables); tests compare the job with it.

_KEY = ", ".join(FACT_KEY)
_ROWS = """
    SELECT b.*, date_trunc('minute', b.data_rezervare) AS data_rezervare_id, date_trunc('minute', f.data_plecare) AS data_plecare_id,
           date_trunc('minute', f.data_sosire) AS data_sosire_id, f.operator_id, f.locatie_plecare_id, f.locatie_sosire_id
"""
ENFORCE_FACT_CONSTRAINTS_SQL = ALL_SOURCES_CTE_SQL + f"""
, facts AS (
    {_ROWS}, 'old' AS row_age FROM bookings b JOIN flights f USING (zbor_id)
    UNION ALL {_ROWS}, 'new' FROM new_bookings b JOIN all_flights f USING (zbor_id)
), broken AS (
    SELECT rezervare_id, 'ck_rezervare_nr_pasageri' AS constraint_name, row_age FROM facts WHERE nr_pasageri NOT BETWEEN 1 AND 10
    UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_femei', row_age FROM facts WHERE nr_pasageri_femei NOT BETWEEN 0 AND 10
    UNION ALL SELECT rezervare_id, 'ck_rezervare_nr_pasageri_barbati', row_age FROM facts WHERE nr_pasageri_barbati NOT BETWEEN 0 AND 10
    UNION ALL SELECT rezervare_id, 'ck_rezervare_suma_totala', row_age FROM facts WHERE suma_totala IS NULL
    UNION ALL SELECT rezervare_id, 'ck_rezervare_client_id', row_age FROM facts WHERE client_id IS NULL
), passed AS (SELECT * FROM facts WHERE rezervare_id NOT IN (SELECT rezervare_id FROM broken))
SELECT DISTINCT * FROM broken
UNION SELECT rezervare_id, 'pk_rezervare', row_age
    FROM (SELECT *, count(*) OVER (PARTITION BY {_KEY}) AS n FROM passed WHERE row_age = 'old')
    WHERE n > 1 OR {" OR ".join(f"{c} IS NULL" for c in FACT_KEY)}
""" + "".join(
    f"UNION SELECT rezervare_id, '{fk.name}', row_age FROM passed WHERE row_age = 'new' AND {fk.column} IS NOT NULL "
    f"AND {fk.column} NOT IN (SELECT {fk.parent_key} FROM {fk.parent_table})\n"
    for fk in FACT_FOREIGN_KEYS if fk.parent_table != "flights"
)
