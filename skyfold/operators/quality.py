"""Data-quality operators: row rules, type limits, keys and hierarchies.

Declarative constraints become jobs that return the violating rows, so they
can be checked on history, on new rows, on both or on neither.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfold.functions.numeric import digits_exceed


@dataclass(frozen=True)
class Rule:
    """A named row rule.  ``predicate`` builds the condition a row must meet.

    As with SQL check constraints, a rule whose condition is UNKNOWN (NULL)
    passes unless ``null_passes`` is False (a filter such as "kept only if
    the value is 1-10" rejects NULL); ``not_null`` rules test for NULL
    explicitly.
    """

    name: str
    column: str
    predicate: Callable[[], Column]
    null_passes: bool = True

    def broken(self) -> Column:
        return ~F.coalesce(self.predicate(), F.lit(self.null_passes))


def not_null(name: str, column: str) -> Rule:
    return Rule(name, column, lambda: F.col(column).isNotNull())


def between(name: str, column: str, low: int, high: int, null_passes: bool = True) -> Rule:
    return Rule(name, column, lambda: F.col(column).between(low, high), null_passes)


def at_least(name: str, column: str, low: int) -> Rule:
    return Rule(name, column, lambda: F.col(column) >= low)


def greater_than(name: str, column: str, low: int) -> Rule:
    return Rule(name, column, lambda: F.col(column) > low)


def one_of(name: str, column: str, values: Sequence[object]) -> Rule:
    return Rule(name, column, lambda: F.col(column).isin(*values))


def passes(rules: Sequence[Rule]) -> Column:
    """True for rows that break none of ``rules``."""
    return reduce(lambda a, b: a & b, [~r.broken() for r in rules], F.lit(True))


def broken_rules(rules: Sequence[Rule], attr: str = "name") -> Column:
    """Array of the names (or columns) of the rules a row breaks."""
    return F.array_compact(
        F.array(*[F.when(r.broken(), F.lit(getattr(r, attr))) for r in rules])
    )


def check_rows(df: DataFrame, rules: Sequence[Rule], id_col: Column | str) -> DataFrame:
    """One row per (row id, broken rule name); a single pass over ``df``."""
    idc = F.col(id_col) if isinstance(id_col, str) else id_col
    return df.select(
        idc.alias("row_id"), F.explode(broken_rules(rules)).alias("rule")
    )


def split_valid(df: DataFrame, rules: Sequence[Rule]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with an ``errors`` array of rule names)."""
    tagged = df.withColumn("errors", broken_rules(rules))
    valid = tagged.filter(F.size("errors") == 0).drop("errors")
    quarantined = tagged.filter(F.size("errors") > 0)
    return valid, quarantined


# Declared type limits.


def limit_violations(
    df: DataFrame,
    id_col: str,
    string_bytes: dict[str, int],
    integer_digits: dict[str, int],
) -> DataFrame:
    """One row per (row id, column) whose value breaks its declared limit.

    Strings are measured in UTF-8 bytes as stored; integers by the digits of
    their absolute value.  NULL passes.
    """
    checks = [
        F.when(F.octet_length(F.col(c)) > n, F.lit(c)) for c, n in string_bytes.items()
    ] + [F.when(digits_exceed(F.col(c), n), F.lit(c)) for c, n in integer_digits.items()]
    return df.select(
        F.col(id_col).cast("string").alias("row_id"),
        F.explode(F.array_compact(F.array(*checks))).alias("column_name"),
    )


def limit_quarantine(
    df: DataFrame, string_bytes: dict[str, int], integer_digits: dict[str, int]
) -> DataFrame:
    """Rows with a value beyond its declared limit, whole, with an ``errors``
    array naming the offending columns."""
    checks = [
        F.when(F.octet_length(F.col(c)) > n, F.lit(c)) for c, n in string_bytes.items()
    ] + [F.when(digits_exceed(F.col(c), n), F.lit(c)) for c, n in integer_digits.items()]
    return df.withColumn("errors", F.array_compact(F.array(*checks))).filter(F.size("errors") > 0)


# Keys.


#: A task that looks for repeated keys holds each key, so it gets about this many rows at most.
ROWS_PER_TASK = 250_000


def deal_by_key(df: DataFrame, key: Sequence[str], rows: int) -> DataFrame:
    """Deal rows by ``key`` to a number of tasks that grows with ``rows``, so that the memory of one does not."""
    tasks = -(-rows // ROWS_PER_TASK)
    return df.repartition(tasks, *key) if tasks > 1 else df


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values that contain a NULL or are carried by more than one row.

    Returns the key columns and ``rows``.  NULLs group together.  The count is
    a hash aggregate with map-side combine, so a hot key costs one row per
    task before the shuffle.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key])
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter((F.col("rows") > 1) | any_null)
    )


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Non-NULL values of ``child.column`` with no ``parent`` row, with ``rows``.

    The child is reduced to its distinct values before the anti join, so the
    join sees one row per value however many rows carry it.
    """
    values = (
        child.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = parent.select(F.col(parent_key).alias(column)).filter(F.col(column).isNotNull())
    return values.join(keys, column, "left_anti")


def orphans_by_constraint(
    child: DataFrame,
    checks: Sequence[tuple[str, str, DataFrame, str]],
    value_type: str = "string",
) -> DataFrame:
    """Orphans of several foreign keys of one table in a single pass.

    ``checks`` holds (constraint name, child column, parent, parent key).
    The child is unpivoted to (constraint_name, value) pairs and counted
    once - one scan and one map-side-combined aggregate for all keys - and
    the counts are anti-joined with the parents' keys tagged the same way.
    Values are compared as ``value_type`` (exact for integers and codes).
    Returns constraint_name, value, rows.
    """
    pairs = child.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("constraint_name"), F.col(col).cast(value_type).alias("value"))
                    for name, col, _, _ in checks
                ]
            )
        ).alias("p")
    ).select("p.constraint_name", "p.value")
    counts = (
        pairs.filter(F.col("value").isNotNull())
        .groupBy("constraint_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    keys = reduce(
        DataFrame.unionByName,
        [
            parent.select(F.lit(name).alias("constraint_name"), F.col(key).cast(value_type).alias("value"))
            for name, _, parent, key in checks
        ],
    ).filter(F.col("value").isNotNull())
    return counts.join(keys, ["constraint_name", "value"], "left_anti")


# Hierarchies.


@dataclass(frozen=True)
class Level:
    """A hierarchy level: a name and the columns that identify its members."""

    name: str
    columns: tuple[str, ...]


def _distinct_gt_one(columns: Sequence[str]) -> Column:
    """More than one distinct non-NULL value of ``columns`` within a group.

    Computed as min != max, which needs no distinct aggregate.
    """
    value = F.struct(*columns) if len(columns) > 1 else F.col(columns[0])
    return F.min(value) != F.max(value)


def hierarchy_violations(
    df: DataFrame,
    levels: Sequence[Level],
    attributes: dict[str, Sequence[str]] | None = None,
    rule_names: dict[str, str] | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Rows of ``df`` that offend a hierarchy, one per (row, rule).

    ``levels`` run from child to parent.  For each adjacent pair, a child
    member with more than one parent offends with all its rows (rule
    ``<child>_<parent>`` unless renamed).  ``attributes`` maps a level to
    columns it must determine (rule ``<level>_attributes``).  Rows with a
    NULL in any level column offend ``null_level``.  ``carry`` columns are
    returned with the rule.
    """
    names = rule_names or {}
    out_cols = list(dict.fromkeys([*carry]))
    parts: list[DataFrame] = []
    for child, parent in zip(levels, levels[1:]):
        rule = names.get(f"{child.name}_{parent.name}", f"{child.name}_{parent.name}")
        bad = (
            df.groupBy(*child.columns)
            .agg(_distinct_gt_one(parent.columns).alias("_bad"))
            .filter("_bad")
            .drop("_bad")
        )
        parts.append(
            df.join(bad, list(child.columns), "left_semi").select(
                *out_cols, F.lit(rule).alias("rule")
            )
        )
    for level_name, cols in (attributes or {}).items():
        level = next(lv for lv in levels if lv.name == level_name)
        rule = names.get(f"{level_name}_attributes", f"{level_name}_attributes")
        cond = reduce(lambda a, b: a | b, [_distinct_gt_one([c]) for c in cols])
        bad = df.groupBy(*level.columns).agg(cond.alias("_bad")).filter("_bad").drop("_bad")
        parts.append(
            df.join(bad, list(level.columns), "left_semi").select(
                *out_cols, F.lit(rule).alias("rule")
            )
        )
    level_cols = list(dict.fromkeys(c for lv in levels for c in lv.columns))
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in level_cols])
    parts.append(
        df.filter(any_null).select(*out_cols, F.lit(names.get("null_level", "null_level")).alias("rule"))
    )
    return reduce(DataFrame.unionByName, parts)
