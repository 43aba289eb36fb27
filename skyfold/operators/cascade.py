"""Cascading deletes over declared foreign keys.

Plain Parquet has no ``DELETE``: a delete is computed as the removed rows
(reported) and the remaining rows (written back as a new copy).  Each level
of the cascade splits the child with semi and anti joins on the removed
parent keys; a NULL foreign key never matches, so such rows always remain.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ForeignKey:
    """Each of ``child.columns`` references ``parent.parent_key``
    (ON DELETE CASCADE); a child row goes if any of them matches."""

    parent: str
    parent_key: str
    child: str
    columns: tuple[str, ...]


@dataclass
class CascadeResult:
    removed: dict[str, DataFrame]
    remaining: dict[str, DataFrame]


def _split(child: DataFrame, columns: tuple[str, ...], keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows referencing a key through any column, rows referencing none).

    Removed rows are the disjoint union over columns i of "no match on the
    columns before i, match on column i", so a row matching through two
    columns is removed once and no row-level de-duplication is needed.
    """
    removed = None
    survivors = child
    for column in columns:
        hit = survivors.join(keys, survivors[column] == keys["_k"], "left_semi")
        removed = hit if removed is None else removed.unionByName(hit)
        survivors = survivors.join(keys, survivors[column] == keys["_k"], "left_anti")
    return removed, survivors


def cascade_delete(
    tables: dict[str, DataFrame],
    root: str,
    root_filter: Column,
    foreign_keys: list[ForeignKey],
) -> CascadeResult:
    """Delete the ``root`` rows matching ``root_filter`` and cascade.

    ``foreign_keys`` are followed breadth-first from the root.  Returns the
    removed and the remaining rows of every table touched; untouched tables
    remain as they are.
    """
    removed = {root: tables[root].filter(root_filter)}
    remaining = {**tables, root: tables[root].filter(~F.coalesce(root_filter, F.lit(False)))}
    frontier = [root]
    while frontier:
        parent = frontier.pop(0)
        for fk in foreign_keys:
            if fk.parent != parent:
                continue
            keys = (
                removed[parent]
                .select(F.col(fk.parent_key).alias("_k"))
                .filter(F.col("_k").isNotNull())
                .distinct()
            )
            gone, kept = _split(remaining[fk.child], fk.columns, keys)
            removed[fk.child] = gone if fk.child not in removed else removed[fk.child].unionByName(gone)
            remaining[fk.child] = kept
            frontier.append(fk.child)
    return CascadeResult(removed, remaining)
