"""Readers for the source snapshot, the insert feeds and dimension files."""

from skyfold.sources.files import read_dimension_csv
from skyfold.sources.tables import (
    SchemaMismatch,
    read_feed_stream,
    read_source,
    read_sources,
    read_table,
    table_path,
)

__all__ = [
    "SchemaMismatch",
    "read_dimension_csv",
    "read_feed_stream",
    "read_source",
    "read_sources",
    "read_table",
    "table_path",
]
