"""Strict, typed reads of the source tables and insert feeds.

Each table lives as ``<base_dir>/<name>.parquet`` (a file or a folder of
part files).  Reads use the declared schema; a stored column whose type
differs from the declared one fails the read instead of being converted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyfold.schemas import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _check_stored_schema(stored: StructType, declared: StructType, where: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"{field.name} is stored as {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, failing on any type change.

    The stored schema comes from the footers of all part files (no data is
    scanned), so one file that stores another type fails the read too.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaMismatch(f"{path}: its part files store different types") from error
    _check_stored_schema(stored, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_source(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one source table or feed by name with its declared schema."""
    return read_table(spark, table_path(base_dir, name), ALL_SCHEMAS[name])


class Sources:
    """Lazy access to the named tables of one source folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replaced(self, tables: dict[str, DataFrame]) -> Sources:
        """The same tables but for those given."""
        out = Sources(self.spark, self.base_dir)
        out._cache = {**self._cache, **tables}
        return out


def read_sources(spark: SparkSession, base_dir: str) -> Sources:
    return Sources(spark, base_dir)


def read_feed_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an insert feed as a stream with its declared schema.

    ``source_dir`` is the folder new feed files land in; only files named
    ``<name>*.parquet``, and part files in folders of such a name, are picked
    up, so a feed may share a folder with other tables.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table lies at ``path``; any other trouble in reading it is an error."""
    try:
        spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
