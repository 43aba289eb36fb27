"""Reads and intermediate tables shared by the text operators."""

from __future__ import annotations

import ctypes
import sys
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import skyfold
from skyfold.session import run_dir
from skyfold.sources.tables import table_path

#: A word: a run of characters other than blank, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09\x0A\x0B\x0C\x0D]+"


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table of a folder, read by Spark from any storage."""
    return spark.read.parquet(table_path(source_dir, "documents"))


def drawn_texts(rows: DataFrame, share: Column) -> DataFrame:
    """Distinct rows of about this share of all different texts.

    Which texts are drawn depends on them alone, and copies count once, so a
    text that makes up much of a table does not enlarge the sample.
    """
    return rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000 < share).distinct()


_STORED: list[str] = []


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    This cuts the lineage: work above it is not repeated, and a lost
    executor costs only its own tasks.
    """
    path = run_dir(df.sparkSession, job)
    _STORED.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_stored() -> None:
    """Let the tables that ``stored`` has written so far stay, whoever reads them."""
    _STORED.clear()


def remove_stored(spark: SparkSession) -> None:
    """Remove the tables that ``stored`` has written since the last call of this or of ``keep_stored``.

    For jobs of several stages: once a stage's result is written, nothing
    reads its intermediate tables any more.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _STORED:
        path = jvm.org.apache.hadoop.fs.Path(_STORED.pop())
        path.getFileSystem(conf).delete(path, True)


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Batches a few rows at a time, so that what a task makes of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _give_back_memory() -> None:
    """Return memory that this process has freed to the system, for the others on its machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
    if trim:
        trim(0)


_SENT_TO: set[str] = set()


def map_batches(df: DataFrame, function: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package sent to the executors once an application.

    The function may then come from a module that is not installed there.
    Workers outlive their tasks, so each gives back the memory of its batches
    at the end.
    """

    def released(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            _give_back_memory()

    context = df.sparkSession.sparkContext
    if context.applicationId not in _SENT_TO:
        root = Path(skyfold.__file__).parent
        archive = Path(tempfile.mkdtemp(prefix="skyfold-package-")) / "skyfold.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for file in sorted(root.rglob("*.py")):
                out.write(file, file.relative_to(root.parent))
        context.addPyFile(str(archive))
        _SENT_TO.add(context.applicationId)
    return df.mapInArrow(released, schema)
