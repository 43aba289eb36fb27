"""Prepare a document collection for training a language model.

Each stage takes the documents its predecessor kept, written as Parquet and
read again, and returns documents with the same columns; the last one
returns packed sequences.  A stage starts by removing the intermediate tables
of the one before, whose result is written by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfold.llm import mixing, near_duplicates, packing, quality_rules, repeated_text
from skyfold.llm.sources import keep_stored, read_documents, remove_stored
from skyfold.session import run_dir


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    keep_stored()
    return quality_rules.keep_good_documents(docs)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    remove_stored(spark)
    return near_duplicates.keep_one_of_each(docs)


def repeated_text_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand in an earlier document."""
    remove_stored(spark)
    return repeated_text.keep_new_text(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until each source has its target share."""
    remove_stored(spark)
    return mixing.keep_mixed_documents(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    remove_stored(spark)
    return packing.pack_documents(packing.encode_documents(docs))


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("repeated text", repeated_text_stage),
    ("source mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents of a folder; returns the packed pieces."""
    docs = read_documents(spark, sf_dir)
    base = run_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
