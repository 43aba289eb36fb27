"""Dimension files shipped as headed, comma-separated text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_dimension_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed, comma-separated dimension file with a declared schema.

    Fields are taken exactly as written (no trimming; case and Unicode kept).
    Quotes follow RFC 4180: a field is quoted when it holds a comma, quote or
    line break, and a quote inside it is doubled.  Lines with the wrong
    number of fields or with an empty field are dropped.
    """
    df = (
        spark.read.option("header", "true")
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "DROPMALFORMED")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    filled = reduce(
        lambda a, b: a & b,
        [F.col(c).isNotNull() & (F.length(F.col(c)) > 0) for c in schema.fieldNames()],
    )
    return df.filter(filled)
