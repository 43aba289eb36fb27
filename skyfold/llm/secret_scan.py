"""Scan every version of a set of texts for secrets, each content only once.

A version's content is addressed by its SHA-256.  The ledger, a table that
runs add to, says which rules each content has been scanned with and what
they found.  A run scans only contents that are new, or known ones with the
rules that are new or changed, and then joins the findings back to every
version that holds the content.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.sources import map_batches, read_documents, stored
from skyfold.session import run_dir
from skyfold.sources.tables import table_exists


class Rule(NamedTuple):
    """Matches count if their last group, or the whole match without groups, has ``least`` characters."""

    name: str
    pattern: str
    least: int = 1
    any_case: bool = False

    @property
    def version(self) -> str:
        """Changes with what the rule finds."""
        return f"{self.name}-{zlib.crc32(repr(self).encode()):08x}"


#: Assignments to names of secrets, access key ids and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, True),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
#: Secrets that are known by their form.
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("repository_token", "gh[opsu]_[A-Za-z0-9]+", 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{8,4096}\.eyJ[A-Za-z0-9_-]{8,4096}\.[A-Za-z0-9_-]+"),
    Rule("url_password", r"://[^\s/:@]{1,256}:([^\s/:@]{1,256})@", 3),
)

_SPANS = "array<struct<rule string, start bigint, end bigint>>"
_LEDGER = f"blob string, rules array<string>, spans {_SPANS}"


def find_spans(text: str, rule: Rule) -> list[tuple[int, int]]:
    """Start and end, in code points, of the leftmost matches of a rule that do not overlap."""
    found = re.finditer(rule.pattern, text, re.ASCII | (re.IGNORECASE if rule.any_case else 0))
    return [m.span() for m in found if len(m[m.re.groups]) >= rule.least]


def _scan(rules: Sequence[Rule]):
    by_version = {rule.version: rule for rule in rules}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [
                [
                    {"rule": version, "start": start, "end": end}
                    for version in wanted for start, end in find_spans(text.as_py(), by_version[version])
                ]
                for text, wanted in zip(batch.column("text"), batch.column("rules").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("rules"), pa.array(spans, kind)], names=["blob", "rules", "spans"]
            )

    return scan


def scan_versions(
    versions: DataFrame, ledger: str, id_column: str = "doc_id", text_column: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """``doc_id, blob, spans`` of every version: ``spans`` has ``start, kind, end``, sorted; ``kind`` counts the rules from 1.

    New contents and rules are scanned and added to the table at ``ledger``.
    A null text is an empty one.  Repeated rows and equal texts are scanned
    once and each keep their row.
    """
    spark = versions.sparkSession
    texts = versions.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.sha2("text", 256))
    addressed = stored(texts.select("doc_id", "blob"), "addressed-versions")
    current = F.array(*[F.lit(rule.version) for rule in rules])

    unseen = addressed.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
    if table_exists(spark, ledger):
        known = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("known"))
        missing = F.array_except(current, F.coalesce("known", F.array().cast("array<string>")))
        unseen = unseen.join(known, "blob", "left").select("blob", "doc_id", missing.alias("rules")).filter("size(rules) > 0")
    else:
        unseen = unseen.select("blob", "doc_id", current.alias("rules"))
    first = unseen.select(F.col("blob").alias("new_blob"), F.col("doc_id").alias("new_id"), "rules")
    fresh = texts.join(first, F.col("doc_id").eqNullSafe(F.col("new_id")) & (F.col("blob") == F.col("new_blob")))
    map_batches(fresh.select("blob", "text", "rules"), _scan(rules), _LEDGER).write.mode("append").parquet(ledger)

    place = F.array_position(current, F.col("span.rule")).cast("int")
    found = (
        spark.read.schema(_LEDGER).parquet(ledger).select("blob", F.explode("spans").alias("span"))
        .select("blob", F.struct(F.col("span.start").alias("start"), place.alias("kind"), F.col("span.end").alias("end")).alias("span"))
        .filter("span.kind > 0").groupBy("blob").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )
    none = F.array().cast("array<struct<start bigint, kind int, end bigint>>")
    return addressed.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of all documents of a folder, in a ledger of their own: numbers, and where they stand."""
    found = scan_versions(read_documents(spark, source_dir), run_dir(spark, "secret-ledger"))
    names = F.array(*[F.lit(rule.name) for rule in RULES])

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")

    base = F.filter("spans", lambda s: s["kind"] <= len(BASE_RULES))
    return found.select(
        "doc_id", *[number(k).alias(f"n_{rule.name}") for k, rule in enumerate(BASE_RULES, 1)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
