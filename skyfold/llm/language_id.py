"""Predict a text's language: its family first, then the language within the family.

Linear support vector machines vote one against one.  A first set of them
separates language families, which differ a lot; within the winning family
a second set separates only its own, closely related languages.  All read
hashed three-byte counts of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.features import DIMENSIONS, each_text, features, linear_margin
from skyfold.llm.sources import drawn_texts, map_batches, read_documents

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["de", "en", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["es", "fr", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"],
    "indic": ["hi", "bn", "mr", "ne", "gu", "pa", "ur"],
    "uralic": ["fi", "et", "hu"],
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
#: The models are fitted on about this many texts of each language.
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a machine for each pair of families, and of languages within a family."""
    rows, languages = [], []
    for batch in batches:
        rows += [features(data) for data in each_text(batch)]
        languages += batch.column("lang").to_pylist()
    names = np.array(languages, dtype=object)
    families = np.array([FAMILY_OF.get(x, x) for x in languages], dtype=object)
    x = np.array(rows, dtype=np.float64).reshape(len(rows), DIMENSIONS)
    tasks = [("family", families, pair) for pair in combinations(sorted(set(families)), 2)]
    for family in sorted(set(families)):
        tasks += [(family, names, pair) for pair in combinations(sorted(set(names[families == family])), 2)]
    for level, labels, (a, b) in tasks:
        rows_of = (labels == a) | (labels == b)
        weights = linear_margin(x[rows_of], np.where(labels[rows_of] == a, 1.0, -1.0))
        yield pa.RecordBatch.from_pylist([{"level": level, "a": a, "b": b, "weights": weights.astype("<f4").tobytes()}])


class LanguageModel:
    """The fitted machines and the languages they know."""

    def __init__(self, languages: list[str], machines: list[tuple[str, str, str, bytes]]):
        self.languages = sorted(languages)
        self.pairs = [(level, a, b) for level, a, b, _ in machines]
        weights = [np.frombuffer(w, dtype="<f4") for *_, w in machines]
        self.weights = np.array(weights, dtype=np.float32).reshape(len(weights), DIMENSIONS)

    def _vote(self, level: str, names: list[str], margins: np.ndarray) -> tuple[str, float]:
        """The name with the most votes, then the widest margins, and its narrowest margin."""
        score = {name: [0, 0.0, np.inf] for name in names}
        for (at, a, b), margin in zip(self.pairs, margins.tolist()):
            if at == level:
                for name, own in ((a, margin), (b, -margin)):
                    votes, total, least = score[name]
                    score[name] = [votes + (own > 0), total + own, min(least, own)]
        best = max(names, key=lambda name: score[name][:2])
        return best, score[best][2]

    def predict(self, data: np.ndarray) -> tuple[str, float]:
        """Language and confidence (0 to 1) of a text's bytes."""
        margins = self.weights @ features(data)
        families: dict[str, list[str]] = {}
        for language in self.languages:
            families.setdefault(FAMILY_OF.get(language, language), []).append(language)
        family, first = self._vote("family", sorted(families), margins)
        language, second = self._vote(family, families[family], margins)
        return language, float(1 / (1 + np.exp(-4 * min(first, second, 10.0))))


def fit_language_model(labelled: DataFrame, sample_per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on about ``sample_per_language`` different texts of each language, or all if it has fewer."""
    known = labelled.filter("lang is not null").filter(F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["texts"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts")).collect()}
    if not counts:
        return LanguageModel([], [])
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, sample_per_language / max(1, n)))])
    machines = map_batches(
        drawn_texts(known.select("text", "lang"), shares[F.col("lang")]).repartition(1), _fit, "level string, a string, b string, weights binary"
    )
    return LanguageModel(list(counts), [tuple(r) for r in machines.collect()])


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score`` of every text.

    A null text, one without a letter, and every text where the model knows
    no language are undetermined, with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("lettered").to_pylist()
            found = [
                model.predict(data) if has and model.languages else (UNDETERMINED, 0.0)
                for data, has in zip(each_text(batch), known)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"],
            )

    rows = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"),
        F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False)).alias("lettered"),
    )
    return map_batches(rows, predict, "doc_id bigint, lang_pred string, score double")


def held_out(doc_id) -> F.Column:
    """Whether a document is kept out of fitting: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document of a folder, learned from four fifths of them."""
    documents = read_documents(spark, source_dir)
    model = fit_language_model(documents.filter(~held_out("doc_id")).select("text", "lang"))
    return predict_languages(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
