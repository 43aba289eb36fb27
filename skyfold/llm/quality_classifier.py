"""Score text quality without labels: heuristic labellers, weighed by expectation-maximisation, teach a linear scorer.

Several cheap labellers each call a text good, bad or neither.  They overlap
and contradict each other.  Expectation-maximisation finds how often each is
right from how they agree over all documents, and with that the probability
that a text is good.  Only counts of vote patterns are needed, of which
there are at most 3 to the number of labellers.  A logistic scorer on hashed
three-byte counts then learns those probabilities, so that it also judges
texts on which every labeller is silent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfold.llm.features import DIMENSIONS, each_text, features
from skyfold.llm.sources import drawn_texts, map_batches, read_documents

#: The scorer is fitted on about this many documents.
SAMPLE = 4000
#: Documents that score less are not kept.
KEEP_FROM = 0.2
#: The labellers' limits are set so that a good text crosses one at most this often.
FALSE_ALARMS = 0.003
#: Texts below this many bytes are too short for the labellers.
SHORTEST = 80


def _among(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_SYMBOLS, _SENTENCE, _BLANKS = _among("#*$%&|<>{}[]=_~^\\"), _among(".!?"), _among(" \t\n\r")
_DIGITS, _CAPITALS, _LETTERS = _among("0123456789"), np.arange(256), np.arange(256)
_CAPITALS = (_CAPITALS >= 65) & (_CAPITALS <= 90)
_LETTERS = _CAPITALS | ((_LETTERS >= 97) & (_LETTERS <= 122)) | (_LETTERS >= 128)


def votes(data: np.ndarray, vector: np.ndarray) -> list[int]:
    """Each labeller's vote: 1 good, -1 bad, 0 neither."""
    n = len(data)
    if n < SHORTEST:
        return [0] * LABELLERS
    bytes_ = np.bincount(data, minlength=256)
    words = bytes_[_BLANKS].sum() + 1

    def vote(value: float, good: float, bad: float) -> int:
        """Low values are good."""
        return 1 if value <= good else -1 if value >= bad else 0

    variety = ((vector > 0).sum() + 1) / min(n, DIMENSIONS // 4)
    return [
        vote(bytes_[_SYMBOLS].sum() / words, 0.02, 0.08),
        vote(bytes_[_CAPITALS].sum() / max(1, bytes_[_LETTERS].sum()), 0.12, 0.3),
        vote(bytes_[ord("!")] / words, 0.05, 0.2),
        vote(abs(n / words - 6.5), 2.5, 6.0),
        vote(words / max(0.5, bytes_[_SENTENCE].sum()), 30, 80),
        vote(-variety, -0.35, -0.2),
        vote(bytes_[_DIGITS].sum() / n, 0.05, 0.2),
    ]


LABELLERS = 7


def label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each vote pattern is good.

    Starts from texts of which most are good, and labellers that seldom fault
    a good text but each see only some of the bad ones, since a bad text
    rarely has every fault.  Without the limit on false alarms, the most
    common kind of fault would take the bad class for itself and the others
    would pass as good.  A silent labeller says nothing.
    """
    right = np.array([[0.3], [0.99]]) * np.ones(patterns.shape[1])  # of bad texts, of good texts
    prior = 0.8
    good, bad = patterns > 0, patterns < 0
    share = np.zeros(len(patterns))
    for _ in range(rounds):
        of_good = np.where(good, np.log(right[1]), 0) + np.where(bad, np.log(1 - right[1]), 0)
        of_bad = np.where(bad, np.log(right[0]), 0) + np.where(good, np.log(1 - right[0]), 0)
        share = 1 / (1 + np.exp(of_bad.sum(axis=1) - of_good.sum(axis=1)) * (1 - prior) / prior)
        for k, (weight, hit, miss) in enumerate(((counts * (1 - share), bad, good), (counts * share, good, bad))):
            hits, misses = (weight[:, None] * hit).sum(axis=0), (weight[:, None] * miss).sum(axis=0)
            right[k] = np.clip((hits + 1) / (hits + misses + 2), (0.02, 1 - FALSE_ALARMS)[k], 0.9995)
        prior = float(np.clip((counts * share).sum() / max(1, counts.sum()), 0.05, 0.95))
    return share


def _vote_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cast = [votes(data, features(data)) for data in each_text(batch)]
        codes = [sum((v + 1) * 3**i for i, v in enumerate(row)) for row in cast]
        yield pa.RecordBatch.from_arrays([pa.array(codes, pa.int32())], names=["pattern"])


def _fit(good: dict[int, float]):
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, target = [], []
        for batch in batches:
            for data in each_text(batch):
                vector = features(data)
                rows.append(vector)
                target.append(good[sum((v + 1) * 3**i for i, v in enumerate(votes(data, vector)))])
        x = np.array(rows, dtype=np.float32).reshape(len(rows), DIMENSIONS)
        y = np.array(target, dtype=np.float32)
        # both classes weigh the same, or the rarer bad texts would hardly count
        weight = np.where(y > 0.5, 0.5 / max(1, (y > 0.5).sum()), 0.5 / max(1, (y <= 0.5).sum())).astype(np.float32)
        weights, bias, speed = np.zeros(DIMENSIONS, dtype=np.float32), 0.0, np.zeros(DIMENSIONS, dtype=np.float32)
        for _ in range(400):
            error = weight * (1 / (1 + np.exp(-(x @ weights + bias))) - y)
            speed = 0.9 * speed - 4.0 * (error @ x + 1e-5 * weights)
            weights, bias = weights + speed, bias - 4.0 * float(error.sum())
        yield pa.RecordBatch.from_arrays(
            [pa.array([weights.astype("<f4").tobytes()]), pa.array([bias], pa.float64())], names=["weights", "bias"]
        )

    return fit


def score_quality(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``doc_id, score, kept`` of every document: the scorer's probability that it is good text.

    The vote counts cover all documents; the scorer is fitted on about
    ``sample`` different texts at most.  Null and empty texts score 0.
    """
    rows = documents.select(
        F.col(id_column).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    texts = rows.filter("text != ''").select("text")
    cast = map_batches(texts, _vote_patterns, "pattern int").groupBy("pattern").count().collect()
    codes = np.array([r["pattern"] for r in cast], dtype=np.int64)
    counts = np.array([r["count"] for r in cast], dtype=np.float64)
    patterns = codes[:, None] // 3 ** np.arange(LABELLERS) % 3 - 1
    good = dict(zip(codes.tolist(), label_model(patterns, counts).tolist()))
    drawn = drawn_texts(texts, F.lit(float(min(1.0, sample / max(1.0, counts.sum())))))
    fitted = map_batches(drawn.repartition(1), _fit(good), "weights binary, bias double").first()
    weights, bias = fitted or (bytes(4 * DIMENSIONS), 0.0)  # without any text there is nothing to fit

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = np.frombuffer(weights, dtype="<f4")
        for batch in batches:
            scores = [float(1 / (1 + np.exp(-(features(d) @ model + bias)))) if len(d) else 0.0 for d in each_text(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    scored = map_batches(rows.select("doc_id", "text"), score, "doc_id bigint, score double")
    return scored.withColumn("kept", F.col("score") >= KEEP_FROM)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document of a folder."""
    return score_quality(read_documents(spark, source_dir))
