import random
import zlib

from pyspark.sql import functions as F

from skyfold.llm.language_id import document_languages, fit_language_model, predict_languages
from skyfold.llm.quality_classifier import score_quality
from skyfold.llm.sources import drawn_texts
from tests.llm.rows import documents, odd_rows, prose


def test_unseen_texts_get_their_language(spark):
    labelled = documents(spark, [(i, prose(i, 60, lang), lang) for i in range(40) for lang in ("en", "de", "fr", "es")])
    model = fit_language_model(labelled)
    unseen = {1000 + i: ("en", "de", "fr", "es")[i % 4] for i in range(80)}
    rows = [(i, prose(i, 60, lang), None) for i, lang in unseen.items()]
    found = {r["doc_id"]: r for r in predict_languages(documents(spark, rows + odd_rows()[:3] + [(11, "12 + 3")]), model).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, lang in unseen.items()) >= 0.95 * len(unseen)
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i in (1, 2, 3, 11))
    assert all(0 <= r["score"] <= 1 for r in found.values())


def test_noise_scores_below_prose_without_labels(spark):
    draw = random.Random(4)
    good = [(i, prose(i, 150)) for i in range(200)]
    noise = [(1000 + i, " ".join(f"{draw.choice('#$%|<>')}{draw.randrange(10**6)}!!{draw.choice('ABC')}" for _ in range(80))) for i in range(40)]
    found = {r["doc_id"]: r for r in score_quality(documents(spark, good + noise + [(5000, None), (5001, "")])).collect()}
    assert all(found[i]["kept"] for i, _ in good)
    assert not any(found[i]["kept"] for i, _ in noise)
    assert found[5000]["score"] == found[5001]["score"] == 0


def test_held_out_labels_are_not_learned(spark, tmp_path):
    """Held-out documents carry a label of their own, made up for the test."""
    out = {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(120)}
    right = {i: ("en", "de", "fr")[i % 3] for i in out}
    rows = [(i, prose(i, 60, right[i]), "xx" if out[i] else right[i]) for i in out]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    found = document_languages(spark, str(tmp_path)).collect()
    assert {r["doc_id"]: r["held_out"] for r in found} == out
    assert sum(r["lang_pred"] == right[r["doc_id"]] for r in found if r["held_out"]) >= 0.9 * sum(out.values())


def test_copies_do_not_enlarge_a_sample(spark):
    texts = spark.range(4000).select(F.when(F.col("id") % 2 == 0, "copy").otherwise(F.col("id").cast("string")).alias("text"))
    assert drawn_texts(texts, F.lit(1.0)).count() == 2001
    assert 100 < drawn_texts(texts, F.lit(0.1)).count() < 320
