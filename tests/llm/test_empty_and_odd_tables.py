"""Every document operator gives no rows for an empty table and one row a document for odd ones."""

import pytest

from skyfold.llm import language_id, license_scan, mixing, near_duplicates, packing, quality_classifier, quality_rules, repeated_text
from tests.llm.rows import documents, odd_rows


def languages(docs):
    return language_id.predict_languages(docs, language_id.fit_language_model(docs))


OPERATORS = {
    "quality classifier": quality_classifier.score_quality,
    "languages": languages,
    "repeated text": repeated_text.remove_repeats,
    "source mix": mixing.mix_documents,
    "quality rules": lambda docs: quality_rules.judge_documents(quality_rules.measure_documents(docs)),
    "licences": license_scan.scan_licenses,
    "near duplicates": near_duplicates.near_duplicate_groups,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_a_document(spark, name):
    assert OPERATORS[name](documents(spark, [])).count() == 0
    rows = [*odd_rows(), (None, "a text without an id")]
    assert OPERATORS[name](documents(spark, rows)).count() == len(rows)


def test_packing_no_documents(spark):
    assert packing.pack_documents(packing.encode_documents(documents(spark, []))).count() == 0
