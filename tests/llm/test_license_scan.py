import re

from skyfold.llm.license_scan import BASE_PHRASES, license_rules, scan_licenses
from tests.llm.rows import documents, odd_rows, prose

TEXTS = {
    20: ("Apache License, Version 2.0", "apache", {"apache", "apache-2.0"}),
    21: ("the GNU General Public License v3 or the MIT License", "gpl,mit", {"gpl", "gpl-3.0", "mit"}),
    22: ("GNU Lesser General Public License 2.1", "", {"lgpl-2.1"}),
    23: ("CC BY-SA 4.0, cc by", "cc-by", {"cc-by", "cc-by-sa-4.0"}),
    24: ("limit license, apaches license, cc bypass", "", set()),
    25: ("mit license mit license", "mit", {"mit"}),
    26: ("under the 3-clause terms: BSD 3-Clause", "", {"bsd-3-clause"}),
    27: ("FreeBSD License", "", {"bsd-2-clause"}),
    28: ("PSF License 2.0", "", {"psf-2.0"}),
}


def test_base_places_equal_a_plain_search_and_labels_are_the_most_specific(spark):
    rows = [r for r in odd_rows() if r[0] != 5] + [(k, f"{prose(k, 9)} {text} {prose(k, 5)}") for k, (text, *_) in TEXTS.items()]
    found = {r["doc_id"]: r for r in scan_licenses(documents(spark, rows)).collect()}
    for doc_id, text, *_ in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        phrases = [p.split() for p in BASE_PHRASES]
        at = [i for p in phrases for i in range(len(words)) if words[i : i + len(p)] == p]
        r = found[doc_id]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) == (
            len(words), len(at), min(at, default=None), max(at, default=None)
        ), doc_id
        assert 0 <= r["score"] <= 1 and (r["score"] > 0) == bool(r["labels"])
    for doc_id, (_, base, labels) in TEXTS.items():
        assert found[doc_id]["base_labels"] == base
        assert set(filter(None, found[doc_id]["labels"].split(","))) == labels, doc_id


def test_every_rule_needs_its_keyword():
    for keyword, expression, label in license_rules():
        required = re.sub(r"\(\?:[^()]*\)\??", "", expression)
        assert rf"\d+:{keyword} " in required, (label, expression)
