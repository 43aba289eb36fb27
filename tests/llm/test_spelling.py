"""Spelling variants against a comparison of all pairs; all words are made up."""

import random
import re
from collections import Counter

from skyfold.llm import spelling
from tests.llm.rows import documents, odd_rows


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1 :] or a[at + 1 :] == b[at + 1 :]


def brute_force(texts):
    runs = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    words = {w: n for w, n in runs.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def test_variants_equal_all_pairs_even_where_many_words_share_a_half(spark, monkeypatch):
    draw = random.Random(4)
    words = ["".join(draw.choice("abÀé") for _ in range(draw.randrange(4, 8))) for _ in range(400)]
    words += ["Straße" + "x" * 3000, "Straße" + "x" * 3001, "STRASSE×"]
    texts = [" ".join(draw.choices(words, weights=range(1, len(words) + 1), k=900)) for _ in range(6)]
    texts += [None, "", " 12 ", "漢字 \U0001f600", words[-2] * 3, f"{words[-3]} " * 9 + f"{words[-2]}. " * 3]
    monkeypatch.setattr(spelling, "BLOCK_LETTERS", 60)
    found = spelling.spelling_variants(documents(spark, list(enumerate(texts)))).collect()
    assert {tuple(r) for r in found} == brute_force(texts) and len(found) == len({r["word"] for r in found}) > 200


def test_chains_of_forms_lead_to_one_root(spark):
    text = "abcdefg " * 40 + "abcdefh " * 20 + "abcdegh " * 3 + "abcdeh " * 10 + "abcdh " * 4
    found = {r["word"]: r["root"] for r in spelling.spelling_variants(documents(spark, [(1, text)])).collect()}
    assert found["abcdh"] == found["abcdeh"] == found["abcdefh"] == "abcdefg"


def test_no_words(spark):
    assert spelling.spelling_variants(documents(spark, [])).count() == 0
    assert spelling.spelling_variants(documents(spark, odd_rows()[:3])).count() == 0
