"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

from skyfold.llm.quality_rules import COMMON_WORDS

#: The usual columns, and others whose names the operators also use inside.
SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, id bigint, size string, band int, `a.b` string"
)
OPENINGS = {"de": "sch ung ber ger", "en": "th ing wh ould", "es": "cion ados mente lla", "fr": "eau oux ment que"}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Sentences of a language's common words between invented ones."""
    draw = random.Random(f"{lang}{seed}")
    parts = OPENINGS[lang].split()
    out = []
    for i in range(words):
        common = draw.random() < 0.35
        invented = draw.choice(parts) + draw.choice("aeiou") + draw.choice("bdfglmnprstv") + draw.choice("aeiou") + draw.choice(parts)
        out.append((draw.choice(COMMON_WORDS[lang]) if common else invented) + ("." if i % 11 == 10 else ""))
    return " ".join(out)


def documents(spark, rows):
    """Rows ``doc_id, text[, lang[, source]]`` as a documents table."""
    full = []
    for doc_id, text, *rest in rows:
        lang, source = [*rest, *("en", "web")[len(rest) :]]
        full.append((doc_id, text, lang, source, len(text or ""), "r", 7, "s", 1, "dot"))
    return spark.createDataFrame(full, SCHEMA)


def odd_rows():
    """Null, empty and blank texts, null columns, a very long text, ties and repeated rows."""
    same = prose(1)
    return [
        (1, None), (2, ""), (3, " \n\t\r"), (4, same), (5, same), (5, same), (6, prose(2, 60_000)), (7, "short"),
        (8, prose(3), None, None), (9, "ÄÖ 漢字 \U0001f600 é", "xx", "books"), (10, None, None, None),
    ]
