import re
from collections import Counter

from skyfold.llm.quality_rules import judge_documents, keep_good_documents, measure_documents
from tests.llm.rows import documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_plain_count_and_only_noise_is_rejected(spark):
    clean = [(100 + i, prose(i, 150, lang), lang) for i in range(40) for lang in ("en", "de")]
    clean = [(1000 + i, text, lang) for i, (_, text, lang) in enumerate(clean)]
    noise = [
        (50, " ".join(f"#{i}$%|" for i in range(120))), (51, prose(51, 200).upper()), (52, " ".join(str(i * 7919) for i in range(150))),
        (53, (prose(53, 12) + "\n") * 9), (54, "a b\nc d\n\na b\n" + prose(54, 7)),
    ]
    rows = [r for r in odd_rows() if r[0] != 5] + clean + noise
    found = {r["doc_id"]: r for r in judge_documents(measure_documents(documents(spark, rows))).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        r = found[doc_id]
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        expected = counts(text)
        assert tuple(r[n] for n in names) == expected, doc_id
        assert r["base_failed"] == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
    assert all(found[doc_id]["kept"] for doc_id, *_ in clean)
    assert not any(found[doc_id]["kept"] for doc_id, *_ in noise)


def test_kept_documents_keep_their_columns(spark):
    docs = documents(spark, odd_rows())
    kept = keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {4, 5}
