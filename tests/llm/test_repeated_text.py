import hashlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyfold.llm import repeated_text
from skyfold.llm.repeated_text import MERGED_TOGETHER, _remove, contexts, keep_new_text, merge_transforms, remove_repeats
from tests.llm.rows import documents, odd_rows, prose


def brute_force(rows):
    seen, out = {}, {}
    data = {doc_id: (text or "").encode() for doc_id, text in rows}
    for doc_id in sorted(data):
        text, gone = data[doc_id], set()
        for i in range(len(text) - 99):
            if text[i : i + 100] in seen:
                gone.update(range(i, i + 100))
            seen[text[i : i + 100]] = True
        spans = sum(1 for i in gone if i - 1 not in gone)
        kept = bytes(b for i, b in enumerate(text) if i not in gone)
        out[doc_id] = (len(text), len(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture(scope="module")
def rows():
    shared = prose(50, 40)
    return [
        (1, None), (2, ""), (3, prose(3, 200)), (4, prose(3, 200)), (5, prose(5) + shared + prose(6)), (6, prose(7) + shared + prose(8)),
        (7, shared), (8, "ab" * 300), (9, "x" * 99), (10, "x" * 100), (11, "x" * 250), (12, "é漢" + shared[:120] + "漢é"),
        (13, shared[1:] + shared[:-1]), (14, prose(9)[:99]), (15, prose(9)[:100]), (16, prose(9)),
    ]


def test_removed_bytes_equal_brute_force(spark, rows):
    found = remove_repeats(documents(spark, rows)).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows)


def test_merges_stay_small_when_many_documents_share_a_passage(spark, monkeypatch):
    shared, merge = prose(50, 40), repeated_text._merge_groups
    rows = [(i, prose(i, 12)[i % 7 :] + shared[i % 3 * 9 :] + prose(-i, 12)) for i in range(1, 4 * MERGED_TOGETHER)]

    def merge_small_groups(batches):
        batches = list(batches)
        sizes = Counter(anchor for batch in batches for anchor in batch.column("anchor").to_pylist())
        assert max(sizes.values(), default=0) <= MERGED_TOGETHER
        return merge(batches)

    monkeypatch.setattr(repeated_text, "_merge_groups", merge_small_groups)
    found = remove_repeats(documents(spark, rows)).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows)


def test_only_contexts_that_may_repeat_are_listed(spark, monkeypatch):
    shared, share, sizes = prose(70, 40), repeated_text._shared_places, []
    rows = [(i, prose(100 + i, 60)) for i in range(40)] + [(50, prose(71) + shared), (51, shared + prose(72))]

    def share_few(docs, listed):
        sizes.append(repeated_text.map_batches(docs, listed, repeated_text._CONTEXT_SCHEMA).count())
        return share(docs, listed)

    monkeypatch.setattr(repeated_text, "_shared_places", share_few)
    found = remove_repeats(documents(spark, rows)).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r)[1:] for r in found} == brute_force(rows)
    assert 0 < sizes[0] < sum(len(text) for _, text in rows) / 200


def test_rows_that_share_an_id_keep_text_that_stands_nowhere_else(spark):
    passage = prose(60, 6)[:40]
    one, other = prose(61) + passage + prose(62), prose(63) + passage + prose(64)
    version = prose(65) + one[200:500] + prose(66)
    rows = [(7, one), (7, one), (8, other), (7, version), (9, prose(67) + one[150:400])]
    kept = sorted((r["doc_id"], r["text"]) for r in keep_new_text(documents(spark, rows)).collect())
    assert kept == sorted([*rows[:4], (9, prose(67))])


def test_kept_documents_have_only_new_text(spark):
    docs = documents(spark, odd_rows())
    kept = keep_new_text(docs)
    assert kept.columns == docs.columns
    texts = {r["doc_id"]: r for r in kept.collect()}
    assert texts[4]["text"] == prose(1) and 1 not in texts and 2 not in texts and 5 not in texts
    assert all(r["n_chars"] == len(r["text"]) for r in texts.values())


def test_long_texts_are_cleaned_a_few_at_a_time():
    batch = pa.RecordBatch.from_pydict({"row": [{"doc_id": i} for i in range(2000)], "text": ["one text " * 20] * 2000})
    cleaned = list(_remove(iter([batch])))
    assert max(part.num_rows for part in cleaned) <= 500
    assert [row["doc_id"] for part in cleaned for row in part.column("row").to_pylist()] == list(range(2000))
    assert {text for part in cleaned for text in part.column("kept_text").to_pylist()} == {"one text " * 20}


def test_texts_in_a_row_have_the_contexts_of_each():
    texts = [np.frombuffer(t.encode(), np.uint8) for t in ("", prose(1), "x" * 99, "x" * 100, "", prose(2)[:150], "ab" * 90, prose(1))]
    ends = np.cumsum([len(t) for t in texts])
    alone = [contexts(t) for t in texts]
    for text, end, found in zip(texts, ends, alone):
        found[2][:] += end - len(text)
    for column, together in zip(zip(*alone), contexts(np.concatenate(texts), ends)):
        assert np.concatenate(column).tolist() == together.tolist()


def test_merging_takes_a_few_rounds(monkeypatch):
    shards, sorts, sort = [np.frombuffer(f"{prose(i, 9)}{prose(3, 40)}\xff".encode("latin-1"), np.uint8) for i in (1, 2)], [], np.argsort
    monkeypatch.setattr(repeated_text.np, "argsort", lambda *args, **more: sorts.append(1) or sort(*args, **more))
    positions, block = merge_transforms(shards)
    text = b"".join(s.tobytes() for s in shards)
    strings = {}
    for at, number in zip(positions.tolist(), block.tolist()):
        if b"\xff" not in text[at : at + 100]:
            strings.setdefault(number, set()).add(text[at : at + 100])
    assert all(len(same) == 1 for same in strings.values()) and len(set.union(*strings.values())) == len(strings)
    assert sorted(positions.tolist()) == list(range(len(text))) and len(sorts) < 30
