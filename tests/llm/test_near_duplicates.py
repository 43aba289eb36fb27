import random
import re

from skyfold.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from tests.llm.rows import documents, odd_rows, prose


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows, similarity=85):
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {(k, len(sets[k]), v, k == v) for k, v in group.items()}


def test_groups_equal_brute_force_with_a_large_group_of_unlike_copies(spark):
    draw = random.Random(3)
    rows = odd_rows()[:5] + [(100 + i, prose(100 + i)) for i in range(30)]
    for i in range(120):  # copies of one original with none to many changed words
        words = prose(1).split()
        for at in draw.sample(range(len(words)), draw.randrange(7)):
            words[at] = f"w{i}x{at}"
        rows.append((200 + i, " ".join(words)))
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert {tuple(r) for r in found} == brute_force(rows)
    assert len({r["component_id"] for r in found}) > 40


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, odd_rows())
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 6, 7, 8, 9, 10]
