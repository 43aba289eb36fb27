"""Collocations against a count of every phrase, with small tries; all texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from skyfold.llm import collocations
from skyfold.llm.double_array import double_array
from tests.llm.rows import documents, odd_rows


def brute_force(rows, least):
    f, n, out = defaultdict(Counter), Counter(), set()
    for _, text, *rest in rows:
        lang = rest[0] if rest else "en"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for k in range(1, 5):
                f[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {
            p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
            if 100 * a >= 80 * frequent[p[i : i + k]]
        }
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked), 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return out


def test_phrases_equal_a_count_of_all(spark, monkeypatch):
    draw, rows = random.Random(6), odd_rows()
    words = "New York city hall é the of and ÀB #x a-b".split()
    for i in range(60):
        parts = draw.choices([*words, "New York", "New York city hall", "\t of the ", "and,", "hall\n", "a a a a a"], k=200)
        rows.append((100 + i, " ".join(parts), ("en", "fr", None)[i % 3]))
    monkeypatch.setattr(collocations, "TRIE_PHRASES", 40)
    found = collocations.collocations(documents(spark, rows)).collect()
    assert {tuple(r) for r in found} == brute_force(rows, 30) and len(found) > 100


def test_tries_hold_only_the_best_phrases_and_their_parts(spark, monkeypatch):
    draw, sizes, build = random.Random(8), [], collocations._count_in_trie
    rows = [(i, " ".join(draw.choices("abcdefgh", k=400))) for i in range(60)]

    def build_small(ids, hashes):
        sizes.append(len(ids))
        return build(ids, hashes)

    monkeypatch.setattr(collocations, "_count_in_trie", build_small)
    found = collocations.collocations(documents(spark, rows), best=3).collect()
    assert {tuple(r) for r in found} == {r for r in brute_force(rows, 30) if r[1] <= 3}
    assert sum(sizes) <= 3 * 5


def test_no_phrases(spark):
    assert collocations.collocations(documents(spark, [])).count() == 0
    assert collocations.collocations(documents(spark, [(1, None), (2, "one word, only once")])).count() == 0


def test_tries_accept_their_rows_only():
    draw = np.random.default_rng(2)
    rows = np.unique(draw.integers(0, 40, (3000, 4)), axis=0)
    rows[::3, 2:] = -1
    rows = np.unique(rows, axis=0)
    trie, accepting = double_array(rows, 40)
    states = np.zeros(len(rows), np.int64)
    for column in rows.T:
        states[column >= 0], there = trie.step(states[column >= 0], column[column >= 0])
        assert there.all()
    assert (states == accepting).all() and len(np.unique(accepting)) == len(rows)
    others = draw.integers(0, 40, (3000, 4))
    states, alive = np.zeros(len(others), np.int64), np.ones(len(others), bool)
    for column in others.T:
        states, there = trie.step(np.where(alive, states, 0), column)
        alive &= there
    assert (alive == [tuple(r) in set(map(tuple, rows)) for r in others]).all()
