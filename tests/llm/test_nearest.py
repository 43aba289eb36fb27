import random

import numpy as np
from pyspark.sql import functions as F

from skyfold.llm import nearest
from skyfold.llm.nearest import cover_tree, embedding_neighbours, quantised, top_neighbours


def test_descent_drops_far_pairs_and_no_close_one():
    draw = np.random.default_rng(3)
    vectors = np.concatenate([draw.normal(0, 1, (80, 4)) + 40 * axis for axis in np.eye(4)])
    tree = cover_tree(vectors, 24)
    assert len(tree.parents) > 3 and len(tree.parents[-1]) == 24
    leaf, away = tree.leaves_of(vectors)
    radii = {int(x): away[leaf == x].max() for x in set(leaf)}
    for level, nodes in zip(tree.parents[::-1], tree.radii(radii)[::-1]):
        for node, radius in nodes.items():
            below = np.linalg.norm(vectors[leaf == node] - tree.centres[node], axis=1)
            assert (below <= radius + 1e-9).all()
        leaf = level[leaf]
    leaf = tree.leaves_of(vectors)[0]
    scores = vectors @ vectors.T
    bars = {x: np.sort(scores[leaf == x], axis=1)[:, -5].min() for x in radii}
    close = set(tree.close_pairs(radii, radii, bars))
    needed = {(int(leaf[q]), int(leaf[x])) for q, x in np.argwhere(scores >= np.sort(scores, axis=1)[:, [-5]])}
    assert needed <= close and len(close) < len(radii) ** 2 / 2


def test_neighbours_equal_brute_force(spark):
    draw = random.Random(1)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    vectors = {i: [c + draw.gauss(0, 0.1) for c in centres[i % 6]] for i in range(1, 700)}
    vectors |= {i: vectors[1] for i in range(700, 760)}  # ties
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    whole = {r["vec_id"]: r["vector"] for r in quantised(table).collect()}
    assert whole.keys() == vectors.keys()
    expected = set()
    for query in (i for i in whole if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], x)), i) for i, x in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    found = top_neighbours(quantised(table), F.col("vec_id") % 20 == 0, sample=300).collect()
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_large_leaves_are_dealt_to_several_tasks(spark, tmp_path, monkeypatch):
    """Small chunks stand for large leaves; most vectors are copies of one."""
    monkeypatch.setattr(nearest, "CHUNK", 8)
    monkeypatch.setattr(nearest, "QUERY_CHUNK", 3)
    monkeypatch.setattr(nearest, "CHUNKS_TOGETHER", 2)
    draw = random.Random(2)
    vectors = {i: [1.0, 0.5, 0.0] if i % 3 else [draw.gauss(0, 1) for _ in range(3)] for i in range(300)}
    spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [int(np.floor(64 * np.float32(x))) for x in v] for i, v in vectors.items()}
    expected = set()
    for query in range(0, 300, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], x)), i) for i, x in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    assert set(map(tuple, embedding_neighbours(spark, str(tmp_path)).collect())) == expected


def test_few_and_no_vectors(spark):
    schema = "vec_id bigint, embedding array<float>"
    few = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [0.5, -0.5])], schema)
    found = top_neighbours(quantised(few), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2048), (0, 2, 2, 2048)]
    assert top_neighbours(quantised(few.limit(0)), F.col("vec_id") % 20 == 0).count() == 0


def test_short_and_empty_vectors_count_as_filled_up(spark):
    schema = "vec_id bigint, embedding array<float>"
    rows = spark.createDataFrame([(0, [1.0, 2.0]), (1, []), (2, [3.0]), (20, []), (3, [-1.0, 0.0])], schema)
    found = top_neighbours(quantised(rows), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == [
        (0, 1, 2, 3 * 4096), (0, 2, 1, 0), (0, 3, 20, 0), (0, 4, 3, -4096), (20, 1, 0, 0), (20, 2, 1, 0), (20, 3, 2, 0), (20, 4, 3, 0),
    ]
    assert top_neighbours(quantised(rows.filter("vec_id = 1")), F.col("vec_id") == 1).count() == 0
