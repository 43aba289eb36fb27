from collections import defaultdict

from skyfold.llm.mixing import keep_mixed_documents, mix_documents, words_taken
from tests.llm.rows import documents, odd_rows, prose


def expected_targets(sizes):
    names = sorted((s for s in sizes if s is not None)) + ([None] if None in sizes else [])
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    targets, total = {}, sum(sizes.values())
    while True:
        rest = {n: w for n, w in weights.items() if n not in targets}
        left = total - sum(targets.values())
        above = [n for n, w in rest.items() if left * w / sum(rest.values()) > 3 * sizes[n]]
        if not above:
            return targets | {n: left * w / sum(rest.values()) for n, w in rest.items()}
        targets |= {n: 3 * sizes[n] for n in above}


def test_sources_meet_their_targets_and_reruns_agree(spark):
    sources = ["web"] * 300 + ["books"] * 20 + ["code"] * 60 + [None] * 40 + ["Wiki"] * 5
    rows = [(i, prose(i, 30 + i % 90), "en", source) for i, source in enumerate(sources)]
    docs = documents(spark, [*rows, (900, None), (901, "", "en", "web")])
    mixed = mix_documents(docs).collect()
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    for source, target in expected_targets(dict(sizes)).items():
        assert abs(targets[source] - target) < 1e-6 * target
        assert abs(taken[source] - target) <= 0.01 * target + 2
    again = {r["doc_id"]: r["taken"] for r in mix_documents(docs.repartition(3)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in mixed}


def test_small_sources_meet_their_targets_when_blocks_are_large(spark):
    rows = [(i, prose(i, 100), "en", "books" if i % 2 else "code") for i in range(200)]
    rows += [(500, prose(500, 30), "en", None), (501, prose(501, 20), "en", None), (502, prose(502, 70), "en", "web")]
    mixed = mix_documents(documents(spark, rows), slots=16).collect()
    taken, targets = defaultdict(int), {}
    for r in mixed:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
        assert (r["first_slot"] is not None) == (r["taken"] > 0)
    assert taken == {source: round(target) for source, target in targets.items()}
    assert taken[None] == 150 and taken["web"] == 210


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, odd_rows())
    kept = keep_mixed_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} <= {r["doc_id"] for r in docs.collect()} - {1, 2, 3, 10}


def test_the_slots_decide_what_is_taken(spark):
    line = spark.createDataFrame(
        [(0, 0, 7, 10, 24), (0, 7, 0, 10, 24), (0, 7, 3, 10, 24)],
        "turn int, start bigint, size bigint, source_size bigint, taken_from_source bigint",
    )
    slots = [(0, rank, 10 + rank) for rank in range(6)]
    schema = "turn int, rank bigint, slot bigint"
    taken = {r["start"]: (r["taken"], r["first_slot"]) for r in words_taken(line, spark.createDataFrame(slots, schema), 5).collect()}
    assert taken == {0: (7 + 7 + 4, 10), 7: (3 + 3, 11)}
    taken = {r["start"]: (r["taken"], r["first_slot"]) for r in words_taken(line, spark.createDataFrame(slots[1:], schema), 5).collect()}
    assert taken == {0: (2 + 7 + 4, 11), 7: (3 + 3, 11)}
