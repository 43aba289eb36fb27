import corpus_pipeline
from tests.llm.rows import documents, odd_rows, prose


def test_stages_take_effect_one_after_another(spark, tmp_path):
    passage = prose(999, 60)
    rows = odd_rows() + [(100 + i, prose(i, 200), "en", ("web", "books")[i % 2]) for i in range(40)]
    rows += [(300, prose(5, 200)), (301, prose(301) + " " + passage), (302, prose(302) + " " + passage), (303, "#$% " * 80)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    docs, ids = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        after.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        ids.append({r["doc_id"]: r["text"] for r in docs.collect()})
    quality, near, repeated, mixed = ids
    assert 303 not in quality and {100, 300, 301, 302} <= quality.keys()
    assert 300 not in near and 105 in near
    assert passage[20:] in repeated[301] and passage[20:] not in repeated[302]
    assert mixed.keys() <= repeated.keys()
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == mixed.keys()
