"""The stages of the corpus pipeline keep every text that nothing speaks against."""

import random

import corpus_pipeline


def made_up_rows():
    """Texts of random words, made up: two texts with one id, repeated rows, a near copy, blanks and nulls."""
    rng = random.Random(4)
    text = lambda: " ".join(f"w{rng.randrange(500)}" for _ in range(60))
    a, b, c = text(), text(), text()
    return [(1, a), (2, b), (2, a + " more"), (3, c), (3, c), (4, None), (4, None), (5, ""), (None, text())], (a, b, c)


def test_one_row_of_each_group_stays(spark):
    rows, (a, b, c) = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in rows], "doc_id int, text string, `a.b` string, Text_key int").repartition(3)
    kept = corpus_pipeline.without_near_copies(spark, docs, "")
    assert kept.schema == docs.schema
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr)
    assert got == sorted([(1, a), (2, b), (3, c), (4, None), (4, None), (5, ""), rows[-1]], key=repr)


def test_stages_with_clashing_columns(spark, tmp_path):
    rows, (_, b, c) = made_up_rows()
    spark.createDataFrame([(1, b)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id int, text string, Contamination int, Line_runs int")
    kept = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path))
    assert kept.schema == docs.schema
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted((i or 0, t or "") for i, t in rows if t != b)
    cut = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert cut.schema == docs.schema and {r.text for r in cut.collect()} >= {b, c}
