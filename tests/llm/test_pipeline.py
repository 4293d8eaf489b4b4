import os

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stages_keep_what_they_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    item = spark.read.parquet(f"{folder}/benchmark.parquet").first().text
    good = [r.text for r in docs.join(spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1"), "doc_id").orderBy("doc_id").limit(3).collect()]
    base = good[0] + " closing words of the first text"
    # The credential is made up.
    rows = [(1, base), (2, base), (2, base), (None, good[1]), (4, good[2] + " " + item), (5, None), (6, ""), (7, good[2] + " password: hunter2hunter2"),
            (8, "###!! " * 300)]
    df = spark.createDataFrame([(k, t, "en", "s", len(t or ""), "a", "b", "c") for k, t in rows],
                               "doc_id long, text string, lang string, source string, n_chars long, score string, key string, row string")
    stages = [f for _, f in corpus_pipeline.STAGES]
    kept = stages[0](spark, df, folder)
    assert {1, 2, 4, 7} <= {r.doc_id for r in kept.collect()} < {k for k, _ in rows}
    kept = kept.where("text <> ''")
    kept = stages[1](spark, kept, folder)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 7]
    kept = stages[2](spark, kept, folder)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 7]
    kept = stages[3](spark, kept, folder)
    assert kept.columns == df.columns
    text = {r.doc_id: r for r in kept.collect()}[7]
    assert text.text.endswith(" [secret]") and text.n_chars == len(text.text)
    final = stages[4](spark, kept, folder).collect()
    assert len(final) == 3 and all(r.lossless and r.n_tokens == len(r.ids) for r in final)


def test_empty_tables_and_nulls(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None)] * 2, docs.schema)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).collect() == []
        assert len(stage(spark, odd, folder).collect()) <= 2


def test_whole_run(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert 100 < found.count() < 200 and found.where("not lossless").count() == 0
