import itertools
import os
import random

import numpy as np
import pytest

from storyrank.llm import crf, language, quality


def test_marginals_against_all_labellings():
    r = np.random.default_rng(0)
    for size in (1, 2, 5, 7):
        scores, moves, begin = r.normal(size=(size, 3)), r.normal(size=(3, 3)), r.normal(size=3)
        first = np.arange(size) % 4 == 0
        total, pairs = np.zeros((size, 3)), np.zeros((3, 3))
        for labels in itertools.product(range(3), repeat=size):
            w = sum(scores[i, k] + (begin[k] if first[i] else moves[labels[i - 1], k]) for i, k in enumerate(labels))
            total[range(size), labels] += np.exp(w)
            for i in range(1, size):
                if not first[i]:
                    pairs[labels[i - 1], labels[i]] += np.exp(w)
        found, moved = crf.forward_backward(scores, first, moves, begin, count_moves=True)
        z = total[0].sum()
        np.testing.assert_allclose(found, total / z, atol=1e-9)
        np.testing.assert_allclose(moved, pairs / z, atol=1e-9)


# Made-up words of two languages.
def sentence(r, kind, n=30):
    parts = (["ing", "the", "wh", "ou", "th"], ["ção", "que", "lh", "ãe", "os"])[kind]
    return " ".join("".join(r.choice(parts) for _ in range(r.randint(1, 3))) for _ in range(n))


def test_languages():
    r = random.Random(1)
    model = language.learn([(sentence(r, i % 2), "ab"[i % 2]) for i in range(300)])
    texts = [sentence(r, i % 2) for i in range(100)] + [sentence(r, 0, 70) + ". " + sentence(r, 1, 30), "", "12 ½ !?", "x"]
    names, shares = model.predict(texts)
    assert names[:100] == ["a", "b"] * 50
    assert names[100] == "a" and 0.65 < shares[100] < 0.75
    assert names[101:103] == ["und", "und"] and shares[101:103] == [0, 0] and names[103] in "ab"


def test_quality():
    r = random.Random(2)
    def junk(n):
        return "\n".join("!! ".join(sentence(r, 0, 9).upper().split()) + "!!" for _ in range(n))
    def good(n):
        return "\n".join(sentence(r, 0, 12).capitalize() + "." for _ in range(n))
    model = quality.learn([(good(5), 1) if i % 4 else (junk(5), 0) for i in range(400)])
    scores = model.scores([good(4), junk(4), good(8) + "\n" + junk(1), good(1) + "\n" + junk(8), "", good(500)])
    assert (scores >= quality.ACCEPTED).tolist()[:4] == [True, False, True, False] and scores[5] > 0.7
    assert ((0 <= scores) & (scores <= 1)).all()


def test_held_out_accuracy(spark, data_root):
    from pyspark.sql import functions as F
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = quality.document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("rows", [[], [(1, "only one language", "en", 1)]])
def test_little_to_learn_from(spark, tmp_path, rows):
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert len(language.document_languages(spark, str(tmp_path)).collect()) == len(rows)
    assert len(quality.document_quality(spark, str(tmp_path)).collect()) == len(rows)


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "a\n\n\nb", "x"), (3, "a\n\n\nb", "x"), (None, "the " * 50_000, None)],
                               "doc_id long, text string, score string")
    r = random.Random(3)
    named = language.name_languages(df, language.learn([(sentence(r, i % 2), "ab"[i % 2]) for i in range(50)])).collect()
    assert [n.lang_pred for n in named][:2] == ["und", "und"] and named[2] == named[3] and named[4].lang_pred == "a"
    scored = quality.score_quality(df, quality.learn([(sentence(r, i % 2), i % 2) for i in range(50)])).collect()
    assert len(scored) == 5 and scored[0].score == scored[1].score and scored[2] == scored[3]
