"""Comparing texts block by block against a plain comparison of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

import brute
from storyrank.operators import nearness as N

WORDS = "rain delay final court market opens vaccine budget rail mayor".split()


def _texts(n, seed):
    # Made-up headlines that share one very common word; the last ones have no word or a very frequent one.
    draw = random.Random(seed)
    texts = [" ".join(["the", *draw.choices(WORDS, k=draw.randint(1, 7))]) for _ in range(n)]
    return [(i, i % 3, t) for i, t in enumerate([*texts, "", " ", "rain " * 60_000 + "rail"])]


@pytest.mark.parametrize("shared", [[], ["day"]])
def test_blocks_find_the_pairs_of_a_plain_comparison(spark, monkeypatch, shared):
    monkeypatch.setattr(N, "BLOCK_ROWS", 20)
    monkeypatch.setattr(N, "PAIRS_AT_ONCE", 50)
    sides = {s: _texts(70, seed) for seed, s in enumerate(("left", "right"))}
    want = {}
    for i, day, text in sides["left"]:
        for j, other_day, other in sides["right"]:
            if (not shared or day == other_day) and brute.above(text, other, 3, 5):
                want.setdefault(i, {})[j] = brute.cosine(text, other)
    left, right = (N.vectors(spark.createDataFrame(rows, "id int, day int, text string").select(
        F.struct("id").alias(s), "day", "text"), [s, *shared]) for s, rows in sides.items())

    def found(keep):
        pairs = N.similar_rows(left, right, (3, 5), keep, shared)
        assert "Join" not in pairs._jdf.queryExecution().toString()  # common words don't multiply rows
        return [(r.left.id, r.right.id, r.cosine) for r in pairs.collect()]

    pairs = found(N.ALL)
    assert len(pairs) == sum(map(len, want.values()))
    assert all(want[i][j] == pytest.approx(c) for i, j, c in pairs)
    first, nearest = {}, {}
    for i, j, _ in found(N.FIRST):
        first[i] = min(j, first.get(i, j))
    assert first == {i: min(js) for i, js in want.items()}
    for i, j, c in found(N.NEAREST):
        nearest[i] = min((-round(c, 9), j), nearest.get(i, (0, 0)))
    assert nearest == {i: min((-round(c, 9), j) for j, c in js.items()) for i, js in want.items()}
