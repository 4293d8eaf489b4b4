import math
import random

import numpy as np
import pytest

from storyrank.llm import vectorcodes


def brute(rows, parts, entries, rounds, scale):
    """Codes and errors by comparing each part with each entry."""
    kept = [(k, [math.floor(x * scale) for x in v]) for k, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0], r[1]))
    width = len(kept[0][1]) // parts
    cut = [[tuple(v[i * width:(i + 1) * width]) for i in range(parts)] for _, v in kept]
    books = [[c[i] for c in cut[:entries]] for i in range(parts)]

    def closest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for i, book in enumerate(books):
            members = {}
            for c in cut:
                members.setdefault(closest(c[i], book)[1], []).append(c[i])
            books[i] = [tuple(sum(x) // len(members[e]) for x in zip(*members[e], strict=True)) if e in members else book[e]
                        for e in range(len(book))]
    found = []
    for (k, _), c in zip(kept, cut, strict=True):
        ends = [closest(p, b) for p, b in zip(c, books, strict=True)]
        found.append((k, [i for _, i in ends], sum(d for d, _ in ends)))
    return found, books


@pytest.mark.parametrize("seed", [0, 1])
def test_against_brute_force(spark, seed, monkeypatch):
    monkeypatch.setattr(vectorcodes, "TREE_ROWS", 100)
    r = random.Random(seed)
    centres = [[r.uniform(-1, 1) for _ in range(8)] for _ in range(12)]
    rows = [(i, [float(np.float32(c + r.gauss(0, 0.1))) for c in r.choice(centres)]) for i in range(700)]
    rows += [(700 + i, [0.5] * 8) for i in range(60)]  # copies
    rows += [(800 + i, [r.choice([-0.002, 0.0, 0.002]) for _ in range(8)]) for i in range(200)]  # ties
    rows += [(-1, [0.5] * 8), (-2, [0.5] * 8), (5, [0.5] * 8), (1001, None), (1002, [None] * 8), (1003, [float("nan")] * 8),
             (1004, [0.1] * 7 + [float("-inf")]), (None, [0.25] * 8)]
    r.shuffle(rows)
    df = spark.createDataFrame([(k, v, "x") for k, v in rows], "vec_id long, embedding array<float>, codes string").repartition(3)
    got, books = vectorcodes.compress_vectors(df, parts=2, entries=20, rounds=4)
    want, wanted_books = brute(rows, 2, 20, 4, 1024)
    assert [[tuple(e) for e in b.tolist()] for b in books] == wanted_books
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


def test_whole_balls_are_owned():
    """Groups that lie apart go to their entries without a look at their points."""
    r = np.random.default_rng(3)
    points = np.concatenate([r.integers(-20, 20, (500, 4)) + 10_000 * i for i in range(6)])
    tree = vectorcodes.grow(points)
    assert sorted(tree.order.tolist()) == list(range(3000))
    entries = np.arange(6)[:, None] * 10_000 + np.zeros((1, 4), np.int64)
    found = list(vectorcodes.owners(tree, entries))
    assert all(isinstance(owner, int) for _, owner in found) and len(found) < 60
    assert vectorcodes.tallied(tree, entries)[0].tolist() == [500] * 6


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    got, books = vectorcodes.compress_vectors(empty)
    assert got.collect() == [] and [len(b) for b in books] == [0] * 4
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    got, _ = vectorcodes.compress_vectors(df, parts=2)
    assert [tuple(r) for r in got.collect()] == [(1, [0, 0], 0)]
    with pytest.raises(ValueError, match="equal parts"):
        vectorcodes.compress_vectors(df, parts=4)
