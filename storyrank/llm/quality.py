"""Score the quality of documents from their lines.

A conditional random field labels every line good or bad by its own shape and that of the
lines around it.  A document's quality is the share of its text in good lines, turned into
a probability by a curve fitted to the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm import crf
from storyrank.llm.rows import documents, map_texts
from storyrank.llm.samples import held_out, labelled_texts

GOOD = 1
ACCEPTED = 0.7
#: Each measure of a line falls into one of this many bins; one more stands for a missing neighbour.
BINS = 16
KINDS = ("upper", "digit", "space", "stop", "symbol")
MEASURES = (*KINDS, "length", "distinct words", "repeated words", "word length")


def byte_kinds() -> np.ndarray:
    """The kind of each byte: its place in KINDS, or len(KINDS) for all others."""
    kinds = np.full(256, len(KINDS), np.uint8)
    for b in range(128):
        c = chr(b)
        kinds[b] = (0 if c.isupper() else 1 if c.isdigit() else 2 if c in " \t\r" else 3 if c in ".,;:?'\"()-"
                    else len(KINDS) if c.islower() or c == "\n" else 4)
    return kinds


BYTE_KINDS = byte_kinds()


def line_features(texts: list[str]) -> tuple[crf.Items, np.ndarray, np.ndarray]:
    """The features of every line of ``texts``, the lines' lengths in bytes, and which begin a text."""
    lines = [line for t in texts for line in t.split("\n")]
    first = np.zeros(len(lines), bool)
    first[np.cumsum([0, *(t.count("\n") + 1 for t in texts[:-1])])] = True
    data = np.frombuffer("\n".join([*lines, ""]).encode(), np.uint8)
    ends = np.flatnonzero(data == ord("\n"))
    starts = np.append(0, ends[:-1] + 1)
    sizes = ends - starts
    kinds = BYTE_KINDS[data]
    measures = []
    for kind in range(len(KINDS)):
        before = np.append(0, np.cumsum(kinds == kind, dtype=np.int64))
        measures.append((before[ends] - before[starts]) / np.maximum(sizes, 1))
    words = [line.split() for line in lines]
    counts = np.array([len(w) for w in words])
    measures.append(np.log2(sizes + 1) / BINS)
    measures.append(np.array([len(set(w)) for w in words]) / np.maximum(counts, 1))
    measures.append(np.array([sum(map(eq, w, w[1:])) for w in words]) / np.maximum(counts, 1))
    measures.append(sizes / np.maximum(counts, 1) / 2 / BINS)
    own = np.minimum(np.column_stack(measures) * BINS, BINS - 1).astype(np.int64)
    last = np.append(first[1:], True)
    previous = np.where(first[:, None], BINS, np.roll(own, 1, axis=0))
    following = np.where(last[:, None], BINS, np.roll(own, -1, axis=0))
    found = np.column_stack([own, previous, following])
    found += np.arange(found.shape[1]) * (BINS + 1)
    return crf.Items(found.reshape(-1), np.arange(len(lines) + 1) * found.shape[1]), sizes, first


@dataclass(frozen=True)
class QualityModel:
    learned: crf.Field
    slope: float
    middle: float

    def good_share(self, texts: list[str]) -> np.ndarray:
        """The share of each text, by length, that is in good lines."""
        items, sizes, first = line_features(texts)
        good = self.learned.marginals(items.scores(self.learned.weights), first)[:, GOOD]
        starts, weights = np.flatnonzero(first), sizes + 1
        return np.add.reduceat(good * weights, starts) / np.add.reduceat(weights, starts)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.slope * (self.good_share(texts) - self.middle)))


def learn(samples: list[tuple[str, int]], rounds: int = 8, batch: int = 200) -> QualityModel:
    """Fit a model to texts labelled 1 (good) or 0; every line begins with its text's label."""
    order = np.random.default_rng(0).permutation(len(samples))
    samples = [samples[i] for i in order]
    batches = []
    for at in range(0, len(samples), batch):
        part = samples[at:at + batch]
        items, sizes, first = line_features([t for t, _ in part])
        truth = np.array([q for _, q in part], np.int64)[np.cumsum(first) - 1]
        batches.append((items, np.arange(len(sizes)), truth, first))
    model = QualityModel(crf.fit(batches, 3 * len(MEASURES) * (BINS + 1), 2, rounds), 1.0, 0.0)
    if not samples:
        return model
    share, truth = model.good_share([t for t, _ in samples]), np.array([q for _, q in samples])
    # Logistic regression on the share, by Newton's method; a small penalty keeps the curve finite.
    x, w = np.column_stack([share, np.ones_like(share)]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (truth - p) - 0.01 * w)
    slope = max(w[0], 1e-6)
    return QualityModel(model.learned, slope, -w[1] / slope)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the quality ``score`` (0 to 1) of each whole text.

    Null and empty texts are scored as one empty line; repeated rows get equal scores.
    """
    return map_texts(docs, lambda texts: [model.scores(texts)], "score double", text, keep)


def fitted(spark: SparkSession, folder: str, sample: int = 2_000) -> QualityModel:
    """A model fitted on at most ``sample`` labelled documents of ``folder``, none of them held out."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    known = labels.where(~held_out()).select("doc_id", F.col("quality").cast("int").alias("label"))
    return learn(labelled_texts(documents(spark, folder), known, sample))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model fitted on labelled ones."""
    found = score_quality(documents(spark, folder), fitted(spark, folder))
    return found.select("doc_id", held_out().alias("held_out"), "score",
                        (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
