"""Cosine similarity of two large sets of texts, compared block by block.

Almost every text shares a common word with very many others, so a join on words makes far
more rows than there are similar texts.  Here the right side is cut into blocks that fit into
a task's memory.  The left rows stream past each block, their dot products are added up in
place, and only pairs above the threshold leave the task.  What is shuffled grows with the
rows of both sides, not with the words that they share.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storyrank.operators.features import EMPTY_TOKEN_BUCKET, with_counts

#: Right rows that a task holds at once, and pairs that it hands over at once.
BLOCK_ROWS, PAIRS_AT_ONCE = 1 << 16, 1 << 15
#: Tasks for each core of the cluster.
TASKS_A_CORE = 4
#: Which of the similar right rows are kept for a left row: all; the most similar; the first in the order of ``right``.
ALL, NEAREST, FIRST = "all", "nearest", "first"
#: Cosines that are this close to the highest are all kept as nearest, so that callers may round them.
CLOSE = 1e-8


def vectors(rows: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """``keys`` of ``rows`` with the ``counts`` of their words; rows without any word are left out."""
    counted = with_counts(rows, keys, text)
    return counted.withColumn("counts", F.filter("counts", lambda c: c["bucket"] != EMPTY_TOKEN_BUCKET)).where(F.size("counts") > 0)


class Block:
    """Right rows in their order, with their word counts listed by bucket."""

    def __init__(self, batches: list[pa.RecordBatch], threshold: tuple[int, int]):
        self.threshold = threshold
        self.rows = pa.concat_arrays([b.column("right") for b in batches])
        sizes, buckets, weights = (np.concatenate(c) for c in zip(*map(counts_of, batches), strict=True))
        owners = np.repeat(np.arange(len(sizes)), sizes)
        self.squares = squared_lengths(sizes, weights)
        order = np.argsort(buckets, kind="stable")
        self.buckets, self.owners, self.weights = buckets[order], owners[order], weights[order]
        self.shortest, self.longest = self.squares.min().item(), self.squares.max().item()
        self.sums = np.zeros(len(sizes), weights.dtype)

    def similar(self, batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each left row of ``batch`` its place, and the places and cosines of the right rows above the threshold."""
        sizes, buckets, weights = counts_of(batch)
        p, q = self.threshold
        squares = squared_lengths(sizes, weights)
        # No pair with a smaller dot product can pass.
        least = p / q * np.sqrt(squares.astype(float) * self.shortest) * (1 - 1e-9)
        least = least.astype(weights.dtype).tolist()
        begins, ends = (np.searchsorted(self.buckets, buckets, s).tolist() for s in ("left", "right"))
        weights, at = weights.tolist(), 0
        for i, (size, square) in enumerate(zip(sizes.tolist(), squares.tolist(), strict=True)):
            places = []
            for j in range(at, at + size):
                if begins[j] < ends[j]:
                    places.append(self.owners[begins[j]:ends[j]])
                    self.sums[places[-1]] += self.weights[begins[j]:ends[j]] * weights[j]
            at += size
            if not places:
                continue
            touched = np.concatenate(places)
            found = np.sort(touched[self.sums[touched] > least[i]])
            found = found[np.append(True, found[1:] != found[:-1])] if len(found) else found
            dots, others = self.sums[found], self.squares[found]
            self.sums[touched] = 0
            if not len(found):
                continue
            cosines = dots / np.sqrt(float(square) * others.astype(float))
            above = self.above(dots, square, others, cosines)
            if above.any():
                yield i, found[above], cosines[above]

    def above(self, dots: np.ndarray, square: float, others: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """The strict threshold test, on integers where the weights are counts, so that ties never pass."""
        p, q = self.threshold
        if dots.dtype.kind == "f":
            return cosines > p / q
        if max(p, q) ** 2 * square * self.longest >= 2 ** 63:
            dots, others = dots.astype(object), others.astype(object)
        return (q * q * dots * dots > p * p * square * others).astype(bool)


def counts_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many words each row has, and the buckets and weights of all."""
    buckets, weights = batch.column("buckets"), batch.column("weights")
    return pc.list_value_length(buckets).to_numpy(), buckets.flatten().to_numpy(), weights.flatten().to_numpy()


def squared_lengths(sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sum of squares of each row's weights; every row has some."""
    return np.add.reduceat(weights * weights, np.cumsum(sizes) - sizes)


def chosen(places: np.ndarray, cosines: np.ndarray, keep: str) -> tuple[np.ndarray, np.ndarray]:
    if keep == FIRST:
        return places[:1], cosines[:1]
    if keep == NEAREST:
        close = cosines >= cosines.max() - CLOSE
        places, cosines = places[close], cosines[close]
        first = [0] if cosines.min() == cosines.max() else np.unique(cosines, return_index=True)[1]
        return places[first], cosines[first]
    return places, cosines


def similar_rows(left: DataFrame, right: DataFrame, threshold: tuple[int, int], keep: str = ALL,
                 shared: Sequence[str] = ()) -> DataFrame:
    """(left, right, cosine) of the pairs of rows whose cosine is above ``threshold``.

    ``left`` and ``right`` hold a struct of that name, which is handed through, the ``counts`` of
    ``vectors`` and the ``shared`` columns, in which the rows of a pair are equal.  With NEAREST or FIRST each
    left row keeps, from every block, only the right rows that can still be the most similar or the
    first; of equal cosines that is the one whose struct comes first.
    """
    spark = left.sparkSession
    tasks = TASKS_A_CORE * spark.sparkContext.defaultParallelism
    right = right.dropna(subset=list(shared)) if shared else right
    sizes = right.groupBy(*shared).count().agg(F.sum("count").alias("all"), F.max("count").alias("most")).first()
    every, most = sizes["all"] or 1, sizes["most"] or 1
    blocks = -(-most // BLOCK_ROWS)
    # A large group's left rows are dealt out to many tasks, each with a copy of the block.
    slices = -(-tasks * most // (every * blocks))
    tasks = max(tasks, blocks * slices)

    def dealt(rows: DataFrame, side: str, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        found = rows.withColumn(own, F.pmod(F.xxhash64(side), F.lit(own_parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))))
        start = F.xxhash64(*shared) if shared else F.lit(0)
        return found.select(
            F.pmod(start + F.col("block") * slices + F.col("slice"), F.lit(tasks)).cast("int").alias("task"),
            F.struct(*shared, "block", "slice").cast("string").alias("cell"), F.lit(side == "left").alias("passing"),
            side, F.col("counts.bucket").alias("buckets"), F.col("counts.tf").alias("weights"))

    rows = dealt(right, "right", "block", blocks, "slice", slices).unionByName(
        dealt(left, "left", "slice", slices, "block", blocks), allowMissingColumns=True)
    rows = rows.repartitionById(tasks, F.col("task")).sortWithinPartitions("cell", "passing", "right").drop("task")
    schema = T.StructType([rows.schema["left"], rows.schema["right"], T.StructField("cosine", T.DoubleType())])
    arrow = to_arrow_schema(schema)

    def pairs(batch: pa.RecordBatch, block: Block, found: list) -> pa.RecordBatch:
        lefts = np.repeat([i for i, _, _ in found], [len(places) for _, places, _ in found])
        places, cosines = (np.concatenate([f[k] for f in found]) for k in (1, 2))
        columns = batch.column("left").take(pa.array(lefts)), block.rows.take(pa.array(places)), pa.array(cosines)
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, held, block = None, [], None
        for batch in batches:
            at = 0
            for (cell, passing), run in groupby(zip(batch.column("cell").to_pylist(), batch.column("passing").to_pylist(), strict=True)):
                part = batch.slice(at, sum(1 for _ in run))
                at += len(part)
                if cell != here:
                    here, held, block = cell, [], None
                if not passing:
                    held.append(part)
                    continue
                if held:
                    block, held = Block(held, threshold), []
                if block is None:
                    continue  # nothing to compare with
                found, size = [], 0
                for i, places, cosines in block.similar(part):
                    found.append((i, *chosen(places, cosines, keep)))
                    size += len(found[-1][1])
                    if size >= PAIRS_AT_ONCE:
                        yield pairs(part, block, found)
                        found, size = [], 0
                if found:
                    yield pairs(part, block, found)

    return rows.mapInArrow(compare, schema)
