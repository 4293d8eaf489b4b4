"""Compress vectors into one small code for each of their parts.

Vectors are cut into equal parts.  For each part, a codebook of entries is moved to where the
parts are, by rounds of assigning every part to its nearest entry and taking means.  Parts
are kept in metric trees of balls, which know the sum and the number of what they hold.  A
ball gets the entries that its parent could not rule out and passes fewer on; one that is
left with a single entry goes to it as a whole, without a look at its parts.

Components are integers, so sums, distances and ties are exact in any order of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields
from hashlib import sha256
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storyrank.session import Scratch

#: Vectors in one set of trees, and parts that a ball may hold without being divided.
TREE_ROWS, LEAF = 8192, 24
#: Components must stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


@dataclass
class Tree:
    """Balls over ``points``: ball i holds points[start[i]:stop[i]], and balls child[i] and child[i] + 1
    unless child[i] is 0.  Ball 0 holds all.  ``order`` tells where each point stood before."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    child: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    total: np.ndarray


def far(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(1, dtype=np.float64))


def anchors(points: np.ndarray) -> list[np.ndarray]:
    """About sqrt(n) groups of ``points``, each around an anchor that is nearer to them than the others.

    The point farthest from its anchor becomes the next one.  It can only win points that are
    farther from their anchor than half the way between both, so groups closer than that are skipped.
    """
    centres = [points[0]]
    distance = far(points, centres[0])
    by_distance = np.argsort(-distance, kind="stable")
    groups, reach = [(by_distance, distance[by_distance])], [distance[by_distance[0]]]
    while len(groups) ** 2 < len(points) and max(reach) > 0:
        widest = int(np.argmax(reach))
        new = points[groups[widest][0][0]]
        half = far(np.array(centres), new) / 2
        won, lengths = [], []
        for g in np.flatnonzero(np.array(reach) > half * (1 - 1e-9)).tolist():
            members, away = groups[g]
            within = np.searchsorted(-away, -half[g] * (1 - 1e-9))  # these are far enough out to be won
            to_new = far(points[members[:within]], new)
            taken = to_new < away[:within]
            won.append(members[:within][taken])
            lengths.append(to_new[taken])
            stay = np.append(~taken, np.ones(len(members) - within, bool))
            groups[g] = members[stay], away[stay]
            reach[g] = away[stay][0] if stay.any() else 0.0
        members, away = np.concatenate(won), np.concatenate(lengths)
        outwards = np.argsort(-away, kind="stable")
        groups.append((members[outwards], away[outwards]))
        reach.append(away[outwards[0]])
        centres.append(new)
    return [g for g, _ in groups if len(g)]


def joined(points: np.ndarray, groups: list[np.ndarray]) -> list | np.ndarray:
    """The groups in a binary tree, [left, right] each: the two that fit into the smallest ball are joined first."""
    nodes: list = list(groups)
    sizes = np.array([len(g) for g in groups], np.float64)
    means = np.array([points[g].mean(0) for g in groups])
    radii = np.array([far(points[g], m).max() for g, m in zip(groups, means, strict=True)])
    # The radius of the ball around any two balls; a joined one takes the place of its first half.
    both = (np.sqrt(((means[:, None] - means) ** 2).sum(2)) + radii[:, None] + radii) / 2
    np.fill_diagonal(both, np.inf)
    for _ in range(len(groups) - 1):
        i, j = divmod(int(np.argmin(both)), len(groups))
        nodes[i], nodes[j] = [nodes[i], nodes[j]], None
        means[i] = (means[i] * sizes[i] + means[j] * sizes[j]) / (sizes[i] + sizes[j])
        sizes[i] += sizes[j]
        radii[i] = both[i, j]
        both[j] = both[:, j] = np.inf
        live = np.isfinite(both[i])
        both[i, live] = both[live, i] = (far(means[live], means[i]) + radii[live] + radii[i]) / 2
        last = i
    return nodes[last] if len(groups) > 1 else nodes[0]


def grow(points: np.ndarray) -> Tree:
    """A tree from the middle out: anchors first, joined upwards into one ball and divided downwards into leaves."""
    balls: list[tuple] = []
    order: list[np.ndarray] = []
    held = 0

    def place(at: int, node: list | np.ndarray) -> None:
        """Fill ball ``at`` and those below it."""
        nonlocal held
        start, child = held, 0
        if isinstance(node, np.ndarray) and len(node) > LEAF and (groups := anchors(points[node]))[1:]:
            node = below(node, joined(points[node], groups))
        if isinstance(node, list):
            child = len(balls)
            balls.extend([(), ()])
            for i, half in enumerate(node):
                place(child + i, half)
        else:
            order.append(node)
            held += len(node)
        balls[at] = start, held, child

    def below(node: np.ndarray, part: list | np.ndarray) -> list | np.ndarray:
        """Places among all points in place of those among the points of ``node``."""
        return [below(node, p) for p in part] if isinstance(part, list) else node[part]

    balls.append(())
    place(0, np.arange(len(points)))
    moved = np.concatenate(order)
    points = points[moved]
    start, stop, child = np.array(balls, np.int64).T
    sums = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points, 0)])
    total = sums[stop] - sums[start]
    centre = total / (stop - start)[:, None]
    radius = np.array([far(points[a:b], c).max() for a, b, c in zip(start, stop, centre, strict=True)])
    return Tree(points, moved, start, stop, child, centre, radius, total)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest of ``entries`` for each point, and its squared distance."""
    squared = (entries ** 2).sum(1) - 2 * (points @ entries.T)
    best = squared.argmin(1)
    return best, squared[np.arange(len(points)), best] + (points ** 2).sum(1)


def owners(tree: Tree, entries: np.ndarray) -> Iterator[tuple[int, np.ndarray | int]]:
    """Balls that together hold all points, each with the entry that owns it or, for a leaf, one entry for each point."""
    apart = np.sqrt(((entries[:, None] - entries) ** 2).sum(2, dtype=np.float64))
    waiting = [(0, np.arange(len(entries)))]
    while waiting:
        ball, left = waiting.pop()
        away = ((entries[left] - tree.centre[ball]) ** 2).sum(1)
        closest = int(away.argmin())
        # An entry is out if the ball lies wholly on the near side of the plane halfway to the closest one.
        between = 2 * apart[left[closest], left]
        margin = away - away[closest] - between * tree.radius[ball]
        stays = (margin <= 1e-9 * (1 + away + away[closest])) & (between > 0)  # of equal entries the first one stays
        stays[closest] = True
        rest = left[stays]
        if len(rest) == 1:
            yield ball, int(rest[0])
        elif tree.child[ball]:
            waiting += [(tree.child[ball], rest), (tree.child[ball] + 1, rest)]
        else:
            yield ball, rest[nearest(tree.points[tree.start[ball]:tree.stop[ball]], entries[rest])[0]]


def tallied(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number and the sum of the points that are nearest to each entry."""
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    for ball, owner in owners(tree, entries):
        a, b = tree.start[ball], tree.stop[ball]
        if isinstance(owner, int):
            counts[owner] += b - a
            sums[owner] += tree.total[ball]
        else:
            np.add.at(counts, owner, 1)
            np.add.at(sums, owner, tree.points[a:b])
    return counts, sums


def assigned(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point and its squared distance, in the order the points had before."""
    codes = np.empty(len(tree.points), np.int64)
    for ball, owner in owners(tree, entries):
        codes[tree.start[ball]:tree.stop[ball]] = owner
    errors = ((tree.points - entries[codes]) ** 2).sum(1)
    back = np.argsort(tree.order)
    return codes[back], errors[back]


def packed(tree: Tree) -> bytes:
    out = BytesIO()
    np.savez(out, **{f.name: getattr(tree, f.name) for f in fields(tree)})
    return out.getvalue()


def unpacked(data: bytes) -> Tree:
    with np.load(BytesIO(data), allow_pickle=False) as found:
        return Tree(**{f.name: found[f.name] for f in fields(Tree)})


def usable(vector: Column) -> Column:
    """Whether a vector has no null or non-finite component."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x.cast("double")))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                     key: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",)
                     ) -> tuple[DataFrame, list[np.ndarray]]:
    """``keep`` columns of ``vectors`` with ``codes``, an entry for each part, and the squared
    ``error`` of their entries summed over all parts; beside it the codebooks.

    A component x counts as floor(scale * x).  A codebook starts as the parts of the vectors
    with the smallest keys, equal keys by vector and null keys last; fewer vectors than
    ``entries`` give fewer entries.  Ties go to the lower entry; an entry without parts stays.
    Repeated rows count as often as they occur.  Left out are vectors that are null or hold a
    null or non-finite component, and those of another length than the first one.  A length
    that can't be cut into ``parts``, or a component of 2**26 or more, stops the job.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-codes")
    scaled = F.transform(f"`{vector}`", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    kept = vectors.where(usable(F.col(f"`{vector}`"))).select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(f"`{key}`").alias("key"), scaled.alias("v"))
    first = [r.v for r in kept.orderBy(F.asc_nulls_last("key"), "v").limit(entries).collect()]
    size = len(first[0]) if first else parts
    if size % parts or not size:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    books = np.split(np.array([v for v in first if len(v) == size], np.int64).reshape(-1, size), parts, axis=1)

    row = kept.schema["row"].dataType
    forest = T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("trees", T.ArrayType(T.BinaryType()))])
    arrow = to_arrow_schema(forest)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in filled(batches, TREE_ROWS):
            points = table.column(1).combine_chunks().flatten().to_numpy().reshape(-1, size)
            if np.abs(points).max() >= LARGEST:
                raise ValueError(f"a scaled component is {LARGEST} or more")
            rows = table.column(0).combine_chunks()
            trees = [packed(grow(np.ascontiguousarray(p))) for p in np.split(points, parts, axis=1)]
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows).cast(arrow.field("rows").type),
                 pa.array([trees], arrow.field("trees").type)], schema=arrow)

    planted = scratch.table(kept.where(F.size("v") == size).select("row", "v").mapInArrow(plant, forest))
    width = size // parts

    def tally(books: list[np.ndarray]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts, sums = np.zeros((parts, len(books[0])), np.int64), np.zeros((parts, *books[0].shape), np.int64)
            for trees in (t for batch in batches for t in batch.column(0)):
                for i, tree in enumerate(trees):
                    n, total = tallied(unpacked(tree.as_py()), books[i])
                    counts[i] += n
                    sums[i] += total
            part, entry = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (part, entry, counts[part, entry])), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
                ["part", "entry", "n", "total"])
        return run

    for _ in range(rounds if first else 0):
        found = planted.select("trees").mapInArrow(tally(books), "part long, entry long, n long, total array<long>")
        totals = found.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
        books = [b.copy() for b in books]
        for r in totals.collect():  # one row for each entry at most
            books[r.part][r.entry] = np.array(r.total) // r.n

    out = T.StructType([*row.fields, *T._parse_datatype_string("codes array<int>, error long").fields])
    result, final = to_arrow_schema(out), books

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, trees in zip(*batch.columns, strict=True):
                codes, errors = zip(*(assigned(unpacked(t.as_py()), b) for t, b in zip(trees, final, strict=True)), strict=True)
                codes = pa.ListArray.from_arrays(np.arange(0, parts * len(codes[0]) + 1, parts, dtype=np.int32),
                                                 pa.array(np.column_stack(codes).ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.values.flatten(), codes, pa.array(sum(errors))], schema=result)

    return planted.mapInArrow(assign, out), books


def filled(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in tables of ``rows`` rows, the last one with what is left."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        while sum(b.num_rows for b in held) >= rows:
            table = pa.Table.from_batches(held)
            yield table.slice(0, rows)
            held = table.slice(rows).to_batches()
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings into four bytes each; sum the errors for every label."""
    vectors = spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet")
    coded, books = compress_vectors(vectors, keep=("vec_id", "label"))
    coded = Scratch(spark, "vector-codes").table(coded)
    digest = sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()
    sums = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
