"""The keyed headline store: one row per id, kept as a log of changes.

Every run of a streaming job writes the changes of whole batches, each batch's once,
with the batch's place in time.  A write counts once the commit file names it, so it is
all or nothing, and a retried one is computed from the same earlier state.  The store is
the fold of the named sets of changes over the rows it started from; from time to time
they are merged into such rows, so that neither reading nor writing depends on how many
writes came before.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyrank import schemas

#: Kinds of change: a whole new row for an id, or a number added to its score.
PUT, ADD = 0, 1
#: Batches take effect in this order.
ORDER = ["batch_end", "kind", "batch_seq"]


def scan(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a store with the declared five-column schema; an empty or missing store gives zero rows."""
    if fmt == "parquet" and not _exists(spark, path):
        return empty(spark)
    reader = spark.read.schema(schemas.STORE).format(fmt).options(**(options or {}))
    return reader.load(path).select(*schemas.STORE_COLUMNS)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.STORE)


def pick_one_per_id(rows: DataFrame, group: list[str] | None = None) -> DataFrame:
    """One row per _id (within ``group``): highest score, then smallest source, original_text, text."""
    group = group or []
    key = F.struct((-F.col("score")).alias("neg_score"), "source", "original_text", "text")
    best = rows.groupBy(*group, "_id").agg(F.min(key).alias("_k"))
    return best.select(*group, "_id", F.col("_k.original_text").alias("original_text"),
                       F.col("_k.text").alias("text"), (-F.col("_k.neg_score")).alias("score"),
                       F.col("_k.source").alias("source"))


def upsert(store: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Replace stored rows by id; ``new_rows`` must hold one row per _id."""
    kept = store.join(new_rows.select("_id"), "_id", "left_anti")
    return kept.unionByName(new_rows.select(*schemas.STORE_COLUMNS))


def fold(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The store after ``changes`` (CHANGES columns) in batch order.

    A new row replaces what earlier batches had added to its id; a null score stays null.
    Additions to ids that the store doesn't hold are ignored.
    """
    values = schemas.STORE_COLUMNS[1:]
    put = changes.where(F.col("kind") == PUT).groupBy("_id").agg(
        F.max(F.struct(F.struct(*ORDER).alias("at"), *values)).alias("put"))
    later = F.col("put").isNull() | (F.struct(*ORDER) > F.col("put.at"))
    added = (changes.where(F.col("kind") == ADD).join(put, "_id", "left").where(later)
             .groupBy("_id").agg(F.sum("score").alias("added")))
    stored = upsert(base, put.select("_id", *[F.col(f"put.{c}").alias(c) for c in values]))
    return stored.join(added, "_id", "left").select(
        "_id", "original_text", "text", (F.col("score") + F.coalesce("added", F.lit(0))).alias("score"), "source")


def row_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Each row of ``stored`` that a batch of ``changes`` creates or changes: ORDER, old_score and the row after the batch.

    A batch that writes the values that are stored already gives no row.
    """
    values = schemas.STORE_COLUMNS[1:]
    touched = stored.join(changes.select("_id").distinct(), "_id", "left_semi").select(
        F.lit(None).cast("timestamp").alias("batch_end"), F.lit(PUT).alias("kind"), F.lit(0).alias("batch_seq"), *schemas.STORE_COLUMNS)
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy("_id").orderBy(*ORDER)
    rows = touched.unionByName(changes).withColumn("puts", F.count_if(F.col("kind") == PUT).over(in_order.rowsBetween(*so_far)))
    since_put = Window.partitionBy("_id", "puts").orderBy(*ORDER).rowsBetween(*so_far)
    put = F.first(F.struct(*values)).over(since_put)
    added = F.sum(F.when(F.col("kind") == ADD, F.col("score"))).over(since_put)
    rows = rows.where("puts > 0").select("_id", *ORDER, put.alias("put"), added.alias("added"))
    after = F.struct("put.original_text", "put.text", (F.col("put.score") + F.coalesce("added", F.lit(0))).alias("score"), "put.source")
    rows = rows.select("_id", *ORDER, after.alias("after"))
    rows = rows.withColumn("before", F.lag("after").over(in_order))
    changed = F.col("before").isNull() | ~F.col("before").eqNullSafe(F.col("after"))
    return rows.where(F.col("batch_end").isNotNull() & changed).select(
        *ORDER, "_id", F.col("before.score").alias("old_score"), "after.*")


class Numbered:
    """Parquet tables with a growing number each, below one folder."""

    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def path(self, n: int) -> str:
        return f"{self.root}/n={n:012d}"

    def committed(self, before: int | None = None) -> list[int]:
        fs, p = _fs(self.spark, self.root)
        found = [s.getPath() for s in fs.listStatus(p)] if fs.exists(p) else []
        numbers = sorted((int(f.getName()[2:]), f) for f in found if f.getName().startswith("n="))
        return [n for n, f in numbers if (before is None or n < before) and fs.exists(f.suffix("/_SUCCESS"))]

    def read(self, *numbers: int) -> DataFrame:
        if not numbers:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self.path, numbers))

    def write(self, df: DataFrame, n: int) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path(n))


class CommitFile:
    """The newest of the facts that were committed, without a look at older ones.

    Two files are written in turn.  If a write is cut off, the other file still holds the
    facts before it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.paths = spark, [f"{path}-{i}.json" for i in (0, 1)]

    def read(self) -> dict | None:
        found = [facts for path in self.paths if (facts := self._facts(path))]
        return max(found, key=lambda f: f["step"], default=None)

    def _facts(self, path: str) -> dict | None:
        fs, p = _fs(self.spark, path)
        if not fs.exists(p):
            return None
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            return json.loads(text)
        except ValueError:  # cut off
            return None

    def write(self, facts: dict) -> None:
        """Commit ``facts``; their ``step`` must be one more than that of the last ones."""
        fs, p = _fs(self.spark, self.paths[facts["step"] % 2])
        stream = fs.create(p, True)
        try:
            stream.write(bytearray(json.dumps(facts).encode()))
        finally:
            stream.close()


class StoreLog:
    """A store below ``root`` that starts from ``initial`` and takes sets of changes.

    A state says which tables make up the store: ``merged`` whole rows and later ``changes``.
    """

    #: Sets of changes that are read one by one before they are merged into whole rows.
    MERGED_AFTER = 16

    def __init__(self, spark: SparkSession, root: str, initial: DataFrame):
        self.initial = initial
        self.changes = Numbered(spark, f"{root}/changes", schemas.CHANGES)
        self.merged = Numbered(spark, f"{root}/merged", schemas.STORE)
        self.commits = CommitFile(spark, f"{root}/commit")

    def state(self) -> dict:
        """The newest state."""
        return self.commits.read() or {"step": 0, "merged": None, "changes": []}

    def read(self, state: dict | None = None) -> DataFrame:
        """The store in ``state``, by default the newest one."""
        state = state or self.state()
        base = self.merged.read(state["merged"]) if state["merged"] else self.initial
        return fold(base, self.changes.read(*state["changes"])) if state["changes"] else base

    def write(self, changes: DataFrame | None, state: dict | None = None, **facts) -> dict:
        """Commit ``changes`` on top of ``state``, with ``facts`` beside them, and return the new state."""
        newest = self.state()
        state, step = state or newest, newest["step"] + 1
        merged, sets = state["merged"], state["changes"]
        if changes is not None:
            if len(sets) >= self.MERGED_AFTER:
                self.merged.write(self.read(state), step)
                merged, sets = step, []
            self.changes.write(changes, step)
            sets = [*sets, step]
        new = {**facts, "step": step, "merged": merged, "changes": sets}
        self.commits.write(new)
        return new


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))
