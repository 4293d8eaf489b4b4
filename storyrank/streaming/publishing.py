"""What a running store publishes: every change of a row, and the top stories at each full hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyrank import schemas
from storyrank.config import POST_SOURCE
from storyrank.session import scratch_table
from storyrank.sources import store
from storyrank.streaming.jobs import HEADLINES, StoreStream

HOUR = 3_600_000_000


class PublishingStream(StoreStream):
    """A store whose run appends its row changes to a table of their own, one set for each write.

    A set is written before the commit that names it, so a write that is tried again
    replaces its set instead of publishing it twice.
    """

    def __init__(self, spark: SparkSession, topics: dict, initial: DataFrame, root: str, *how):
        super().__init__(spark, topics, initial, root, *how)
        self.published = store.Numbered(spark, f"{root}/published", schemas.ROW_CHANGES)

    def commit(self, stored: DataFrame, changes: DataFrame, state: dict, facts: dict) -> dict:
        changes, n = scratch_table(changes), state.get("published", 0) + 1
        topic = F.when(F.col("kind") == store.PUT, HEADLINES).otherwise(POST_SOURCE)
        self.published.write(store.row_changes(stored, changes).withColumns({"changed_at": F.col("batch_end"), "topic": topic}), n)
        facts = {**facts, "until": max(facts["until"] or 0, state.get("until") or 0)}
        self.publish(stored, n, state, facts)
        return super().commit(stored, changes, state, {**facts, "published": n})

    def publish(self, stored: DataFrame, n: int, state: dict, facts: dict) -> None:
        """Publish what else follows from set ``n`` of changes."""

    def all_published(self, table: store.Numbered) -> DataFrame:
        """Everything that the run has published in ``table``."""
        return table.read(*range(1, self.log.state().get("published", 0) + 1))


class HourlyBoards(PublishingStream):
    """Publishes the top stories at every full hour after ``start`` (microseconds), also on quiet topics."""

    #: Set by ``after``.
    start_at = 0

    @classmethod
    def after(cls, start: int) -> type[HourlyBoards]:
        """The kind of stream whose first board is due at the full hour after ``start``."""
        return type(cls.__name__, (cls,), {"start_at": start})

    def __init__(self, *args):
        super().__init__(*args)
        self.boards = store.Numbered(self.spark, f"{self.root}/boards", schemas.BOARDS)

    def due(self, state: dict, now: int | None) -> bool:
        return now is not None and now // HOUR > (state.get("until") or self.start_at) // HOUR

    def publish(self, stored: DataFrame, n: int, state: dict, facts: dict) -> None:
        first = (state.get("until") or self.start_at) // HOUR + 1
        # What is applied ahead of its time ends a replay; its board is the first that shows all batches.
        last = -(-facts["until"] // HOUR) if "ahead_of" in facts else facts["until"] // HOUR
        self.boards.write(hourly_boards(stored, self.published.read(n), first, last), n)


def hourly_boards(stored: DataFrame, changed: DataFrame, first: int, last: int, k: int = 10) -> DataFrame:
    """The ``k`` stories with the highest scores at each full hour from ``first`` to ``last``, counted from 1970.

    ``changed`` are the changes to ``stored`` since the hour before.  Of the rows that no
    batch changes, only the ``k`` best can be on a board, so only these are repeated for each hour.
    """
    if last < first:
        return stored.sparkSession.createDataFrame([], schemas.BOARDS)
    columns = ["_id", "original_text", "score", "source"]
    ids = changed.select("_id").distinct()
    still = stored.join(ids, "_id", "left_anti").where("score is not null").orderBy(F.desc("score"), "_id").limit(k)
    still = still.select(*columns, F.lit(first).alias("hour"), F.lit(last).alias("until"))

    at = F.struct("changed_at", "topic", "batch_seq")
    nothing = F.lit(None)
    before = stored.join(ids, "_id", "left_semi").select(*columns, F.lit(first).alias("hour"), F.struct(
        nothing.cast("timestamp").alias("changed_at"), nothing.cast("string").alias("topic"), nothing.cast("int").alias("batch_seq")).alias("at"))
    shown = F.greatest(F.ceil(F.unix_micros("changed_at") / F.lit(HOUR)).cast("int"), F.lit(first))
    rows = before.unionByName(changed.select(*columns, shown.alias("hour"), at.alias("at"))).where(F.col("hour") <= last)
    newest = rows.groupBy("_id", "hour").agg(F.max(F.struct("at", *columns[1:])).alias("row"))
    until = F.coalesce(F.lead("hour").over(Window.partitionBy("_id").orderBy("hour")) - 1, F.lit(last))
    moving = newest.withColumn("until", until).select("_id", "row.original_text", "row.score", "row.source", "hour", "until")

    boards = still.unionByName(moving.where("score is not null")).withColumn("hour", F.explode(F.sequence("hour", "until")))
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("score"), "_id"))
    return boards.withColumn("rank", rank).where(F.col("rank") <= k).withColumn("hour", F.timestamp_micros(F.col("hour") * F.lit(HOUR)))
