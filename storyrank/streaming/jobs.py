"""Structured Streaming jobs over the two topics and the keyed store.

A trigger hands its messages to a job, which groups them into the batches that their
landing times define: 10-second headline intervals cut into runs of 500, and 2-second
post intervals.  Whole batches are worked on together, keyed by batch, a bounded number of
messages at once, and each batch's changes are written to the store's log once.

An interval is over when a later message has landed, or when the clock has passed its end
and no message came with the last trigger.  Messages of other intervals wait.

Every write names the trigger and the last batch that it holds.  After a stop, the trigger
goes on behind that batch, so no batch is skipped or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storyrank import schemas
from storyrank.config import BATCH_CAP, HEADLINE_MAX_PER_BATCH, HEADLINE_TRIGGER_SECONDS, POST_DEDUP_HOURS, \
    POST_TRIGGER_SECONDS
from storyrank.operators import batching, boost, cleaning, consolidate as C, dedup
from storyrank.operators.nearness import ALL, NEAREST
from storyrank.session import scratch_table, temporary_tables
from storyrank.sources import messages, store
from storyrank.sources.tables import spread
from storyrank.sources.topics import Topic

MSG_KEY = ["topic_partition", "msg_offset"]
HEADLINES, POSTS, CLOCK = "headlines", "posts", "clock"
SECONDS = {HEADLINES: HEADLINE_TRIGGER_SECONDS, POSTS: POST_TRIGGER_SECONDS}


def interval_end() -> Column:
    """When the interval of a message of either topic ends, in microseconds."""
    return F.unix_micros(F.when(F.col("topic") == HEADLINES, batch_end(HEADLINES)).otherwise(batch_end(POSTS)))


def batch_end(topic: str):
    return F.timestamp_micros(F.unix_micros(batching.interval_start(F.col("landed_at"), SECONDS[topic]))
                              + F.lit(SECONDS[topic] * 1_000_000))


def headline_changes(msgs: DataFrame, most: int = HEADLINE_MAX_PER_BATCH) -> DataFrame:
    """The rows that each headline batch puts into the store."""
    bk = batching.HEADLINE_BATCH_KEY
    keys = batching.headline_batches(msgs.select(*MSG_KEY, "landed_at"), HEADLINE_TRIGGER_SECONDS, most)
    cleaned = cleaning.clean_rows(cleaning.with_seed_score(messages.decode_headlines(msgs)), MSG_KEY)
    return put_rows(cleaned.join(keys.select(*MSG_KEY, *bk), MSG_KEY), bk).select(
        (F.col("batch_start") + F.expr(f"interval {HEADLINE_TRIGGER_SECONDS} seconds")).alias("batch_end"),
        F.lit(store.PUT).alias("kind"), "batch_seq", *schemas.STORE_COLUMNS)


def put_rows(cleaned: DataFrame, bk: list[str]) -> DataFrame:
    """Cleaned headline rows of each batch, consolidated, cut to the cap, cleaned again, one row per id."""
    capped = C.cap(C.as_output(C.consolidate(cleaned, bk), bk), bk, BATCH_CAP)
    return store.pick_one_per_id(C.reclean(capped, bk), bk)


def post_changes(msgs: DataFrame, heads: DataFrame, keep: str = ALL) -> DataFrame:
    """What each post batch adds to the score of the headlines that its posts match.

    ``heads`` are stored headlines with the places in time ``since`` and ``until`` between
    which they are stored so, null for always.  Where all are stored for always, NEAREST may be kept.
    """
    at = F.struct(F.col("batch_end").alias("batch_end"), F.lit(store.ADD).alias("kind"), F.lit(0).alias("batch_seq"))
    decoded = messages.decode_posts(msgs.withColumn("batch_end", batch_end(POSTS)), keep=["batch_end", *MSG_KEY])
    cleaned = cleaning.clean_rows(decoded, ["batch_end", *MSG_KEY], require_score=True)
    pairs = boost.candidates(boost.post_contents(cleaned, ["batch_end"]), heads, ["batch_end"], head_columns=["since", "until"], keep=keep)
    stored = (F.col("since").isNull() | (F.col("since") < at)) & (F.col("until").isNull() | (F.col("until") > at))
    matches = boost.best_match(pairs.where(stored), ["batch_end"])
    return matches.groupBy("batch_end", F.col("headline_id").alias("_id")).agg(F.sum("post_score").alias("score")).select(
        "batch_end", F.lit(store.ADD).alias("kind"), F.lit(0).alias("batch_seq"), "_id",
        *[F.lit(None).cast("string").alias(c) for c in ("original_text", "text")], "score",
        F.lit(None).cast("string").alias("source"))


def versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The texts of ``stored`` rows and of those that ``changes`` put, each with the time between which it holds.

    Headlines are sent again at every poll.  A row that only repeats the text before it
    starts no version, so a post doesn't meet each repetition.
    """
    at = F.struct(*store.ORDER)
    rows = stored.withColumn("since", F.lit(None).cast(schemas.PLACE)).unionByName(
        changes.where(F.col("kind") == store.PUT).select(*schemas.STORE_COLUMNS, at.alias("since")))
    in_time = Window.partitionBy("_id").orderBy(F.asc_nulls_first("since"))
    rows = rows.withColumn("before", F.lag(F.struct("text")).over(in_time))
    rows = rows.where(F.col("before").isNull() | ~F.col("before.text").eqNullSafe(F.col("text"))).drop("before")
    return rows.withColumn("until", F.lead("since").over(in_time))


class StoreStream:
    """One store fed by topics; ``apply(stored, messages, earlier, step)`` gives the changes of whole
    batches.  ``step`` numbers this call; ``earlier`` are the ones since the store was last merged."""

    #: Messages that are worked on together; more are cut between batches.
    AT_ONCE = 1_000_000

    def __init__(self, spark: SparkSession, topics: dict[str, Topic], initial: DataFrame, root: str,
                 apply: Callable[[DataFrame, DataFrame, list[int], int], DataFrame], name: str):
        self.spark, self.topics, self.root, self.apply, self.name = spark, topics, root, apply, name
        self.log = store.StoreLog(spark, f"{root}/store", initial)
        self.waiting = store.Numbered(spark, f"{root}/waiting", schemas.TOPIC_MESSAGES)
        self.timed = False

    def _stream(self) -> DataFrame:
        """All topics, and a clock whose ticks start triggers on quiet topics."""
        names = schemas.MESSAGES.fieldNames()
        ticks = self.spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load()
        found = ticks.select(*[F.col("timestamp").alias(n) if n == "landed_at" else F.lit(None).cast(schemas.MESSAGES[n].dataType).alias(n)
                               for n in names], F.lit(CLOCK).alias("topic"))
        for name, topic in self.topics.items():
            found = found.unionByName(topic.stream(self.spark).withColumn("topic", F.lit(name)))
        return found

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            self._take(batch, batch_id + 1)

    def _take(self, batch: DataFrame, trigger: int) -> None:
        state = self.log.state()
        state = state.get("ahead_of", state)
        if state.get("trigger") == trigger and state["upto"] is None:
            return  # written whole before a stop
        left = self.waiting.read(*[state["waiting"]] if state.get("waiting") else [])
        fresh = spread(batch.select(*schemas.TOPIC_MESSAGES.fieldNames()))
        msgs = scratch_table(left.withColumn("fresh", F.lit(False)).unionByName(fresh.withColumn("fresh", F.lit(True))))
        clock = F.col("topic") == CLOCK
        landed = F.unix_micros("landed_at")
        seen = msgs.agg(F.max(F.when(~clock, landed)).alias("newest"), F.max(F.when(clock, landed)).alias("now"),
                        F.count_if(~clock).alias("all"), F.count_if(~clock & F.col("fresh")).alias("fresh")).first()
        newest = seen["now"] if self.timed and not seen["fresh"] else seen["newest"]
        if not seen["all"] and not self.due(state, newest):
            return
        msgs = msgs.where(~clock).withColumn("end", interval_end())
        over = F.coalesce(F.col("end") <= F.lit(newest).cast("long"), F.lit(False))
        self.waiting.write(msgs.where(~over), trigger)
        self._apply(msgs.where(over), state, trigger, seen["all"], newest)

    def due(self, state: dict, now: int | None) -> bool:
        """Whether a trigger without any message has something to write at ``now``."""
        return False

    def _apply(self, msgs: DataFrame, state: dict, trigger: int, size: int, newest: int | None) -> None:
        """Write the changes of ``msgs`` (with the end of their batch) behind what ``state`` holds of the trigger.

        All batches that end by ``newest`` are among them.
        """
        low = state["upto"] if state.get("trigger") == trigger else None
        cuts = []
        if size > self.AT_ONCE:
            parts = -(-size // self.AT_ONCE)
            cuts = sorted(set(map(int, msgs.approxQuantile("end", [i / parts for i in range(1, parts)], 0.1 / parts))))
        for high in [*(c for c in cuts if low is None or c > low), None]:
            part = msgs
            if low is not None:
                part = part.where(F.col("end") > low)
            if high is not None:
                part = part.where(F.col("end") <= high)
            waiting = trigger if high is None else state.get("waiting")
            state = self._write(part.drop("end", "fresh"), state, trigger=trigger, upto=high, waiting=waiting,
                                until=newest if high is None else high)
            low = high

    def _write(self, msgs: DataFrame, state: dict, **facts) -> dict:
        stored, step = self.log.read(state), self.log.state()["step"] + 1
        return self.commit(stored, self.apply(stored, msgs, state["changes"], step), state, facts)

    def commit(self, stored: DataFrame, changes: DataFrame, state: dict, facts: dict) -> dict:
        """Write ``changes`` of what is ``stored`` in ``state``; ``facts["until"]`` is when their last batch may have ended."""
        return self.log.write(changes, state, **facts)

    def _finish(self) -> None:
        """Apply what still waits, ahead of the messages that may follow; a later trigger builds on the state before."""
        state = self.log.state()
        if not state.get("waiting"):
            return
        rest = self.waiting.read(state["waiting"])
        last = rest.agg(F.max(interval_end())).first()[0]
        if last is not None:
            with temporary_tables():
                self._write(rest, state, ahead_of=state, until=last)

    def _writer(self):
        return (self._stream().writeStream.queryName(f"{self.name} {self.root.rpartition('/')[2]}").foreachBatch(self._process)
                .option("checkpointLocation", f"{self.root}/checkpoint"))

    def start(self, seconds: int) -> StreamingQuery:
        """Run on a timed trigger until the caller stops the query that this returns."""
        self.timed = True
        return self._writer().trigger(processingTime=f"{seconds} seconds").start()

    def replay(self) -> DataFrame:
        """Take all messages there are, from where the last run stopped, and return the store."""
        self.timed = False
        self._writer().trigger(availableNow=True).start().awaitTermination()
        self._finish()
        return self.store()

    def store(self) -> DataFrame:
        """The store as the last whole write left it."""
        return self.log.read()

    def preview(self, rows: int = 20) -> None:
        """Print the stored headlines with the highest scores."""
        self.store().orderBy(F.col("score").desc_nulls_last(), "_id").show(rows)


def _always(stored: DataFrame) -> DataFrame:
    always = F.lit(None).cast(schemas.PLACE)
    return stored.withColumns({"since": always, "until": always})


def headline_stream(spark: SparkSession, topic: Topic, initial: DataFrame, root: str) -> StoreStream:
    """Consolidate the headlines topic into the keyed store."""
    return StoreStream(spark, {HEADLINES: topic}, initial, root, lambda _, msgs, *steps: headline_changes(msgs), "headlines")


def boost_stream(spark: SparkSession, topic: Topic, initial: DataFrame, root: str) -> StoreStream:
    """Add matched post engagement to stored scores."""
    return StoreStream(spark, {POSTS: topic}, initial, root, lambda stored, msgs, *steps: post_changes(msgs, _always(stored), NEAREST), "boost")


def live_stream(spark: SparkSession, headlines: Topic, posts: Topic, initial: DataFrame, root: str,
                kind: type[StoreStream] = StoreStream) -> StoreStream:
    """Both jobs on one store: posts match what headline batches before them have stored."""
    def apply(stored: DataFrame, msgs: DataFrame, *steps) -> DataFrame:
        put = scratch_table(headline_changes(msgs.where(F.col("topic") == HEADLINES)))
        return put.unionByName(post_changes(msgs.where(F.col("topic") == POSTS), versions(stored, put)))

    return kind(spark, {HEADLINES: headlines, POSTS: posts}, initial, root, apply, "live store")


class SeenPosts:
    """Per post id, when the last kept copy landed; forgotten after the delay.

    A step writes only the posts that it keeps.  Where the store's log merges its changes,
    the step writes all ids that still count, so later ones read nothing older.
    """

    def __init__(self, spark: SparkSession, root: str, delay_hours: float = POST_DEDUP_HOURS):
        self.delay = int(delay_hours * 3600 * 1_000_000)
        self.seen = store.Numbered(spark, root, schemas.SEEN)

    def kept(self, decoded: DataFrame, earlier: list[int], n: int) -> DataFrame:
        """The messages of step ``n`` that count after the ``earlier`` steps; writes what later ones need to know."""
        last = F.max("last_t").alias("last_t")
        seen = self.seen.read(*earlier).groupBy("_id").agg(last)
        landed = F.unix_micros("landed_at")
        fresh = (decoded.where(F.col("_id").isNotNull()).join(seen, "_id", "left")
                 .where(F.col("last_t").isNull() | (landed > F.col("last_t") + F.lit(self.delay))).drop("last_t"))
        kept = scratch_table(dedup.first_copies(fresh, self.delay / 3600e6))
        state = kept.groupBy("_id").agg(F.max(landed).alias("last_t"))
        if len(earlier) >= store.StoreLog.MERGED_AFTER:
            newest = decoded.agg(F.max(landed)).first()[0]
            state = seen.unionByName(state).groupBy("_id").agg(last)
            state = state if newest is None else state.where(F.col("last_t") >= F.lit(newest - self.delay))
        self.seen.write(state, n)
        return kept


def dedup_boost_stream(spark: SparkSession, topic: Topic, initial: DataFrame, root: str,
                       delay_hours: float = POST_DEDUP_HOURS) -> StoreStream:
    """Add post engagement to stored scores, counting each post once across batches."""
    seen = SeenPosts(spark, f"{root}/seen", delay_hours)

    def apply(stored: DataFrame, msgs: DataFrame, earlier: list[int], step: int) -> DataFrame:
        kept = seen.kept(messages.decode_posts(msgs, keep=[*MSG_KEY, "landed_at"]), earlier, step)
        return post_changes(msgs.join(kept.select(*MSG_KEY), MSG_KEY, "left_semi"), _always(stored), NEAREST)

    return StoreStream(spark, {POSTS: topic}, initial, root, apply, "boost once")


def kept_posts(spark: SparkSession, topic: Topic, root: str, delay_hours: float = POST_DEDUP_HOURS) -> DataFrame:
    """Take the posts topic from where the last run stopped; return all messages kept so far."""
    seen, kept = SeenPosts(spark, f"{root}/seen", delay_hours), store.Numbered(spark, f"{root}/kept", schemas.KEPT_POSTS)

    def process(batch: DataFrame, batch_id: int) -> None:
        with temporary_tables():
            decoded = scratch_table(messages.decode_posts(spread(batch), keep=[*MSG_KEY, "landed_at"]))
            merged = store.StoreLog.MERGED_AFTER
            earlier = list(range(max(batch_id - 1, 0) // merged * merged, batch_id))
            kept.write(seen.kept(decoded, earlier, batch_id), batch_id)

    (topic.stream(spark).writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return kept.read(*kept.committed())
