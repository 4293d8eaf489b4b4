"""End-to-end jobs: pollers' publishing, headline consolidation into the store, boosting.

Jobs that write put their output below the session's checkpoint folder (see
``storyrank.session``) unless an explicit folder is given, and return the
written result read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyrank import schemas, session
from storyrank.config import FEEDS, POST_SOURCE
from storyrank.operators import batching, boost, cleaning, feeds, rising, sections, stories
from storyrank.operators.nearness import NEAREST
from storyrank.plans import feeds as feed_plans
from storyrank.plans import headlines as H
from storyrank.plans import posts as P
from storyrank.plans.streams import headline_backfill_job
from storyrank.session import scratch_table
from storyrank.sources import messages, store, topics
from storyrank.sources.tables import read_table
from storyrank.streaming.jobs import put_rows


def _root(spark: SparkSession, job: str, out: str | None) -> str:
    return out or session.run_folder(spark, job)


def headline_poll_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every poll's headline records on the headlines topic; return them as published."""
    topic = topics.FileTopic(spark, f"{_root(spark, 'headline_poll', out)}/topics/headlines")
    recs = feed_plans.headline_records(spark, folder)
    topic.publish(recs.select("poll_id", messages.encode_json("_id", "text", "source").alias("value")))
    return messages.decode_headlines(topic.read(), keep=["poll_id"])


def post_poll_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the post records of every trend search on the posts topic; return them as published."""
    topic = topics.FileTopic(spark, f"{_root(spark, 'post_poll', out)}/topics/posts")
    recs = feed_plans.post_records(spark, folder)
    topic.publish(recs.select("query", "fetched_at",
                              messages.encode_json("_id", "source", "text", "score").alias("value")))
    dec = messages.decode_posts(topic.read(), keep=["query", "fetched_at"])
    return dec.select("query", "fetched_at", "_id", "text", "score", "source")


def _write_store(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next whole store below ``root`` and return it read back."""
    stores = store.Numbered(spark, f"{root}/store", schemas.STORE)
    n = max(stores.committed(), default=0) + 1
    stores.write(df, n)
    return stores.read(n)


def _fetches(spark: SparkSession, folder: str) -> DataFrame:
    """(poll_id, fetched_at) of every page and response of the headline poller."""
    tables = [read_table(spark, folder, t).select("poll_id", "fetched_at")
              for t in ("card_pages", "article_responses", "search_responses")]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def headline_end_to_end_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Landed payloads -> published records -> one headline batch per poll -> the store.

    Polls run in order of their earliest fetch over the three feeds, then poll id.  All
    are consolidated in one job keyed by poll; the store's log gets each poll's rows once.
    """
    root = _root(spark, "headline_end_to_end", out)
    published = headline_poll_job(spark, folder, root)
    starts = _fetches(spark, folder).groupBy("poll_id").agg(F.min("fetched_at").alias("batch_end"))
    starts = starts.withColumn("batch_seq", F.row_number().over(Window.partitionBy("batch_end").orderBy("poll_id")))
    bk = ["batch_end", "batch_seq"]
    rows = cleaning.clean_rows(cleaning.with_seed_score(published.join(starts, "poll_id")), bk)
    log = store.StoreLog(spark, f"{root}/log", H.store_scan(spark, folder))
    return log.read(log.write(put_rows(rows, bk).withColumn("kind", F.lit(store.PUT))))


def headline_poll_batches(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """How many of each poll's records fall into each headline batch once published.

    A poll publishes all its records when its last fetch is done.
    """
    topic = topics.FileTopic(spark, f"{_root(spark, 'headline_poll_batches', out)}/topics/headlines")
    done = _fetches(spark, folder).groupBy("poll_id").agg(F.max("fetched_at").alias("done"))
    records = feed_plans.headline_records(spark, folder).join(done, "poll_id").orderBy("done", "poll_id")
    topic.publish(records.select("poll_id", "done", messages.encode_json("_id", "text", "source").alias("value")), F.col("done"))
    return (batching.headline_batches(topic.read().select("poll_id", *H.MSG_KEY, "landed_at"))
            .groupBy("poll_id", "batch_start", "batch_seq").agg(F.count("*").alias("records")))


def quarantine_messages_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Set aside, with a reason, the messages that the headline and post jobs can't use."""
    found = None
    for topic, table, decode, known in (("headlines", "headline_messages", messages.decode_headlines, FEEDS),
                                        (POST_SOURCE, "post_messages", messages.decode_posts, None)):
        keep = [*H.MSG_KEY, "landed_at", "value"]
        decoded = decode(read_table(spark, folder, table), keep=keep)
        usable = cleaning.usable(require_score=known is None)
        reason = F.when(~messages.readable(F.col("value")), "unreadable").when(~usable, "incomplete")
        if known:
            reason = reason.when(~F.col("source").isin(*known), "source")
        one = decoded.select(F.lit(topic).alias("topic"), *H.MSG_KEY, "landed_at", reason.alias("reason"), "value")
        found = one if found is None else found.unionByName(one)
    path = f"{_root(spark, 'quarantine', out)}/messages"
    found.where("reason is not null").write.parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def utc_day(ts: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def daily_top_stories_job(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each UTC day's headlines, consolidated and boosted by its posts: the ``n`` top stories."""
    rows = put_rows(H.batched_cleaned(spark, folder), H.BK).withColumn("day", utc_day("batch_start"))
    last = rows.groupBy("day", "_id").agg(F.max(F.struct(*H.BK, *schemas.STORE_COLUMNS[1:])).alias("last"))
    stored = scratch_table(last.select("day", "_id", *[F.col(f"last.{c}").alias(c) for c in schemas.STORE_COLUMNS[1:]]))
    decoded = messages.decode_posts(read_table(spark, folder, "post_messages").withColumn("day", utc_day("landed_at")),
                                    keep=["day", *H.MSG_KEY])
    posts = boost.post_contents(cleaning.clean_rows(decoded, ["day", *H.MSG_KEY], require_score=True), ["day"])
    matches = boost.best_match(boost.candidates(posts, stored, ["day"], shared=["day"], keep=NEAREST), ["day"])
    added = matches.groupBy("day", F.col("headline_id").alias("_id")).agg(F.sum("post_score").alias("added"))
    boosted = stored.join(added, ["day", "_id"], "left").withColumn("score", F.col("score") + F.coalesce("added", F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("score"), "_id"))
    return boosted.withColumn("rank", rank).where(F.col("rank") <= n).select("day", "rank", "_id", "original_text", "score", "source")


def trend_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    """The stored headline that most posts of each trending query match, with their engagement."""
    posts = cleaning.clean_rows(post_poll_job(spark, folder), ["query"], require_score=True)
    heads = scratch_table(headline_end_to_end_job(spark, folder))
    matches = boost.best_match(boost.candidates(boost.post_contents(posts, ["query"]), heads, ["query"], keep=NEAREST), ["query"])
    counts = matches.groupBy("query", "headline_id").agg(F.count("*").alias("posts"), F.sum("post_score").alias("engagement"))
    best = counts.groupBy("query").agg(F.min(F.struct((-F.col("posts")).alias("fewest"), "headline_id", "posts", "engagement")).alias("best"))
    texts = heads.select(F.col("_id").alias("headline_id"), F.col("original_text").alias("headline_text"))
    return best.select("query", "best.headline_id", "best.posts", "best.engagement").join(texts, "headline_id").select(
        "query", "headline_id", "headline_text", "posts", "engagement")


def distinct_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    """The rebuilt store with one row per story, headed by its highest-scoring headline."""
    return stories.distinct_stories(scratch_table(headline_backfill_job(spark, folder)))


def story_spread_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each feed and the social network first carried each story of the two topics."""
    keys = [*H.MSG_KEY, "landed_at"]
    heads = messages.decode_headlines(read_table(spark, folder, "headline_messages"), keep=keys)
    posts = messages.decode_posts(read_table(spark, folder, "post_messages"), keep=keys)
    return stories.story_spread(cleaning.clean_rows(cleaning.with_seed_score(heads), keys),
                                cleaning.clean_rows(posts, keys, require_score=True))


def headline_sections_job(spark: SparkSession, folder: str) -> DataFrame:
    """Article and search headlines with the category of the news cards that tell their story."""
    fields = ["_id", "text", "source"]
    cards = feeds.html_cards(read_table(spark, folder, "card_pages")).select("category", *fields)
    articles = feeds.article_records(read_table(spark, folder, "article_responses")).select(*fields)
    found = feeds.search_records(read_table(spark, folder, "search_responses")).select(*fields)
    return sections.headline_sections(cards, articles.unionByName(found))


def rising_stories_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour, the stories of the rebuilt store by the post engagement that they gained."""
    return rising.rising_stories(read_table(spark, folder, "statuses"), scratch_table(headline_backfill_job(spark, folder)))


def boost_batch_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Boost the store with every post on the topic as one batch; write it as the next snapshot."""
    root = _root(spark, "boost_batch", out)
    return _write_store(spark, P.boost_batch(spark, folder), root)


def boost_end_to_end_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Trend lists and searches -> published post records -> one multiplicative boost."""
    root = _root(spark, "boost_end_to_end", out)
    posts = post_poll_job(spark, folder, root)
    cleaned = cleaning.clean_rows(posts, ["query", "fetched_at"], require_score=True)
    st = H.store_scan(spark, folder)
    matches = boost.best_match(boost.candidates(boost.post_contents(cleaned), st, keep=NEAREST))
    final = boost.apply_multiplicative(st, boost.score_sums(matches))
    return _write_store(spark, final, root)


def store_upsert_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert the cleaned rows of every headline message into the store as a new snapshot."""
    root = _root(spark, "store_upsert", out)
    return _write_store(spark, H.store_upsert(spark, folder), root)
