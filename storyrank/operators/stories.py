"""Telling apart the stories of a whole store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyrank.config import FEEDS, HEADLINE_THRESHOLD
from storyrank.operators import boost
from storyrank.operators.features import text_key
from storyrank.operators.nearness import FIRST, NEAREST, similar_rows, vectors
from storyrank.session import Scratch


#: Texts whose stories are decided among themselves at first, and pairs of them below which the next turn takes twice as many.
TEXTS_AT_ONCE, FEW_PAIRS = 10_000, 5_000_000


def opening_places(texts: DataFrame, threshold: tuple[int, int] = HEADLINE_THRESHOLD, at_once: int = TEXTS_AT_ONCE) -> DataFrame:
    """(key, opener) of each text that has words: the place of the headline that opened its story.

    ``texts`` holds headlines with the ``key`` of their ``text`` and a ``place``, by which they are
    taken one after another.  Each joins the first story whose opening headline it matches, or
    else opens one.  Headlines of one text share a story, so only the first of each text is
    decided.

    The first ``at_once`` texts are decided among themselves.  All others then meet only the headlines
    that opened a story there, and most find theirs; the rest goes on in the same way.
    """
    scratch = Scratch(texts.sparkSession, "stories")
    firsts = texts.groupBy("key").agg(F.min("place").alias("place"), F.first("text").alias("text"))
    left = firsts = scratch.table(vectors(firsts, ["key", "place"]))
    decided = None
    while not left.isEmpty():
        some = scratch.table(left.orderBy("place").limit(at_once))
        found, pairs = decided_together(some, threshold, scratch)
        opening = some.join(found.where("place = opener").select("place"), "place", "left_semi")
        others = left.join(some.select("key"), "key", "left_anti")
        joined = scratch.table(
            similar_rows(others.select(F.struct("place").alias("left"), "counts"), opening.select(F.struct("place").alias("right"), "counts"),
                         threshold, FIRST).groupBy(F.col("left.place").alias("place")).agg(F.min("right.place").alias("opener")))
        found = found.unionByName(joined)
        decided = found if decided is None else decided.unionByName(found)
        left = scratch.table(others.join(joined, "place", "left_anti"))
        at_once *= 2 if pairs < FEW_PAIRS else 1
    if decided is None:
        return firsts.select("key", F.col("place").alias("opener"))
    return firsts.join(decided, "place").select("key", "opener")


def decided_together(texts: DataFrame, threshold: tuple[int, int], scratch: Scratch) -> tuple[DataFrame, int]:
    """(place, opener) of ``texts`` that are compared with each other alone, and the number of similar pairs.

    Every turn decides all whose earlier matches are decided, so the number of turns is that of
    the longest chain of matches that depend on each other, not that of headlines.
    """
    def side(s: str) -> DataFrame:
        return texts.select(F.struct("place").alias(s), "counts")

    links = scratch.table(similar_rows(side("left"), side("right"), threshold).where("right.place < left.place")
                          .select(F.col("right.place").alias("earlier"), F.col("left.place").alias("place")))
    # (place, opener): the opening headline of the story of each decided text.
    decided = scratch.table(texts.join(links, "place", "left_anti").select("place", F.col("place").alias("opener")))
    open_links = links
    while not open_links.isEmpty():
        known = open_links.join(decided.select(F.col("place").alias("earlier"), "opener"), "earlier", "left")
        state = known.groupBy("place").agg(
            F.min(F.when(F.col("opener") == F.col("earlier"), F.col("earlier"))).alias("opener"),
            F.min(F.when(F.col("opener").isNull(), F.col("earlier"))).alias("undecided"))
        # A headline waits only while an earlier match might still open a story before the one it has found.
        ready = state.where(F.col("undecided").isNull() | (F.col("opener") < F.col("undecided")))
        new = scratch.table(ready.select("place", F.coalesce("opener", "place").alias("opener")))
        decided = scratch.table(decided.unionByName(new))
        open_links = scratch.table(open_links.join(new, "place", "left_anti"))
    return decided, links.count()


def distinct_stories(stored: DataFrame, threshold: tuple[int, int] = HEADLINE_THRESHOLD) -> DataFrame:
    """One row per story: _id, original_text and score of its opening headline, and its numbers of headlines and feeds.

    Headlines are taken by falling score, then id.  One without words is a story of its own.
    """
    place = F.struct((-F.col("score")).isNull().alias("last"), (-F.col("score")).alias("falling"), "_id")
    heads = Scratch(stored.sparkSession, "stories").table(stored.withColumns({"place": place, "key": text_key()}))
    found = opening_places(heads.where("text is not null"), threshold)
    members = heads.join(found, "key", "left").withColumn("opener", F.coalesce("opener", "place"))
    sizes = members.groupBy("opener").agg(F.count("*").alias("headlines"), F.count_distinct("source").alias("feeds"))
    return sizes.join(heads.select(F.col("place").alias("opener"), "_id", "original_text", "score"), "opener").select(
        "_id", "original_text", "score", "headlines", "feeds")


def story_spread(headlines: DataFrame, posts: DataFrame) -> DataFrame:
    """One row per story: when each feed and the posts first carried it, and how many of them did.

    Both inputs are cleaned rows with their message's place on the topic.  Stories open in the
    order of the topic.  A post, over all rows of its id, belongs to the story whose opening
    headline it is most similar to, the earliest of several, or to none.
    """
    scratch = Scratch(headlines.sparkSession, "spread")
    place = F.struct("landed_at", "topic_partition", "msg_offset", "segment_no").alias("place")
    carried = headlines.where(F.col("source").isin(*FEEDS)).groupBy("text", "source").agg(
        F.min(F.struct(place, "original_text")).alias("first"))
    texts = scratch.table(carried.select(text_key().alias("key"), "text", "source", "first.*"))
    members = scratch.table(texts.join(opening_places(texts), "key"))
    feeds = members.groupBy("opener").agg(*[
        F.min(F.when(F.col("source") == f, F.col("place.landed_at"))).alias(f"{f}_at") for f in FEEDS])
    opening = members.where("place = opener").select("opener", "text", "original_text")

    told = scratch.table(posts.groupBy("_id", "text").agg(F.min("landed_at").alias("landed_at")))
    unscored = F.lit(0).cast("long").alias("score")
    # Each content of a post is one row here already.
    pairs = boost.candidates(told.select("_id", "text", unscored, F.lit(1).alias("m")),
                             opening.select(F.col("opener").alias("_id"), "text", unscored), keep=NEAREST)
    # Rounding lets equal cosines of different lengths tie.
    matches = boost.best_match(pairs.withColumn("cosine", F.round("cosine", 12)))
    joined = told.join(matches.select(F.col("post_id").alias("_id"), F.col("headline_id").alias("opener")), "_id")
    rows = opening.join(feeds, "opener").join(joined.groupBy("opener").agg(F.min("landed_at").alias("posts_at")), "opener", "left")
    times = [*(f"{f}_at" for f in FEEDS), "posts_at"]
    carriers = sum((F.col(t).isNotNull().cast("int") for t in times), F.lit(0))
    return rows.select("text", "original_text", *times, carriers.alias("sources"))
