"""Normalisation of landed feed payloads into headline and post records.

The pollers fetch HTML card pages, article-list and web-search JSON, trend
lists and post searches; these functions turn the landed payloads into the
records that travel on the topics.  Bad pages and payloads give no rows instead
of failing the job.  Only card pages leave the JVM, to be read element by element.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from storyrank import schemas
from storyrank.functions.cards import CARD, read_cards
from storyrank.functions.json import read_json
from storyrank.config import CARD_CATEGORIES, FEEDS, POST_LANG, POST_SOURCE, POSTS_PER_TREND


# Without Arrow, a process gets few pages at a time, however many a task reads.
@F.udf(ArrayType(StructType().add("_id", "string").add("text", "string")), useArrow=False)
def cards_of(page: str) -> list[tuple[str | None, str | None]]:
    """The news cards of a page."""
    return read_cards(page)


def html_cards(pages: DataFrame, categories: Sequence[str] = CARD_CATEGORIES) -> DataFrame:
    """One record per news card of the covered categories, in page order.

    Output: page_id, poll_id, category, card_no (from 1), _id (time '-' date, null
    if either is missing), text (the text of the title's link, null if there is no
    link), source.  Pages without the name of the card class aren't parsed.
    """
    covered = pages.where(F.col("category").isin(*categories) & F.contains(F.col("html"), F.lit(CARD)))
    cards = covered.select("page_id", "poll_id", "category", F.posexplode(cards_of("html")).alias("place", "card"))
    return cards.select("page_id", "poll_id", "category", (F.col("place") + 1).cast("int").alias("card_no"), "card._id", "card.text",
                        F.lit(FEEDS[0]).alias("source"))


def article_records(responses: DataFrame) -> DataFrame:
    """response_id, poll_id, item_no, _id (publishedAt), text (title), source."""
    arts = read_json(F.col("payload"), schemas.ARTICLE_PAYLOAD)["articles"]
    items = responses.select("response_id", "poll_id", F.posexplode(arts).alias("pos", "a"))
    return items.select("response_id", "poll_id", (F.col("pos") + 1).cast("int").alias("item_no"),
                        F.col("a.publishedAt").alias("_id"), F.col("a.title").alias("text"),
                        F.lit(FEEDS[1]).alias("source"))


def search_records(responses: DataFrame) -> DataFrame:
    """response_id, poll_id, item_no, _id (result id as text), text (title verbatim), source."""
    vals = read_json(F.col("payload"), schemas.SEARCH_PAYLOAD)["value"]
    items = responses.select("response_id", "poll_id", F.posexplode(vals).alias("pos", "v"))
    return items.select("response_id", "poll_id", (F.col("pos") + 1).cast("int").alias("item_no"),
                        F.col("v.id").alias("_id"), F.col("v.title").alias("text"),
                        F.lit(FEEDS[2]).alias("source"))


def headline_records(pages: DataFrame, articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Records of all three feeds: poll_id, _id, text, source (repeats kept)."""
    cols = ["poll_id", "_id", "text", "source"]
    return (html_cards(pages).select(*cols)
            .unionByName(article_records(articles).select(*cols))
            .unionByName(search_records(searches).select(*cols)))


def poll_counts(pages: DataFrame, articles: DataFrame, searches: DataFrame) -> DataFrame:
    """Per poll: total records and those from the web-search feed; 0 for polls without records."""
    recs = headline_records(pages, articles, searches)
    counts = recs.groupBy("poll_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("source") == F.lit(FEEDS[2])).alias("websearch"))
    polls = (pages.select("poll_id").unionByName(articles.select("poll_id"))
             .unionByName(searches.select("poll_id")).distinct())
    return (polls.join(counts, "poll_id", "left")
            .select("poll_id", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
                    F.coalesce("websearch", F.lit(0)).cast("long").alias("websearch")))


def trend_names(responses: DataFrame) -> DataFrame:
    """response_id, element_no, trend_no, name: every trend of every parseable response."""
    arr = read_json(F.col("payload"), schemas.TREND_PAYLOAD)
    el = responses.select("response_id", F.posexplode(arr).alias("e", "element"))
    tr = el.select("response_id", "e", F.posexplode("element.trends").alias("t", "trend"))
    return tr.select("response_id", (F.col("e") + 1).cast("int").alias("element_no"),
                     (F.col("t") + 1).cast("int").alias("trend_no"), F.col("trend.name").alias("name"))


def trend_searches(responses: DataFrame, statuses: DataFrame, n: int = POSTS_PER_TREND,
                   lang: str = POST_LANG) -> DataFrame:
    """The posts each trend search keeps: query, fetched_at, rank, and the status row.

    A search is the distinct statuses rows sharing query and fetched_at whose
    query is a trend name.  Rows in ``lang`` are ranked by status_id
    descending and ranks 1..n kept.  The rank filter becomes a per-partition
    top-n before the shuffle, so a very popular trend does not gather all of
    its rows in one task.
    """
    names = trend_names(responses).where(F.col("name").isNotNull()).select(F.col("name").alias("query")).distinct()
    rows = statuses.where(F.col("lang") == F.lit(lang)).join(names, "query", "left_semi")
    # Copies of a status within a search share its id, so a dense rank over the
    # ids ranks the distinct statuses; the copies are dropped after the cut.
    w = Window.partitionBy("query", "fetched_at").orderBy(F.col("status_id").desc())
    ranked = rows.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= n)
    return ranked.dropDuplicates(["query", "fetched_at", "status_id"])


def post_text(statuses: DataFrame) -> Column:
    """Lower-cased text of a post: the original's for a repost."""
    return F.lower(F.when(F.col("retweeted_status").isNotNull(), F.col("retweeted_status.full_text"))
                   .otherwise(F.col("full_text")))


def post_score(statuses: DataFrame) -> Column:
    """Engagement: 2 * reposts + favourites, the original's favourites for a repost."""
    fav = F.when(F.col("retweeted_status").isNotNull(), F.col("retweeted_status.favorite_count")) \
        .otherwise(F.col("favorite_count"))
    return (F.lit(2) * F.col("retweet_count") + fav).cast("long")


def post_records(responses: DataFrame, statuses: DataFrame) -> DataFrame:
    """query, fetched_at, _id, text, score, source for every post a trend search keeps."""
    kept = trend_searches(responses, statuses)
    return kept.select("query", "fetched_at", F.col("status_id").cast("string").alias("_id"),
                       post_text(kept).alias("text"), post_score(kept).alias("score"),
                       F.lit(POST_SOURCE).alias("source"))
