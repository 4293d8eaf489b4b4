"""Feed queries: landed payloads to headline and post records, and their messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.operators import feeds
from storyrank.sources import messages
from storyrank.sources.tables import read_table


def _three(spark: SparkSession, folder: str):
    return (read_table(spark, folder, "card_pages"), read_table(spark, folder, "article_responses"),
            read_table(spark, folder, "search_responses"))


def feed_html_cards(spark: SparkSession, folder: str) -> DataFrame:
    """One headline record per news card of the covered category pages."""
    return feeds.html_cards(read_table(spark, folder, "card_pages")).select(
        "page_id", "card_no", "_id", "text", "source")


def feed_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article-list responses flattened into headline records."""
    return feeds.article_records(read_table(spark, folder, "article_responses")).select(
        "response_id", "item_no", "_id", "text", "source")


def feed_search_results(spark: SparkSession, folder: str) -> DataFrame:
    """Web-search responses flattened into headline records."""
    return feeds.search_records(read_table(spark, folder, "search_responses")).select(
        "response_id", "item_no", "_id", "text", "source")


def headline_records(spark: SparkSession, folder: str) -> DataFrame:
    """Headline records of all three feeds with their poll."""
    return feeds.headline_records(*_three(spark, folder))


def feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll, all headline records and those from web search."""
    return feeds.poll_counts(*_three(spark, folder))


def json_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Headline records encoded as UTF-8 JSON message values."""
    recs = headline_records(spark, folder)
    return recs.select("poll_id", messages.encode_json("_id", "text", "source").alias("value"))


def trend_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Trend names of every parseable trend response."""
    return feeds.trend_names(read_table(spark, folder, "trend_responses"))


def trend_post_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The four newest English posts of each trend search."""
    kept = feeds.trend_searches(read_table(spark, folder, "trend_responses"), read_table(spark, folder, "statuses"))
    return kept.select("query", "fetched_at", F.col("rank").cast("int").alias("rank"), "status_id")


def post_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetched post as a post record (id, lower-cased text, source)."""
    st = read_table(spark, folder, "statuses")
    return st.select("status_id", "query", "fetched_at", F.col("status_id").cast("string").alias("_id"),
                     feeds.post_text(st).alias("text"), F.lit("twitter").alias("source"))


def post_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetched post's engagement score."""
    st = read_table(spark, folder, "statuses")
    return st.select("status_id", "query", "fetched_at", feeds.post_score(st).alias("score"))


def post_records(spark: SparkSession, folder: str) -> DataFrame:
    """Post records with engagement for every post a trend search keeps."""
    return feeds.post_records(read_table(spark, folder, "trend_responses"), read_table(spark, folder, "statuses"))
