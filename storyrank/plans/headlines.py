"""Headline-topic queries: decoding, cleaning, vectors, consolidation and the store.

Each function takes a SparkSession and the folder holding the landed tables
and returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.config import BATCH_CAP, FEEDS, HEADLINE_THRESHOLD
from storyrank.functions import text as T
from storyrank.operators import batching, cleaning, consolidate as C, features
from storyrank.sources import messages, store
from storyrank.sources.tables import read_table

MSG_KEY = ["topic_partition", "msg_offset"]
ROW_KEY = [*MSG_KEY, "segment_no"]
BK = batching.HEADLINE_BATCH_KEY


# --- decoding and cleaning ------------------------------------------------------------

def decoded(spark: SparkSession, folder: str) -> DataFrame:
    return messages.decode_headlines(read_table(spark, folder, "headline_messages"))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_text rows of every message (score 1000)."""
    return cleaning.clean_rows(cleaning.with_seed_score(decoded(spark, folder)), MSG_KEY)


def batched_cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """clean_text rows with the batch each message is processed in."""
    return with_batches(cleaned(spark, folder), read_table(spark, folder, "headline_messages"))


def with_batches(rows: DataFrame, msgs: DataFrame) -> DataFrame:
    """Attach each message's batch to rows keyed by message.

    Batches are computed on the narrow message key columns only; the rows,
    already cleaned where the scan is, join them by message key.
    """
    keys = batching.headline_batches(msgs.select(*MSG_KEY, "landed_at")).select(*MSG_KEY, *BK)
    return rows.join(keys, MSG_KEY).select(*BK, *rows.columns)


def headline_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each headline message's micro-batch: 10-second landing interval, runs of 500, position in its run."""
    msgs = batching.headline_batches(read_table(spark, folder, "headline_messages"))
    return msgs.select(*MSG_KEY, "batch_start", "batch_seq", "position")


def decode_headline_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Headline messages decoded into _id, text and source."""
    return decoded(spark, folder)


def _one_step(spark: SparkSession, folder: str, step) -> DataFrame:
    d = decoded(spark, folder).where(F.col("text").isNotNull())
    return d.select(*MSG_KEY, step(F.col("text")).alias("text"))


def text_strip_urls(spark, folder):
    """Decoded headline texts with web links removed."""
    return _one_step(spark, folder, T.strip_urls)


def text_strip_mentions(spark, folder):
    """Decoded headline texts with @-mentions removed."""
    return _one_step(spark, folder, T.strip_mentions)


def text_strip_hash(spark, folder):
    """Decoded headline texts with hash signs removed."""
    return _one_step(spark, folder, T.strip_hash)


def text_strip_rt(spark, folder):
    """Decoded headline texts with every RT removed."""
    return _one_step(spark, folder, T.strip_rt)


def text_strip_newlines(spark, folder):
    """Decoded headline texts with line feeds removed."""
    return _one_step(spark, folder, T.strip_newlines)


def text_punct_to_space(spark, folder):
    """Decoded headline texts with . ! ? - turned into spaces."""
    return _one_step(spark, folder, T.punct_to_space)


def text_ascii_only(spark, folder):
    """Decoded headline texts reduced to ASCII letters, digits, space and apostrophe."""
    return _one_step(spark, folder, T.ascii_only)


def text_stopwords(spark, folder):
    """Decoded headline texts with listed stop words between spaces removed, in list order."""
    return _one_step(spark, folder, T.remove_stopwords)


def text_collapse_spaces(spark, folder):
    """Decoded headline texts with runs of spaces collapsed."""
    return _one_step(spark, folder, T.collapse_spaces)


def text_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded headline text split at t_end, with the whole text beside each segment."""
    d = decoded(spark, folder).select(*MSG_KEY, "text")
    return cleaning.text_segments(d, MSG_KEY).select(*ROW_KEY, "original_text", "segment")


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Segmented headline rows that have an id, text, segment and source."""
    d = cleaning.with_seed_score(decoded(spark, folder))
    seg = cleaning.drop_incomplete(cleaning.text_segments(d, MSG_KEY))
    return seg.select(*ROW_KEY, "_id", "original_text", F.col("segment").alias("text"), "score", "source")


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headline segments, ready for vectorising."""
    return cleaned(spark, folder)


def text_tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headline segments split into tokens at single spaces."""
    return cleaned(spark, folder).select(*ROW_KEY, T.tokenize(F.col("text")).alias("tokens"))


def split_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned headline rows of the three known feeds, numbered by feed."""
    c = cleaned(spark, folder).where(F.col("source").isin(*FEEDS))
    feed_no = F.when(F.col("source") == FEEDS[0], 0).when(F.col("source") == FEEDS[1], 1).otherwise(2)
    return c.select(*ROW_KEY, feed_no.alias("feed_no"), "_id", "original_text", "text", "source")


# --- vectors --------------------------------------------------------------------------

def term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per hashed bucket of every cleaned headline row."""
    return features.term_frequencies(cleaned(spark, folder), ROW_KEY)


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket counts weighted by the placeholder inverse document frequency."""
    return features.idf_weights(term_frequencies(spark, folder)).select(*ROW_KEY, "bucket", "weight")


def l2_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted bucket vectors scaled to unit length."""
    w = features.idf_weights(term_frequencies(spark, folder))
    return features.l2_normalize(w, ROW_KEY).select(*ROW_KEY, "bucket", "value")


def hashed_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned headline row's unit-length hashed vector as bucket and value arrays."""
    w = features.l2_normalize(features.idf_weights(term_frequencies(spark, folder)), ROW_KEY)
    return features.hashed_vectors(w, ROW_KEY)


# --- pairs and consolidation ----------------------------------------------------------

def _feeds(spark: SparkSession, folder: str):
    c = batched_cleaned(spark, folder)
    contents = C.materialize(C.counted_contents(c, BK))
    return [contents.where(F.col("source") == f) for f in FEEDS], c


def _row_pairs(spark: SparkSession, folder: str, threshold) -> DataFrame:
    (inshorts, newsapi, _), _ = _feeds(spark, folder)
    pr = C.pair_rows(inshorts, newsapi, BK, threshold)
    out = pr.select(*BK, F.col("_id_l").alias("left_id"), F.col("original_text_l").alias("left_text"),
                    F.col("_id_r").alias("right_id"), F.col("original_text_r").alias("right_text"),
                    "cosine", (F.col("m_l") * F.col("m_r")).alias("m"))
    return C.expand(out)


def cosine_similarity(spark: SparkSession, folder: str) -> DataFrame:
    """Card-feed x article-feed headline pairs of each batch that share a bucket, with their cosine."""
    return _row_pairs(spark, folder, None)


def similarity_join(spark: SparkSession, folder: str) -> DataFrame:
    """Card-feed x article-feed headline pairs of each batch with cosine above 0.3."""
    return _row_pairs(spark, folder, HEADLINE_THRESHOLD)


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Card-feed headlines merged with matching article-feed headlines, per batch."""
    (inshorts, newsapi, _), _ = _feeds(spark, folder)
    return C.expand(C.as_output(C.merge(inshorts, newsapi, BK), BK))


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Card-feed rows of each batch whose id no article-feed row matched."""
    (inshorts, newsapi, _), c = _feeds(spark, folder)
    pr = C.pair_rows(inshorts, newsapi, BK, HEADLINE_THRESHOLD)
    matched = pr.select(*BK, F.col("_id_l").alias("_id")).distinct()
    rows = c.where(F.col("source") == FEEDS[0])
    return (rows.join(matched, [*BK, "_id"], "left_anti")
            .select(*BK, *ROW_KEY, "_id", "original_text", "text"))


def consolidated(spark: SparkSession, folder: str) -> DataFrame:
    """Counted consolidated rows per batch: bk, _id, text, score, source, m."""
    return C.as_output(C.consolidate(batched_cleaned(spark, folder), BK), BK)


def consolidate_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Headlines merged across the three feeds per batch, scored 1000 per feed."""
    return C.expand(consolidated(spark, folder))


def multi_feed_stories(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated rows carried by two or three feeds."""
    return C.expand(consolidated(spark, folder).where(F.col("score") >= 2000))


def batch_cap(spark: SparkSession, folder: str) -> DataFrame:
    """The 350 highest-scoring consolidated rows of each batch."""
    return C.expand(C.cap(consolidated(spark, folder), BK, BATCH_CAP))


def store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The headline store read with its declared schema."""
    return store.scan(spark, f"{folder.rstrip('/')}/headline_store.parquet")


def store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store after upserting the cleaned rows of every headline message by id."""
    new = store.pick_one_per_id(cleaned(spark, folder))
    return store.upsert(store_scan(spark, folder), new)
