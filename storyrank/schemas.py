"""Declared schemas of every table and message the jobs read or write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Keyed headline store: one document per story id.
STORE = _s(("_id", StringType()), ("original_text", StringType()), ("text", StringType()),
           ("score", LongType()), ("source", StringType()))
STORE_COLUMNS = [f.name for f in STORE.fields]

# Landed topic messages (both topics share this layout).
MESSAGES = _s(("topic_partition", IntegerType()), ("msg_offset", LongType()),
              ("landed_at", TimestampType()), ("value", BinaryType()))

TOPIC_MESSAGES = _s(("topic", StringType()), *((f.name, f.dataType) for f in MESSAGES.fields))

# A batch's place in time, and the changes that it makes to the store.
PLACE = _s(("batch_end", TimestampType()), ("kind", IntegerType()), ("batch_seq", IntegerType()))
CHANGES = _s(*((f.name, f.dataType) for f in [*PLACE.fields, *STORE.fields]))

# What a live run publishes: each change of a stored row, and the top stories at each full hour.
ROW_CHANGES = _s(("changed_at", TimestampType()), ("topic", StringType()), ("batch_seq", IntegerType()), ("_id", StringType()),
                 ("original_text", StringType()), ("text", StringType()), ("old_score", LongType()), ("score", LongType()),
                 ("source", StringType()))
BOARDS = _s(("hour", TimestampType()), ("rank", IntegerType()), ("_id", StringType()), ("original_text", StringType()),
            ("score", LongType()), ("source", StringType()))

# When the last counted copy of a post landed (microseconds), and the messages that count.
SEEN = _s(("_id", StringType()), ("last_t", LongType()))
KEPT_POSTS = _s(("topic_partition", IntegerType()), ("msg_offset", LongType()), ("_id", StringType()),
                ("landed_at", TimestampType()), ("score", LongType()))

# JSON message bodies: a non-string member is kept as its JSON text, and a score
# that is not a JSON integer nulls only the score.
HEADLINE_MESSAGE = _s(("_id", StringType()), ("text", StringType()), ("source", StringType()))
POST_MESSAGE = _s(("_id", StringType()), ("text", StringType()), ("score", LongType()), ("source", StringType()))

CARD_PAGES = _s(("page_id", LongType()), ("poll_id", LongType()), ("category", StringType()),
                ("fetched_at", TimestampType()), ("html", StringType()))
ARTICLE_RESPONSES = _s(("response_id", LongType()), ("poll_id", LongType()),
                       ("fetched_at", TimestampType()), ("payload", StringType()))
SEARCH_RESPONSES = ARTICLE_RESPONSES
TREND_RESPONSES = _s(("response_id", LongType()), ("fetched_at", TimestampType()),
                     ("payload", StringType()))
STATUSES = StructType([
    StructField("status_id", LongType()), StructField("query", StringType()),
    StructField("fetched_at", TimestampType()), StructField("created_at", TimestampType()),
    StructField("full_text", StringType()), StructField("lang", StringType()),
    StructField("retweet_count", LongType()), StructField("favorite_count", LongType()),
    StructField("retweeted_status", StructType([
        StructField("id", LongType()), StructField("full_text", StringType()),
        StructField("favorite_count", LongType())])),
])

ARTICLE_PAYLOAD = StructType([StructField("articles", ArrayType(StructType([
    StructField("publishedAt", StringType()), StructField("title", StringType())])))])
SEARCH_PAYLOAD = StructType([StructField("value", ArrayType(StructType([
    StructField("id", StringType()), StructField("title", StringType())])))])
TREND_PAYLOAD = ArrayType(StructType([StructField("trends", ArrayType(StructType([
    StructField("name", StringType())])))]))

LANDED = {
    "card_pages": CARD_PAGES,
    "article_responses": ARTICLE_RESPONSES,
    "search_responses": SEARCH_RESPONSES,
    "trend_responses": TREND_RESPONSES,
    "statuses": STATUSES,
    "headline_messages": MESSAGES,
    "post_messages": MESSAGES,
    "headline_store": STORE,
}
