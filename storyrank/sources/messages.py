"""Decoding and encoding of topic messages.

A message value is UTF-8 JSON.  Decoding reads the bytes as UTF-8 (invalid
bytes become U+FFFD), parses one JSON object against a fixed schema and
flattens it.  A string member is taken as is and any other JSON value as its
JSON text; a score must be a JSON integer within bigint range, otherwise only
the score is null.  A value that is not one complete JSON object decodes to
nulls in every field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyrank.functions.json import read_json
from storyrank.schemas import HEADLINE_MESSAGE, POST_MESSAGE


def _json_text(value: Column) -> Column:
    return F.make_valid_utf8(value.cast("string"))


def _decode(df: DataFrame, fields, names: list[str], keep: list[str]) -> DataFrame:
    return df.select(*keep, read_json(_json_text(F.col("value")), fields).alias("_msg")).select(*keep, *[F.col(f"_msg.{n}").alias(n) for n in names])


def readable(value: Column) -> Column:
    """Whether a message value is one complete JSON object."""
    return F.coalesce(read_json(_json_text(value), HEADLINE_MESSAGE).isNotNull(), F.lit(False))


def decode_headlines(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed headline messages -> (keep..., _id, text, source)."""
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    return _decode(messages, HEADLINE_MESSAGE, ["_id", "text", "source"], keep)


def decode_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Landed post messages -> (keep..., _id, text, score, source)."""
    keep = keep if keep is not None else ["topic_partition", "msg_offset"]
    return _decode(messages, POST_MESSAGE, ["_id", "text", "score", "source"], keep)


def encode_json(*cols: str) -> Column:
    """UTF-8 JSON object with exactly the given members; null values stay as JSON null."""
    return F.encode(
        F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"}), "UTF-8")
