"""Segmenting, completeness filtering and cleaning of message rows.

The same stateless transformations serve the batch jobs and the streaming
jobs: they are narrow (no shuffle), and the whole chain is one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyrank.config import SEED_SCORE, SEGMENT_DELIMITER, STOP_WORDS
from storyrank.functions import text as T


def with_seed_score(rows: DataFrame, score: int = SEED_SCORE) -> DataFrame:
    """Give every headline row the seed score (one feed's worth)."""
    return rows.withColumn("score", F.lit(score).cast("long"))


def text_segments(rows: DataFrame, keys: Sequence[str], delimiter: str = SEGMENT_DELIMITER) -> DataFrame:
    """One row per delimiter-separated segment of ``text``; empty segments kept.

    ``segment_no`` counts from 0 and ``original_text`` keeps the whole text.
    A null text gives no row.
    """
    other = [c for c in rows.columns if c not in (*keys, "text")]
    return rows.select(
        *keys, *other,
        F.col("text").alias("original_text"),
        F.posexplode(T.split_segments(F.col("text"), delimiter)).alias("segment_no", "segment"),
    )


def _filled(c: str):
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def drop_incomplete(segments: DataFrame, required: Sequence[str] = ("_id", "original_text", "segment", "source")) -> DataFrame:
    """Keep rows whose required columns are non-null and non-empty (blank is not empty)."""
    cond = F.lit(True)
    for c in required:
        cond = cond & (_filled(c) if dict(segments.dtypes)[c] == "string" else F.col(c).isNotNull())
    return segments.where(cond)


def clean_rows(rows: DataFrame, keys: Sequence[str], require_score: bool = False,
               stop_words: Sequence[str] = STOP_WORDS, delimiter: str = SEGMENT_DELIMITER) -> DataFrame:
    """Decoded rows -> cleaned segment rows.

    Output: keys, segment_no, _id, original_text, text (the cleaned segment),
    score, source.  Rows missing an id, text, segment or source (and score,
    for posts) are dropped before cleaning; a segment that cleans to nothing
    is kept.
    """
    seg = text_segments(rows.select(*keys, "_id", "text", "score", "source"), keys, delimiter)
    required = ["_id", "original_text", "segment", "source"] + (["score"] if require_score else [])
    seg = drop_incomplete(seg, required)
    return seg.select(
        *keys, "segment_no", "_id", "original_text",
        T.clean_segment(F.col("segment"), stop_words).alias("text"),
        "score", "source",
    )


def usable(require_score: bool = False, delimiter: str = SEGMENT_DELIMITER) -> Column:
    """Whether ``clean_rows`` gives any row for a decoded row."""
    some = _filled("_id") & _filled("text") & _filled("source") & F.exists(
        T.split_segments(F.col("text"), delimiter), lambda s: s != "")
    return F.coalesce(some & F.col("score").isNotNull() if require_score else some, F.lit(False))


def tokens(cleaned: DataFrame) -> DataFrame:
    """Add ``tokens``: the cleaned text split at single spaces."""
    return cleaned.withColumn("tokens", T.tokenize(F.col("text")))
