"""Matching posts to stored headlines and boosting the headlines' scores.

A post matches the stored headline it is most similar to, above a cosine
threshold; ties go to the smallest headline id, then the highest post score.
Re-sent posts are counted, not repeated.  Where only the best match is asked for,
the tasks that compare texts hand over a post's nearest headlines alone.  The
per-post pick and the per-headline sums have a partial step before the shuffle,
so a post or headline with very many rows does not gather them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyrank.config import POST_THRESHOLD
from storyrank.operators.nearness import ALL, similar_rows, vectors


def post_contents(cleaned_posts: DataFrame, bk: Sequence[str] = ()) -> DataFrame:
    """Cleaned post rows counted: bk, _id, text, score, m."""
    return cleaned_posts.groupBy(*bk, "_id", "text", "score").agg(F.count(F.lit(1)).alias("m"))


def candidates(posts: DataFrame, store: DataFrame, bk: Sequence[str] = (),
               threshold: tuple[int, int] = POST_THRESHOLD, head_columns: Sequence[str] = (),
               shared: Sequence[str] = (), keep: str = ALL) -> DataFrame:
    """Post x headline pairs above the threshold, with ``head_columns`` of the headline.

    Posts meet only headlines that are equal in the ``shared`` columns, which are part of ``bk``.
    With ``keep`` NEAREST, pairs that can't be a post's best match may be left out.

    ``posts`` are counted post contents; ``store`` holds stored headlines whose
    ``text`` is split at single spaces as stored (a null text matches nothing).
    Output: bk, post_id, post_score, headline_id, headline_score, cosine, m, head_columns.
    """
    p = F.struct(*bk, F.col("_id").alias("post_id"), F.col("score").alias("post_score"), "m")
    h = F.struct(F.col("_id").alias("headline_id"), F.col("score").alias("headline_score"), *head_columns)
    pairs = similar_rows(vectors(posts.select(*shared, p.alias("left"), "text"), [*shared, "left"]),
                         vectors(store.select(*shared, h.alias("right"), "text"), [*shared, "right"]), threshold, keep, shared)
    return pairs.select("left.*", "right.*", "cosine").select(
        *bk, "post_id", "post_score", "headline_id", "headline_score", "cosine", "m", *head_columns)


def best_match(cands: DataFrame, bk: Sequence[str] = ()) -> DataFrame:
    """One match per post id (per batch): highest cosine, smallest headline id, highest post score."""
    key = F.struct((-F.col("cosine")).alias("neg_cosine"), "headline_id",
                   (-F.col("post_score")).alias("neg_post_score"), "headline_score")
    best = cands.groupBy(*bk, "post_id").agg(F.min(key).alias("_k"))
    return best.select(*bk, "post_id", F.col("_k.headline_id").alias("headline_id"),
                       (-F.col("_k.neg_post_score")).alias("post_score"),
                       F.col("_k.headline_score").alias("headline_score"),
                       (-F.col("_k.neg_cosine")).alias("cosine"))


def score_sums(matches: DataFrame) -> DataFrame:
    """Per headline: matches and sum(headline_score + post_score) (n * stored + posts)."""
    return matches.groupBy("headline_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum(F.col("headline_score") + F.col("post_score")).alias("score"))


def post_sums(matches: DataFrame) -> DataFrame:
    """Per headline: the sum of its matched posts' scores."""
    return matches.groupBy("headline_id").agg(F.sum("post_score").alias("added"))


def boosted(store: DataFrame, sums: DataFrame) -> DataFrame:
    """Matched headlines only, with their multiplicative-rule score."""
    return (store.join(sums.select(F.col("headline_id").alias("_id"), F.col("score").alias("_new")), "_id")
            .select("_id", "original_text", "text", F.col("_new").alias("score"), "source"))


def apply_multiplicative(store: DataFrame, sums: DataFrame) -> DataFrame:
    """Every stored headline; matched ones get n * score + sum of post scores."""
    s = sums.select(F.col("headline_id").alias("_id"), F.col("score").alias("_new"), "matches")
    return (store.join(s, "_id", "left")
            .select("_id", "original_text", "text",
                    F.when(F.col("matches").isNotNull(), F.col("_new")).otherwise(F.col("score")).alias("score"),
                    "source"))


def apply_additive(store: DataFrame, added: DataFrame, matched_only: bool = False) -> DataFrame:
    """Stored score plus the matched posts' scores; a null stored score stays null."""
    a = added.select(F.col("headline_id").alias("_id"), "added")
    joined = store.join(a, "_id", "inner" if matched_only else "left")
    return joined.select("_id", "original_text", "text",
                         F.when(F.col("added").isNotNull(), F.col("score") + F.col("added"))
                         .otherwise(F.col("score")).alias("score"), "source")
