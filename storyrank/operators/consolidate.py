"""Consolidation of headlines that tell the same story across feeds.

Rows are handled as *contents* with a multiplicity ``m``: identical rows of a
batch (the same message re-sent by every poll, or a left row matched by
several right rows) are carried once with a count instead of being repeated,
and only expanded where a result must list every row.  Every operation is
keyed by the batch columns, so all batches run in one job.

``merge(L, R)`` follows the feed-merging rule: every pair (l, r) above the
threshold yields l's id, text, source and vector with score l.score + r.score;
rows of L whose id is on the left of no pair and rows of R whose id is on the
right of no pair are added unchanged.  Matching by id means an unmatched row
that shares its id with a matched row is dropped too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyrank.config import BATCH_CAP, FEEDS, HEADLINE_THRESHOLD
from storyrank.operators.cleaning import clean_rows
from storyrank.operators.features import postings, text_key
from storyrank.operators.similarity import cosine_pairs

CONTENT = ["_id", "original_text", "text", "source", "score"]


def text_pairs(left: DataFrame, right: DataFrame, bk: Sequence[str],
               threshold: tuple[int, int] | None) -> DataFrame:
    """Pairs of distinct cleaned texts of one batch: bk, key_l, key_r, dot, a, b, cosine."""
    lp = postings(left.select(*bk, text_key().alias("key_l"), "text"), [*bk, "key_l"], "text", "norm_l", "tf_l")
    rp = postings(right.select(*bk, text_key().alias("key_r"), "text"), [*bk, "key_r"], "text", "norm_r", "tf_r")
    return cosine_pairs(lp, rp, [*bk, "key_l"], [*bk, "key_r"], shared=bk, threshold=threshold)


def _side(df: DataFrame, suffix: str, bk: Sequence[str]) -> DataFrame:
    return df.select(*bk, text_key().alias(f"key_{suffix}"),
                     *[F.col(c).alias(f"{c}_{suffix}") for c in [*CONTENT, "m"]])


def pair_rows(left: DataFrame, right: DataFrame, bk: Sequence[str],
              threshold: tuple[int, int] | None) -> DataFrame:
    """Content pairs (l, r) with their cosine; columns suffixed _l and _r."""
    pairs = text_pairs(left, right, bk, threshold)
    return (pairs.join(_side(left, "l", bk), [*bk, "key_l"])
            .join(_side(right, "r", bk), [*bk, "key_r"]))


def merge(left: DataFrame, right: DataFrame, bk: Sequence[str],
          threshold: tuple[int, int] = HEADLINE_THRESHOLD) -> DataFrame:
    """Merge two feeds' contents of each batch; returns contents with multiplicity."""
    pr = pair_rows(left, right, bk, threshold)
    merged = pr.select(
        *bk, F.col("_id_l").alias("_id"), F.col("original_text_l").alias("original_text"),
        F.col("text_l").alias("text"), F.col("source_l").alias("source"),
        (F.col("score_l") + F.col("score_r")).alias("score"),
        (F.col("m_l") * F.col("m_r")).alias("m"))
    rest_l = left.join(pr.select(*bk, F.col("_id_l").alias("_id")), [*bk, "_id"], "left_anti")
    rest_r = right.join(pr.select(*bk, F.col("_id_r").alias("_id")), [*bk, "_id"], "left_anti")
    # Identical contents may appear more than once; their counts add up
    # wherever rows are expanded or grouped, so they are not merged here.
    return merged.unionByName(rest_l).unionByName(rest_r)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Each merge stage reads its inputs several times (pairs, matched ids and
    unmatched rows); materialising the counted contents once keeps the plans
    small, cuts the lineage, and avoids recomputing the cleaning and the pair
    join.  The written table is computed once and read with file statistics,
    so adaptive execution sizes the following joins from real sizes.
    """
    from storyrank.session import scratch_table
    return scratch_table(df)


def counted_contents(cleaned: DataFrame, bk: Sequence[str], feeds: Sequence[str] = FEEDS) -> DataFrame:
    """All feeds' rows as contents with multiplicity, other sources dropped."""
    return (cleaned.where(F.col("source").isin(*feeds))
            .groupBy(*bk, *CONTENT).agg(F.count(F.lit(1)).alias("m")))


def consolidate(cleaned: DataFrame, bk: Sequence[str], feeds: Sequence[str] = FEEDS,
                threshold: tuple[int, int] = HEADLINE_THRESHOLD, keep=materialize) -> DataFrame:
    """Left fold of ``merge`` over the feeds in order; rows of other sources are dropped."""
    contents = keep(counted_contents(cleaned, bk, feeds))
    acc = contents.where(F.col("source") == F.lit(feeds[0]))
    for f in feeds[1:]:
        acc = keep(merge(acc, contents.where(F.col("source") == F.lit(f)), bk, threshold))
    return acc


def as_output(contents: DataFrame, bk: Sequence[str]) -> DataFrame:
    """Contents -> (bk, _id, text, score, source, m), ``text`` being the original text."""
    return (contents.groupBy(*bk, "_id", "original_text", "score", "source").agg(F.sum("m").alias("m"))
            .select(*bk, "_id", F.col("original_text").alias("text"), "score", "source", "m"))


def expand(df: DataFrame, m_col: str = "m") -> DataFrame:
    """Repeat each row ``m`` times and drop the count."""
    return (df.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col(m_col).cast("int"))))
            .drop("_rep", m_col))


def cap(rows: DataFrame, bk: Sequence[str], n: int = BATCH_CAP) -> DataFrame:
    """Keep the first ``n`` rows of each batch by score desc, then _id, source, text.

    Works on counted rows: a running total of ``m`` decides how many copies of
    each row fit, so repeated rows are never expanded beyond the cap.  A row counts
    once at least, so no more than ``n`` rows of a batch are needed.  Spark picks these
    before the shuffle, and no task sorts all rows of a large batch.
    """
    order = Window.partitionBy(*bk).orderBy(F.col("score").desc(), "_id", "source", "text")
    first = rows.withColumn("_row", F.row_number().over(order)).where(F.col("_row") <= n).drop("_row")
    before = F.sum("m").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("m")
    return (first.withColumn("_before", before)
            .where(F.col("_before") < n)
            .withColumn("m", F.least(F.col("m"), F.lit(n) - F.col("_before")))
            .drop("_before"))


def reclean(capped: DataFrame, bk: Sequence[str]) -> DataFrame:
    """Clean capped rows again, their text becoming the new original_text."""
    rows = capped.select(*bk, "_id", "text", "score", "source")
    return clean_rows(rows, bk).select(*bk, "_id", "original_text", "text", "score", "source")
