"""Post-to-headline matching with inverse document frequencies fitted on the store.

Instead of the placeholder fit (which reduces to term-frequency cosine), the
weights come from the stored headlines themselves: with m stored texts and
df(b) of them having a token in bucket b, idf(b) = ln((m + 1) / (df(b) + 1)).
The document-frequency table has at most one row per bucket (2**18), so it is
broadcast to the posting joins with a proven size bound.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storyrank.config import POST_THRESHOLD
from storyrank.operators.features import NUM_FEATURES, term_frequencies, text_key
from storyrank.operators.nearness import NEAREST, similar_rows


def idf_table(headlines: DataFrame) -> tuple[DataFrame, float]:
    """(bucket, idf) for buckets present in the stored texts, and the idf of an unseen bucket."""
    heads = headlines.where(F.col("text").isNotNull())
    m = heads.count()
    tf = term_frequencies(heads, ["_id"])
    df = tf.groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    idf = df.select("bucket", F.log((F.lit(m) + 1) / (F.col("df") + 1)).alias("idf"))
    return idf, math.log(m + 1)


def _weighted(tf: DataFrame, idf: DataFrame, unseen: float, key: str) -> DataFrame:
    """(key, counts): each row's buckets with their counts times the idf, those that weigh nothing left out."""
    w = tf.join(F.broadcast(idf), "bucket", "left").select(key, "bucket", (F.col("tf") * F.coalesce("idf", F.lit(unseen))).alias("tf"))
    return w.where("tf <> 0").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("bucket", "tf"))).alias("counts"))


def corpus_matches(cleaned_posts: DataFrame, headlines: DataFrame, threshold: tuple[int, int] = POST_THRESHOLD,
                   digits: int = 9) -> DataFrame:
    """post_id, headline_id, cosine: each post's best headline above ``threshold``."""
    assert NUM_FEATURES <= 1 << 20
    idf, unseen = idf_table(headlines)
    heads = headlines.where(F.col("text").isNotNull()).select("_id", "text")
    hw = _weighted(term_frequencies(heads, ["_id"]), idf, unseen, "_id")
    texts = cleaned_posts.select(text_key().alias("key"), "text").dropDuplicates(["key"])
    pw = _weighted(term_frequencies(texts, ["key"]), idf, unseen, "key")
    near = similar_rows(pw.select(F.struct(F.col("key").alias("post_text")).alias("left"), "counts"),
                        hw.select(F.struct(F.col("_id").alias("headline_id")).alias("right"), "counts"), threshold, NEAREST)
    pairs = near.select("left.post_text", "right.headline_id", "cosine")
    posts = cleaned_posts.select(F.col("_id").alias("post_id"), text_key().alias("post_text"),
                                 F.col("score").alias("post_score"))
    cands = pairs.join(posts, "post_text")
    key = F.struct((-F.round("cosine", digits)).alias("neg_cos"), "headline_id",
                   (-F.col("post_score")).alias("neg_score"), "cosine")
    best = cands.groupBy("post_id").agg(F.min(key).alias("_k"))
    return best.select("post_id", F.col("_k.headline_id").alias("headline_id"), F.col("_k.cosine").alias("cosine"))
