"""Hashed term-frequency vectors in posting form.

A row's vector is kept as posting rows ``(row key, bucket, tf)`` instead of a
262,144-wide sparse vector, so that similarity becomes an equi-join on the
bucket.  ``HashingTF`` counts the tokens of each row in place.  With the
inverse document frequency fitted on a single empty token, the empty token's
bucket weighs 0 and every other bucket ln 2, which unit-length scaling cancels:
cosine similarity is then plain term-frequency cosine without that bucket.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyrank.functions import text as T

NUM_FEATURES = 1 << 18
# The bucket that HashingTF gives the empty token.
EMPTY_TOKEN_BUCKET = 249180
# Placeholder fit: m = 1 document holding one empty token.
PLACEHOLDER_IDF = math.log(2.0)


def with_counts(rows: DataFrame, keys: Sequence[str], text_col: str = "text",
                num_features: int = NUM_FEATURES) -> DataFrame:
    """(keys..., counts): each row's tokens counted per hashed bucket, as an array of (bucket, tf)."""
    # HashingTF fails on null, and the optimiser may run it before the filter.
    known = F.coalesce(T.tokenize(F.col(text_col)), F.array().cast("array<string>"))
    tokens = rows.where(F.col(text_col).isNotNull()).select(*keys, known.alias("_tokens"))
    hashed = HashingTF(numFeatures=num_features, inputCol="_tokens", outputCol="_vector").transform(tokens)
    return hashed.select(*keys, F.unwrap_udt("_vector").alias("_v")).select(*keys, F.zip_with(
        "_v.indices", "_v.values", lambda b, n: F.struct(b.alias("bucket"), n.cast("long").alias("tf"))).alias("counts"))


def term_frequencies(rows: DataFrame, keys: Sequence[str], text_col: str = "text",
                     num_features: int = NUM_FEATURES) -> DataFrame:
    """(keys..., bucket, tf): token counts per hashed bucket of each row, empty tokens included."""
    return with_counts(rows, keys, text_col, num_features).select(*keys, F.inline("counts"))


def placeholder_idf(bucket_col: str = "bucket"):
    """ln((m+1)/(df+1)) for the placeholder fit: 0 for the empty token's bucket, ln 2 elsewhere."""
    return F.when(F.col(bucket_col) == F.lit(EMPTY_TOKEN_BUCKET), F.lit(0.0)).otherwise(F.lit(PLACEHOLDER_IDF))


def idf_weights(tf: DataFrame) -> DataFrame:
    """Add ``weight`` = tf * idf of the bucket under the placeholder fit."""
    return tf.withColumn("weight", F.col("tf") * placeholder_idf())


def l2_normalize(weighted: DataFrame, keys: Sequence[str], weight_col: str = "weight",
                 out: str = "value") -> DataFrame:
    """Scale each row's weights to unit Euclidean length; an all-zero row stays zero."""
    w = Window.partitionBy(*keys)
    norm = F.sqrt(F.sum(F.col(weight_col) * F.col(weight_col)).over(w))
    return weighted.withColumn(out, F.when(norm > 0, F.col(weight_col) / norm).otherwise(F.lit(0.0)))


def hashed_vectors(normalized: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., buckets, values): non-zero buckets ascending with their values."""
    nz = F.filter(F.array_sort(F.collect_list(F.struct("bucket", "value"))), lambda s: s["value"] != 0)
    return (normalized.groupBy(*keys).agg(nz.alias("_v"))
            .select(*keys, F.col("_v.bucket").alias("buckets"), F.col("_v.value").alias("values")))


def text_key(c: str = "text"):
    """A 256-bit digest that stands for a text in joins and groupings.

    Texts can be kilobytes long; posting rows and pair keys carry the digest
    instead of the text itself.
    """
    return F.sha2(F.col(c), 256)


def postings(texts: DataFrame, keys: Sequence[str], text_col: str, norm_col: str,
             tf_col: str = "tf", num_features: int = NUM_FEATURES) -> DataFrame:
    """Similarity postings (keys..., bucket, tf, norm) of distinct texts.

    Rows with equal keys hold the same text and count once.  The empty token's
    bucket is left out (its weight is 0), and ``norm`` is the squared length
    sum(tf * tf), taken from the row's own counts.
    """
    distinct = texts.groupBy(*keys).agg(F.first(text_col).alias("_text"))
    counts = F.filter("counts", lambda c: c["bucket"] != EMPTY_TOKEN_BUCKET)
    rows = with_counts(distinct, keys, "_text", num_features).select(*keys, counts.alias("_c"))
    return (rows.select(*keys, squared_length("_c").alias(norm_col), F.inline("_c"))
            .select(*keys, "bucket", F.col("tf").alias(tf_col), norm_col))


def squared_length(counts: str) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda total, c: total + c["tf"] * c["tf"])
