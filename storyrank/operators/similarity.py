"""Exact cosine similarity join over hashed term vectors.

Pairs that share no bucket have cosine 0, so for any threshold >= 0 it is
exact to join posting rows on the bucket, add up ``tf_l * tf_r`` per pair and
test the threshold with integers:

    cosine = d / sqrt(a * b) > p / q   <=>   q*q*d*d > p*p*a*b

where ``d`` is the dot product and ``a``, ``b`` the squared lengths of the two
term-count vectors.  An exact tie never matches.  Work grows with the number of
pairs that share a bucket, not with the product of the two sides; the partial
aggregation before the pair shuffle and AQE's skew-join splitting handle
buckets that are common on both sides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def passes(threshold: tuple[int, int] | None, dot: Column, a: Column, b: Column) -> Column:
    """Strict threshold test on integers; ``None`` keeps every pair with dot > 0."""
    if threshold is None:
        return dot > 0
    p, q = threshold

    def above(dot: Column, a: Column, b: Column) -> Column:
        return (F.lit(q * q) * dot * dot) > (F.lit(p * p) * a * b)

    # Texts that repeat a word very often have lengths whose products need more than 64 bits.
    small = F.greatest(a, b) < F.lit(int((2**63 / max(p, q) ** 2) ** 0.5))
    return F.when(small, above(dot, a, b)).otherwise(above(*(c.cast("decimal(18,0)") for c in (dot, a, b))))


def cosine(dot: Column, a: Column, b: Column) -> Column:
    return F.when((a > 0) & (b > 0), dot / F.sqrt(a.cast("double") * b.cast("double"))).otherwise(F.lit(0.0))


def cosine_pairs(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str],
                 shared: Sequence[str] = (), threshold: tuple[int, int] | None = None) -> DataFrame:
    """Pairs of keyed texts with their dot product, squared lengths and cosine.

    ``left`` holds postings (left_keys..., bucket, tf_l, norm_l) and ``right``
    holds (right_keys..., bucket, tf_r, norm_r); ``shared`` key columns appear
    on both sides and are joined on together with the bucket (for example a
    batch key, so only rows of one batch meet).  Output: shared, left_keys,
    right_keys, dot, norm_l, norm_r, cosine; pairs with dot > 0 that pass
    ``threshold``.
    """
    lk = [k for k in left_keys if k not in shared]
    rk = [k for k in right_keys if k not in shared]
    joined = left.join(right, [*shared, "bucket"])
    pairs = joined.groupBy(*shared, *lk, *rk).agg(
        F.sum(F.col("tf_l") * F.col("tf_r")).alias("dot"),
        F.max("norm_l").alias("norm_l"),
        F.max("norm_r").alias("norm_r"),
    )
    pairs = pairs.where(passes(threshold, F.col("dot"), F.col("norm_l"), F.col("norm_r")))
    return pairs.withColumn("cosine", cosine(F.col("dot"), F.col("norm_l"), F.col("norm_r")))
