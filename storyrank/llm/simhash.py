"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into blocks.  A pair that differs in at most d bits agrees on two of
d + 2 blocks, so fingerprints meet on pairs of blocks and the distance is then counted.
Where very many fingerprints share a pair of blocks, comparing all of them would take a
time that grows with the square of the group.  Such fingerprints meet on each value a bit
or so away from them instead, which finds every link at a fixed number of rows each.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from storyrank.llm.components import components
from storyrank.llm.rows import documents, map_texts
from storyrank.session import Scratch

BITS, SEED = 64, 42
SHINGLES_AT_ONCE = 65_536
#: Fingerprints on one pair of blocks that are compared with each other.
COMPARED = 32


def fingerprint(text: str, words: int) -> int:
    """The SimHash of ``text`` as a signed number: each bit is 1 if it is set in over half
    the XXH64 hashes of its shingles of ``words`` words, A-Z in lower case, repeats included."""
    parts = text.encode().lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return 0
    size = min(words, len(parts))
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(size)), strict=False))
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8")
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the ``fingerprint`` of each whole text (0 without any word)."""
    return map_texts(docs, lambda texts: [[fingerprint(t, words) for t in texts]], "fingerprint long", text, keep)


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def close_pairs(prints: DataFrame, bits: int, scratch: Scratch) -> DataFrame:
    """Links (a, b) that connect all values of ``fingerprint`` at most ``bits`` apart.

    ``prints`` holds each value once.  Every link is at most ``bits`` long, and values
    that close are linked directly or through others that close.
    """
    edges = [BITS * i // (bits + 2) for i in range(bits + 3)]
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:], strict=False)]
    keys = [F.struct(F.lit(i).alias("pair"), F.col("fingerprint").bitwiseAND(F.lit(signed(x | y))).alias("value"))
            for i, (x, y) in enumerate(combinations(blocks, 2))]
    met = prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    sizes = met.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    met = scratch.table(met.join(sizes, "key"))

    few = met.where(F.col("size") <= COMPARED)
    pairs = (few.select("key", F.col("fingerprint").alias("a"))
             .join(few.select("key", F.col("fingerprint").alias("b")), "key")
             .where((F.col("a") < F.col("b")) & (distance("a", "b") <= bits)).select("a", "b"))

    # Two values that close are both within half the distance, rounded up, of one in between.
    many = met.where(F.col("size") > COMPARED).select("fingerprint").distinct()
    flips = [signed(sum(1 << b for b in c)) for n in range((bits + 1) // 2 + 1) for c in combinations(range(BITS), n)]
    around = many.select("fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"), F.bit_count("flip").alias("off"))
    nearest = F.min(F.struct("off", "fingerprint")).over(Window.partitionBy("between"))
    stars = (around.withColumn("nearest", nearest)
             .where((F.col("nearest.off") + F.col("off") <= bits) & (F.col("nearest.fingerprint") != F.col("fingerprint")))
             .select(F.col("fingerprint").alias("a"), F.col("nearest.fingerprint").alias("b")))
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, words: int = 3, bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, fingerprint, component_id) for each row of ``docs``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest key that a document reaches over links, its own
    included.  Null, empty and blank texts have the fingerprint 0 and are linked like any
    other; repeated rows are linked to each other.  An empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    prints = scratch.table(fingerprints(docs, words, text, keep=(key,)))
    distinct = scratch.table(prints.groupBy("fingerprint").agg(F.min(f"`{key}`").alias("least")))
    found = components(close_pairs(distinct.select("fingerprint"), bits, scratch), scratch)
    joined = distinct.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = joined.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = joined.join(first, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the near copies among all documents, each group named by its smallest id."""
    found = near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
