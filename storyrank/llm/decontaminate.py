"""Find benchmark items inside documents, by Spark's own functions alone.

A window of a document is as long as an item.  Windows are placed wherever a document has a
run of five words that an item has, so that the two would lie on each other; a window
that shares no such run can't be similar to any item.  Windows and items get SimHash
fingerprints, which meet on blocks: of a pair within the radius, at least one of the blocks
is within its share of it, and the items are entered under all values that near.  The
exact similarity of the weighted word runs then decides.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm.rows import documents
from storyrank.session import Scratch

WORDS = 5
SIMILAR = 0.8
#: Fingerprints of texts with a similarity of 0.8 differ in 10 of 64 bits on average, and
#: in more than this many for about one pair in 200.
RADIUS, BLOCKS, BITS = 17, 6, 64
#: Rows of item shingles that may be sent to every executor (24 bytes each); more are shuffled.
BROADCAST_ROWS = 2_000_000


def shingles(text: str) -> Column:
    """A hash of every run of five words in a text column, in order; none for fewer words."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(f"`{text}`"), F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    # The inner array is made once, as the only item of the outer one.
    return F.flatten(F.transform(F.array(words), lambda w: F.when(
        F.size(w) >= WORDS, F.transform(F.sequence(F.lit(1), F.size(w) - (WORDS - 1)),
                                        lambda i: F.xxhash64(F.slice(w, i, WORDS)))).otherwise(F.array().cast("array<bigint>"))))


def simhash(counted: DataFrame, *keys: str) -> DataFrame:
    """One ``fingerprint`` for each group of ``counted`` (keys, shingle, weight), with its total weight."""
    votes = [F.sum(F.shiftright("shingle", b).bitwiseAND(F.lit(1)) * F.col("weight")).alias(f"v{b}") for b in range(BITS)]
    set_bits = [F.when(2 * F.col(f"v{b}") > F.col("total"), F.lit(1 << b if b < BITS - 1 else -(1 << b))).otherwise(F.lit(0))
                for b in range(BITS)]
    return counted.groupBy(*keys).agg(F.sum("weight").alias("total"), *votes).select(
        *keys, "total", reduce(Column.bitwiseOR, set_bits).alias("fingerprint"))


def blocks() -> list[tuple[int, int]]:
    edges = [BITS * i // BLOCKS for i in range(BLOCKS + 1)]
    return list(zip(edges, edges[1:], strict=False))


def block_value(low: int, high: int) -> Column:
    return F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1))


def values_near(block: int, low: int, high: int) -> Column:
    """All values of a block within its share of the radius."""
    flips = [sum(1 << b for b in c) for n in range(RADIUS // BLOCKS + 1) for c in combinations(range(high - low), n)]
    return F.transform(F.array(*[F.lit(f).cast("long") for f in flips]), lambda flip: F.struct(
        F.lit(block).alias("block"), block_value(low, high).bitwiseXOR(flip).alias("value")))


def find_items(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, item_id, similarity) for each item of ``items`` (item_id, text) that a document holds.

    ``similarity`` is that of the most similar window: the runs of five words that window and
    item share, over all runs of either, counting repeats; at least 0.8.  Words are compared in
    lower case without punctuation.  Items of fewer than five words, null texts and null ids
    match nothing; repeated rows of either table count once.
    """
    scratch = Scratch(docs.sparkSession, "decontaminate")
    docs = docs.where("doc_id is not null")
    # Items with equal runs are compared as one ``item``, named by a hash of them.
    known = items.where("item_id is not null").select("item_id", shingles("text").alias("runs")).where(
        F.size("runs") > 0).withColumn("item", F.xxhash64("runs"))
    placed = scratch.table(known.groupBy("item").agg(F.first("runs").alias("runs")).select(
        "item", F.size("runs").alias("size"), F.posexplode("runs").alias("offset", "shingle")))
    anchors = placed.select("shingle", "offset", "size").distinct()
    if placed.count() <= BROADCAST_ROWS:
        anchors = F.broadcast(anchors)
    windows = scratch.table(
        docs.select("doc_id", F.posexplode(shingles(text)).alias("place", "shingle")).join(anchors, "shingle")
        .select("doc_id", (F.col("place") - F.col("offset")).alias("start"), "size").distinct())

    # Copies of a passage give equal windows: each distinct one is compared once.
    few = docs.join(windows.select("doc_id").distinct(), "doc_id", "left_semi")
    runs = few.select("doc_id", shingles(text).alias("runs")).join(windows, "doc_id").select(
        "doc_id", "start", "size", F.slice("runs", F.greatest("start", F.lit(0)) + 1,
                                          F.col("size") + F.least("start", F.lit(0))).alias("runs"))
    held = scratch.table(runs.select("doc_id", "size", F.xxhash64("runs").alias("window"), "runs").distinct())
    distinct = held.groupBy("window", "size").agg(F.first("runs").alias("runs"))
    counted = scratch.table(distinct.select("window", "size", F.explode("runs").alias("shingle"))
                            .groupBy("window", "size", "shingle").agg(F.count("*").alias("weight")))
    item_counts = placed.groupBy("item", "size", "shingle").agg(F.count("*").alias("weight"))

    prints = simhash(counted, "window", "size")
    at = [F.struct(F.lit(k).alias("block"), block_value(*b).alias("value")) for k, b in enumerate(blocks())]
    met = prints.select("window", "size", "total", "fingerprint", F.explode(F.array(*at)).alias("at")).select(
        "window", "size", "total", "fingerprint", "at.*")
    near_blocks = F.concat(*[values_near(k, *b) for k, b in enumerate(blocks())])
    entered = simhash(item_counts, "item", "size").select(
        "item", "size", F.col("total").alias("item_total"), F.col("fingerprint").alias("item_fingerprint"),
        F.explode(near_blocks).alias("at")).select("item", "size", "item_total", "item_fingerprint", "at.*")
    near = (met.join(entered, ["size", "block", "value"])
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))) <= RADIUS)
            .select("window", "size", "total", "item", "item_total").distinct())

    shared = (near.join(counted, ["window", "size"])
              .join(item_counts.withColumnRenamed("weight", "item_weight"), ["item", "size", "shingle"])
              .groupBy("window", "size", "item", "total", "item_total")
              .agg(F.sum(F.least("weight", "item_weight")).alias("both")))
    similar = shared.select("window", "size", "item",
                            (F.col("both") / (F.col("total") + F.col("item_total") - F.col("both"))).alias("similarity"))
    return (held.select("doc_id", "window", "size").join(similar.where(F.col("similarity") >= SIMILAR), ["window", "size"])
            .join(known.select("item_id", "item").distinct(), "item")
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity")))


def benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, for removal before training."""
    return find_items(documents(spark, folder), benchmark(spark, folder))
