"""Counting each post once across batches.

A post is re-sent by every poll while it is listed.  Per post id, in
(landed_at, topic_partition, msg_offset) order, the first message is kept and
a later one only when it lands more than the delay after the last kept one.

Over a bounded table this is computed without looping over messages: each
message points to the first message of its id landing more than the delay
after it, and the kept messages are the chain of pointers starting at the
id's first message.  The chain is followed by pointer doubling, so the number
of rounds grows with the logarithm of the longest chain, and each round is a
pair of joins over all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storyrank.config import POST_DEDUP_HOURS


def _node(*cols: str):
    return F.struct(*cols)


def first_copies(decoded: DataFrame, delay_hours: float = POST_DEDUP_HOURS,
                 order=("topic_partition", "msg_offset"), keep=None) -> DataFrame:
    """Keep the messages that count: decoded rows with a non-null _id, filtered.

    ``keep`` materialises intermediate results between rounds (by default a
    table below the checkpoint folder), which bounds the plans and the lineage.
    """
    if keep is None:
        from storyrank.session import scratch_table
        keep = scratch_table
    delay = int(delay_hours * 3600 * 1_000_000)
    rows = decoded.where(F.col("_id").isNotNull()).withColumn("_t", F.unix_micros("landed_at"))
    node = _node("_t", *order)
    # Ordered by falling time, the later messages form a frame that only grows, which keeps an id's work linear.
    after = Window.partitionBy("_id").orderBy(F.desc("_t")).rangeBetween(Window.unboundedPreceding, -(delay + 1))
    jump = keep(rows.select("_id", node.alias("node"), F.min(node).over(after).alias("target")))
    reached = keep(jump.groupBy("_id").agg(F.min("node").alias("node")))
    while True:
        step = (reached.join(jump, ["_id", "node"]).where(F.col("target").isNotNull())
                .select("_id", F.col("target").alias("node")))
        new = keep(step.join(reached, ["_id", "node"], "left_anti").distinct())
        if new.isEmpty():
            break
        reached = keep(reached.unionByName(new))
        j2 = jump.select("_id", F.col("node").alias("target"), F.col("target").alias("_t2"))
        jump = keep(jump.join(j2, ["_id", "target"], "left")
                    .select("_id", "node", F.col("_t2").alias("target")))
    kept = reached.select("_id", F.col("node._t").alias("_t"), *[F.col(f"node.{c}").alias(c) for c in order])
    return rows.join(kept, ["_id", "_t", *order], "left_semi").drop("_t")
