"""Assignment of topic messages to the micro-batches that process them.

A message belongs to the trigger interval its ``landed_at`` falls in, counted
from midnight UTC; late rows go to their own interval.  The headline topic
also caps a batch at a number of messages: within one interval, messages in
(landed_at, topic_partition, msg_offset) order are cut into runs.

Batches are computed for all messages at once, so downstream per-batch work is
one Spark job keyed by the batch columns rather than a loop over batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storyrank.config import HEADLINE_MAX_PER_BATCH, HEADLINE_TRIGGER_SECONDS, POST_TRIGGER_SECONDS

HEADLINE_BATCH_KEY = ["batch_start", "batch_seq"]
POST_BATCH_KEY = ["batch_start"]
MESSAGE_ORDER = ["landed_at", "topic_partition", "msg_offset"]


def interval_start(ts: Column, seconds: int) -> Column:
    """``ts`` rounded down to a multiple of ``seconds`` since midnight UTC."""
    step = seconds * 1_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def position_within(df: DataFrame, groups: Sequence[str], order: Sequence[str], out: str) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its group in ``order``.

    The rows are range-partitioned on (groups, order) and numbered inside each
    partition, then shifted by the counts of the same group in earlier
    partitions.  A group may span many partitions, so a very large group is
    numbered by many tasks instead of one.  ``order`` must be unique within
    a group.  The per-(group, partition) count table has at most
    groups + partitions rows; AQE broadcasts it when it is small.
    """
    keys = [*groups, *order]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy(*groups, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = F.sum("_n").over(Window.partitionBy(*groups).orderBy("_part")) - F.col("_n")
    counts = counts.withColumn("_before", before)
    return (tagged.join(counts, [*groups, "_part"])
            .withColumn(out, (F.col("_idx") - F.col("_first") + F.col("_before") + 1).cast("int"))
            .drop("_mid", "_part", "_idx", "_n", "_first", "_before"))


def headline_batches(messages: DataFrame, seconds: int = HEADLINE_TRIGGER_SECONDS,
                     max_per_batch: int = HEADLINE_MAX_PER_BATCH) -> DataFrame:
    """Add batch_start, batch_seq (run number from 0) and position (from 1) to each message."""
    df = messages.withColumn("batch_start", interval_start(F.col("landed_at"), seconds))
    df = position_within(df, ["batch_start"], MESSAGE_ORDER, "_pos")
    return (df.withColumn("batch_seq", F.floor((F.col("_pos") - 1) / max_per_batch).cast("int"))
            .withColumn("position", (F.pmod(F.col("_pos") - 1, F.lit(max_per_batch)) + 1).cast("int"))
            .drop("_pos"))


def post_batches(messages: DataFrame, seconds: int = POST_TRIGGER_SECONDS) -> DataFrame:
    """Add batch_start: the 2-second trigger interval each post message lands in."""
    return messages.withColumn("batch_start", interval_start(F.col("landed_at"), seconds))
