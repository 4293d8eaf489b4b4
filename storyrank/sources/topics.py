"""Topics: a live Kafka topic, or a folder of Parquet message files.

Both have the same message columns, so every function behind them is shared.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank import schemas


@dataclass(frozen=True)
class Topic:
    """Where messages are read from as a stream.

    ``fmt="kafka"`` with ``kafka.bootstrap.servers`` and ``subscribe`` in ``options``
    reads a live topic; any file format reads the files of folder ``path``.
    ``most`` limits what one trigger takes: messages of a live topic, files of a folder.
    A job's first run on a live topic starts at the latest message; ``startingOffsets`` in
    ``options`` says otherwise, and later runs go on where the last one stopped.
    Messages that landed before ``since`` are never taken.
    """

    path: str | None = None
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    most: int | None = None
    since: datetime | None = None

    def reader_options(self) -> dict[str, str]:
        limit = "maxOffsetsPerTrigger" if self.fmt == "kafka" else "maxFilesPerTrigger"
        return {**self.options, **({limit: str(self.most)} if self.most else {})}

    def stream(self, spark: SparkSession) -> DataFrame:
        """The messages as a stream with the declared columns."""
        found = self._read(spark)
        return found if self.since is None else found.where(F.col("landed_at") >= F.lit(self.since))

    def _read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.fmt).options(**self.reader_options())
        if self.fmt == "kafka":
            return reader.load().select(F.col("partition").cast("int").alias("topic_partition"), F.col("offset").alias("msg_offset"),
                                        F.col("timestamp").alias("landed_at"), "value")
        return reader.schema(schemas.MESSAGES).load(self.path)


class FileTopic:
    """Append-only message folder; each publish adds files whose messages have their own offsets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def publish(self, messages: DataFrame, landed_at: Column | None = None) -> None:
        """Append ``messages``, landing now or at ``landed_at``."""
        last = self.read().agg(F.max("msg_offset")).first()[0] if self._exists() else None
        offset = F.monotonically_increasing_id() + F.lit(0 if last is None else last + 1)
        (messages.withColumns({"topic_partition": F.spark_partition_id(), "msg_offset": offset,
                               "landed_at": F.current_timestamp() if landed_at is None else landed_at})
         .write.mode("append").parquet(self.path))

    def _exists(self) -> bool:
        p = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(p)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)
