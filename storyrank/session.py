"""Session settings and the shared working folder.

Jobs that write (store snapshots, streaming checkpoints, topic files) put
their files below the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; all are ordinary runtime SQL options.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Cleaning and hashing are CPU-bound on small volumes: keep post-shuffle
    # partitions from being merged below a few hundred kilobytes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def build(master: str | None = None, app: str = "storyrank", **conf: str) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, "spark.ui.enabled": "false", **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A cluster must name shared storage there.  In local mode, where every
    task runs on this machine, an unset folder is replaced by a new
    temporary one for the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job state")
        import tempfile
        root = tempfile.mkdtemp(prefix="storyrank-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/storyrank/{job}/{uuid.uuid4().hex}"


_open_blocks = threading.local()


def scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and return it read back.

    The table stays for the results that read it, unless it is made in a
    ``temporary_tables`` block.
    """
    blocks = getattr(_open_blocks, "made", [])
    scratch = Scratch(df.sparkSession, "scratch")
    table = scratch.table(df)
    if blocks:
        blocks[-1].append((scratch, table))
    return table


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Drop the scratch tables that are made in this block at its end, when its results are written."""
    blocks = _open_blocks.made = [*getattr(_open_blocks, "made", []), []]
    try:
        yield
    finally:
        _open_blocks.made = blocks[:-1]
        for scratch, table in blocks[-1]:
            scratch.drop(table)


class Scratch:
    """Intermediate tables of one job, written as Parquet below the checkpoint folder.

    Writing a table cuts its lineage, and every executor can read it again after another
    is lost.  A job drops a table once nothing that it returns still reads it.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark, self._folder, self._made = spark, run_folder(spark, job), 0

    def table(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return it read back."""
        self._made += 1
        path = f"{self._folder}/{self._made}"
        df.write.parquet(path)
        back = self._spark.read.schema(df.schema).parquet(path)
        back._scratch_path = path
        return back

    def drop(self, *tables: DataFrame) -> None:
        """Delete the files of ``tables``, which this object must have made."""
        for table in tables:
            path = table._scratch_path
            if not path.startswith(f"{self._folder}/"):
                raise ValueError(f"{path} isn't a table of this job")
            where = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(where, True)
