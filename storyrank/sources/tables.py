"""Readers for landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storyrank import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of ``df`` out to as many partitions as ``spark.storyrank.scanPartitions`` says.

    Spark can't split a table that was written as one row group, and cleaning its
    texts is work for the processor.  Whoever knows such tables sets the number;
    without it nothing is moved.
    """
    partitions = df.sparkSession.conf.get("spark.storyrank.scanPartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``folder`` with its declared schema."""
    return spread(spark.read.schema(schemas.LANDED[name]).parquet(table_path(folder, name)))
