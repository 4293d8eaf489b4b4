"""Apply a Python function to the texts of a table, a bounded number of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Rows and bytes of text that a function gets at once; a longer text comes alone.
ROWS_AT_ONCE, BYTES_AT_ONCE = 256, 1 << 21


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def whole_rows(docs: DataFrame, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as one column ``row`` beside its ``text``, so that no column can clash with a new one."""
    return docs.select(F.struct("*").alias("row"), F.col(f"`{text}`").alias("text"))


def parts(batch: pa.RecordBatch, column: int, most_rows: int = ROWS_AT_ONCE, most_bytes: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with few rows and few bytes in the text ``column``."""
    sizes = pc.binary_length(batch.column(column)).to_pylist()
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and (i - start == most_rows or held + (size or 0) > most_bytes):
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size or 0
    if sizes:
        yield batch.slice(start)


def map_texts(docs: DataFrame, work: Callable[[list[str]], Iterable[Sequence]], schema: str,
              text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns of ``docs`` beside the columns of ``schema`` that ``work`` computes.

    ``work`` gets a list of texts (null texts as empty strings) and returns one
    sequence or Arrow array for each column of ``schema``.  Rows stay where they are: nothing is
    shuffled.  A computed column may not have the name of a kept one.
    """
    made = T._parse_datatype_string(schema)
    if clash := set(keep) & set(made.names):
        raise ValueError(f"columns to keep clash with computed ones: {sorted(clash)}")
    # The text travels once, under a name that no kept column has.
    source = "text to map"
    frame = docs.select(*[F.col(f"`{c}`") for c in keep],
                        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias(source))
    out = T.StructType([*(frame.schema[c] for c in keep), *made.fields])
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, len(keep)):
                columns = work(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(keep)],
                     *(c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                      for c, f in zip(columns, list(arrow)[len(keep):], strict=True))],
                    schema=arrow)

    return frame.mapInArrow(run, out)
