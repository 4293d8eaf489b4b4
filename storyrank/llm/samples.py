"""Bounded samples of labelled rows that models are fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from learning, by its key alone: about a quarter of all rows."""
    return F.coalesce(F.crc32(F.col(f"`{key}`").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> list[tuple[str, str | int]]:
    """(text, label) of at most ``rows`` rows, spread evenly over the keys.

    ``labels`` (doc_id, label) says which rows to learn from.  Only keys are sorted;
    texts are read for the chosen keys.
    """
    chosen = (labels.where("doc_id is not null and label is not null").select("doc_id", "label")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows).collect())
    label = {r.doc_id: r.label for r in chosen}
    texts = docs.where(F.col("doc_id").isin(list(label)) & F.col("text").isNotNull()).select("doc_id", "text")
    return sorted((r.text, label[r.doc_id]) for r in texts.limit(rows).collect())
