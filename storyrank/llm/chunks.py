"""Fingerprint documents by content-defined chunks, to measure how much of one is in another.

A rolling gear hash of the last 32 bytes cuts a text where it meets a mask, so inserting
or deleting text moves only the cuts around it.  Cuts are normalised: few hashes match
before the usual length, many after it, which keeps chunk lengths close together.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest, xxh32_intdigest

from storyrank.llm.rows import documents, map_texts, parts

SHORTEST, USUAL, LONGEST = 16, 48, 256
#: Bits of the hash that must be 0 for a cut, before and after the usual length.
RARE, OFTEN = np.uint32(0b1111111 << 25), np.uint32(0b1111 << 25)
GEAR = np.array([xxh32_intdigest(bytes([b])) for b in range(256)], np.uint32)


def cuts(data: bytes) -> list[int]:
    """The ends of the chunks of ``data``."""
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for reach in (1, 2, 4, 8, 16):  # each step doubles the bytes that a hash covers
        rolled[reach:] = rolled[reach:] + (rolled[:-reach] << np.uint32(reach))
    often = np.flatnonzero(rolled & OFTEN == 0)
    rare = (often[rolled[often] & RARE == 0] + 1).tolist()
    often = (often + 1).tolist()
    ends, start, size = [], 0, len(data)
    while start < size:
        end = min(start + LONGEST, size)
        i = bisect_left(rare, start + SHORTEST)
        if i < len(rare) and rare[i] < start + USUAL:
            end = min(end, rare[i])
        else:
            i = bisect_left(often, start + USUAL)
            if i < len(often):
                end = min(end, often[i])
        ends.append(end)
        start = end
    return ends


def chunk_lengths(text: str) -> dict[str, int]:
    """The digest of each distinct chunk of ``text`` with its length in bytes."""
    data = text.encode()
    found, start = {}, 0
    for end in cuts(data):
        found[xxh3_64_hexdigest(data[start:end])] = end - start
        start = end
    return found


def written(chunks: dict[str, int]) -> str:
    """A fingerprint as text: digest:length of each chunk, in the order of their first places."""
    return " ".join(f"{digest}:{length}" for digest, length in chunks.items())


def contained(chunks: dict[str, int], other: dict[str, int]) -> float:
    """The share of ``chunks``, by length, that ``other`` has too; 1 for an empty text in an empty one."""
    if not chunks:
        return float(not other)
    return sum(n for d, n in chunks.items() if d in other) / sum(chunks.values())


def fingerprint_chunks(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the ``fingerprint`` of each whole text.

    Equal texts have equal fingerprints; a null or empty text has an empty one.
    """
    return map_texts(docs, lambda texts: [[written(chunk_lengths(t)) for t in texts]], "fingerprint string", text, keep)


def with_followers(docs: DataFrame, partitions: int) -> DataFrame:
    """Rows of ``docs`` (doc_id, text) by descending id, so that each is followed by the next one.

    Every partition holds one run of ids (``run``); the row after a run's last is added
    to it with ``extra`` set, and the first of all follows the last.  Only a few ids for
    each partition reach the driver, and the texts are shuffled once.  Null ids come last.
    """
    low = -2**63
    docs = docs.select(F.coalesce("doc_id", F.lit(low)).alias("order"), "doc_id", "text")
    steps = [i / partitions for i in range(1, partitions)]
    bounds = np.unique(docs.approxQuantile("order", steps, 0.2 / partitions) if steps else [])

    @F.pandas_udf("int")
    def run_of(order: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, order.to_numpy(np.float64), side="right").astype(np.int32))

    first = sorted(docs.select("order").groupBy(run_of("order").alias("run")).agg(F.max("order")).collect())
    # The largest id of each run follows the run above; the largest of all follows the lowest run.
    before = {top: first[(i + 1) % len(first)][0] for i, (_, top) in enumerate(first)}

    @F.pandas_udf("array<struct<run:int,extra:boolean>>")
    def places(order: pd.Series) -> pd.Series:
        runs = np.searchsorted(bounds, order.to_numpy(np.float64), side="right").tolist()
        return pd.Series([[{"run": r, "extra": False}] + ([{"run": before[o], "extra": True}] if o in before else [])
                          for o, r in zip(order.tolist(), runs, strict=True)], dtype=object)

    return (docs.withColumn("place", F.explode(places("order"))).select("place.*", "order", "doc_id", "text")
            .repartitionById(partitions, F.col("run")).sortWithinPartitions("run", "extra", F.desc("order"), "text")
            .select("run", "extra", "doc_id", "text"))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")


def compare_followers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited form and with the next text; see ``document_chunks``."""
    held = None  # the row that waits for the next one
    names = [c.split()[0] for c in COMPARED.split(", ")]
    for batch in batches:
        for part in parts(batch, 3):
            out = []
            for run, extra, key, text in zip(*(c.to_pylist() for c in part.columns), strict=True):
                text = text or ""
                chunks = chunk_lengths(text)
                if held and held[0] == run:
                    _, last_key, last, last_chunks = held
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    edited_chunks = chunk_lengths(edited)
                    out.append((last_key, len(last), sha256(edited.encode()).hexdigest(), written(last_chunks),
                                written(edited_chunks), contained(last_chunks, edited_chunks), contained(last_chunks, chunks)))
                held = None if extra else (run, key, text, chunks)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*out, strict=True), ARROW, strict=True)],
                                                 names)


ARROW = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def document_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and measure how the fingerprint withstands an edit.

    The edited form keeps the first half of a text and goes on with the next document
    (by descending id; the first after the last).  ``near_edited`` and ``near_next`` are
    the shares of a document's chunks that its edited form and the next document contain.
    """
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return with_followers(documents(spark, folder), partitions).mapInArrow(compare_followers, COMPARED)
