"""Remove long passages that occur more than once in a corpus.

Every string of ``length`` bytes has an anchor: its short substring with the smallest hash.
Equal strings have equal anchors, so only strings around anchors that occur twice can repeat.
All strings of a text that share an anchor overlap in one context.  A context that occurs
twice repeats as a whole.  The others that share an anchor are brought together in shards,
where a suffix array and the common prefixes of its neighbours tell which strings repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from storyrank.llm.rows import documents, parts
from storyrank.llm.suffixes import common_prefixes, suffix_array
from storyrank.session import Scratch

LENGTH = 400
#: Strings of a text whose anchors are found at once; positions fit into PLACE_BITS.
STRINGS_AT_ONCE, PLACE_BITS = 1 << 20, 24
SHARD_BYTES = 1 << 21
#: Contexts on one anchor that a suffix array compares; of more, all strings are compared by digests.
SHARD_CONTEXTS = 10_000
GAP = b"\xff"  # in no UTF-8 text, so it keeps the texts of a shard apart


def signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def contexts(data: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The anchors of all strings of ``length`` bytes in ``data``, with the first and last
    start of the strings that share each."""
    width = 1 << max(0, (length // 4).bit_length() - 1)
    for start in range(0, len(data) - length + 1, STRINGS_AT_ONCE):
        hashes = np.frombuffer(data[start:start + STRINGS_AT_ONCE + length - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        base, reach = 0x9E3779B97F4A7C15, 1
        while reach < width:  # each step doubles the bytes that a hash covers
            hashes = hashes[:-reach] * np.uint64(base) + hashes[reach:]
            base, reach = base * base % 2**64, reach * 2
        hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
        place = np.uint64((1 << PLACE_BITS) - 1)
        least = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
        window, reach = length - width + 1, 1
        while 2 * reach <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if rest := window - reach:
            least = np.minimum(least[:-rest], least[rest:])
        anchors = (least & place).astype(np.int64)
        last = np.append(np.flatnonzero(np.diff(anchors)), len(anchors) - 1)
        yield signed(hashes[anchors[last]]), start + np.append(0, last[:-1] + 1), start + last


def find_contexts(length: int):
    """For each text of (key, text), a row for each of its contexts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, 1):
                keys, found = [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    data = (text or "").encode()
                    for anchors, first, last in contexts(data, length):
                        digests = [xxh3_64_intdigest(data[a:b + length])
                                   for a, b in zip(first.tolist(), last.tolist(), strict=True)]
                        found.append((anchors, signed(np.array(digests, np.uint64)), first, last))
                        keys.append(np.full(len(first), i))
                if found:
                    columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(np.concatenate(keys))), *columns],
                                                     ["key", "anchor", "digest", "first", "last"])
    return run


def repeated_strings(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each of ``texts``, the (start, end) of the runs of strings that also start elsewhere in ``texts``."""
    text = np.frombuffer(GAP.join([*texts, b""]), np.uint8)
    suffixes = suffix_array(text)
    long = common_prefixes(text, suffixes) >= length
    repeats = np.zeros(len(text) + 1, np.int8)
    repeats[:-1] = long
    ordered = long[suffixes]
    repeats[suffixes[:-1][ordered[1:]]] = 1  # the one before a suffix that agrees with it
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    for end in (starts[1:] - length).tolist():  # strings that would cross a gap
        repeats[max(end, 0):end + length] = 0
    edges = np.diff(repeats, prepend=np.int8(0))
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(starts, begins, side="right") - 1
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for i, a, b in zip(owner.tolist(), begins.tolist(), ends.tolist(), strict=True):
        found[i].append((a - int(starts[i]), b - 1 - int(starts[i]) + length))
    return found


def compare_shards(length: int):
    """For contexts (anchor, single, key, first, part) sorted by anchor, the repeated spans of single ones."""
    def spans(shard: list[tuple]) -> pa.RecordBatch:
        rows = [(key, first + a, first + b) for (_, single, key, first, _), runs
                in zip(shard, repeated_strings([s[4] for s in shard], length), strict=True) if single for a, b in runs]
        keys, begins, ends = zip(*rows, strict=True) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(keys, KEY), pa.array(begins, pa.int64()), pa.array(ends, pa.int64())],
                                          ["key", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held > SHARD_BYTES and row[0] != shard[-1][0]:
                    yield spans(shard)
                    shard, held = [], 0
                shard.append(row)
                held += len(row[4])
        if shard:
            yield spans(shard)
    return run


KEY = pa.struct([("id", pa.int64()), ("body", pa.int64())])


def digest_strings(length: int):
    """For contexts (anchor, single, key, first, part), the digest of every string."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                part, first = row.column(4)[0].as_py(), row.column(3)[0].as_py()
                count = len(part) - length + 1
                yield pa.RecordBatch.from_arrays(
                    [row.column(2).take(pa.array(np.zeros(count, np.int64))), pa.array(np.arange(first, first + count)),
                     pa.array([xxh3_128_digest(part[a:a + length]) for a in range(count)], pa.binary())],
                    ["key", "begin", "string"])
    return run


def repeated_spans(keyed: DataFrame, length: int, scratch: Scratch) -> DataFrame:
    """(key, begin, end) of spans that cover exactly the repeated strings of ``keyed`` (key, text)."""
    key = keyed.schema["key"].dataType.simpleString()
    found = scratch.table(keyed.mapInArrow(find_contexts(length),
                                           f"key {key}, anchor long, digest long, first long, last long"))
    distinct = found.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "first", "last")).alias("at"))
    sizes = distinct.groupBy("anchor").agg(F.count("*").alias("others"))
    distinct = scratch.table(distinct.join(sizes, "anchor").where("copies > 1 or others > 1"))

    whole = found.join(distinct.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "key", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))

    # The text of each context that shares its anchor with other ones.
    asked = distinct.where("others > 1").select(
        "at.key", F.struct("anchor", (F.col("copies") == 1).alias("single"), "others", "at.first", "at.last").alias("one"))
    asked = asked.groupBy("key").agg(F.collect_list("one").alias("ones"))
    slices = F.expr(f"""transform(ones, o -> struct(o as at, substring(
        encode(text, 'UTF-8'), int(o.first + 1), int(o.last - o.first + {length})) as part))""")
    cut = keyed.join(asked, "key").select("key", F.explode(slices).alias("one")).select("key", "one.at.*", "one.part")
    cut = scratch.table(cut)
    columns = ["anchor", "single", "key", "first", "part"]
    by_array = (cut.where(F.col("others") <= SHARD_CONTEXTS).select(columns).repartition("anchor")
                .sortWithinPartitions("anchor").mapInArrow(compare_shards(length), f"key {key}, begin long, end long"))
    strings = cut.where(F.col("others") > SHARD_CONTEXTS).select(columns).mapInArrow(
        digest_strings(length), f"key {key}, begin long, string binary")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1")
    by_digest = strings.join(twice, "string").select("key", "begin", (F.col("begin") + length).alias("end"))
    return whole.unionByName(by_array).unionByName(by_digest)


CUT = "n_bytes long, n_removed long, n_spans long, kept binary"


def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of (doc_id, text, spans) out of each text."""
    for batch in batches:
        for part in parts(batch, 1):
            rows = []
            for text, spans in zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True):
                data, kept, runs, end = (text or "").encode(), [], 0, -1
                for span in sorted((s["begin"], s["end"]) for s in spans or ()):
                    if span[0] > end:  # spans that touch are one run
                        kept.append(data[max(end, 0):span[0]])
                        runs += 1
                    end = max(end, span[1])
                kept.append(data[max(end, 0):])
                left = b"".join(kept)
                rows.append((len(data), len(data) - len(left), runs, left))
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 3, pa.binary()], strict=True))],
                ["doc_id", *(c.split()[0] for c in CUT.split(", "))])


def remove_repeats(docs: DataFrame, length: int = LENGTH, text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``docs``.

    Every byte of a text that is covered by a string of ``length`` bytes which also starts
    anywhere else, in the same or another text, is removed; ``kept`` holds the others.
    Strings are judged on the input, so all copies go.  Null texts are empty.  Repeated
    rows are copies of each other.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    keyed = docs.select(F.struct(F.col("doc_id").alias("id"), F.xxhash64(text).alias("body")).alias("key"),
                        "doc_id", F.col(text).alias("text"))
    spans = repeated_spans(keyed.select("key", "text"), length, scratch)
    # A text's spans number no more than its contexts.
    spans = scratch.table(spans.groupBy("key").agg(F.collect_set(F.struct("begin", "end")).alias("spans")))
    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove_spans, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {CUT}")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Cut every passage of 400 bytes or more that occurs twice out of all documents."""
    found = remove_repeats(documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
