"""Align the tokens of two tokenizers over the same texts.

Two tokens are linked where their bytes overlap.  Where tokens of both sides end at the same
byte, they cut the text into groups.  How often a pair of ids is linked in the whole corpus
tells which token of one vocabulary stands for which of the other.

Documents are worked on in blocks.  A block lists its distinct id pairs once, and only these
lists are counted and get the corpus-wide counts back.  Each document stays a row of its own, as
Spark reads and sends thousands of rows at once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from storyrank.llm.pieces import PieceCodec
from storyrank.llm.rows import documents, parts
from storyrank.llm.tokens import CHUNK_CHARS, encode, load_encoding
from storyrank.session import Scratch

#: Rows and bytes of text that are aligned at once, and links after which a block ends.
ROWS, BYTES, BLOCK_LINKS = 1024, 1 << 19, 500_000
#: Words whose pieces a process keeps from one call to the next.
WORDS_KEPT = 100_000


class TokenizerPair:
    """A byte-level BPE vocabulary (a) and a SentencePiece model (b), with the bytes of their tokens."""

    def __init__(self, vocabulary: str, model: str):
        known = load_encoding.__wrapped__(vocabulary)  # only its ranks are kept
        # Without special tokens, their strings in a text are plain text.
        self.a = tiktoken.Encoding(known.name, pat_str=known._pat_str, mergeable_ranks=known._mergeable_ranks, special_tokens={})
        self.b = PieceCodec(model)
        pieces = self.b.model
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                            for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
        self.b_sizes = np.array(list(map(len, self.piece_bytes)))
        self.a_sizes = np.zeros(max(known._mergeable_ranks.values()) + 1, np.int64)
        for token, i in known._mergeable_ranks.items():
            self.a_sizes[i] = len(token)
        # The text of each id in a group, by what follows it: another id of its side, or the end of the side.
        self.written = [f"{i}{end}" for sizes, last in ((self.a_sizes, "|"), (self.b_sizes, ";"))
                        for i in range(len(sizes)) for end in (",", last)]

    def spelled(self, text: str, b: np.ndarray) -> bool:
        """Whether the pieces ``b`` spell out a space and ``text``; byte-level tokens always do."""
        if self.b.by_word and "▁" not in text:  # such a model changes nothing but spaces
            return True
        return b"".join(map(self.piece_bytes.__getitem__, b.tolist())) == (" " + text).encode()

    def tokens(self, texts: Sequence[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each text the ids of both sides; none where their bytes aren't space and text."""
        none = (np.zeros(0, np.int64),) * 2
        filled = [t or "" for t in texts]
        if len(self.b.words) > WORDS_KEPT:
            self.b.words = {" ": self.b.words[" "]}
        found = []
        for text, (b, _, _) in zip(filled, self.b.encode(filled), strict=True):
            b = b[:-1]  # without the end id
            if not text or not self.spelled(text, b):
                found.append(none)
            elif len(text) < CHUNK_CHARS:
                found.append((self.a.encode_to_numpy(" " + text), b))
            else:
                found.append((np.array(encode(self.a, " " + text)), b))
        return found


@lru_cache(maxsize=2)
def load_pair(vocabulary: str, model: str) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def side(ids: list[np.ndarray], sizes: np.ndarray) -> pd.DataFrame:
    """The tokens of one side in all documents of a batch, each with its document and its first and last byte.

    Documents follow each other, so that tokens are in order over the whole batch.
    """
    every = np.concatenate(ids).astype(np.int64)
    widths = sizes[every]
    stops = np.cumsum(widths)
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), list(map(len, ids))), "id": every,
                         "start": stops - widths, "stop": stops, "place": np.arange(len(stops))})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The places in ``a`` and in ``b`` of all pairs of tokens whose bytes overlap.

    Of two tokens that overlap, one covers the other's start.  Those that start together
    are found from both sides and counted once.
    """
    def covering(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        return pd.merge_asof(left[["doc", "start", "place"]], right[["doc", "start", "place"]].assign(begun=right["start"]),
                             on="start", by="doc", suffixes=("", "_covering"))

    from_a, from_b = covering(a, b), covering(b, a)
    from_b = from_b[from_b["begun"] < from_b["start"]]
    return (np.concatenate([from_a["place"], from_b["place_covering"]]).astype(np.int64),
            np.concatenate([from_a["place_covering"], from_b["place"]]).astype(np.int64))


def grouped(a: pd.DataFrame, b: pd.DataFrame, docs: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The groups of each document, how they are written token by token, and where each document's writing ends.

    A token is written as twice its id, and one more at the end of its side of a group.
    """
    shared = np.intersect1d(a["stop"], b["stop"], assume_unique=True)
    numbers, last, codes = [], [], []
    for frame in (a, b):
        stops = frame["stop"].to_numpy()
        numbers.append(np.searchsorted(shared, stops))
        last.append(shared[np.minimum(numbers[-1], max(len(shared) - 1, 0))] == stops if len(shared) else np.zeros(0, bool))
        codes.append(2 * frame["id"].to_numpy() + last[-1])
    order = np.argsort(np.concatenate([2 * numbers[0], 2 * numbers[1] + 1]), kind="stable")
    ends = np.cumsum(np.bincount(np.concatenate([a["doc"], b["doc"]]), minlength=docs))
    return np.bincount(a["doc"].to_numpy()[last[0]], minlength=docs), [codes, order], ends


COUNTS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def align_texts(pair: TokenizerPair, texts: Sequence[str | None]) -> tuple[dict[str, Sequence], np.ndarray]:
    """The columns of COUNTS, and the id pairs of all links (a * 2**32 + b), document by document."""
    found = pair.tokens(texts)
    a, b = (side([f[i] for f in found], sizes) for i, sizes in enumerate((pair.a_sizes, pair.b_sizes)))
    in_a, in_b = overlaps(a, b)
    links = a["id"].to_numpy()[in_a] << 32 | b["id"].to_numpy()[in_b]
    owner = a["doc"].to_numpy()[in_a]

    n_groups, (codes, order), ends = grouped(a, b, len(texts))
    codes = np.concatenate([codes[0], codes[1] + 2 * len(pair.a_sizes)])[order].tolist()
    digests = []
    for begin, end in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True):
        text = "".join(map(pair.written.__getitem__, codes[begin:end]))[:-1]
        digests.append(sha256(text.encode()).hexdigest() if text else "")
    n_a, n_b, n_links = (np.bincount(x, minlength=len(texts)) for x in (a["doc"], b["doc"], owner))
    columns = {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups_sha256": digests}
    return columns, links[np.argsort(owner, kind="stable")]


def align_tokens(docs: DataFrame, vocabulary: str, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with what aligning the tokens of each whole text gives.

    ``n_a``, ``n_b``: tokens; ``n_groups``: groups; ``n_links``: linked tokens; ``n_best``: links
    whose id pair is linked most often of all with its b id, ties included; ``count_sum``: over
    its links, how often their id pairs are linked in the whole table; ``groups_sha256``: a
    digest of the groups, written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and texts that one side's tokens don't spell out, have no tokens:
    all numbers are 0 and the digest is empty.  Repeated rows each count.
    """
    scratch = Scratch(docs.sparkSession, "alignment")
    made = T._parse_datatype_string(COUNTS)
    if clash := set(keep) & {*made.names, "n_best", "count_sum", "links"}:
        raise ValueError(f"columns to keep clash with computed ones: {sorted(clash)}")
    frame = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("text to align"))
    row = T.StructType([*(frame.schema[c] for c in keep), *made.fields])
    # A row is either a document with its links, or the id pairs of a block.  A link is the place of its id pair in ``pairs``.
    block = T.StructType([T.StructField("block", T.LongType()), T.StructField("doc", row),
                          *T._parse_datatype_string("links array<int>, pairs array<long>, counts array<long>").fields])
    arrow, at_once, most_links = to_arrow_schema(block), (ROWS, BYTES), BLOCK_LINKS

    def listed(rows: list[pa.StructArray], links: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        number, docs = uuid.uuid4().int >> 65, pa.concat_arrays(rows)
        places, pairs = pd.factorize(np.concatenate(links))
        ends = np.cumsum(np.append(0, docs.field("n_links").to_numpy()))
        counts = np.bincount(places, minlength=len(pairs))
        for columns in ({"doc": docs, "links": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(places, pa.int32()))},
                        {"pairs": pa.array([pairs]), "counts": pa.array([counts])}):
            size = len(next(iter(columns.values())))
            columns["block"] = pa.array(np.full(size, number))
            yield pa.RecordBatch.from_arrays([columns[f.name].cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in arrow],
                                             schema=arrow)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, fields = load_pair(vocabulary, model), list(arrow.field("doc").type)
        rows, links = [], []
        for part in (p for batch in batches for p in parts(batch, len(keep), *at_once)):
            columns, found = align_texts(pair, part.column(len(keep)).to_pylist())
            rows.append(pa.StructArray.from_arrays([*part.columns[:len(keep)], *(pa.array(columns[f.name], f.type) for f in fields[len(keep):])],
                                                   fields=fields))
            links.append(found)
            if sum(map(len, links)) > most_links:
                yield from listed(rows, links)
                rows, links = [], []
        if rows:
            yield from listed(rows, links)

    blocks = scratch.table(frame.mapInArrow(align, block))
    pairs = blocks.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "one")).select(
        "block", "place", F.col("one.pairs").alias("pair"), F.col("one.counts").alias("n"))
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("linked"))
    # No b id has more partners than the other vocabulary has ids.
    most = F.max("linked").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(2 ** 32 - 1))))
    counts = counts.withColumn("best", F.col("linked") == most)
    known = pairs.join(counts, "pair").select("block", "place", F.col("best").cast("long").alias("best"), "linked")
    sums = T.StructType([*row.fields, *T._parse_datatype_string("n_best long, count_sum long").fields])
    result = to_arrow_schema(sums)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sums of each document; the counts of a block come before its documents, in the order of their places."""
        here, values = None, np.zeros((2, 0), np.int64)
        for batch in batches:
            numbers, docs = batch.column("block").to_numpy(), batch.column("links").is_valid().to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (docs[1:] != docs[:-1])) + 1
            for begin, end in pairwise([0, *cuts.tolist(), len(batch)]):
                part = batch.slice(begin, end - begin)
                if len(part) and numbers[begin] != here:
                    here, values = numbers[begin], np.zeros((2, 0), np.int64)
                if len(part) and not docs[begin]:
                    values = np.concatenate([values, [part.column(c).to_numpy() for c in ("best", "linked")]], axis=1)
                elif len(part):
                    links = part.column("links")
                    ends = np.cumsum(np.append(0, pc.list_value_length(links).to_numpy()))
                    places = links.flatten().to_numpy()
                    totals = [np.diff(np.append(0, np.cumsum(v[places]))[ends]) for v in values]
                    yield pa.RecordBatch.from_arrays([*part.column("doc").flatten(), *map(pa.array, totals)], schema=result)

    rows = known.unionByName(blocks.where("links is not null").select("block", "doc", "links"), allowMissingColumns=True)
    return rows.repartition("block").sortWithinPartitions("block", F.col("links").isNotNull(), "place").mapInArrow(add_up, sums)


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of a byte-level BPE vocabulary and a SentencePiece model over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"),
                        os.path.join(tokenizers, "piece_bpe_32k.model"))
