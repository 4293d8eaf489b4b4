"""Count the tokens of documents, huge ones in overlapping chunks.

A byte-level BPE vocabulary splits a text into words first and merges bytes inside
each word.  A non-space character followed by white space always ends a word,
whatever surrounds it, so two encodings that overlap agree from such a place on.
Huge texts are encoded in overlapping chunks and spliced there; an overlap without
such a place is widened until it has one.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm.rows import documents, map_texts

# How byte-level vocabularies of this family split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_END = re.compile(r"(?<=\w)(?=[ \n\t])")
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE vocabulary in the ``tokenizers`` JSON format."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    if any(re.search(r"\s", s) for s in special):
        raise ValueError("special tokens that hold white space can't be spliced")
    symbols = byte_symbols()
    ranks = {bytes(symbols[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)


def encode(encoding: tiktoken.Encoding, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[int]:
    """The tokens of ``text``, as encoding it in one piece gives them.

    ``done`` tokens are final; ``tokens`` encode the text from ``start``, a word
    boundary, up to ``end`` and may be wrong near ``end`` only.
    """
    done: list[int] = []
    start, end = 0, chunk
    tokens = encoding.encode(text[:end], allowed_special="all")
    while end < len(text):
        width = overlap
        while True:
            begin = max(start, end - width)
            following = encoding.encode(text[begin:end + chunk], allowed_special="all")
            if begin == start:  # the overlap is the whole chunk: its encoding replaces the chunk's
                tokens = following
                break
            if splice := common_boundary(encoding, text, (start, tokens), (begin, following), end):
                start, kept, dropped = splice
                done += tokens[:kept]
                tokens = following[dropped:]
                break
            width *= 4
        # After a whole chunk without a boundary, chunks grow, so that the work stays linear.
        end, chunk = end + chunk, chunk * 2 if begin == start and width > overlap else chunk
    return done + tokens


def common_boundary(encoding: tiktoken.Encoding, text: str, left: tuple[int, list[int]],
                    right: tuple[int, list[int]], end: int) -> tuple[int, int, int] | None:
    """A word end in the overlap that both encodings have: its place in the text and in each."""
    (a, left_tokens), (b, right_tokens) = left, right
    ends = [{p: i for i, p in enumerate(accumulate(map(len, encoding.decode_tokens_bytes(t))), 1)}
            for t in (left_tokens, right_tokens)]
    for found in WORD_END.finditer(text, b + 1, end):
        at = found.start()
        kept = ends[0].get(len(text[a:at].encode()))
        dropped = ends[1].get(len(text[b:at].encode()))
        if at < end and kept is not None and dropped is not None:
            return at, kept, dropped
    return None


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with ``n_bytes`` and ``n_tokens`` of each whole text.

    No begin or end token is counted; the string of a special token counts as that
    token.  A null or empty text has 0 of both; repeated rows each get their counts.
    """
    def work(texts: list[str]):
        encoding = load_encoding(vocabulary)
        return [len(t.encode()) for t in texts], [len(encode(encoding, t)) for t in texts]

    return map_texts(docs, work, "n_bytes long, n_tokens long", text, keep)


def document_tokens(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Size every document for a model's context window: bytes, tokens, and whether it exceeds ``limit``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(documents(spark, folder), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
