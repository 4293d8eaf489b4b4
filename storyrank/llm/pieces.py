"""Encode documents into SentencePiece ids, each with its bytes of the original text, and decode them.

A model normalises a text before it splits it: the longest prefix that its compiled
character map knows is replaced, again and again.  Recording which original bytes each
replacement came from lets every piece be projected back onto the original text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from storyrank.llm.rows import documents, map_texts

SPACE = "▁".encode()
BLANK = ord(" ")
#: A word with the spaces before it.
WORD = re.compile(" +[^ ]*")
#: Distinct words whose ids a process keeps at once.
WORDS_KEPT = 500_000


class CharacterMap:
    """A compiled character map: a double-array trie from prefixes to their replacements.

    Each 32-bit unit of the array holds a label, whether a value follows, and the
    offset of its children; values are places of NUL-terminated replacements.
    """

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = blob[4 + size:]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """The replacement of the longest known prefix of ``data[at:]``, and that prefix's length."""
        if not self.units:
            return None
        found, node = None, children(self.units[0])
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= children(unit)
            if unit >> 8 & 1:
                found = self.units[node] & 0x7FFFFFFF, i + 1 - at
        if found is None:
            return None
        value, length = found
        return self.replacements[value:self.replacements.index(b"\0", value)], length


def children(unit: int) -> int:
    return unit >> 10 << ((unit & 1 << 9) >> 6)


def character_length(first: int) -> int:
    """Bytes of the UTF-8 character that begins with ``first``."""
    return 1 if first < 0xC0 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4


class Aligned:
    """A model's normaliser that records where each normalised byte came from."""

    def __init__(self, spec):
        self.map = CharacterMap(spec.precompiled_charsmap)
        self.prefix, self.squeeze = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        #: Whether only spaces change, each on its own, whatever surrounds it.
        self.plain = self.prefix and not self.squeeze and not self.map.units
        if not spec.escape_whitespaces:
            raise ValueError("models that keep plain spaces aren't supported")

    def __call__(self, text: str) -> tuple[list[int], list[int]]:
        """For each byte of the normalised text, the start and end of the original bytes it stands for."""
        data = text.encode()
        if not data:
            return [], []
        mark = [0] * (len(SPACE) if self.prefix else 0)
        starts, ends = mark[:], mark[:]
        at, after_space = 0, self.squeeze  # leading spaces go, as do all but the first of a run
        while at < len(data):
            new, length = self.map.longest(data, at) or (None, character_length(data[at]))
            for i, c in enumerate(data[at:at + length] if new is None else new):
                # Unchanged bytes stand for themselves, a replacement for its whole prefix.
                start, end = (at + i, at + i + 1) if new is None else (at, at + length)
                width = 1 if c != BLANK else 0 if self.squeeze and after_space else len(SPACE)
                starts += [start] * width
                ends += [end] * width
                after_space = c == BLANK
            at += length
        if self.squeeze and after_space:
            del starts[-len(SPACE):], ends[-len(SPACE):]
        return starts, ends


class PieceCodec:
    """A model with the length of each of its pieces.

    If no piece holds a space after another character, no merge crosses the start of
    a word.  Words are then encoded on their own, each distinct one once, which gives
    the ids of the whole text.
    """

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        if spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that mark spaces after words aren't supported")
        self.align = Aligned(spec.normalizer_spec)
        kinds, mark = sentencepiece_model_pb2.ModelProto.SentencePiece, SPACE.decode()
        self.widths = np.array([0 if p.type == kinds.CONTROL else 1 if p.type == kinds.BYTE else len(p.piece.encode())
                                for p in spec.pieces], np.int32)
        #: Bytes of text that a piece stands for where only spaces have changed.
        self.text_widths = self.widths - np.array([(len(SPACE) - 1) * p.piece.count(mark) for p in spec.pieces],
                                                  np.int32)
        self.by_word = (self.align.plain and spec.trainer_spec.model_type == spec.trainer_spec.BPE
                        and self.model.piece_to_id("<0x00>") != self.model.unk_id()
                        and not any(mark in p.piece.lstrip(mark) or p.type == kinds.USER_DEFINED for p in spec.pieces))
        self.words = {" ": np.int32(self.model.piece_to_id(mark)).tobytes()}

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The ids of each text and an end id, with the start and end of each in the text's bytes."""
        words = {i: WORD.findall(" " + t) for i, t in enumerate(texts) if t and self.by_word and SPACE.decode() not in t}
        if len(self.words) > WORDS_KEPT:
            self.words = {" ": self.words[" "]}
        if missing := list(set().union(*words.values()) - self.words.keys()):
            # The model puts a space before what it encodes; a word has its own.
            found = self.model.encode([w[1:] for w in missing], num_threads=1)
            self.words.update((w, array("i", ids).tobytes()) for w, ids in zip(missing, found, strict=True))
        end = np.int32(self.model.eos_id()).tobytes()
        out = []
        for i, text in enumerate(texts):
            if i in words:
                ids = np.frombuffer(b"".join([*map(self.words.__getitem__, words[i]), end]), np.int32)
                stops = np.cumsum(self.text_widths[ids], dtype=np.int32) - np.int32(1)  # the first space isn't in the text
                out.append((ids, np.append(np.int32(0), stops[:-1]), stops))
            else:
                ids = self.model.encode(text, add_eos=True)
                out.append((np.array(ids, np.int32), *self.spans(text, ids)))
        return out

    def spans(self, text: str, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The start and end of each piece in the bytes of ``text``, through the aligned normaliser."""
        starts, ends = self.align(text)
        widths, unknown = self.widths[ids], self.model.unk_id()
        if unknown in ids:  # such a piece is as long as the characters it stands for
            surface = self.model.encode(text, out_type=str)
            widths = np.array([len(surface[i].encode()) if x == unknown else widths[i] for i, x in enumerate(ids)])
        stops = np.cumsum(widths)
        if stops[-1] != len(starts):
            raise ValueError("the pieces don't cover the normalised text")
        size = len(text.encode())
        starts, ends = np.array([*starts, size], np.int32), np.array([*ends, size], np.int32)
        return starts[stops - widths], np.where(widths > 0, ends[stops - 1], size).astype(np.int32)


@lru_cache(maxsize=4)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def lists(arrays: list[np.ndarray]) -> pa.ListArray:
    """An Arrow column of integer lists."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


def encode_pieces(docs: DataFrame, model: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the ids of each whole text and an end id, their
    byte spans in the text (``starts``, ``ends``), and the text ``decoded`` from the ids.

    Nothing is sampled.  A null or empty text gives the end id alone, with the empty
    span at 0, and decodes to an empty text; repeated rows each get their ids.
    """
    def work(texts: list[str]):
        codec = load_codec(model)
        ids, starts, ends = zip(*codec.encode(texts), strict=True)
        decoded = codec.model.decode([x.tolist() for x in ids], num_threads=1)
        return lists(ids), lists(starts), lists(ends), decoded

    return map_texts(docs, work, "ids array<int>, starts array<int>, ends array<int>, decoded string", text, keep)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests to compare corpus builds by."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_digests(encode_pieces(documents(spark, folder), model))


def piece_digests(encoded: DataFrame) -> DataFrame:
    """The number of ids of each document and digests of its ids and of its decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
