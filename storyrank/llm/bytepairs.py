"""Encode documents into byte-level BPE ids and decode them, with Spark's own functions.

A text is split into words.  A word starts as single bytes; the neighbours whose joined
bytes have the lowest rank are merged, again and again, until no neighbours have one.
The frequent words of a corpus are encoded once and looked up; the others are encoded
where they stand, so texts never leave their partitions.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Mapping
from functools import lru_cache
from itertools import groupby

import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyrank.llm.rows import documents
from storyrank.session import scratch_table

#: The most frequent words, up to this number and of this length at most, are encoded once for all.
MOST_WORDS, WORD_BYTES = 1 << 18, 64
#: A piece of a word is one character: a byte its own, a token the one of its rank behind all bytes, without surrogates.
BYTES, SURROGATES, SURROGATES_END = 256, 0xD800, 0xE000
#: Stands where no merge is possible, and comes behind all tokens.
NONE = "\U0010ffff"
#: Pieces of a word from which on all pairs of the lowest rank are merged in one step.
MANY_PIECES = 512


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


class LookUp:
    """A map from strings to values, in small parts, as Spark reads a map from front to back."""

    def __init__(self, entries: DataFrame, size: int):
        """``entries`` holds about ``size`` different keys, each once, and their values."""
        self.parts = 1 << max(size // 2, 1).bit_length()
        key, value = (F.col(f"`{c}`") for c in entries.columns)
        every = entries.select(self.part(key).alias("part"), F.struct(key.alias("key"), value.alias("value")).alias("entry"))
        # Parts without entries have their place, too.
        every = every.unionByName(entries.sparkSession.range(self.parts).select(F.col("id").alias("part")), allowMissingColumns=True)
        lists = every.groupBy("part").agg(F.collect_list("entry").alias("entries"))
        ordered = lists.agg(F.array_sort(F.collect_list(F.struct("part", "entries"))).alias("parts"))
        # Tasks get the result of a subquery as data, while a literal would swell every plan that Spark describes.
        self.table = ordered.select(F.transform("parts", lambda p: F.map_from_entries(p["entries"]))).scalar()

    def part(self, key: Column) -> Column:
        return F.crc32(key.cast("binary")).bitwiseAND(F.lit(self.parts - 1))

    def find(self, table: Column, key: Column) -> Column:
        """The value of ``key`` in ``table``, a name for the one of this object; null without one."""
        return table[self.part(key).cast("int")][key]


@lru_cache(maxsize=4)
def read_ranks(path: str) -> dict[bytes, int]:
    """The rank of each byte string of a vocabulary in the ``tiktoken`` format; ranks are ids."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def character(rank: int) -> str:
    """The character of a token of several bytes; characters are in the order of ranks."""
    code = BYTES + rank
    return chr(code if code < SURROGATES else code + SURROGATES_END - SURROGATES)


@lru_cache(maxsize=4)
def read_merges(path: str) -> dict[str, str]:
    """For each two pieces that are merged, the character of the token that they make.

    These are the last two pieces that a token's own bytes are merged into.  No other two pieces with
    the bytes of that token ever stand side by side in a word.
    """
    ranks = read_ranks(path)
    found = {}
    for token, rank in ranks.items():
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 2:
            least, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if least == len(ranks):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        if len(parts) != 2:
            continue
        if any(len(p) > 1 and ranks[p] > rank for p in parts):
            raise ValueError(f"token {rank} comes before a token that it is made of")
        pair = "".join(chr(p[0]) if len(p) == 1 else character(ranks[p]) for p in parts)
        found[pair] = character(rank)
    return found


def newer(kind: str) -> str:
    """The characters of a Unicode category that a JVM may not know yet, as part of a character class."""
    single = {bytes([b]): b for b in range(256)}
    finder = tiktoken.Encoding(kind, pat_str=rf"\p{{{kind}}}", mergeable_ranks=single, special_tokens={})
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    found = map(ord, bytes(finder.encode_ordinary(every)).decode())
    runs = [[c for _, c in run] for _, run in groupby(enumerate(found), lambda x: x[1] - x[0])]
    ranges = "".join(rf"\x{{{r[0]:x}}}-\x{{{r[-1]:x}}}" for r in runs)
    return rf"[\p{{Cn}}&&[{ranges}]]"


@lru_cache(maxsize=1)
def word_pattern() -> str:
    """How vocabularies of this family split a text into words, for the JVM's regular expressions."""
    letter, number = rf"\p{{L}}{newer('L')}", rf"\p{{N}}{newer('N')}"
    space = r"\x09-\x0d\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
    return (rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
            rf"|[{space}]+(?![^{space}])|[{space}]+")


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(word_pattern()), F.lit(0))


def merged(word: Column, merges: LookUp, table: Column, octets: list[int]) -> Column:
    """The ids of ``word``, an array.

    The fold keeps the word's pieces, a character each, and what each can become with the next one.
    A step merges the first pair of the lowest rank.  In a word of many pieces it merges all such
    pairs at once, from the left, which gives the same pieces, as a token ranks behind those it is made of.
    """
    none = F.lit(NONE)

    def merge(pair: Column) -> Column:
        return F.coalesce(merges.find(table, pair), none)

    def state(pieces: Column, possible: Column) -> Column:
        return let(possible, lambda p: F.struct(pieces.alias("pieces"), p.alias("possible"), F.array_min(F.split(p, "")).alias("least")))

    def started(pieces: Column) -> Column:
        def possible(each: Column) -> Column:
            pairs = F.transform(each, lambda piece, i: F.concat(piece, F.coalesce(F.get(each, i + 1), none)))
            return F.array_join(F.transform(pairs, merge), "")

        return let(pieces, lambda p: state(p, let(F.split(p, ""), possible)))

    def step(s: Column, _: Column) -> Column:
        pieces, least = s["pieces"], s["least"]

        def merge_first(at: Column) -> Column:
            """Merge the pair at this place: the new piece has new pairs with those beside it."""
            return let(F.overlay(pieces, least, at, F.lit(2)), lambda p: state(p, F.overlay(
                s["possible"], F.concat(merge(F.substring(p, at - 1, F.lit(2))), merge(F.substring(p, at, F.lit(2)))), at - 1, F.lit(3))))

        place = F.instr(s["possible"], least)
        every = started(F.replace(pieces, F.substring(pieces, place, F.lit(2)), least))
        return F.when(least == none, s).when(F.length(pieces) > MANY_PIECES, every).otherwise(let(place, merge_first))

    # Steps run in rounds, as many as a round has steps, so that a long word that is done skips whole rounds.
    some = F.array_repeat(F.lit(0), F.ceil(F.sqrt(F.octet_length(word))).cast("int"))

    def several(s: Column, _: Column) -> Column:
        return F.when(s["least"] == none, s).otherwise(F.aggregate(some, s, step))

    def number(piece: Column) -> Column:
        return let(F.ascii(piece), lambda code: F.when(code < BYTES, F.get(F.lit(octets), code)).when(
            code < SURROGATES, code - BYTES).otherwise(code - (BYTES + SURROGATES_END - SURROGATES)))

    # A mark in front gives the first piece one before it.
    start = started(F.concat(none, F.decode(word.cast("binary"), "ISO-8859-1")))
    pieces = F.substring(F.aggregate(some, start, several)["pieces"], F.lit(2), F.octet_length(word))
    return F.transform(F.split(pieces, ""), number)


def frequent_words(docs: DataFrame, encode: Callable[[DataFrame, Column, str], DataFrame], text: str = "text") -> tuple[DataFrame, int]:
    """(word, ids) of the most frequent words in ``docs``, up to ``MOST_WORDS``, and their number.

    Words are taken by the size of their count, in steps of an eighth of a doubling, as long
    as all words of a step fit in.
    """
    counts = docs.select(F.explode(words(F.col(f"`{text}`"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.octet_length("word") <= WORD_BYTES).select("word", F.floor(F.log2("n") * 8).alias("step")).persist()
    try:
        least, taken = None, 0
        for step, size in sorted(counts.groupBy("step").count().collect(), reverse=True):
            if taken + size > MOST_WORDS:
                break
            least, taken = step, taken + size
        often = counts.where(F.lit(False) if least is None else F.col("step") >= least)
        return scratch_table(encode(often, F.array("word"), "word").select("word", F.col("ids")[0].alias("ids"))), taken
    finally:
        counts.unpersist()


def encode_bytes(docs: DataFrame, vocabulary: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of ``docs`` with the ``ids`` of each whole text.

    No special token is used.  A null or empty text has no ids; repeated rows each get theirs.
    """
    spark = docs.sparkSession
    ranks, pairs = read_ranks(vocabulary), read_merges(vocabulary)
    merges = LookUp(spark.createDataFrame(list(pairs.items()), "pair string, merged string"), len(pairs))
    octets = [ranks[bytes([b])] for b in range(BYTES)]
    # A token that no merge makes stands for a whole word only.
    made = set(pairs.values())
    whole = [(token.decode(errors="ignore"), [rank]) for token, rank in ranks.items() if len(token) > 1 and character(rank) not in made]
    whole = [(word, ids) for word, ids in whole if ranks.get(word.encode()) == ids[0]]
    whole = spark.createDataFrame(whole, "word string, ids array<int>")

    def encoder(known: LookUp) -> Callable[..., DataFrame]:
        def encode(rows: DataFrame, found: Column, *keep: str) -> DataFrame:
            """``keep`` columns of ``rows`` with the ``ids`` of each word in the array ``found``."""
            kept = [F.col(f"`{c}`") for c in keep]
            named = rows.select(*kept, found.alias("words to encode"), known.table.alias("known words"), merges.table.alias("known merges"))
            return named.select(*kept, let(F.col("known words"), lambda k: let(F.col("known merges"), lambda m: F.transform(
                "words to encode", lambda word: F.coalesce(known.find(k, word), merged(word, merges, m, octets))))).alias("ids"))
        return encode

    often, size = frequent_words(docs, encoder(LookUp(whole, 0)), text)
    often = often.unionByName(whole.join(often, "word", "left_anti"))
    encoded = encoder(LookUp(often, size))(docs, words(F.col(f"`{text}`")), *keep)
    return encoded.withColumn("ids", F.flatten("ids"))


def joined(ids: Column, octets: Mapping[int, bytes]) -> Column:
    """The ``octets`` of all ``ids``, one behind the other."""
    table = F.from_json(F.lit(json.dumps([octets[i].hex() if i in octets else None for i in range(max(octets) + 1)])), "array<string>")
    return F.unhex(F.array_join(F.transform(ids, lambda i: table[i]), ""))


def decoded(ids: Column, vocabulary: str) -> Column:
    """The bytes that ``ids`` stand for, one piece behind the other."""
    return joined(ids, {rank: token for token, rank in read_ranks(vocabulary).items()})


def document_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, with digests to compare corpus builds by."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_bytes(documents(spark, folder), vocabulary)
    little_endian = {i: i.to_bytes(4, "little") for i in read_ranks(vocabulary).values()}
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined(F.col("ids"), little_endian), 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), vocabulary), 256).alias("decoded_sha256"))
