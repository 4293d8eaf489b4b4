import base64
import os
import random

import pytest
import tiktoken

from storyrank.llm import bytepairs
from storyrank.llm.tokens import WORDS


@pytest.fixture(scope="module")
def vocabulary(tokenizers_folder):
    return os.path.join(tokenizers_folder, "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=WORDS, mergeable_ranks=bytepairs.read_ranks(vocabulary), special_tokens={})


def test_against_the_library(spark, vocabulary, library):
    r = random.Random(5)
    # U+31350 and U+10EC2 are letters that older JVMs don't know.
    bits = ["the", " ", "  ", "\n\n", "'ll", "'", "é", "日本語", "🙂", "<|endoftext|>", "123", "½", " of", "\xa0", " ", "\x1c", "!!!",
            "\U00031350", "\U00010ec2", "aaaaaaa", "ß", "\0", "İstanbul"]
    texts = ["".join(r.choice(bits) for _ in range(r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "x" * 5000, " " * 3000, "=-" * 700, "".join(r.choice("abcdefgh") for _ in range(900)), "twice", "twice"]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(4)
    encoded = bytepairs.encode_bytes(df, vocabulary)
    found = encoded.select("doc_id", "ids", bytepairs.decoded(encoded.ids, vocabulary).alias("decoded")).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text), text[:50]
        assert bytes(row.decoded) == text.encode()


def test_rare_words_are_encoded_in_place(spark, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bytepairs, "MOST_WORDS", 0)
    text = "No word of this is known beforehand, unquestionably"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert bytepairs.encode_bytes(df, vocabulary).first().ids == library.encode_ordinary(text)


def test_every_token_is_what_its_bytes_merge_into(vocabulary):
    """Joining all pairs of a rank at once relies on it."""
    ranks = bytepairs.read_ranks(vocabulary)
    for token in ranks:
        parts = [token[i:i + 1] for i in range(len(token))]
        while len(parts) > 1:
            rank, i = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            assert rank < len(ranks), token
            parts[i:i + 2] = [parts[i] + parts[i + 1]]


def test_empty_table(spark, vocabulary):
    assert bytepairs.encode_bytes(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []


def test_plans_hold_no_vocabulary(spark, vocabulary, capsys):
    """Spark describes a plan again and again, which filled the driver's memory."""
    df = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bytepairs.encode_bytes(df, vocabulary).explain()
    assert len(capsys.readouterr().out) < 100_000


def test_token_that_no_merge_makes(spark, tmp_path):
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"de": 257}
    path = tmp_path / "ranks"
    path.write_bytes(b"".join(base64.b64encode(token) + b" %d\n" % rank for token, rank in ranks.items()))
    df = spark.createDataFrame([(1, "abc abc"), (2, "abcde")], "doc_id long, text string")
    library = tiktoken.Encoding("small", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
    found = dict(bytepairs.encode_bytes(df, str(path)).select("doc_id", "ids").collect())
    assert found == {1: library.encode_ordinary("abc abc"), 2: library.encode_ordinary("abcde")}
