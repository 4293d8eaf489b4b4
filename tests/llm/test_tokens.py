import os
import random

import pytest
from tokenizers import Tokenizer

from storyrank.llm import tokens


@pytest.fixture(scope="module")
def both(tokenizers_folder):
    path = os.path.join(tokenizers_folder, "byte_bpe_50k.json")
    return tokens.load_encoding(path), Tokenizer.from_file(path)


def test_splicing_against_one_piece(both):
    encoding, library = both
    r = random.Random(1)
    bits = ["the", "  ", "\n\n", " ", "'ll", "'", "l", "é", "日本語", "🙂", "<|endoftext|>", "<|endof", "123", " of", "\xa0", "!!!", "x" * 70]
    for _ in range(1500):
        text = "".join(r.choice(bits) for _ in range(r.randint(0, 60)))
        want = library.encode(text, add_special_tokens=False).ids
        assert tokens.encode(encoding, text, r.randint(5, 60), r.randint(2, 20)) == want


def test_long_texts(both):
    encoding, library = both
    for text in ("word " * 50_000, "x" * 100_000, "no end " + "9" * 70_000 + " after all " * 3000):
        assert tokens.encode(encoding, text) == library.encode(text, add_special_tokens=False).ids


def test_documents(spark, both, tokenizers_folder):
    rows = [(1, None, "a"), (2, "", "b"), (3, "Ünï <|endoftext|> 🙂", "c"), (3, "Ünï <|endoftext|> 🙂", "c"), (None, "word", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = tokens.count_tokens(df, os.path.join(tokenizers_folder, "byte_bpe_50k.json")).collect()
    want = [(k, len((t or "").encode()), len(both[1].encode(t or "", add_special_tokens=False).ids)) for k, t, _ in rows]
    assert [tuple(r) for r in found] == want
    assert tokens.count_tokens(df.limit(0), "unused").collect() == []
    with pytest.raises(ValueError, match="clash"):
        tokens.count_tokens(df, "unused", keep=("doc_id", "n_tokens"))
