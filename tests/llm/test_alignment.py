import os
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storyrank.llm import alignment
from storyrank.llm.tokens import byte_symbols


@pytest.fixture(scope="module")
def files(tokenizers_folder):
    return [os.path.join(tokenizers_folder, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute(rows, files):
    """Every number of every document, by comparing each token with each other one."""
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    symbols = byte_symbols()
    links, found = {}, {}
    for key, text in rows:
        spans = []
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        for ids, spell in ((a, lambda i: bytes(symbols[c] for c in first.id_to_token(i))),
                           (b, lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                            else second.id_to_piece(i).replace("▁", " ").encode())):
            at, side, whole = 0, [], b""
            for i in ids:
                part = spell(i)
                side.append((i, at, at + len(part)))
                at, whole = at + len(part), whole + part
            spans.append((side, whole))
        (a, whole_a), (b, whole_b) = spans
        if not text or not whole_a == whole_b == (" " + text).encode():
            found[key], links[key] = [0, 0, 0, 0, ""], []
            continue
        links[key] = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        cuts = sorted({e for _, _, e in a} & {f for _, _, f in b})
        groups = ";".join("|".join(",".join(str(i) for i, _, e in side if low < e <= high) for side in (a, b))
                          for low, high in zip([0, *cuts], cuts, strict=False))
        found[key] = [len(a), len(b), len(cuts), len(links[key]), sha256(groups.encode()).hexdigest()]
    counts = Counter(x for key, _ in rows for x in links[key])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return {k: [*v, sum(counts[x] == best[x[1]] for x in links[k]), sum(counts[x] for x in links[k])] for k, v in found.items()}


TEXTS = [None, "", " ", "Hello world", "Hello wide world", "internationalisation of tokenization", "a▁b", "日本語 and 🙂 emoji",
         "<|endoftext|> </s> <s>", "tabs\tand\n\nlines  two  spaces ", "Ünïcödé naïve", "x" * 300, "0x0A <0x0A>", "\0 zero", "Hello world"]


@pytest.mark.parametrize("most", [2, 10_000])
def test_against_brute_force(spark, files, most, monkeypatch):
    rows = list(enumerate(TEXTS))
    monkeypatch.setattr(alignment, "ROWS", most)
    monkeypatch.setattr(alignment, "BLOCK_LINKS", most)
    df = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, block string").repartition(3)
    got = {r.doc_id: [*r][1:] for r in alignment.align_tokens(df, *files).collect()}
    assert got == brute(rows, files)


def test_odd_tables(spark, files):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).collect() == []
    df = spark.createDataFrame([(None, "word", 1), (None, "word", 1)], "doc_id string, text string, n_a int")
    assert [r.count_sum for r in alignment.align_tokens(df, *files).collect()] == [2, 2]
    with pytest.raises(ValueError, match="clash"):
        alignment.align_tokens(df, *files, keep=("doc_id", "n_a"))
    long = spark.createDataFrame([(1, "many words " * 30_000)], "doc_id long, text string")
    assert alignment.align_tokens(long, *files).first().n_groups > 30_000


def test_stored_rows_are_as_large_as_a_document(spark, files, monkeypatch):
    """Spark holds thousands of rows in memory, so a row mustn't hold the links of many documents."""
    stored, table = [], alignment.Scratch.table
    monkeypatch.setattr(alignment.Scratch, "table", lambda self, df: stored.append(table(self, df)) or stored[-1])
    df = spark.createDataFrame([(i, "a few words of text") for i in range(300)], "doc_id long, text string").coalesce(1)
    links = {r.n_links for r in alignment.align_tokens(df, *files).collect()}
    assert {stored[0].agg(F.max(F.size("links"))).first()[0]} == links
