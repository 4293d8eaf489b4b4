import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from storyrank.llm import pieces

BITS = ["the", "  ", "\n", " ", "é", "日本語", "🙂", "<s>", "</s>", "123", "▁", "　", "ﬁ", "①", "word", "ｱﾞ"]


@pytest.fixture(scope="module")
def codec(tokenizers_folder):
    return pieces.load_codec(os.path.join(tokenizers_folder, "piece_bpe_32k.model"))


def test_ids_and_spans(codec):
    r = random.Random(2)
    assert codec.by_word
    for turn in range(2000):
        text = "".join(r.choice(BITS) for _ in range(r.randint(0, 30)))
        if turn % 2:
            text = text.replace("▁", "")
        (ids, starts, ends), = codec.encode([text])
        want = codec.model.encode(text, add_eos=True)
        assert ids.tolist() == want
        data = text.encode()
        assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data
        # The way through the aligned normaliser gives the same spans.
        other = codec.spans(text, want)
        assert (starts.tolist(), ends.tolist()) == (other[0].tolist(), other[1].tolist())


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_character_map(rule):
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    align, r = pieces.Aligned(spec), random.Random(3)
    for _ in range(1000):
        text = "".join(r.choice(BITS) for _ in range(r.randint(0, 20)))
        starts, ends = align(text)
        assert len(starts) == len(ends) == len(library.normalize(text).encode())
    starts, ends = align("aﬁb")  # the ligature takes 3 bytes and becomes 2 letters
    assert list(zip(starts, ends, strict=True))[-4:] == [(0, 1), (1, 4), (1, 4), (4, 5)]


def test_documents(spark, codec, tokenizers_folder):
    rows = [(1, None), (2, ""), (3, " Some  text\n here "), (3, " Some  text\n here "), (4, "long " * 60_000), (None, "🙂")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, ids string")
    found = pieces.encode_pieces(df, os.path.join(tokenizers_folder, "piece_bpe_32k.model"))
    for (key, text), row, digest in zip(rows, found.collect(), pieces.piece_digests(found).collect(), strict=True):
        ids = codec.model.encode(text or "", add_eos=True)
        assert (row.doc_id, row.ids, row.decoded) == (key, ids, codec.model.decode(ids)) and row.ends[-1] == len((text or "").encode())
        assert digest.n_tokens == len(ids)
        assert digest.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digest.decoded_sha256 == hashlib.sha256(codec.model.decode(ids).encode()).hexdigest()
    assert pieces.encode_pieces(df.limit(0), "unused").collect() == []
