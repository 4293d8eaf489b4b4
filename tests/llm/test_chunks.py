import hashlib
import random

import pytest

from storyrank.llm import chunks


def test_chunks_cover_the_text_and_resist_shifts():
    r = random.Random(3)
    text = " ".join(r.choice(["alpha", "beta", "gamma", "délta", "epsilon"]) + str(r.randrange(500)) for _ in range(3000))
    data = text.encode()
    ends = chunks.cuts(data)
    sizes = [b - a for a, b in zip([0, *ends], ends, strict=False)]
    assert ends[-1] == len(data) and max(sizes) <= chunks.LONGEST and min(sizes[:-1]) >= chunks.SHORTEST
    moved = chunks.chunk_lengths("A new beginning. " + text)
    assert chunks.contained(chunks.chunk_lengths(text), moved) > 0.98
    assert chunks.contained(chunks.chunk_lengths(text), chunks.chunk_lengths("none of it")) == 0


def test_rolling_hash_against_sums():
    data = bytes(random.Random(4).randrange(256) for _ in range(400))
    ends = chunks.cuts(data)
    start = 0
    for end in ends:
        want = None
        for e in range(start + chunks.SHORTEST, min(start + chunks.LONGEST, len(data)) + 1):
            rolled = sum(int(chunks.GEAR[data[e - 1 - j]]) << j for j in range(min(32, e))) % 2**32
            mask = int(chunks.RARE if e < start + chunks.USUAL else chunks.OFTEN)
            if rolled & mask == 0:
                want = e
                break
        assert end == (want or min(start + chunks.LONGEST, len(data)))
        start = end


def share(text, other):
    """How much of the distinct chunks of ``text``, by their bytes, ``other`` has as well."""
    def pieces(data):
        ends = chunks.cuts(data)
        return {data[a:b] for a, b in zip([0, *ends], ends, strict=False)}

    own, others = pieces(text.encode()), pieces(other.encode())
    return len(b"".join(own & others)) / len(b"".join(own)) if own else float(not others)


def test_followers(spark, tmp_path):
    r = random.Random(5)
    texts = {i * 7 - 40: "".join(r.choice("ab é\n") for _ in range(r.choice([0, 1, 2, 50, 3000]))) for i in range(57)}
    texts[-40] = None
    texts[9] += "".join(r.choice("ab é\n") for _ in range(2000))
    texts[2] = "Moved. " + texts[9]
    spark.createDataFrame([(k, t, "x", "y") for k, t in texts.items()], "doc_id long, text string, run string, extra string"
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    rows = {row.doc_id: row for row in chunks.document_chunks(spark, str(tmp_path)).collect()}
    ids = sorted(texts, reverse=True)
    assert sorted(rows) == sorted(ids)
    for a, b in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, follower = texts[a] or "", texts[b] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + follower[:half]
        assert rows[a].n_chars == len(text)
        assert rows[a].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[a].edited_fingerprint == chunks.written(chunks.chunk_lengths(edited))
        assert rows[a].fingerprint == rows[b].fingerprint or text != follower
        assert rows[a].near_edited == pytest.approx(share(text, edited))
        assert rows[a].near_next == pytest.approx(share(text, follower))


def test_single_and_empty_tables(spark, tmp_path):
    one = spark.createDataFrame([(1, "only text")], "doc_id long, text string")
    one.write.parquet(str(tmp_path / "one/documents.parquet"))
    one.limit(0).write.parquet(str(tmp_path / "none/documents.parquet"))
    row, = chunks.document_chunks(spark, str(tmp_path / "one")).collect()
    assert row.near_next == 1
    assert chunks.document_chunks(spark, str(tmp_path / "none")).collect() == []


def test_operator_on_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "same", "c"), (3, "same", "c"), (None, "same", None)],
                               "doc_id long, text string, fingerprint string")
    got = [r.fingerprint for r in chunks.fingerprint_chunks(df).collect()]
    assert got[:2] == ["", ""] and got[2] == got[3] == got[4] != ""
