import pytest
from pyspark.sql import functions as F

import brute
from storyrank.functions import text as T
from storyrank.operators import cleaning
from storyrank.plans import headlines as H

# Made-up headline texts for the cleaning rules; each pair is input, expected segments.
GOLDEN = [
    ("RT @pm: Budget #2021 is out! http://t.co/x", [" Budget 2021 "]),
    ("SUPREME COURT ruling", ["SUPREME COU ruling"]),
    ("line\nbreak", ["linebreak"]),
    ("front_end news", ["fron", " news"]),
    ("storm t_end", ["storm "]),
    ("the rise of the rupee", ["the rise rupee"]),
    ("Rain In Delhi in June", ["Rain In Delhi June"]),
    ("go to to town", ["go to town"]),
    ("win the of the cup", ["win the cup"]),
    ("Covid-19: café's 5,000 cases", ["Covid 19 caf's 5000 cases"]),
    ("भारत", [""]),
]


def test_golden_cleaning(spark):
    rows = [(str(i), t, 1000, "inshorts") for i, (t, _) in enumerate(GOLDEN)]
    rows += [("n1", None, 1000, "inshorts"), ("n2", "", 1000, "inshorts"), (None, "x", 1000, "inshorts"),
             ("n3", "x", 1000, None)]
    df = spark.createDataFrame(rows, "_id string, text string, score bigint, source string")
    out = cleaning.clean_rows(df.withColumn("k", F.lit(1)), ["k"]).collect()
    got = {}
    for r in out:
        got.setdefault(r._id, []).append((r.segment_no, r.text))
    for i, (_, expected) in enumerate(GOLDEN):
        assert [t for _, t in sorted(got[str(i)])] == expected, GOLDEN[i]
    assert not {"n1", "n2", "n3", None} & set(got)


STEPS = [
    ("text_strip_urls", brute.strip_urls),
    ("text_strip_mentions", brute.strip_mentions),
    ("text_strip_hash", lambda s: s.replace("#", "")),
    ("text_strip_rt", lambda s: s.replace("RT", "")),
    ("text_strip_newlines", lambda s: s.replace("\n", "")),
    ("text_punct_to_space", lambda s: s.translate(str.maketrans(".!?-", "    "))),
    ("text_ascii_only", lambda s: "".join(c for c in s if c == " " or c == "'" or (c.isascii() and c.isalnum()))),
    ("text_stopwords", brute.remove_stopwords),
    ("text_collapse_spaces", lambda s: __import__("re").sub(" +", " ", s)),
]


@pytest.fixture(scope="module")
def odd_decoded(spark, odd):
    import pyarrow.parquet as pq
    t = pq.read_table(f"{odd}/headline_messages.parquet").to_pylist()
    return {(r["topic_partition"], r["msg_offset"]): brute.decode(r["value"], ("_id", "text", "source")) for r in t}


@pytest.mark.parametrize("name,fn", STEPS)
def test_single_steps_match_plain_python(spark, odd, odd_decoded, name, fn):
    got = {(r.topic_partition, r.msg_offset): r.text for r in getattr(H, name)(spark, odd).collect()}
    want = {k: fn(v["text"]) for k, v in odd_decoded.items() if v["text"] is not None}
    assert got == want


def test_clean_text_matches_plain_python(spark, odd, odd_decoded):
    rows = [{"k": k, "_id": v["_id"], "text": v["text"], "score": 1000, "source": v["source"]}
            for k, v in odd_decoded.items()]
    want = sorted((r["k"][0], r["k"][1], r["segment_no"], r["_id"], r["original_text"], r["text"], r["source"])
                  for r in brute.clean_rows(rows))
    got = sorted((r.topic_partition, r.msg_offset, r.segment_no, r._id, r.original_text, r.text, r.source)
                 for r in H.clean_text(spark, odd).collect())
    assert got == want


def test_tokenize_edges(spark):
    df = spark.createDataFrame([(" a  b ",), ("",)], "t string")
    got = [r.x for r in df.select(T.tokenize(F.col("t")).alias("x")).collect()]
    assert got == [["", "a", "", "b", ""], [""]]


def _clean_rows(odd_decoded):
    rows = [{"k": k, "_id": v["_id"], "text": v["text"], "score": 1000, "source": v["source"]}
            for k, v in odd_decoded.items()]
    return brute.clean_rows(rows)


def test_segments_and_vectors(spark, odd, odd_decoded):
    import math
    from collections import Counter

    from plain_hash import bucket
    from storyrank.operators.features import EMPTY_TOKEN_BUCKET

    want = sorted((k[0], k[1], i, v["text"], seg) for k, v in odd_decoded.items() if v["text"] is not None
                  for i, seg in enumerate(v["text"].split("t_end")))
    got = sorted((r.topic_partition, r.msg_offset, r.segment_no, r.original_text, r.segment)
                 for r in H.text_segments(spark, odd).collect())
    assert got == want

    rows = _clean_rows(odd_decoded)
    tf_want, vec_want = [], {}
    for r in rows:
        key = (r["k"][0], r["k"][1], r["segment_no"])
        c = Counter(bucket(t) for t in r["text"].split(" "))
        tf_want += [(*key, b, n) for b, n in c.items()]
        w = {b: n * (0.0 if b == EMPTY_TOKEN_BUCKET else math.log(2.0)) for b, n in c.items()}
        norm = math.sqrt(sum(x * x for x in w.values()))
        nz = sorted((b, x / norm) for b, x in w.items() if norm > 0 and x != 0)
        vec_want[key] = ([b for b, _ in nz], [round(x, 9) for _, x in nz])
    tf_got = [(r.topic_partition, r.msg_offset, r.segment_no, r.bucket, r.tf)
              for r in H.term_frequencies(spark, odd).collect()]
    assert sorted(tf_got) == sorted(tf_want)
    vec_got = {(r.topic_partition, r.msg_offset, r.segment_no): (list(r.buckets), [round(x, 9) for x in r.values])
               for r in H.hashed_tfidf(spark, odd).collect()}
    assert vec_got == vec_want


def test_drop_incomplete_and_split_by_source(spark, odd, odd_decoded):
    want = sorted((k[0], k[1], i, v["_id"], v["text"], seg, v["source"])
                  for k, v in odd_decoded.items() if v["text"] is not None
                  for i, seg in enumerate(v["text"].split("t_end"))
                  if all(x not in (None, "") for x in (v["_id"], v["text"], seg, v["source"])))
    got = sorted((r.topic_partition, r.msg_offset, r.segment_no, r._id, r.original_text, r.text, r.source)
                 for r in H.drop_incomplete(spark, odd).collect())
    assert got == want
    feeds = ("inshorts", "newsapi", "websearch")
    want = sorted((r["k"][0], r["k"][1], r["segment_no"], feeds.index(r["source"]), r["text"])
                  for r in _clean_rows(odd_decoded) if r["source"] in feeds)
    got = sorted((r.topic_partition, r.msg_offset, r.segment_no, r.feed_no, r.text)
                 for r in H.split_by_source(spark, odd).collect())
    assert got == want
