"""Post matching and boosting checked against plain-Python loops, plus a worked example."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from storyrank.operators import boost, cleaning, consolidate as C


def _posts(folder):
    rows = pq.read_table(f"{folder}/post_messages.parquet").to_pylist()
    dec = [brute.decode(r["value"], ("_id", "text", "score", "source")) for r in rows]
    return brute.clean_rows(dec, require_score=True)


def _matches(folder):
    store = pq.read_table(f"{folder}/headline_store.parquet").to_pylist()
    cands = defaultdict(list)
    for p in _posts(folder):
        for h in store:
            if h["text"] is not None and brute.above(p["text"], h["text"], 1, 4):
                cands[p["_id"]].append((brute.cosine(p["text"], h["text"]), h["_id"], p["score"], h["score"]))
    best = {}
    for pid, cs in cands.items():
        c = min(cs, key=lambda x: (-x[0], x[1].encode(), -x[2]))
        best[pid] = (c[1], c[2], c[3], round(c[0], 9))
    return store, best


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request):
    folder = request.getfixturevalue(request.param)
    return folder, _matches(folder)


def test_worked_example(spark):
    # Made-up headlines and posts: three feeds tell overlapping stories.
    heads = [("i1", "inshorts", "monsoon floods mumbai streets"), ("i2", "inshorts", "rupee gains sharply"),
             ("i3", "inshorts", "chess prodigy wins title"), ("n1", "newsapi", "monsoon floods mumbai trains"),
             ("n2", "newsapi", "vaccine drive expands nationwide"), ("n3", "newsapi", "mumbai streets reopen today"),
             ("w1", "websearch", "monsoon floods worsen quickly"), ("w2", "websearch", "vaccine drive slows"),
             ("w3", "websearch", "satellite launch delayed"), ("x1", "blog", "rupee gains sharply")]
    df = spark.createDataFrame([(i, t, 1000, s) for i, s, t in heads], "_id string, text string, score bigint, source string")
    cleaned = cleaning.clean_rows(df.withColumn("b", F.lit(0)), ["b"])
    out = C.consolidate(cleaned, ["b"])
    rows = sorted((r._id, r.score) for r in C.expand(C.as_output(out, ["b"])).collect())
    assert rows == [("i1", 3000), ("i1", 3000), ("i2", 1000), ("i3", 1000), ("n2", 2000), ("w3", 1000)]

    from storyrank.sources import store as S
    capped = C.cap(C.as_output(out, ["b"]), ["b"])
    st = C.materialize(S.upsert(S.empty(spark), S.pick_one_per_id(C.reclean(capped, ["b"]))))
    assert sorted((r._id, r.score) for r in st.collect()) == [
        ("i1", 3000), ("i2", 1000), ("i3", 1000), ("n2", 2000), ("w3", 1000)]

    posts = spark.createDataFrame([("p1", "monsoon floods everywhere", 25, "twitter"),
                                   ("p2", "mumbai streets underwater", 7, "twitter"),
                                   ("p3", "vaccine queue long today", 2, "twitter"),
                                   ("p4", "rupee gains chess", 5, "twitter")],
                                  "_id string, text string, score bigint, source string")
    pc = boost.post_contents(cleaning.clean_rows(posts.withColumn("k", F.lit(0)), ["k"], require_score=True))
    matches = C.materialize(boost.best_match(boost.candidates(pc, st)))
    got = {r.post_id: r.headline_id for r in matches.collect()}
    assert got == {"p1": "i1", "p2": "i1", "p4": "i2"}
    new = {r._id: r.score for r in boost.apply_multiplicative(st, boost.score_sums(matches)).collect()}
    assert new["i1"] == 2 * 3000 + 25 + 7 and new["i2"] == 1005 and new["n2"] == 2000
    # The same posts sent as a second batch, against the store the first batch wrote.
    from storyrank.session import scratch_table
    st2 = scratch_table(boost.apply_multiplicative(st, boost.score_sums(matches)))
    again = C.materialize(boost.best_match(boost.candidates(pc, st2)))
    second = {r._id: r.score for r in boost.apply_multiplicative(st2, boost.score_sums(again)).collect()}
    assert second["i1"] == 12096 and second["i2"] == 1010
    additive = {r._id: r.score for r in boost.apply_additive(st, boost.post_sums(matches)).collect()}
    assert additive["i1"] == 3032
