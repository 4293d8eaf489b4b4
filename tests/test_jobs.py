"""End-to-end jobs against plain-Python runs of the same steps."""

from collections import defaultdict

import pyarrow.parquet as pq

import brute
from storyrank.config import CARD_CATEGORIES
from storyrank.plans import jobs
from test_feeds import _as_text, _items, cards


def _store(folder):
    return {r["_id"]: r for r in pq.read_table(f"{folder}/headline_store.parquet").to_pylist()}


def test_headline_end_to_end(spark, tiny):
    recs, first = [], {}
    for p in pq.read_table(f"{tiny}/card_pages.parquet").to_pylist():
        first[p["poll_id"]] = min(first.get(p["poll_id"], p["fetched_at"]), p["fetched_at"])
        if p["category"] in CARD_CATEGORIES:
            recs += [(p["poll_id"], i, t, "inshorts") for i, t in cards(p["html"])]
    for table, member, idf, src in (("article_responses", "articles", "publishedAt", "newsapi"),
                                    ("search_responses", "value", "id", "websearch")):
        for r in pq.read_table(f"{tiny}/{table}.parquet").to_pylist():
            first[r["poll_id"]] = min(first.get(r["poll_id"], r["fetched_at"]), r["fetched_at"])
            recs += [(r["poll_id"], _as_text(a.get(idf)), _as_text(a.get("title")), src)
                     for a in _items(r["payload"], member)]
    store = _store(tiny)
    for poll in sorted(first, key=lambda p: (first[p], p)):
        rows = brute.clean_rows([{"_id": i, "text": t, "score": 1000, "source": s}
                                 for p, i, t, s in recs if p == poll])
        out = sorted(brute.consolidate(rows), key=lambda r: (-r["score"], r["_id"].encode(), r["source"].encode(),
                                                             r["original_text"].encode()))[:350]
        new = defaultdict(list)
        for r in brute.clean_rows([{"_id": r["_id"], "text": r["original_text"], "score": r["score"],
                                    "source": r["source"]} for r in out]):
            new[r["_id"]].append(r)
        for i, rs in new.items():
            p = brute.pick(rs)
            store[i] = {"_id": i, "original_text": p["original_text"], "text": p["text"], "score": p["score"],
                        "source": p["source"]}
    got = {r._id: r.asDict() for r in jobs.headline_end_to_end_job(spark, tiny).collect()}
    assert got == store


def test_boost_end_to_end(spark, tiny):
    names = {t.get("name") for r in pq.read_table(f"{tiny}/trend_responses.parquet").to_pylist()
             for el in _items(r["payload"], None, array=True) for t in (el.get("trends") or [])}
    searches = defaultdict(dict)
    for s in pq.read_table(f"{tiny}/statuses.parquet").to_pylist():
        if s["query"] in names and s["lang"] == "en":
            searches[(s["query"], s["fetched_at"])][s["status_id"]] = s
    posts = []
    for found in searches.values():
        for sid in sorted(found, reverse=True)[:4]:
            s = found[sid]
            rs = s["retweeted_status"]
            text = (rs["full_text"] if rs is not None else s["full_text"])
            fav = rs["favorite_count"] if rs is not None else s["favorite_count"]
            score = None if s["retweet_count"] is None or fav is None else 2 * s["retweet_count"] + fav
            posts.append({"_id": str(sid), "text": None if text is None else text.lower(), "score": score,
                          "source": "twitter"})
    store = _store(tiny)
    best = {}
    for p in brute.clean_rows(posts, require_score=True):
        for h in store.values():
            if h["text"] is not None and brute.above(p["text"], h["text"], 1, 4):
                c = (-brute.cosine(p["text"], h["text"]), h["_id"].encode(), -p["score"], h["_id"], p["score"])
                best[p["_id"]] = min(best.get(p["_id"], c), c)
    n, add = defaultdict(int), defaultdict(int)
    for c in best.values():
        n[c[3]] += 1
        add[c[3]] += c[4]
    want = {i: (h["score"] if i not in n else (None if h["score"] is None else n[i] * h["score"] + add[i]))
            for i, h in store.items()}
    got = {r._id: r.score for r in jobs.boost_end_to_end_job(spark, tiny).collect()}
    assert got == want
