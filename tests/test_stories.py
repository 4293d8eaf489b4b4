"""Jobs that combine feeds, posts and the store, against plain-Python runs."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from storyrank.operators.stories import distinct_stories, opening_places
from storyrank.plans import headlines as H
from storyrank.plans import jobs
from storyrank.session import Scratch


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _cleaned(folder, table, fields, **more):
    return brute.clean_rows([{**brute.decode(m["value"], fields), **more} for m in _rows(folder, table)], require_score="score" in fields)


def _greedy(rows):
    """One list of headlines per story, the opening one first."""
    stories = []
    for r in sorted(rows, key=lambda r: (r["score"] is None, -(r["score"] or 0), r["_id"].encode())):
        home = next((s for s in stories if r["text"] is not None and s[0]["text"] is not None
                     and brute.above(r["text"], s[0]["text"], 3, 10)), None)
        if home:
            home.append(r)
        else:
            stories.append([r])
    return sorted(((s[0]["_id"], s[0]["original_text"], s[0]["score"], len(s), len({r["source"] for r in s} - {None})) for s in stories), key=str)


def test_distinct_stories(spark, tiny):
    assert sorted(map(tuple, jobs.distinct_stories_job(spark, tiny).collect()), key=str) == _greedy(
        brute.run_live(_rows(tiny, "headline_store"), _rows(tiny, "headline_messages"), []).values())
    # Made-up headlines in a long chain, each alike only to its neighbours.
    words = [f"w{i}" for i in range(60)]
    chain = [(f"c{i:02d}", "x", " ".join(words[2 * i:2 * i + 4]), (i * 7) % 11 if i % 5 else None, "abc"[i % 3]) for i in range(28)]
    chain += [("n1", None, None, 5, None), ("n2", "", "", 5, "a")]
    names = ["_id", "original_text", "text", "score", "source"]
    df = spark.createDataFrame(chain, "_id string, original_text string, text string, score long, source string")
    assert sorted(map(tuple, distinct_stories(df).collect()), key=str) == _greedy([dict(zip(names, c, strict=True)) for c in chain])


def test_copies_of_a_headline_make_no_links(spark, monkeypatch):
    """Many copies cost no more links than one."""
    tables = []
    table = Scratch.table
    monkeypatch.setattr(Scratch, "table", lambda self, df: tables.append(table(self, df)) or tables[-1])
    copies = spark.range(100_000).selectExpr("cast(id as string) as _id", "'x' as original_text", "'rain floods the harbour' as text",
                                             "id % 7 as score", "'a' as source")
    assert [tuple(r) for r in distinct_stories(copies).collect()] == [(min(str(i) for i in range(6, 100_000, 7)), "x", 6, 100_000, 1)]
    assert all(t.count() <= 1 for t in tables if {"key_l", "earlier"} & set(t.columns))


def test_days_are_utc_days(spark, tiny):
    zone = spark.conf.get("spark.sql.session.timeZone")
    day = F.col("day").cast("string")
    want = sorted(map(tuple, jobs.daily_top_stories_job(spark, tiny).withColumn("day", day).collect()))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = sorted(map(tuple, jobs.daily_top_stories_job(spark, tiny).withColumn("day", day).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want != []


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_daily_top_stories(spark, request, which):
    folder = request.getfixturevalue(which)
    day = lambda us: us // 86_400_000_000
    heads, posts = defaultdict(list), defaultdict(list)
    for m in _rows(folder, "headline_messages"):
        heads[day(brute.landed_us(m))].append(m)
    for m in _rows(folder, "post_messages"):
        posts[day(brute.landed_us(m))].append(brute.decode(m["value"], ("_id", "text", "source", "score")))
    want = []
    for d, msgs in heads.items():
        store = brute.run_live([], msgs, [])
        brute.add_batch(store, brute.clean_rows(posts[d], require_score=True))
        top = sorted(store.values(), key=lambda r: (-r["score"], r["_id"].encode()))[:10]
        want += [(d, i + 1, r["_id"], r["original_text"], r["score"], r["source"]) for i, r in enumerate(top)]
    got = [((r.day.toordinal() - 719163), *r[1:]) for r in jobs.daily_top_stories_job(spark, folder).collect()]
    assert sorted(got) == sorted(want)


def test_trend_stories(spark, tiny):
    posts = defaultdict(list)
    for r in jobs.post_poll_job(spark, tiny).collect():
        posts[r["query"]].append(r.asDict())
    store = {r._id: r.asDict() for r in jobs.headline_end_to_end_job(spark, tiny).collect()}
    want = []
    for query, rows in posts.items():
        found = brute.best_matches(store, brute.clean_rows(rows, require_score=True)).values()
        if found:
            n = Counter(h for h, _ in found)
            best = min(n, key=lambda h: (-n[h], h.encode()))
            want.append((query, best, store[best]["original_text"], n[best], sum(s for h, s in found if h == best)))
    assert sorted(map(tuple, jobs.trend_stories_job(spark, tiny).collect())) == sorted(want) != []


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_quarantine(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for topic, table, fields in (("headlines", "headline_messages", ("_id", "text", "source")),
                                 ("twitter", "post_messages", ("_id", "text", "source", "score"))):
        for m in _rows(folder, table):
            row = brute.decode(m["value"], fields)
            whole = m["value"] is not None and brute.is_object(m["value"])
            reason = ("unreadable" if not whole else "incomplete" if not brute.clean_rows([row], "score" in fields)
                      else "source" if topic == "headlines" and row["source"] not in ("inshorts", "newsapi", "websearch") else None)
            if reason:
                want.append((topic, m["topic_partition"], m["msg_offset"], reason, m["value"]))
    got = [(r.topic, r.topic_partition, r.msg_offset, r.reason, r.value and bytes(r.value)) for r in jobs.quarantine_messages_job(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) != []


def test_poll_batches(spark, tiny):
    done = defaultdict(int)
    for t in ("card_pages", "article_responses", "search_responses"):
        for r in _rows(tiny, t):
            done[r["poll_id"]] = max(done[r["poll_id"]], brute.landed_us({"landed_at": r["fetched_at"]}))
    counts = Counter(r.poll_id for r in jobs.headline_poll_job(spark, tiny).collect())
    sent = sorted((done[p], p) for p, n in counts.items() for _ in range(n))
    places, seen = Counter(), Counter()
    for t, p in sent:
        start = t - t % 10_000_000
        places[p, start, seen[start] // 500] += 1
        seen[start] += 1
    got = {(r.poll_id, brute.landed_us({"landed_at": r.batch_start.astimezone()}), r.batch_seq): r.records
           for r in jobs.headline_poll_batches(spark, tiny).collect()}
    assert got == places


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_upsert_of_all_messages(spark, request, which):
    folder = request.getfixturevalue(which)
    want, new = {r["_id"]: r for r in _rows(folder, "headline_store")}, defaultdict(list)
    for r in _cleaned(folder, "headline_messages", ("_id", "text", "source"), score=1000):
        new[r["_id"]].append(r)
    want |= {i: {k: brute.pick(rs)[k] for k in ("_id", "original_text", "text", "score", "source")} for i, rs in new.items()}
    assert {r._id: r.asDict() for r in jobs.store_upsert_job(spark, folder).collect()} == want


def test_pairs_and_stories_of_several_feeds(spark, tiny):
    msgs = _rows(tiny, "headline_messages")
    places = brute.headline_batches([{**m, "landed_us": brute.landed_us(m)} for m in msgs])
    batches = defaultdict(list)
    for m in msgs:
        batches[places[m["topic_partition"], m["msg_offset"]][:2]].append({**brute.decode(m["value"], ("_id", "text", "source")), "score": 1000})
    pairs, several = [], []
    for rows in map(brute.clean_rows, batches.values()):
        pairs += [(a["_id"], b["_id"], round(brute.cosine(a["text"], b["text"]), 9)) for a in rows for b in rows
                  if (a["source"], b["source"]) == ("inshorts", "newsapi") and brute.dot_norms(a["text"], b["text"])[0]]
        several += [(r["_id"], r["original_text"], r["score"], r["source"]) for r in brute.consolidate(rows) if r["score"] >= 2000]
    assert sorted((r.left_id, r.right_id, round(r.cosine, 9)) for r in H.cosine_similarity(spark, tiny).collect()) == sorted(pairs)
    assert sorted((r._id, r.text, r.score, r.source) for r in H.multi_feed_stories(spark, tiny).collect()) == sorted(several)


def test_stories_are_the_same_however_few_texts_are_decided_at_once(spark):
    # Made-up headlines of few words, so that stories overlap.
    words = "rain delay court market vaccine budget rail mayor".split()
    texts = [(f"{a} {b} {c}",) for a in words[:4] for b in words[2:6] for c in words[4:]][:40]
    rows = spark.createDataFrame([(i, f"k{i}", t) for i, (t,) in enumerate(texts)], "place int, key string, text string")
    whole, cut = ({(r.key, r.opener) for r in opening_places(rows, (3, 5), n).collect()} for n in (1000, 7))
    assert len(whole) == len(texts) and cut == whole
