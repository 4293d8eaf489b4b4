"""Feed payloads normalised by Spark, checked against the standard-library parsers."""

import json
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from storyrank.config import CARD_CATEGORIES
from storyrank.plans import feeds as FP

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = {"tag": "root", "cls": [], "kids": []}
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = {"tag": tag, "cls": (dict(attrs).get("class") or "").split(), "kids": []}
        self.stack[-1]["kids"].append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i]["tag"] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        self.stack[-1]["kids"].append(data)


def _walk(n):
    for k in n["kids"]:
        if isinstance(k, dict):
            yield k
            yield from _walk(k)


def _text(n):
    return "".join(k if isinstance(k, str) else _text(k) for k in n["kids"])


def _first(n, pred):
    return next((k for k in _walk(n) if pred(k)), None)


def cards(html):
    t = _Tree()
    t.feed(html)
    out = []
    for card in (k for k in _walk(t.root) if "news-card" in k["cls"]):
        title = _first(card, lambda k: "news-card-title" in k["cls"])
        link = _first(title, lambda k: k["tag"] == "a") if title else None
        tm = _first(card, lambda k: "time" in k["cls"])
        dt = _first(card, lambda k: "date" in k["cls"])
        _id = _text(tm) + "-" + _text(dt) if tm and dt else None
        out.append((_id, _text(link) if link else None))
    return out


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_html_cards(spark, request, which):
    folder = request.getfixturevalue(which)
    want = []
    for p in pq.read_table(f"{folder}/card_pages.parquet").to_pylist():
        if p["category"] in CARD_CATEGORIES:
            want += [(p["page_id"], i + 1, _id, text) for i, (_id, text) in enumerate(cards(p["html"]))]
    got = [(r.page_id, r.card_no, r._id, r.text) for r in FP.feed_html_cards(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


# Made-up cards, with what a browser would find in them.
CARD = '<div class="news-card"><div class="news-card-title">{}</div><i class=time>9 am</i><i class=date>1 May</i></div>'


def _as_text(v):
    return v if v is None or isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def _items(payload, member, array=False):
    try:
        obj = json.loads(payload)
    except ValueError:
        return []
    if array:
        return obj if isinstance(obj, list) else []
    if not isinstance(obj, dict) or not isinstance(obj.get(member), list):
        return []
    return obj[member]


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_article_and_search_records(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [(r["response_id"], i + 1, _as_text(a.get("publishedAt")), _as_text(a.get("title")))
            for r in pq.read_table(f"{folder}/article_responses.parquet").to_pylist()
            for i, a in enumerate(_items(r["payload"], "articles"))]
    got = [(r.response_id, r.item_no, r._id, r.text) for r in FP.feed_articles(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    want = [(r["response_id"], i + 1, _as_text(a.get("id")), _as_text(a.get("title")))
            for r in pq.read_table(f"{folder}/search_responses.parquet").to_pylist()
            for i, a in enumerate(_items(r["payload"], "value"))]
    got = [(r.response_id, r.item_no, r._id, r.text) for r in FP.feed_search_results(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_trend_terms_and_sample(spark, request, which):
    folder = request.getfixturevalue(which)
    want = [(r["response_id"], e + 1, t + 1, tr.get("name"))
            for r in pq.read_table(f"{folder}/trend_responses.parquet").to_pylist()
            for e, el in enumerate(_items(r["payload"], None, array=True))
            for t, tr in enumerate(el.get("trends") or [])]
    got = [(r.response_id, r.element_no, r.trend_no, r.name) for r in FP.trend_terms(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)

    names = {w[3] for w in want if w[3] is not None}
    searches = {}
    for s in pq.read_table(f"{folder}/statuses.parquet").to_pylist():
        if s["query"] in names and s["lang"] == "en":
            searches.setdefault((s["query"], s["fetched_at"]), set()).add(s["status_id"])
    want = sorted((q, f.timestamp(), i + 1, sid) for (q, f), ids in searches.items()
                  for i, sid in enumerate(sorted(ids, reverse=True)[:4]))
    got = sorted((r.query, r.fetched_at.timestamp(), r.rank, r.status_id)
                 for r in FP.trend_post_sample(spark, folder).collect())
    assert got == want


def test_json_publish_round_trip(spark, tiny):
    recs = FP.headline_records(spark, tiny)
    want = [(r.poll_id, r._id, r.text, r.source) for r in recs.collect()]
    got = []
    for r in FP.json_publish(spark, tiny).collect():
        obj = json.loads(bytes(r.value).decode("utf-8"))
        assert set(obj) == {"_id", "text", "source"}
        got.append((r.poll_id, obj["_id"], obj["text"], obj["source"]))
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_feed_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    total, web = {}, {}
    for p in pq.read_table(f"{folder}/card_pages.parquet").to_pylist():
        total.setdefault(p["poll_id"], 0)
        if p["category"] in CARD_CATEGORIES:
            total[p["poll_id"]] += len(cards(p["html"]))
    for table, member in (("article_responses", "articles"), ("search_responses", "value")):
        for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist():
            n = len(_items(r["payload"], member))
            total[r["poll_id"]] = total.get(r["poll_id"], 0) + n
            if member == "value":
                web[r["poll_id"]] = web.get(r["poll_id"], 0) + n
    want = {p: (t, web.get(p, 0)) for p, t in total.items()}
    got = {r.poll_id: (r.total, r.websearch) for r in FP.feed_counts(spark, folder).collect()}
    assert got == want


def test_post_normalize(spark, odd):
    want = []
    for s in pq.read_table(f"{odd}/statuses.parquet").to_pylist():
        rs = s["retweeted_status"]
        text = rs["full_text"] if rs is not None else s["full_text"]
        want.append((s["status_id"], s["query"], str(s["status_id"]), None if text is None else text.lower()))
    got = [(r.status_id, r.query, r._id, r.text) for r in FP.post_normalize(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_unusual_cards(spark):
    page = """<div class="news-card"><div class="news-card-title"><span>No link</span></div><a>read more</a>
      <span class="time"><b>10</b> am</span><span class="date">Friday</span></div>
      <div class="x news-card y"><div class='news-card-title'><a href="#">Caf&eacute; &amp;#39; <i>x</i></a> <a>second</a></div>
      <span class="time">1 pm</span></div>"""
    df = spark.createDataFrame([(1, 1, "sports", page)], "page_id long, poll_id long, category string, html string")
    from storyrank.operators.feeds import html_cards
    got = [(r.card_no, r._id, r.text) for r in html_cards(df).collect()]
    assert got == [(i + 1, *c) for i, c in enumerate(cards(page))]
    assert got == [(1, "10 am-Friday", None), (2, None, "Café &#39; x")]


def test_pages_are_read_a_few_at_a_time(spark, tiny):
    """An Arrow batch would hold thousands of whole pages in a process."""
    plan = FP.feed_html_cards(spark, tiny)._jdf.queryExecution().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
