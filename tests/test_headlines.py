"""Headline consolidation checked against plain-Python loops over the same rows."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from storyrank.plans import headlines as H


def _messages(folder):
    rows = pq.read_table(f"{folder}/headline_messages.parquet").to_pylist()
    for r in rows:
        r["landed_us"] = int(r["landed_at"].timestamp() * 1_000_000) if r["landed_at"].microsecond == 0 else \
            int(r["landed_at"].timestamp()) * 1_000_000 + r["landed_at"].microsecond
    return rows


def _batched_rows(folder):
    msgs = _messages(folder)
    batches = brute.headline_batches(msgs)
    rows = []
    for m in msgs:
        d = brute.decode(m["value"], ("_id", "text", "source"))
        start, seq, _ = batches[(m["topic_partition"], m["msg_offset"])]
        rows.append({**d, "score": 1000, "bk": (start, seq)})
    by_batch = defaultdict(list)
    for r in brute.clean_rows(rows):
        by_batch[r["bk"]].append(r)
    return msgs, batches, by_batch


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, _batched_rows(folder)


def _bk(df):
    return df.withColumn("bs", F.unix_micros("batch_start"))


def test_headline_batches(spark, case):
    folder, (msgs, batches, _) = case
    got = {(r.topic_partition, r.msg_offset): (r.bs, r.batch_seq, r.position)
           for r in _bk(H.headline_batches(spark, folder)).collect()}
    assert got == batches


def test_similarity_join(spark, case):
    folder, (_, _, by_batch) = case
    want = []
    for bk, rows in by_batch.items():
        ls = [r for r in rows if r["source"] == "inshorts"]
        rs = [r for r in rows if r["source"] == "newsapi"]
        for l in ls:
            for r in rs:
                if brute.above(l["text"], r["text"], 3, 10):
                    want.append((bk, l["_id"], l["original_text"], r["_id"], r["original_text"],
                                 round(brute.cosine(l["text"], r["text"]), 9)))
    got = [((r.bs, r.batch_seq), r.left_id, r.left_text, r.right_id, r.right_text, round(r.cosine, 9))
           for r in _bk(H.similarity_join(spark, folder)).collect()]
    assert sorted(got) == sorted(want)


def _consolidated(by_batch):
    out = []
    for bk, rows in by_batch.items():
        out += [(bk, r["_id"], r["original_text"], r["score"], r["source"]) for r in brute.consolidate(rows)]
    return out


def test_consolidate_headlines(spark, case):
    folder, (_, _, by_batch) = case
    got = [((r.bs, r.batch_seq), r._id, r.text, r.score, r.source)
           for r in _bk(H.consolidate_headlines(spark, folder)).collect()]
    assert sorted(got) == sorted(_consolidated(by_batch))


def test_merge_feeds_and_unmatched_rows(spark, case):
    folder, (_, _, by_batch) = case
    merged, unmatched = [], []
    for bk, rows in by_batch.items():
        ls = [r for r in rows if r["source"] == "inshorts"]
        rs = [r for r in rows if r["source"] == "newsapi"]
        merged += [(bk, r["_id"], r["original_text"], r["score"], r["source"]) for r in brute.merge(ls, rs)]
        lids = {l["_id"] for l in ls for r in rs if brute.above(l["text"], r["text"], 3, 10)}
        unmatched += [(bk, l["_id"], l["original_text"], l["text"]) for l in ls if l["_id"] not in lids]
    got = [((r.bs, r.batch_seq), r._id, r.text, r.score, r.source) for r in _bk(H.merge_feeds(spark, folder)).collect()]
    assert sorted(got) == sorted(merged)
    got = [((r.bs, r.batch_seq), r._id, r.original_text, r.text)
           for r in _bk(H.unmatched_rows(spark, folder)).collect()]
    assert sorted(got) == sorted(unmatched)
