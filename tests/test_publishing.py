"""What a running store publishes, against a plain-Python run of all batches."""

import datetime
import json
import time

import pyarrow.parquet as pq
import pytest

import brute
from storyrank import schemas
from storyrank.sources import store, topics
from storyrank.streaming import jobs, publishing

HOUR = 3_600_000_000
UTC = datetime.timezone.utc
FIELDS = ("original_text", "text", "score", "source")


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _us(t):
    return brute.landed_us({"landed_at": t if t.tzinfo else t.astimezone()})


def _published(df):
    return sorted(((_us(r.changed_at), r.topic, r.batch_seq, r._id, r.original_text, r.text, r.old_score, r.score, r.source) for r in df.collect()), key=str)


def _changes(stored, heads, posts):
    found = []

    def after(batch, before, now):
        for i, row in now.items():
            if before.get(i) != row:
                found.append((batch[0], ("headlines", "twitter")[batch[1]], batch[2], i, row["original_text"], row["text"],
                              before.get(i, {}).get("score"), row["score"], row["source"]))

    brute.run_live(stored, heads, posts, after)
    return sorted(found, key=str)


def _boards(stored, heads, posts, start):
    """(hour, rank, _id, original_text, score, source) for every full hour after ``start`` until all batches have run."""
    heads, posts = ([m for m in t if brute.landed_us(m) >= start] for t in (heads, posts))
    stores = [(start, {r["_id"]: r for r in stored})]
    brute.run_live(stored, heads, posts, lambda batch, before, now: stores.append((batch[0], dict(now))))
    found = []
    if len(stores) > 1:
        for hour in range(start // HOUR + 1, -(-stores[-1][0] // HOUR) + 1):
            now = [s for at, s in stores if at <= hour * HOUR][-1]
            top = sorted((r for r in now.values() if r["score"] is not None), key=lambda r: (-r["score"], r["_id"].encode()))[:10]
            found += [(hour * HOUR, i + 1, r["_id"], r["original_text"], r["score"], r["source"]) for i, r in enumerate(top)]
    return found


# Made-up messages over some hours, one file for each.
START = datetime.datetime(2026, 5, 1, 12, 0, 0)


@pytest.fixture(scope="module")
def sent(spark, tmp_path_factory):
    heads = [(60 * m, {"_id": f"h{m % 7}", "text": f"harbour bridge opens {'early' if m % 3 else 'late'}", "source": "newsapi"})
             for m in (0, 5, 58, 60, 61, 250)]
    posts = [(60 * m + 1, {"_id": f"p{m}", "text": "harbour bridge opens", "source": "twitter", "score": m}) for m in (1, 59, 62, 63, 251)]
    paths, rows = [], []
    for name, sends in (("heads", heads), ("posts", posts)):
        path = tmp_path_factory.mktemp(name)
        table = [(0, i, START + datetime.timedelta(seconds=s), json.dumps(v).encode()) for i, (s, v) in enumerate(sends)]
        for i, row in enumerate(table):
            spark.createDataFrame([row], schemas.MESSAGES).coalesce(1).write.parquet(str(path / f"part={i}"))
            time.sleep(0.01)
        paths.append(topics.Topic(str(path), options={"recursiveFileLookup": "true"}, most=2))
        rows.append([dict(zip(schemas.MESSAGES.fieldNames(), (*r[:2], r[2].replace(tzinfo=UTC), r[3]), strict=True)) for r in table])
    return paths, rows


def test_many_triggers_and_a_stop(spark, sent, tmp_path, monkeypatch):
    """Sets of changes and boards continue each other, and a write that is tried again publishes once."""
    paths, rows = sent
    kind = publishing.HourlyBoards.after(_us(START.replace(tzinfo=UTC)))
    commit, left = store.CommitFile.write, [2]

    def failing(*args):
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped for the test")
        commit(*args)

    monkeypatch.setattr(store.CommitFile, "write", failing)
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.live_stream(spark, *paths, store.empty(spark), str(tmp_path), kind).replay()
    run = jobs.live_stream(spark, *paths, store.empty(spark), str(tmp_path), kind)
    run.replay()
    assert run.log.state()["published"] > 2
    assert _published(run.all_published(run.published)) == _changes([], *rows)
    found = sorted((_us(r.hour), *r[1:]) for r in run.all_published(run.boards).collect())
    assert found == _boards([], *rows, _us(START.replace(tzinfo=UTC))) != []


def test_boards_on_quiet_topics(spark, tmp_path):
    """A timed run publishes a board at the full hour although no message lands."""
    (tmp_path / "topic").mkdir()
    quiet = topics.Topic(str(tmp_path / "topic"))
    start = int(time.time()) * 1_000_000 - 3 * HOUR
    stored = spark.createDataFrame([("a", "x", "x", 5, "s"), ("b", "y", "y", None, "s")], schemas.STORE)
    run = jobs.live_stream(spark, quiet, quiet, stored, str(tmp_path / "run"), publishing.HourlyBoards.after(start))
    query = run.start(seconds=1)
    until = time.monotonic() + 60
    while not run.log.state().get("published") and query.isActive and time.monotonic() < until:
        time.sleep(0.5)
    query.stop()
    found = [(_us(r.hour) // HOUR - start // HOUR, r.rank, r._id) for r in run.all_published(run.boards).orderBy("hour").collect()]
    assert found[:3] == [(1, 1, "a"), (2, 1, "a"), (3, 1, "a")]
