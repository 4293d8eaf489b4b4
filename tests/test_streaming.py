"""Streaming jobs against a plain-Python run of all batches, with stops in between."""

import datetime
import json
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import brute
from storyrank import schemas
from storyrank.plans import jobs as plan_jobs
from storyrank.sources import store, topics
from storyrank.streaming import jobs


def _rows(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def _collected(df):
    return {r._id: r.asDict() for r in df.collect()}


# Made-up messages.
START = datetime.datetime(2026, 5, 1, 12, 0, 0)


def _messages(rows):
    return [(0, i, START + datetime.timedelta(seconds=s), json.dumps(v).encode()) for i, (s, v) in enumerate(rows)]


HEADS = _messages([(s, {"_id": f"h{s % 4}", "text": f"harbour bridge opens {'early' if s % 3 else 'late'}", "source": "newsapi"})
                   for s in (0, 3, 9, 10, 14, 21, 35)])
POSTS = _messages([(s, {"_id": f"p{s % 5}", "text": "harbour bridge opens", "source": "twitter", "score": 7 + s})
                   for s in (1, 2, 11, 12, 13, 25, 36)])


@pytest.fixture(scope="module")
def split_topics(spark, tmp_path_factory):
    """Both topics in three files each, the middle one cut inside an interval."""
    paths = []
    for name, rows in (("heads", HEADS), ("posts", POSTS)):
        path = tmp_path_factory.mktemp(name)
        for i, part in enumerate((rows[:2], rows[2:5], rows[5:])):
            spark.createDataFrame(part, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(str(path / f"part={i}"))
        paths.append(topics.Topic(str(path), options={"recursiveFileLookup": "true"}, most=1))
    return paths


def _want(stored=(), heads=True):
    names = schemas.MESSAGES.fieldNames()
    as_rows = [[{**dict(zip(names, r, strict=True)), "landed_at": r[2].replace(tzinfo=datetime.timezone.utc)} for r in t] for t in (HEADS, POSTS)]
    return brute.run_live(list(stored), as_rows[0] if heads else [], as_rows[1])


def test_stops_between_writes(spark, split_topics, tmp_path, monkeypatch):
    """Stop the job at one write after another; going on always ends with the same store."""
    left = []

    def failing(write):
        def run(*args):
            left[0] -= 1
            if left[0] < 0:
                raise RuntimeError("stopped for the test")
            write(*args)
        return run

    for kind in (store.Numbered, store.CommitFile):
        monkeypatch.setattr(kind, "write", failing(kind.write))
    monkeypatch.setattr(store.StoreLog, "MERGED_AFTER", 2)
    stored = [{"_id": "h", "original_text": "x", "text": "harbour bridge opens early", "score": 1000, "source": "newsapi"}]
    initial = spark.createDataFrame(stored, schemas.STORE)
    want, stops = _want(stored, heads=False), 0
    while True:
        root = str(tmp_path / str(stops))
        left[:] = [stops]
        try:
            jobs.boost_stream(spark, split_topics[1], initial, root).replay()
            break
        except Exception:
            left[:] = [10**6]
            again = jobs.boost_stream(spark, split_topics[1], initial, root)
            assert _collected(again.replay()) == want, stops
            stops += 2
    assert stops > 5


def test_timed_run_ends_by_the_clock(spark, split_topics, tmp_path):
    """The last intervals are applied although no message follows them."""
    running = jobs.live_stream(spark, *split_topics, store.empty(spark), str(tmp_path))
    query = running.start(seconds=1)
    until = time.monotonic() + 120
    while _collected(running.store()) != _want() and query.isActive and time.monotonic() < until:
        time.sleep(1)
    assert query.isActive
    query.stop()
    assert _collected(running.store()) == _want()
    assert _collected(running.replay()) == _want()


def test_stopped_replay_goes_on_in_the_middle(spark, split_topics, tmp_path, monkeypatch):
    """A trigger's batches are written a few messages at a time; those written aren't worked on again."""
    monkeypatch.setattr(jobs.StoreStream, "AT_ONCE", 2)
    whole = [topics.Topic(t.path, options=t.options) for t in split_topics]  # all messages in one trigger
    running = jobs.live_stream(spark, *whole, store.empty(spark), str(tmp_path))
    apply, sizes = running.apply, []

    def counting(stored, msgs, *steps):
        sizes.append(msgs.count())
        if len(sizes) == 4:
            raise RuntimeError("stopped for the test")
        return apply(stored, msgs, *steps)

    running.apply = counting
    with pytest.raises(Exception, match="stopped for the test"):
        running.replay()
    assert running.log.state()["step"] == 3
    assert _collected(running.replay()) == _want()
    done = sizes[:3] + sizes[4:]
    assert sum(done) == len(HEADS) + len(POSTS) and len(done) > 5


def test_cost_of_a_write_is_constant(spark, tmp_path, monkeypatch):
    """After thousands of writes, the next one reads a few tables and lists none."""
    initial = spark.createDataFrame([("a", "x", "x", 1, "s")], schemas.STORE)
    log = store.StoreLog(spark, str(tmp_path), initial)
    log.merged.write(initial, 4999)
    log.commits.write({"step": 4998, "merged": 7, "changes": [4998]})
    log.commits.write({"step": 4999, "merged": 4999, "changes": []})
    monkeypatch.setattr(store.Numbered, "committed", lambda *_: pytest.fail("listed"))
    add = [(START, store.ADD, 0, "a", None, None, 1, None)]
    for i in range(20):
        state = log.write(spark.createDataFrame(add, schemas.CHANGES))
        assert state["step"] == 5000 + i and len(state["changes"]) <= log.MERGED_AFTER
    assert log.read().first().score == 21


def test_a_commit_that_was_cut_off_is_ignored(spark, tmp_path):
    commits = store.CommitFile(spark, str(tmp_path / "commit"))
    assert commits.read() is None
    commits.write({"step": 1})
    commits.write({"step": 2})
    (tmp_path / ".commit-0.json.crc").unlink()
    (tmp_path / "commit-0.json").write_text('{"step": ')
    assert commits.read() == {"step": 1}


def test_live_topic_options():
    topic = topics.Topic(fmt="kafka", options={"subscribe": "headlines"}, most=500)
    assert topic.reader_options() == {"subscribe": "headlines", "maxOffsetsPerTrigger": "500"}


def test_published_records_reach_the_store(spark, tiny, tmp_path):
    plan_jobs.headline_poll_job(spark, tiny, str(tmp_path))
    plan_jobs.post_poll_job(spark, tiny, str(tmp_path))
    paths = [str(tmp_path / "topics" / t) for t in ("headlines", "posts")]
    sent = [[r.asDict() for r in spark.read.schema(schemas.MESSAGES).parquet(p).withColumn("landed_at", F.col("landed_at")).collect()] for p in paths]
    assert all(len({(m["topic_partition"], m["msg_offset"]) for m in s}) == len(s) > 0 for s in sent)
    start = store.scan(spark, f"{tiny}/headline_store.parquet")
    live = jobs.live_stream(spark, *map(topics.Topic, paths), start, str(tmp_path / "run")).replay()
    assert _collected(live) == brute.run_live(_rows(tiny, "headline_store"), *sent)


def test_posts_count_once_over_many_triggers(spark, split_topics, tmp_path, monkeypatch):
    monkeypatch.setattr(store.StoreLog, "MERGED_AFTER", 2)
    monkeypatch.setattr(jobs.StoreStream, "AT_ONCE", 2)
    stored = [{"_id": "h", "original_text": "x", "text": "harbour bridge opens early", "score": 1000, "source": "newsapi"}]
    running = jobs.dedup_boost_stream(spark, split_topics[1], spark.createDataFrame(stored, schemas.STORE), str(tmp_path), 10.5 / 3600)
    last, added = {}, 0
    for _, _, landed, value in POSTS:
        post = json.loads(value)
        if post["_id"] not in last or (landed - last[post["_id"]]).total_seconds() > 10.5:
            last[post["_id"]] = landed
            added += post["score"]
    assert _collected(running.replay())["h"]["score"] == 1000 + added
    assert running.log.state()["step"] > 3


def test_repeated_headlines_are_one_version(spark):
    def put(seconds, text):
        return (START + datetime.timedelta(seconds=seconds), store.PUT, 0, "h", text, text, seconds, "newsapi")

    stored = spark.createDataFrame([("h", "a", "a", 1, "newsapi"), ("other", None, None, 1, "newsapi")], schemas.STORE)
    changes = spark.createDataFrame([put(10, "a"), put(20, "b"), put(30, "b"), put(40, None), put(50, None), put(60, "a")], schemas.CHANGES)
    end = lambda place: place and (place.batch_end - START).seconds
    found = [(r._id, r.text, end(r.since), end(r.until)) for r in jobs.versions(stored, changes).collect()]
    assert sorted(found, key=str) == sorted([("h", "a", None, 20), ("h", "b", 20, 40), ("h", None, 40, 60), ("h", "a", 60, None),
                                             ("other", None, None, None)], key=str)


@pytest.mark.parametrize("merged_after", [1, 16])
def test_seen_posts_survive_restarts_and_expire(spark, tmp_path, monkeypatch, merged_after):
    monkeypatch.setattr(store.StoreLog, "MERGED_AFTER", merged_after)

    def send(i, *hours):
        rows = [(0, 100 * i + j, START + datetime.timedelta(hours=h), b'{"_id":"p","text":"x","score":1}') for j, h in enumerate(hours)]
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.mode("append").parquet(str(tmp_path / "topic"))

    kept = lambda: sorted(r.msg_offset for r in jobs.kept_posts(spark, topics.Topic(str(tmp_path / "topic")), str(tmp_path / "run")).collect())
    send(1, 0, 5)
    assert kept() == [100]
    send(2, 23, 25)
    assert kept() == [100, 201]
    spark.createDataFrame([(0, 300, START + datetime.timedelta(hours=60), b'{"_id":"q"}')], schemas.MESSAGES
                          ).write.mode("append").parquet(str(tmp_path / "topic"))
    assert kept() == [100, 201, 300]
    seen = store.Numbered(spark, str(tmp_path / "run/seen"), schemas.SEEN)
    assert [r._id for r in seen.read(seen.committed()[-1]).collect()] == ["q"]
