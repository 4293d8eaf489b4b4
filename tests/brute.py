"""Plain-Python versions of the matching rules, for checking the Spark jobs row by row.

Everything here loops over small inputs the obvious way (nested loops, no
indexes), so that it is easy to read against the rules it implements.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from functools import lru_cache

from storyrank.config import STOP_WORDS
from plain_hash import bucket
from storyrank.operators.features import EMPTY_TOKEN_BUCKET

_WS = " \t\n\x0b\f\r"


def decode(value: bytes | None, fields: tuple[str, ...]) -> dict:
    out = {f: None for f in fields}
    if value is None:
        return out
    text = value.decode("utf-8", "replace")
    try:
        obj = json.loads(text)
    except ValueError:
        return out
    if not isinstance(obj, dict):
        return out
    for f in fields:
        v = obj.get(f)
        if f == "score":
            out[f] = v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None
        elif v is None or isinstance(v, str):
            out[f] = v
        else:
            out[f] = json.dumps(v, separators=(",", ":"))
    return out


def strip_urls(s):
    return re.sub(r"http[^" + _WS + "]+", "", s)


def strip_mentions(s):
    return re.sub(r"@[A-Za-z0-9_]+", "", s)


def remove_stopwords(s, words=STOP_WORDS):
    for w in words:
        s = s.replace(f" {w} ", " ")
    return s


def clean(s: str) -> str:
    s = strip_urls(s)
    s = strip_mentions(s)
    s = s.replace("#", "").replace("RT", "").replace("\n", "")
    s = re.sub(r"[.!?\-]", " ", s)
    s = re.sub(r"[^ 'a-zA-Z0-9]", "", s)
    s = remove_stopwords(s)
    return re.sub(" +", " ", s)


def clean_rows(rows: list[dict], require_score: bool = False) -> list[dict]:
    """rows with _id, text, score, source (+ any keys) -> cleaned segment rows."""
    out = []
    for r in rows:
        if r["text"] is None:
            continue
        for i, seg in enumerate(r["text"].split("t_end")):
            vals = [r["_id"], r["text"], seg, r["source"]]
            if any(v is None or v == "" for v in vals):
                continue
            if require_score and r["score"] is None:
                continue
            out.append({**r, "segment_no": i, "original_text": r["text"], "text": clean(seg)})
    return out


@lru_cache(maxsize=None)
def counts(text: str) -> Counter:
    c = Counter(bucket(t) for t in text.split(" "))
    c.pop(EMPTY_TOKEN_BUCKET, None)
    return c


@lru_cache(maxsize=None)
def dot_norms(a: str, b: str) -> tuple[int, int, int]:
    ca, cb = counts(a), counts(b)
    d = sum(v * cb.get(k, 0) for k, v in ca.items())
    return d, sum(v * v for v in ca.values()), sum(v * v for v in cb.values())


def cosine(a: str, b: str) -> float:
    d, na, nb = dot_norms(a, b)
    return d / math.sqrt(na * nb) if na and nb else 0.0


def above(a: str, b: str, p: int, q: int) -> bool:
    d, na, nb = dot_norms(a, b)
    return q * q * d * d > p * p * na * nb


def merge(left: list[dict], right: list[dict], p: int = 3, q: int = 10) -> list[dict]:
    pairs = [(l, r) for l in left for r in right if above(l["text"], r["text"], p, q)]
    lids = {l["_id"] for l, _ in pairs}
    rids = {r["_id"] for _, r in pairs}
    out = [{**l, "score": l["score"] + r["score"]} for l, r in pairs]
    out += [l for l in left if l["_id"] not in lids]
    out += [r for r in right if r["_id"] not in rids]
    return out


def consolidate(rows: list[dict]) -> list[dict]:
    feeds = [[r for r in rows if r["source"] == f] for f in ("inshorts", "newsapi", "websearch")]
    return merge(merge(feeds[0], feeds[1]), feeds[2])


def headline_batches(msgs: list[dict], seconds: int = 10, cap: int = 500) -> dict:
    """(topic_partition, msg_offset) -> (batch_start_micros, batch_seq, position)."""
    step = seconds * 1_000_000
    groups = defaultdict(list)
    for m in msgs:
        t = m["landed_us"]
        groups[t - t % step].append(m)
    out = {}
    for start, ms in groups.items():
        ms.sort(key=lambda m: (m["landed_us"], m["topic_partition"], m["msg_offset"]))
        for i, m in enumerate(ms):
            out[(m["topic_partition"], m["msg_offset"])] = (start, i // cap, i % cap + 1)
    return out


def pick(rows: list[dict]) -> dict:
    return min(rows, key=lambda r: (-r["score"], r["source"].encode(), r["original_text"].encode(),
                                    r["text"].encode()))


def landed_us(message: dict) -> int:
    t = message["landed_at"]
    return int(t.replace(microsecond=0).timestamp()) * 1_000_000 + t.microsecond


def put_batch(store: dict, rows: list[dict]) -> None:
    """Consolidate the cleaned rows of one headline batch, keep 350, clean them again and store them by id."""
    out = sorted(consolidate(rows), key=lambda r: (-r["score"], r["_id"].encode(), r["source"].encode(), r["original_text"].encode()))
    new = defaultdict(list)
    for r in clean_rows([{"_id": r["_id"], "text": r["original_text"], "score": r["score"], "source": r["source"]} for r in out[:350]]):
        new[r["_id"]].append(r)
    for i, rs in new.items():
        store[i] = {k: pick(rs)[k] for k in ("_id", "original_text", "text", "score", "source")}


def best_matches(store: dict, rows: list[dict]) -> dict:
    """post id -> (headline id, post score) for the cleaned rows of one post batch."""
    best = {}
    for p in rows:
        for h in store.values():
            if h["text"] is not None and above(p["text"], h["text"], 1, 4):
                c = (-round(cosine(p["text"], h["text"]), 12), h["_id"].encode(), -p["score"], h["_id"], p["score"])
                best[p["_id"]] = min(best.get(p["_id"], c), c)
    return {i: c[3:] for i, c in best.items()}


def add_batch(store: dict, rows: list[dict]) -> None:
    for i, score in best_matches(store, rows).values():
        if store[i]["score"] is not None:
            store[i] = {**store[i], "score": store[i]["score"] + score}


def run_live(store: list[dict], headlines: list[dict], posts: list[dict], after=None) -> dict:
    """The store after all batches of both topics, one after another.

    ``after(batch, store before, store now)`` is called for each batch.
    """
    batches = defaultdict(list)
    places = headline_batches([{**m, "landed_us": landed_us(m)} for m in headlines])
    for m in headlines:
        start, seq, _ = places[m["topic_partition"], m["msg_offset"]]
        batches[start + 10_000_000, 0, seq].append({**decode(m["value"], ("_id", "text", "source")), "score": 1000})
    for m in posts:
        t = landed_us(m)
        batches[t - t % 2_000_000 + 2_000_000, 1, 0].append(decode(m["value"], ("_id", "text", "source", "score")))
    now = {r["_id"]: dict(r) for r in store}
    for key in sorted(batches):
        rows, before = clean_rows(batches[key], require_score=key[1] == 1), dict(now)
        (add_batch if key[1] else put_batch)(now, rows)
        if after:
            after(key, before, now)
    return now


def is_object(value: bytes) -> bool:
    """Whether a message value is one complete JSON object."""
    try:
        return isinstance(json.loads(value.decode("utf-8", "replace")), dict)
    except ValueError:
        return False
