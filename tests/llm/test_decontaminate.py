import random
import re
from collections import Counter

from storyrank.llm import decontaminate


def runs(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def brute(docs, items):
    """The best similarity over every window of every document, for pairs that reach 0.8."""
    found = {}
    for d, text in docs:
        held = runs(text)
        for i, item in items:
            want = Counter(runs(item))
            size = sum(want.values())
            for a in range(1 - size, len(held)) if size else ():
                window = Counter(held[max(a, 0):max(a + size, 0)])
                both = (window & want).total()
                share = both / (window | want).total()
                if share >= 0.8:
                    found[d, i] = max(found.get((d, i), 0), share)
    return found


def test_against_all_windows(spark):
    r = random.Random(11)
    def words(n):
        return [r.choice("abcdefghijklmnopqrstuvwxyz") + str(r.randrange(40)) for _ in range(n)]
    items = [(i, " ".join(words(r.randint(5, 60)))) for i in range(25)]
    items += [(30, "four words are few"), (31, None), (32, "Same same same same same same same same"), (3, items[3][1]), (None, "x")]
    docs = []
    for d in range(120):
        around = words(r.randint(0, 80)), words(r.randint(0, 80))
        passage = (r.choice(items[:25])[1]).split() if d % 2 else []
        if d % 8 == 3:
            passage[len(passage) // 2] = "changed"
        if d % 8 == 5:
            passage = passage[1:] + ["Added!"]
        docs.append((d, " ".join([*around[0], *passage]).upper() + ", " + "\n".join(around[1])))
    docs += [(200, None), (201, ""), (202, "same " * 3000), (1, docs[1][1]), (None, items[0][1])]
    got = decontaminate.find_items(
        spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, size string, item_id int"),
        spark.createDataFrame([(*i, "y") for i in items], "item_id long, text string, shingle string")).collect()
    want = brute([d for d in docs if d[0] is not None], [i for i in items if i[0] is not None])
    assert {(g.doc_id, g.item_id): round(g.similarity, 9) for g in got} == {k: round(v, 9) for k, v in want.items()}
    assert len(got) == len(want) > 40


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert decontaminate.find_items(none, items).collect() == []
    docs = spark.createDataFrame([(1, "one two three four five six")], "doc_id long, text string")
    assert decontaminate.find_items(docs, items.limit(0)).collect() == []
    assert len(decontaminate.find_items(docs, items).collect()) == 1
