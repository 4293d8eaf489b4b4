import pyarrow.parquet as pq

import brute
from storyrank.plans import headlines as H


def test_headline_messages_decode_like_json(spark, odd):
    rows = pq.read_table(f"{odd}/headline_messages.parquet").to_pylist()
    want = {(r["topic_partition"], r["msg_offset"]): brute.decode(r["value"], ("_id", "text", "source")) for r in rows}
    got = {(r.topic_partition, r.msg_offset): {"_id": r._id, "text": r.text, "source": r.source}
           for r in H.decode_headline_messages(spark, odd).collect()}
    assert got == want


def test_only_one_complete_object_counts(spark):
    from storyrank.sources.messages import decode_headlines
    values = ['{"_id":"a"}', ' {"_id":"a"}\n', '{"_id":"a"}{"_id":"b"}', '{"_id":"a"},{"_id":"b"}', "{'_id':'a'}", '{"_id":NaN}',
              '{"_id":"a"}] [{}', '{"_id":"a"} x}', '[{"_id":"a"}]', "", None]
    df = spark.createDataFrame([(i, None if v is None else v.encode()) for i, v in enumerate(values)], "i int, value binary")
    assert [r._id for r in decode_headlines(df, keep=["i"]).orderBy("i").collect()] == ["a", "a"] + [None] * 9
