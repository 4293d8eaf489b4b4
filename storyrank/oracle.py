"""Reference SQL (DuckDB dialect) for queries whose result plain SQL states exactly.

Each statement reads the landed tables registered as views under their own
names; the tests run it and compare the rows with the Spark query's rows.
"""

TOP_STORIES = """
select cast(row_number() over (order by score desc, _id) as integer) as rank,
       _id, original_text, score, source
from headline_store where score is not null
order by score desc, _id limit 10
"""

TOP_STORIES_PER_SOURCE = """
select source, rank, _id, original_text, score from (
  select source, cast(row_number() over (partition by source order by score desc, _id) as integer) as rank,
         _id, original_text, score
  from headline_store where score is not null and source is not null)
where rank <= 5
"""

POST_ENGAGEMENT = """
select status_id, query, fetched_at,
       2 * retweet_count + case when retweeted_status is not null
                                then retweeted_status.favorite_count else favorite_count end as score
from statuses
"""

POST_BATCHES = """
select topic_partition, msg_offset,
       make_timestamp(epoch_us(landed_at) - epoch_us(landed_at) % 2000000) as batch_start
from post_messages
"""

HEADLINE_BATCHES = """
with m as (
  select topic_partition, msg_offset, landed_at,
         epoch_us(landed_at) - epoch_us(landed_at) % 10000000 as start_us
  from headline_messages),
r as (
  select topic_partition, msg_offset, start_us,
         row_number() over (partition by start_us order by landed_at, topic_partition, msg_offset) - 1 as i
  from m)
select topic_partition, msg_offset, make_timestamp(start_us) as batch_start,
       cast(i // 500 as integer) as batch_seq, cast(i % 500 + 1 as integer) as position
from r
"""

STORE_SCAN = "select _id, original_text, text, score, source from headline_store"

QUERIES: dict[str, str] = {
    "post_engagement": POST_ENGAGEMENT,
    "headline_batches": HEADLINE_BATCHES,
    "store_scan": STORE_SCAN,
}
