"""Health checks on the ``flights`` topic: redeliveries, restarted counters, gaps and unknown codes.

All checks read a broker dump (or a stream) of the topic with ``value`` and its position
(``topic_partition``, ``msg_offset``, ``published_at``). They group by the message text or by
(channel, row id) with partial aggregation, so a value repeated many times is counted per task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.operators.categories import CATEGORY_DICTIONARIES_SQL
from delaycast.operators.numbering import next_in_order
from delaycast.schemas import CATEGORY_FEATURES
from delaycast.sources.lines import DECODE_EVENTS_SQL


def topic_redeliveries(messages: DataFrame) -> DataFrame:
    """Event lines delivered more than once, with the copy count and the publishing span."""
    return (messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("published_at").alias("first_at"),
        F.max("published_at").alias("last_at"))
        .filter("copies > 1"))


def first_copies(messages: DataFrame) -> DataFrame:
    """One row per distinct value: its earliest copy (ties: smallest partition, offset) and the
    number of copies."""
    first = F.min(F.struct("published_at", "topic_partition", "msg_offset"))
    return (messages.groupBy("value").agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
            .select("value", "_first.topic_partition", "_first.msg_offset", "_first.published_at",
                    "copies"))


def row_id_restarts(decoded: DataFrame) -> DataFrame:
    """(channel, row id) pairs that carry two or more different event lines.

    ``decoded`` is the accepted output of the event decoder carrying the message ``value``.
    """
    return (decoded.groupBy("streamed", "row_id")
            .agg(F.countDistinct("value").alias("versions"))
            .filter("versions >= 2"))


def channel_id_gaps(decoded: DataFrame) -> DataFrame:
    """Runs of row ids missing between each channel's smallest and largest id.

    Each present id looks up the next present id (range-partitioned, see ``next_in_order``); a
    jump of more than one is a gap from ``id + 1`` to ``next - 1``.
    """
    ids = decoded.select("streamed", "row_id").distinct()
    with_next = next_in_order(ids, key="row_id", name="_next", groups=("streamed",))
    return (with_next.filter(F.col("_next") > F.col("row_id") + 1)
            .select("streamed", (F.col("row_id") + 1).alias("missing_from"),
                    (F.col("_next") - 1).alias("missing_to")))


def unseen_categories(decoded: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """(feature, key) values of accepted events missing from the training dictionaries, with the
    number of messages carrying each.

    Messages are counted per (feature, key) first, so the anti-join meets one row per value.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("key"))
                      for c in CATEGORY_FEATURES])
    counted = (decoded.select(F.inline(pairs)).groupBy("feature", "key")
               .agg(F.count(F.lit(1)).alias("messages")))
    known = dictionaries.select("feature", "key")
    return counted.join(known, ["feature", "key"], "left_anti")


# DuckDB statements of the same results, used by the tests; they read the raw flight_topic and
# flight_csv tables.
TOPIC_REDELIVERIES_SQL = """
SELECT value, count(*) AS copies, min(published_at) AS first_at, max(published_at) AS last_at
FROM flight_topic GROUP BY value HAVING count(*) > 1
"""

DEDUP_EVENT_STREAM_SQL = """
SELECT value, arg_min(topic_partition, (published_at, topic_partition, msg_offset)) AS topic_partition,
       arg_min(msg_offset, (published_at, topic_partition, msg_offset)) AS msg_offset,
       min(published_at) AS published_at, count(*) AS copies
FROM flight_topic GROUP BY value
"""

_ACCEPTED_EVENTS = f"""
d AS ({DECODE_EVENTS_SQL}),
a AS (SELECT d.*, t.value FROM d JOIN flight_topic t USING (topic_partition, msg_offset)
      WHERE d.accepted)"""

ROW_ID_RESTARTS_SQL = f"""
WITH {_ACCEPTED_EVENTS}
SELECT streamed, row_id, count(DISTINCT value) AS versions FROM a
GROUP BY streamed, row_id HAVING count(DISTINCT value) >= 2
"""

CHANNEL_ID_GAPS_SQL = f"""
WITH {_ACCEPTED_EVENTS},
ids AS (SELECT DISTINCT streamed, row_id FROM a),
n AS (SELECT streamed, row_id, lead(row_id) OVER (PARTITION BY streamed ORDER BY row_id) AS nxt
      FROM ids)
SELECT streamed, row_id + 1 AS missing_from, nxt - 1 AS missing_to FROM n WHERE nxt > row_id + 1
"""

UNSEEN_CATEGORIES_SQL = f"""
WITH {_ACCEPTED_EVENTS},
dict AS ({CATEGORY_DICTIONARIES_SQL}),
v AS (SELECT 'carrier' AS feature, carrier AS key FROM a
      UNION ALL SELECT 'origin', origin FROM a
      UNION ALL SELECT 'destination', destination FROM a)
SELECT feature, key, count(*) AS messages FROM v
WHERE NOT EXISTS (SELECT 1 FROM dict WHERE dict.feature = v.feature AND dict.key = v.key)
GROUP BY feature, key
"""
