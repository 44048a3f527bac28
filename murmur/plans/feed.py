"""Batch jobs over the message log: payloads, classes, quarantine, envelopes, tails and counts.

Every function takes the session and the folder of tables and returns a DataFrame
over the whole ``feed_messages`` table (both topics unless stated).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC, REPLAY_TOPIC, TAIL_N
from murmur.functions import payload as P
from murmur.operators import messages as M
from murmur.operators.json_paths import json_paths
from murmur.session import scratch_path
from murmur.sources.tables import TableSet

# Reference SQL (DuckDB, tables registered as views under their names) for the queries
# whose result plain SQL states directly.
MESSAGE_COUNT_SQL = """
SELECT topic, count(*) AS messages FROM feed_messages GROUP BY topic
"""

ENVELOPE_FIELDS_SQL = """
SELECT topic, "partition", "offset", epoch_ms("timestamp") AS timestamp_ms, "key", "value"
FROM feed_messages
"""

TAIL_PARTITIONS_SQL = """
SELECT f.topic, f."partition", f."offset", f."timestamp", f."key", f."value"
FROM feed_messages f
JOIN (SELECT topic, "partition", max("offset") AS end_offset
      FROM feed_messages GROUP BY topic, "partition") e
  ON f.topic = e.topic AND f."partition" = e."partition"
WHERE f."offset" > e.end_offset - 10
"""

MISSING_MESSAGES_SQL = """
SELECT "value", CASE WHEN n > 0 THEN 'tweet_feed_replay' ELSE 'tweet_feed' END AS missing_from, abs(n) AS copies
FROM (SELECT "value", count(*) FILTER (topic = 'tweet_feed') - count(*) FILTER (topic = 'tweet_feed_replay') AS n
      FROM feed_messages GROUP BY "value")
WHERE n <> 0
"""

# Payload text as DuckDB can decode it: valid UTF-8 as is; otherwise the text DuckDB
# renders for the bytes, with each escaped byte above 0x7F turned into "?" and the
# escaped quote, apostrophe and backslash restored. JSON structure and ASCII members
# are unchanged, which is all the tweet-version queries read.
DECODED_FEED_SQL = r"""
decoded AS (
  SELECT topic, "partition", "offset", "value",
    CASE WHEN "value" IS NULL THEN NULL
         WHEN try(decode("value")) IS NOT NULL THEN decode("value")
         ELSE replace(replace(replace(
                regexp_replace(CAST("value" AS VARCHAR), '\\x[89A-F][0-9A-F]', '?', 'g'),
                '\x22', '"'), '\x27', chr(39)), '\x5C', chr(92)) END AS payload
  FROM feed_messages
),
kept AS (
  SELECT topic, "partition", "offset", CAST(payload AS JSON) AS j FROM decoded
  WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
    AND NOT list_contains(json_keys(payload), 'limit')
),
tweets AS (
  SELECT topic, "partition", "offset",
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.id' AS BIGINT) END AS id,
    CASE WHEN json_type(j, '$.created_at') = 'VARCHAR' THEN j->>'$.created_at' END AS created_at,
    CASE WHEN json_type(j, '$.favorite_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.favorite_count' AS BIGINT) END AS favorite_count,
    coalesce(json_type(j, '$.retweeted_status') = 'OBJECT', false) AS is_retweet,
    CASE WHEN json_type(j, '$.retweeted_status.id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.retweeted_status.id' AS BIGINT) END AS rt_id,
    CASE WHEN json_type(j, '$.retweeted_status.retweet_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.retweeted_status.retweet_count' AS BIGINT) END AS rt_retweet_count,
    CASE WHEN json_type(j, '$.retweeted_status.favorite_count') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(j->>'$.retweeted_status.favorite_count' AS BIGINT) END AS rt_favorite_count
  FROM kept
)
"""


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return TableSet(spark, tables).feed()


def live_feed(spark: SparkSession, tables: str) -> DataFrame:
    return feed(spark, tables).where(F.col("topic") == LIVE_TOPIC)


def message_payloads(spark: SparkSession, tables: str) -> DataFrame:
    """Each message's value as UTF-8 text (invalid bytes as U+FFFD), without the envelope."""
    return M.message_payloads(feed(spark, tables))


def classify_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Every message labelled kept, control or rejected, with a reason for rejects."""
    return M.classify_messages(feed(spark, tables))


def drop_control(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Kept messages with their value bytes unchanged; rejected ones are written to ``quarantine``.

    The quarantine table (topic, partition, offset, value, reason) is written before
    the kept rows are returned; by default it goes to a fresh folder under the
    checkpoint root.
    """
    kept, rejected = M.drop_control(feed(spark, tables))
    rejected.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "feed-quarantine"))
    return kept


def feed_quality_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: all messages and the kept, control and rejected ones."""
    return M.feed_quality_counts(feed(spark, tables))


def feed_quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Message classes by topic, day and language with subtotals, to see where and when a feed went bad."""
    return M.feed_quality_report(feed(spark, tables))


def missing_messages(spark: SparkSession, tables: str) -> DataFrame:
    """The messages that the live or the replay topic holds and the other lacks, to see whether a resend was complete."""
    return M.missing_messages(feed(spark, tables), LIVE_TOPIC, REPLAY_TOPIC)


def parse_tweets(spark: SparkSession, tables: str) -> DataFrame:
    """Kept messages parsed with the declared tweet schema; ids stay exact 64-bit integers."""
    return M.parse_tweets(feed(spark, tables))


def decode_payload(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each payload is one valid JSON value, beside the payload text."""
    return M.decode_payload(feed(spark, tables))


def envelope_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Message metadata beside the raw key and value, the time as epoch milliseconds."""
    return M.envelope_fields(feed(spark, tables))


def envelope_json(spark: SparkSession, tables: str) -> DataFrame:
    """Each message rendered as one JSON record with sorted keys."""
    return M.envelope_json(feed(spark, tables))


def tail_partitions(spark: SparkSession, tables: str, n: int = TAIL_N) -> DataFrame:
    """The last ``n`` offsets of every partition of every topic, rows whole."""
    return M.tail_partitions(feed(spark, tables), n)


def message_count(spark: SparkSession, tables: str) -> DataFrame:
    """Messages per topic, whatever their payload."""
    return M.message_count(feed(spark, tables))


def infer_feed_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Every field path of the kept live-topic objects, its JSON kinds and how many objects have it."""
    kept = M.kept_objects(live_feed(spark, tables))
    return json_paths(kept, "payload")


def kept_tweets(spark: SparkSession, tables: str, topic: str | None = LIVE_TOPIC) -> DataFrame:
    """Parsed tweets (kept objects with an integer id) of one topic, or of all when ``topic`` is None."""
    src = feed(spark, tables) if topic is None else feed(spark, tables).where(F.col("topic") == topic)
    return M.parse_tweets(src).where(F.col("id").isNotNull())


def usable_messages(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    """Kept messages whose top-level text is a non-empty JSON string (key + text)."""
    src = feed(spark, tables) if topic is None else feed(spark, tables).where(F.col("topic") == topic)
    kept = M.kept_objects(src, fields=P.TEXT_FIELDS)
    texts = kept.select(*M.MESSAGE_KEY, P.json_string(F.col("obj")["text"]).alias("text"))
    return texts.where(F.col("text").isNotNull() & (F.col("text") != ""))

