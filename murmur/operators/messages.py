"""Operators over message-log rows (topic, partition, offset, timestamp, key, value).

All of them are narrow (no shuffle) except the counts, which aggregate partially on
the map side, and the tail, which keeps the highest offsets of each partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.config import TAIL_N
from murmur.functions import json as J
from murmur.functions import payload as P

MESSAGE_KEY = ["topic", "partition", "offset"]


def with_classification(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``payload`` (decoded text), ``obj`` (declared members), ``class`` and ``reason``.

    The parse result passes through a one-element ``explode`` so that filters on the
    class are applied to the computed column rather than pushed below it as a second
    parse.
    """
    v = F.col(value)
    with_text = df.withColumn("payload", P.utf8_text(v))
    parsed = with_text.withColumn("_parsed", P.parse_single(F.col("payload")))
    once = parsed.select(*with_text.columns, F.explode(F.array(F.col("_parsed"))).alias("_p"))
    out = once.withColumn("obj", F.when(F.size("_p") == 1, F.get(F.col("_p"), 0))).drop("_p")
    return (out.withColumn("class", P.message_class(v, F.col("obj")))
               .withColumn("reason", P.reject_reason(v, F.col("payload"), F.col("obj"))))


def kept_objects(df: DataFrame, value: str = "value", fields=P.PAYLOAD_FIELDS) -> DataFrame:
    """Kept messages only, with ``payload`` and ``obj``; each payload is parsed once.

    The parsed array is exploded when it holds exactly one object, so later filters
    on ``obj`` stay above the ``Generate`` instead of being pushed down with a second
    copy of the parse. ``fields`` (which must include ``limit``) narrows the members
    read when a job needs only a few of them.
    """
    with_text = df.withColumn("payload", P.utf8_text(F.col(value)))
    parsed = with_text.withColumn("_parsed", P.parse_single(F.col("payload"), fields))
    objects = parsed.select(*df.columns, "payload", F.explode("_parsed").alias("obj"))
    return objects.where(F.col("obj").isNotNull() & F.col("obj")["limit"].isNull())


def message_payloads(feed: DataFrame) -> DataFrame:
    return feed.select(*MESSAGE_KEY, P.utf8_text(F.col("value")).alias("payload"))


def classify_messages(feed: DataFrame) -> DataFrame:
    return with_classification(feed).select(*MESSAGE_KEY, "class", "reason")


def kept_messages(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("class") == P.KEPT)


def rejected_messages(classified: DataFrame) -> DataFrame:
    """The quarantine rows: identity, raw value and why the payload was unusable."""
    return (classified.where(F.col("class") == P.REJECTED)
            .select(*[c for c in MESSAGE_KEY if c in classified.columns], "value", "reason"))


def drop_control(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept rows with their value bytes unchanged, rejected rows for quarantine)."""
    classified = with_classification(feed)
    kept = kept_messages(classified).select(*MESSAGE_KEY, "value")
    return kept, rejected_messages(classified)


def feed_quality_counts(feed: DataFrame) -> DataFrame:
    c = F.col("class")
    return (with_classification(feed).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(c == P.KEPT).alias("kept"),
        F.count_if(c == P.CONTROL).alias("control"),
        F.count_if(c == P.REJECTED).alias("rejected"),
    ))


def feed_quality_report(feed: DataFrame) -> DataFrame:
    """Message classes by topic, UTC day and language (``level`` 3), with subtotals down to the total of all (0).

    The messages are counted once; the subtotals add up these counts. Only kept messages have a language.
    """
    c, lang = F.col("class"), F.when(F.col("class") == P.KEPT, P.json_string(F.col("obj")["lang"]))
    by = ["topic", "day", "lang"]
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))
    counts = (with_classification(feed).select("topic", day.alias("day"), lang.alias("lang"), "class").groupBy(*by).agg(
        F.count("*").alias("messages"), *[F.count_if(c == name).alias(name) for name in (P.KEPT, P.CONTROL, P.REJECTED)]))
    # grouping_id has a bit for each column that a row does not group by.
    level = F.lit(3) - F.bit_count(F.grouping_id())
    return counts.rollup(*by).agg(level.cast("int").alias("level"), *[F.sum(name).alias(name) for name in ("messages", P.KEPT, P.CONTROL, P.REJECTED)]
                                  ).select("level", *by, "messages", P.KEPT, P.CONTROL, P.REJECTED)


def missing_messages(feed: DataFrame, one: str, other: str) -> DataFrame:
    """Each payload that the topics ``one`` and ``other`` do not hold equally often: the topic with fewer copies, and how many fewer.

    Payloads are compared byte by byte; NULL is one payload. Copies are counted before they are shuffled.
    """
    more = F.sum(F.when(F.col("topic") == one, 1).otherwise(-1))
    found = feed.where(F.col("topic").isin(one, other)).groupBy("value").agg(more.alias("more")).where("more <> 0")
    return found.select("value", F.when(F.col("more") > 0, other).otherwise(one).alias("missing_from"), F.abs("more").alias("copies"))


def message_count(feed: DataFrame) -> DataFrame:
    return feed.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def tweet_columns(obj: Column) -> list[Column]:
    """The tweet fields of a parsed payload object; absent, null or mistyped gives NULL."""
    rt = obj["retweeted_status"]
    return [
        obj["id"].alias("id"),
        P.json_string(obj["text"]).alias("text"),
        P.json_string(obj["created_at"]).alias("created_at"),
        obj["favorite_count"].alias("favorite_count"),
        P.json_string(obj["lang"]).alias("lang"),
        obj["user"]["id"].alias("user_id"),
        rt.isNotNull().alias("is_retweet"),
        rt["id"].alias("rt_id"),
        rt["retweet_count"].alias("rt_retweet_count"),
        rt["favorite_count"].alias("rt_favorite_count"),
    ]


def parse_tweets(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every kept message with its tweet fields (delete notices and other objects give id NULL) and ``carry``."""
    return kept_objects(feed).select(*MESSAGE_KEY, *carry, *tweet_columns(F.col("obj")))


def decode_payload(feed: DataFrame) -> DataFrame:
    payload = P.utf8_text(F.col("value"))
    is_json = F.when(payload.isNotNull(),
                     P.parse_object(payload).isNotNull() | P.is_single_json_value(payload))
    return feed.select(*MESSAGE_KEY, is_json.alias("is_json"), payload.alias("payload"))


def envelope_fields(feed: DataFrame) -> DataFrame:
    return feed.select(*MESSAGE_KEY, F.unix_millis("timestamp").alias("timestamp_ms"), "key", "value")


def envelope_json(feed: DataFrame) -> DataFrame:
    record = J.envelope_record(F.col("topic"), F.col("partition"), F.col("offset"),
                               F.col("timestamp"), F.col("key"), P.utf8_text(F.col("value")))
    return feed.select(*MESSAGE_KEY, record.alias("record"))


def next_offsets(log: DataFrame) -> dict[str, dict[int, int]]:
    """{topic: {partition: next offset}} of every partition, as a topic source takes for its start."""
    ends = log.groupBy("topic", "partition").agg(F.max("offset").alias("end")).collect()  # one row per log partition
    out: dict[str, dict[int, int]] = {}
    for r in ends:
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["end"]) + 1
    return out


def any_of(conditions: list[Column]) -> Column:
    """True if one of many conditions is; nested evenly, so that thousands of them can be planned."""
    while len(conditions) > 1:
        conditions = [a | b for a, b in zip(conditions[::2], conditions[1::2])] + conditions[len(conditions) // 2 * 2:]
    return conditions[0] if conditions else F.lit(False)


def from_offset(ends: dict[str, dict[int, int]], before: int = 0) -> Column:
    """Messages of the partitions in ``ends`` from ``before`` offsets ahead of their end on.

    The bounds are plain numbers, so a scan skips what lies below them.
    """
    return any_of([(F.col("topic") == topic) & (F.col("partition") == partition) & (F.col("offset") >= end - before)
                   for topic, parts in ends.items() for partition, end in parts.items()])


def tail_partitions(feed: DataFrame, n: int = TAIL_N) -> DataFrame:
    """Rows with ``offset > max(offset) - n`` of their (topic, partition).

    The ends are found from the narrow columns alone. Then only messages behind the bounds are read.
    """
    ends = next_offsets(feed)
    tail = feed.where(from_offset(ends, n) & ~from_offset(ends))
    return tail.select("topic", "partition", "offset", "timestamp", "key", "value")
