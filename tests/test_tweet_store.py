"""The tweet store holds each tweet once, in any order of arrival, and forgets deleted ones for good."""

from __future__ import annotations

import json
import random

import pyarrow.parquet as pq

from murmur.sources.tables import TableSet
from murmur.streaming import tweet_store as S
from tests import brute

SCHEMA = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def store_by_hand(messages: list[dict]) -> dict[int, tuple]:
    newest, deleted = {}, set()
    for m in messages:
        kind, _, obj = brute.classify(m["value"])
        if kind != "kept":
            continue
        tweet = brute.tweet_fields(obj)["id"]
        if tweet is None:
            status = obj.get("delete") if isinstance(obj.get("delete"), dict) else {}
            status = status.get("status") if isinstance(status.get("status"), dict) else {}
            deleted.add(brute._int(status.get("id")))
        else:
            place = (m["timestamp"], m["topic"], m["partition"], m["offset"])
            if tweet not in newest or place > newest[tweet][0]:
                newest[tweet] = place, obj
    return {tweet: (*place[1:], obj) for tweet, (place, obj) in newest.items() if tweet not in deleted}


def stored(rows) -> dict[int, tuple]:
    found = {r["id"]: (r["topic"], r["partition"], r["offset"], json.loads(r["document"])) for r in rows}
    assert len(found) == len(rows)
    return found


def test_store_equals_plain_python(spark, tables):
    messages = pq.read_table(f"{tables}/feed_messages.parquet").to_pylist()
    want = store_by_hand(messages)
    assert want and stored(S.tweet_store(spark, tables).collect()) == want


def test_store_does_not_depend_on_order_batches_or_repetition(spark, odd, scratch):
    """Shuffled messages in micro-batches, one of them twice, with a stop between; some come again at the end."""
    rows = TableSet(spark, odd).feed().collect()
    want = store_by_hand([r.asDict() for r in rows])
    random.Random(4).shuffle(rows)
    rows += rows[:200]
    table = S.stored_tweets(scratch)
    for epoch, part in enumerate((rows[:500], rows[500:1_000], rows[500:1_000], rows[1_000:])):
        table.merge(S.tweet_changes(spark.createDataFrame(part, SCHEMA)), epoch - (epoch > 1))
        table = S.stored_tweets(scratch)
    assert stored(S.read_tweets(spark, table).collect()) == want


def test_deletes_hold_whenever_they_come(spark, scratch):
    # Made-up messages: 1 is deleted before it comes, 2 after it came, and 3 by a notice that names no id.
    tweet = lambda i: json.dumps({"id": i, "text": "x", "big": 2**60 + 1})
    notice = lambda i: json.dumps({"delete": {"status": {"id": i}}})
    table = S.stored_tweets(scratch)
    for epoch, values in enumerate(([notice(1), tweet(2), tweet(3)], [tweet(1), notice(2), notice("3"), notice(None)], [tweet(1), tweet(2)])):
        log = spark.createDataFrame([("t", 0, 10 * epoch + i, None, None, v.encode()) for i, v in enumerate(values)], SCHEMA)
        table.merge(S.tweet_changes(log), epoch)
    rows = S.read_tweets(spark, table).collect()
    assert [(r["id"], json.loads(r["document"])["big"]) for r in rows] == [(3, 2**60 + 1)]
    assert table.read(spark).filter("deleted and document is not null").isEmpty()
