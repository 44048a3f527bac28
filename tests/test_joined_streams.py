"""Author sessions and matched retweets equal plain Python, whatever the micro-batches, and go on after a stop."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from murmur.config import LIVE_TOPIC
from murmur.streaming import matching, sessions
from tests import brute

DAY = dt.timedelta(hours=24)


def parsed(tables):
    """Kept tweets of the log with the message's place and time."""
    for m in pq.read_table(f"{tables}/feed_messages.parquet").to_pylist():
        kind, _, obj = brute.classify(m["value"])
        if kind == "kept":
            yield m | brute.tweet_fields(obj)


def written(text: str | None) -> dt.datetime | None:
    try:
        return dt.datetime.strptime((text or "")[4:], "%b %d %H:%M:%S %z %Y")
    except ValueError:
        return None


def sessions_by_hand(tables) -> list[tuple]:
    tweets = collections.defaultdict(set)
    for t in parsed(tables):
        at = written(t["created_at"])
        if at and t["id"] is not None and t["user_id"] is not None and t["timestamp"] - at <= DAY:
            tweets[t["user_id"]].add((at, t["id"]))
    found = []
    for author, times in tweets.items():
        for at, _ in sorted(times):
            if found and found[-1][0] == author and at - found[-1][2] < dt.timedelta(minutes=30):
                found[-1][2:] = at, found[-1][3] + 1
            else:
                found.append([author, at, at, 1])
    return sorted(map(tuple, found))


def pairs_by_hand(tables) -> list[tuple]:
    live = [t for t in parsed(tables) if t["topic"] == LIVE_TOPIC and t["id"] is not None]
    originals = collections.defaultdict(list)
    for t in live:
        if not t["is_retweet"]:
            originals[t["id"]].append(t)
    return sorted((t["partition"], t["offset"], t["id"], o["partition"], o["offset"], o["id"], (t["timestamp"] - o["timestamp"]) // dt.timedelta(milliseconds=1))
                  for t in live if t["is_retweet"] for o in originals.get(t["rt_id"], ()) if dt.timedelta() <= t["timestamp"] - o["timestamp"] <= DAY)


def rows(df) -> list[tuple]:
    utc = lambda x: x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x
    return sorted(tuple(map(utc, r)) for r in df.collect())


@pytest.fixture()
def in_parts(odd, scratch):
    """The log in order of time, cut into four files: a folder with the first three, and a function that adds the last."""
    log = pq.read_table(f"{odd}/feed_messages.parquet").sort_by("timestamp")
    folder, step = f"{scratch}/feed_messages.parquet", -(-len(log) // 4)
    os.makedirs(folder)

    def add(i: int) -> None:
        pq.write_table(log.slice(i * step, step), f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_000_000 + i, 1_000_000 + i))

    for i in range(3):
        add(i)
    return odd, scratch, lambda: add(3)


@pytest.mark.parametrize("job, by_hand", [(sessions.author_sessions, sessions_by_hand), (matching.retweets_with_original, pairs_by_hand)])
def test_whole_log(spark, tables, job, by_hand):
    want = by_hand(tables)
    assert want and rows(job(spark, tables)) == want


def test_sessions_across_batches(spark, in_parts, scratch):
    tables, folder, add_last = in_parts
    job = sessions.SessionJob(f"{scratch}/job")
    stream = lambda: sessions.TableSet(spark, folder).feed_stream(max_files_per_trigger=1)
    sessions.run(job.start(stream(), f"{scratch}/ck"))
    add_last()
    sessions.run(job.start(stream(), f"{scratch}/ck"))
    assert rows(job.read(spark)) == sessions_by_hand(tables)
    late = [t for t in parsed(tables) if written(t["created_at"]) and None not in (t["id"], t["user_id"]) and t["timestamp"] - written(t["created_at"]) > DAY]
    assert rows(spark.read.parquet(job.late).drop("epoch")) == sorted((t["topic"], t["partition"], t["offset"]) for t in late)
    # Most sessions are closed, and a micro-batch that runs again changes nothing.
    assert job.state(spark).count() < spark.read.parquet(job.closed).count()
    job.process(spark.read.parquet(f"{folder}/feed_messages.parquet/part-3.parquet"), 3)
    assert rows(job.read(spark)) == sessions_by_hand(tables)


def test_matches_across_batches(spark, in_parts, scratch):
    tables, folder, add_last = in_parts
    stream = lambda: matching.TableSet(spark, folder).feed_stream(max_files_per_trigger=1).filter(f"topic = '{LIVE_TOPIC}'")
    matching.run(matching.start_matching(stream(), f"{scratch}/pairs", f"{scratch}/ck"))
    add_last()
    matching.run(matching.start_matching(stream(), f"{scratch}/pairs", f"{scratch}/ck"))
    assert rows(spark.read.parquet(f"{scratch}/pairs")) == pairs_by_hand(tables)
