"""Streams equal their batch form, across micro-batches, restarts and replayed batches."""

from __future__ import annotations

import collections
import json
import os
import shutil
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC
from murmur.plans import sentiment as S
from murmur.sources.tables import TableSet
from murmur.streaming import hashtags as H

PARTS = 4
LOOKUPS = ["word_vectors", "lexicon", "valence_shifters", "tweet_archive"]


def _copy_tables(src: str, dst: str, parts: int) -> None:
    """Lookup tables copied whole; the log split into ``parts`` files with increasing times."""
    for name in LOOKUPS:
        shutil.copy(f"{src}/{name}.parquet", f"{dst}/{name}.parquet")
    feed = pq.read_table(f"{src}/feed_messages.parquet")
    os.makedirs(f"{dst}/feed_messages.parquet")
    step = -(-feed.num_rows // PARTS)
    for i in range(parts):
        path = f"{dst}/feed_messages.parquet/part-{i}.parquet"
        pq.write_table(feed.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))


@pytest.fixture(scope="module")
def split_tables(sf01):
    """sf0.01 with the log in four files (for batch comparisons) and a copy holding three of them."""
    root = tempfile.mkdtemp(prefix="murmur-stream-")
    full, partial = f"{root}/full", f"{root}/partial"
    os.makedirs(full)
    os.makedirs(partial)
    _copy_tables(sf01, full, PARTS)
    _copy_tables(sf01, partial, PARTS - 1)
    return full, partial


def _add_last_part(full: str, partial: str) -> None:
    name = f"part-{PARTS - 1}.parquet"
    shutil.copy(f"{full}/feed_messages.parquet/{name}", f"{partial}/feed_messages.parquet/{name}")
    os.utime(f"{partial}/feed_messages.parquet/{name}", (2_000_000, 2_000_000))


def _bag(rows):
    return sorted(tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r) for r in rows)


def _live(tables):
    return lambda spark: TableSet(spark, tables).feed_stream(max_files_per_trigger=1).where(F.col("topic") == LIVE_TOPIC)


def _same(got, want):
    """Equal rows whatever their order; decimals may differ in the last places."""
    got, want = _bag(got.collect()), _bag(want.collect())
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert len(a) == len(b)
        assert all(x == (pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(y, float) else y) for x, y in zip(a, b)), (a, b)


def test_hashtag_counts_match_python(spark, tables, scratch):
    want = collections.Counter()
    for r in pq.read_table(f"{tables}/feed_messages.parquet").to_pylist():
        try:
            tweet = json.loads((r["value"] or b"").decode("utf-8", "replace"))
        except ValueError:
            continue
        if r["topic"] != LIVE_TOPIC or not isinstance(tweet, dict) or "limit" in tweet or not isinstance(tweet.get("text"), str):
            continue
        for tag in {h["text"].lower() for h in (tweet.get("entities") or {}).get("hashtags") or [] if h.get("text")}:
            want[int(r["timestamp"].timestamp() // 3600), tag] += 1
    got = H.hashtag_sentiment(spark, tables, scratch).selectExpr("unix_seconds(hour) div 3600", "hashtag", "tweets")
    assert {(hour, tag): n for hour, tag, n in got.collect()} == want
