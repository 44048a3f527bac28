"""Tweet versions, latest snapshots, capture-file lines and field paths."""

from __future__ import annotations

import collections

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from murmur.operators import versions as V
from murmur.plans import feed
from murmur.plans import retweets as R
from tests import brute

VERSION_SCHEMA = "id bigint, orig_id bigint, is_retweet boolean, ret_count bigint, favorite_count bigint, created_at string"


def test_snapshot_cases(spark):
    rows = [(1, 1, False, 0, 2, "d1"), (2, 1, True, 5, 10, "d2"), (3, 1, True, 5, 11, "d3"),
            (4, 1, True, 3, 12, "d4"), (5, 7, True, 0, 4, "d5"), (7, 7, False, 0, None, "d7"),
            (8, 90, True, 2, 1, "d8"), (9, 91, True, None, 3, "d9")]
    versions = spark.createDataFrame(rows, VERSION_SCHEMA)
    got = {r["orig_id"]: tuple(r)[1:] for r in V.latest_snapshot(versions).collect()}
    assert got == {1: (5, 2, "d2", 10), 7: (0, 7, "d7", None), 90: (2, 8, "d8", 1), 91: (-1, -1, "", None)}
    assert V.top_versions(versions, "ret_count").first()["id"] == 2
    assert V.top_versions(versions, "favorite_count").first()["id"] == 4
    top = V.top_latest(V.latest_snapshot(versions), 10).collect()
    assert [(r["rank"], r["orig_id"]) for r in top] == [(1, 1), (2, 90), (3, 7), (4, 91)]


def _duck(path):
    con = duckdb.connect()
    for t in ["feed_messages", "tweet_archive", "word_vectors"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def _norm(rows):
    return sorted((tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r) for r in rows),
                  key=lambda t: tuple((x is None, x) for x in t))


def test_report_tables_are_replaced_on_rerun(spark, sf001, scratch):
    first = R.build_report(spark, sf001, scratch)
    n = first["versions"].count()
    second = R.build_report(spark, sf001, scratch)
    assert second["versions"].count() == n
    assert second["latest"].count() == R.latest_snapshot(spark, sf001).count()


def _archive_rows(path):
    return pq.read_table(f"{path}/tweet_archive.parquet").to_pylist()


def _feed_tweets(path, topics):
    out = []
    for r in pq.read_table(f"{path}/feed_messages.parquet").to_pylist():
        cls, _, obj = brute.classify(r["value"])
        if cls == "kept" and r["topic"] in topics:
            f = brute.tweet_fields(obj)
            if f["id"] is not None:
                out.append(f)
    return out


def _python_latest(tweets):
    groups = collections.defaultdict(list)
    for t in tweets:
        if t["is_retweet"]:
            v = (t["id"], t["rt_id"], t["rt_retweet_count"], t["rt_favorite_count"], t["created_at"], True)
        else:
            v = (t["id"], t["id"], 0, t["favorite_count"], t["created_at"], False)
        groups[v[1]].append(v)
    out = {}
    for orig, vs in groups.items():
        ok = [v for v in vs if v[2] is not None and v[2] > -1]
        if not ok:
            out[orig] = (-1, -1, "", None)
            continue
        w = sorted(ok, key=lambda v: (-v[2], v[5], v[0]))[0]
        out[orig] = (w[2], w[0], w[4], w[3])
    return out


def test_all_sources_snapshot_matches_python(spark, tables):
    tweets = _feed_tweets(tables, {"tweet_feed", "tweet_feed_replay"})
    for r in _archive_rows(tables):
        kind, obj = brute.classify_line(r["value"])
        if kind == "tweet":
            tweets.append(brute.tweet_fields(obj))
    want = _python_latest(tweets)
    got = {r["orig_id"]: tuple(r)[1:] for r in R.retweet_report_all_sources(spark, tables).collect()}
    assert got == want


def test_feed_schema_paths_match_python(spark, tables):
    kinds = collections.defaultdict(set)
    objects = collections.Counter()
    for r in pq.read_table(f"{tables}/feed_messages.parquet").to_pylist():
        cls, _, obj = brute.classify(r["value"])
        if cls != "kept" or r["topic"] != "tweet_feed":
            continue
        paths = brute.json_paths(obj)
        for p, k in paths:
            kinds[p].add(k)
        for p in {p for p, _ in paths}:
            objects[p] += 1
    got = {r["path"]: (r["kinds"], r["objects"]) for r in feed.infer_feed_schema(spark, tables).collect()}
    assert got == {p: (sorted(kinds[p]), objects[p]) for p in kinds}


def test_daily_growth(spark):
    rows = [(1, 1, 5), (1, 1, 9), (1, 3, 7), (1, 4, None), (2, 2, -1), (2, 3, 0), (None, 1, 2), (None, 2, 4)]
    got = V.daily_growth(spark.createDataFrame(rows, "orig_id bigint, day int, ret_count bigint"))
    assert {tuple(r) for r in got.collect()} == {(1, 1, 9, None), (1, 3, 7, -2), (2, 3, 0, None), (None, 1, 2, None), (None, 2, 4, 2)}


def test_retweet_growth_peaks_at_the_latest_snapshot(spark, tables):
    peaks = {r[0]: r[1] for r in R.retweet_growth(spark, tables).groupBy("orig_id").agg(F.max("latest_ret_count")).collect()}
    latest = {r["orig_id"]: r["latest_ret_count"] for r in R.latest_snapshot(spark, tables).collect()}
    assert peaks == {k: n for k, n in latest.items() if n > -1}
