"""Payload decoding and message classification, by hand-written cases and against plain Python."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from murmur.operators import messages as M
from murmur.operators.json_paths import json_paths
from murmur.plans import feed
from tests import brute

ENVELOPE = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def _log(spark, values):
    rows = [("t", 0, i, None, None, None if v is None else bytearray(v.encode() if isinstance(v, str) else v))
            for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def test_control_filter_cases(spark):
    lines = ['{"limit":{"track":5}}', '{"limit":null}',
             '{"a":{"limit":1},"text":"limit"}', '{"Limit":1}', '{}',
             '{bad', '{"a":1', 'false', '["limit"]', '', '   ', '{"a":1}{"b":2}', '{"a":1} x',
             ' {"a":1}\n', None, b'{"text":"caf\xe9"}']  # the last one is Latin-1, made up for the test
    got = {r["offset"]: (r["class"], r["reason"]) for r in M.classify_messages(_log(spark, lines)).collect()}
    assert [got[i] for i in range(len(lines))] == [
        ("control", None), ("control", None),
        ("kept", None), ("kept", None), ("kept", None),
        ("rejected", "malformed"), ("rejected", "malformed"), ("rejected", "not_object"),
        ("rejected", "not_object"), ("rejected", "malformed"), ("rejected", "malformed"),
        ("rejected", "malformed"), ("rejected", "malformed"),
        ("kept", None), ("rejected", "null_value"), ("kept", None)]


def test_text_after_the_object_and_repeated_names(spark):
    lines = ['{"id":1}]', '{"id":1}] x', '{"id":1}],[{"b":2}', '{"limit":{"a":1,"a":2}}', '[{"a":1,"a":2}]', '1]', '{"a":1,"a":2}', '1,2']
    log = _log(spark, lines)
    got = [(r["class"], r["reason"]) for r in M.classify_messages(log).orderBy("offset").collect()]
    bad = ("rejected", "malformed")
    assert got == [bad, bad, bad, ("control", None), ("rejected", "not_object"), bad, ("kept", None), bad]
    is_json = [r["is_json"] for r in M.decode_payload(log).orderBy("offset").collect()]
    assert is_json == [False, False, False, True, True, False, True, False]
    paths = {r["path"]: (r["kinds"], r["objects"]) for r in json_paths(M.kept_objects(log), "payload").collect()}
    assert paths == {"a": (["integer"], 1)}


def test_kept_values_are_unchanged(spark):
    lines = [' {"id":1} ', '{"limit":1}', 'nope']
    kept, rejected = M.drop_control(_log(spark, lines))
    assert [bytes(r["value"]) for r in kept.collect()] == [b' {"id":1} ']
    assert {r["offset"]: r["reason"] for r in rejected.collect()} == {2: "malformed"}


def _feed_rows(path):
    return pq.read_table(f"{path}/feed_messages.parquet").to_pylist()


def test_classification_matches_python(spark, tables):
    expected = {}
    for r in _feed_rows(tables):
        cls, reason, _ = brute.classify(r["value"])
        expected[(r["topic"], r["partition"], r["offset"])] = (cls, reason)
    got = {(r["topic"], r["partition"], r["offset"]): (r["class"], r["reason"])
           for r in feed.classify_messages(spark, tables).collect()}
    assert got == expected


def test_quality_counts_add_up(spark, tables):
    for r in feed.feed_quality_counts(spark, tables).collect():
        assert r["kept"] + r["control"] + r["rejected"] == r["messages"]


def test_payload_decoding_matches_python(spark, tables):
    expected = {(r["topic"], r["partition"], r["offset"]): brute.decode(r["value"]) for r in _feed_rows(tables)}
    got = {(r["topic"], r["partition"], r["offset"]): r["payload"]
           for r in feed.message_payloads(spark, tables).collect()}
    assert got == expected


def test_parse_tweets_matches_python(spark, tables):
    expected = {}
    for r in _feed_rows(tables):
        cls, _, obj = brute.classify(r["value"])
        if cls == "kept":
            expected[(r["topic"], r["partition"], r["offset"])] = brute.tweet_fields(obj)
    got = {}
    for r in feed.parse_tweets(spark, tables).collect():
        d = r.asDict()
        got[(d.pop("topic"), d.pop("partition"), d.pop("offset"))] = d
    assert got == expected


def test_decode_payload_flags_json(spark, tables):
    expected = {}
    for r in _feed_rows(tables):
        text = brute.decode(r["value"])
        if text is None:
            expected[(r["topic"], r["partition"], r["offset"])] = None
            continue
        try:
            brute.strict_json(text)
            expected[(r["topic"], r["partition"], r["offset"])] = True
        except ValueError:
            expected[(r["topic"], r["partition"], r["offset"])] = False
    got = {(r["topic"], r["partition"], r["offset"]): r["is_json"]
           for r in feed.decode_payload(spark, tables).collect()}
    assert got == expected


def test_envelope_json_records(spark, sf01):
    rows = {(r["topic"], r["partition"], r["offset"]): r for r in _feed_rows(sf01)}
    for r in feed.envelope_json(spark, sf01).collect():
        rec = brute.strict_json(r["record"])
        assert list(rec) == ["key", "offset", "partition", "timestamp", "topic", "value"]
        src = rows[(r["topic"], r["partition"], r["offset"])]
        assert rec["key"] == (None if src["key"] is None else brute.decode(src["key"]))
        assert rec["timestamp"] == int(src["timestamp"].timestamp() * 1000)
        text = brute.decode(src["value"])
        if text is None:
            assert rec["value"] is None
        else:
            try:
                assert rec["value"] == brute.strict_json(text)
            except ValueError:
                assert rec["value"] == text


def test_tail_offsets_arithmetic(spark):
    rows = [("t", p, o, None, None, None) for p, offs in {0: range(5), 1: [0], 2: [0, 1, 9]}.items() for o in offs]
    log = spark.createDataFrame(rows, ENVELOPE)
    got = sorted((r["partition"], r["offset"]) for r in M.tail_partitions(log, 2).collect())
    assert got == [(0, 3), (0, 4), (1, 0), (2, 9)]
    assert M.tail_partitions(log, 0).count() == 0


def _duck(path):
    con = duckdb.connect()
    for t in ["feed_messages", "tweet_archive", "word_vectors"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}/{t}.parquet'")
    return con


def test_message_level_queries_match_sql(spark, tables):
    con = _duck(tables)
    for query, sql in [(feed.message_count, feed.MESSAGE_COUNT_SQL),
                       (feed.envelope_fields, feed.ENVELOPE_FIELDS_SQL),
                       (feed.tail_partitions, feed.TAIL_PARTITIONS_SQL)]:
        df = query(spark, tables)
        if "timestamp" in df.columns:
            df = df.withColumn("timestamp", F.unix_micros("timestamp"))
            sql = f"SELECT * REPLACE (epoch_us(\"timestamp\") AS \"timestamp\") FROM ({sql})"
        got = sorted(tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r) for r in df.collect())
        want = sorted(tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
                      for r in con.execute(sql).fetchall())
        assert got == want, query.__name__
