"""Reports, search, influence and trained models against plain Python over whole tables."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import itertools
import json
import math

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC, REPLAY_TOPIC
from murmur.operators import influence as ranking
from murmur.operators.influence import influence
from murmur.operators.versions import gain_since_seen
from murmur.plans import clustering, feed, reach, retweets, search, text, vectors
from tests import brute
from tests.test_joined_streams import parsed, written
from tests.test_tweet_store import store_by_hand


def log(tables) -> list[dict]:
    return pq.read_table(f"{tables}/feed_messages.parquet").to_pylist()


def sort_key(row):
    return tuple((x is not None, x if x is not None else 0) for x in row)


def test_retweet_gain(spark, tables):
    seen, want = collections.defaultdict(list), []
    live = [t for t in parsed(tables) if t["topic"] == LIVE_TOPIC and t["id"] is not None]
    for t in live:
        t["orig"], t["count"] = (t["rt_id"], t["rt_retweet_count"]) if t["is_retweet"] else (t["id"], 0)
        if t["count"] is not None and t["count"] >= 0:
            seen[t["orig"]].append((t["timestamp"], t["count"]))
    for snapshots in seen.values():
        snapshots.sort()
    for t in live:
        if t["is_retweet"] and t["orig"] is not None:
            at = bisect.bisect_left(seen[t["orig"]], (t["timestamp"], -1))
            before = seen[t["orig"]][at - 1] if at else (None, None)
            gain = None if None in (t["count"], before[1]) else t["count"] - before[1]
            want.append((t["partition"], t["offset"], t["orig"], t["count"], *before, gain))
    got = [tuple(x.astimezone(dt.timezone.utc) if isinstance(x, dt.datetime) else x for x in r) for r in retweets.retweet_gain(spark, tables).collect()]
    assert want and sorted(got, key=lambda r: r[:2]) == sorted(want, key=lambda r: r[:2])


def test_gain_looks_beyond_empty_spans(spark):
    at = lambda s: dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=s)
    versions = [(0, 0, 7, 0, at(0), False), (0, 1, 7, 4, at(5_000), True), (0, 2, 7, 9, at(5_000), True), (0, 3, 7, None, at(90_000), True)]
    frame = spark.createDataFrame(versions, "partition int, offset bigint, orig_id bigint, ret_count bigint, timestamp timestamp, is_retweet boolean")
    got = {r["offset"]: (r["previous_ret_count"], r["gain"]) for r in gain_since_seen(frame).collect()}
    assert got == {1: (0, 4), 2: (0, 9), 3: (9, None)}


def test_hashtag_reach(spark, tables, scratch):
    users = collections.defaultdict(set)
    for t in parsed(tables):
        if t["topic"] == LIVE_TOPIC and t["id"] is not None and t["user_id"] is not None:
            entities = json.loads(brute.decode(t["value"])).get("entities") or {}
            for tag in {h["text"].lower() for h in entities.get("hashtags") or [] if h.get("text")}:
                users[tag, int(t["timestamp"].timestamp()) // 3600].add(t["user_id"])
    got = {(r["hashtag"], r["hour"]): r["authors"] for r in reach.hashtag_reach(spark, tables, scratch).select(
        "hashtag", (F.unix_seconds("hour") / 3600).cast("int").alias("hour"), "authors").collect()}
    exact = {(tag, hour): len(set().union(*(users.get((tag, hour - i), ()) for i in range(24)))) for tag, hour in users}
    assert got.keys() == exact.keys() and all(abs(got[k] - exact[k]) <= 0.1 * exact[k] for k in exact)
    whole = {r["hashtag"]: r["authors"] for r in reach.authors_between(spark.read.parquet(scratch), dt.datetime(2026, 1, 1), dt.datetime(2027, 1, 1)).collect()}
    for tag in whole:
        n = len(set().union(*(users[t, h] for t, h in users if t == tag)))
        assert abs(whole[tag] - n) <= 0.1 * n


def test_missing_messages(spark, tables):
    count = collections.Counter()
    for m in log(tables):
        count[m["value"]] += {LIVE_TOPIC: 1, REPLAY_TOPIC: -1}.get(m["topic"], 0)
    want = {(v, REPLAY_TOPIC if n > 0 else LIVE_TOPIC, abs(n)) for v, n in count.items() if n}
    got = [(None if r[0] is None else bytes(r[0]), *r[1:]) for r in feed.missing_messages(spark, tables).collect()]
    assert len(got) == len(want) and set(got) == want
    con = duckdb.connect()
    con.execute(f"CREATE VIEW feed_messages AS SELECT * FROM '{tables}/feed_messages.parquet'")
    assert set(con.execute(feed.MISSING_MESSAGES_SQL).fetchall()) == want


def test_feed_quality_report(spark, tables):
    want = collections.defaultdict(collections.Counter)
    for m in log(tables):
        kind, _, obj = brute.classify(m["value"])
        lang = obj.get("lang") if kind == "kept" and isinstance(obj.get("lang"), str) else None
        parts = m["topic"], m["timestamp"].date(), lang
        for level in range(4):
            want[level, *parts[:level], *[None] * (3 - level)][kind] += 1
    got = {tuple(r)[:4]: tuple(r)[4:] for r in feed.feed_quality_report(spark, tables).collect()}
    assert got == {k: (sum(c.values()), c["kept"], c["control"], c["rejected"]) for k, c in want.items()}


def test_retweet_delay(spark, tables):
    delays = set()
    for t in parsed(tables):
        if t["topic"] == LIVE_TOPIC and t["is_retweet"] and t["id"] is not None:
            obj = json.loads(brute.decode(t["value"]))
            at, original = written(t["created_at"]), written(brute._str(obj["retweeted_status"].get("created_at")))
            if at and original:
                delays.add((t["id"], t["lang"], at, original))
    groups = collections.defaultdict(list)
    for _, lang, at, original in delays:
        groups[at.date(), lang].append((at - original).total_seconds())
    got = {(r["day"], r["lang"]): r for r in retweets.retweet_delay(spark, tables).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        assert got[key]["retweets"] == len(values)
        for name, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            value = got[key][name]
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * len(values) and sum(v <= value for v in values) >= (q - 0.01) * len(values)


def test_tweet_search(spark, tables):
    docs = {i: row[-1]["text"] for i, row in store_by_hand(log(tables)).items()
            if isinstance(row[-1].get("text"), str) and row[-1]["text"] and not isinstance(row[-1].get("retweeted_status"), dict)}
    words = {i: collections.Counter(brute.tokenize(t)) for i, t in docs.items()}
    want = []
    for number, query in enumerate(search.SEARCHES, 1):
        scores = collections.defaultdict(float)
        for token in set(brute.tokenize(query)):
            held = [i for i in words if token in words[i]]
            for i in held:
                scores[i] += words[i][token] * math.log((len(docs) + 1) / (len(held) + 1))
        best = sorted((-round(s, 6), i) for i, s in scores.items() if round(s, 6) > 0)[:10]
        want += [(number, rank, i, pytest.approx(-s, abs=2e-6), docs[i]) for rank, (s, i) in enumerate(best, 1)]
    assert want and sorted(map(tuple, search.tweet_search(spark, tables).collect())) == want


def test_influence(spark):
    """The scores solve the equations, also with authors who retweet nobody or themselves."""
    rng = np.random.default_rng(3)
    links = {(int(a), int(b)): int(w) for a, b, w in zip(rng.integers(0, 30, 60), rng.integers(0, 40, 60) ** 2 // 40, rng.integers(1, 5, 60))}
    links[3, 3] = 2
    authors = sorted(set(itertools.chain(*links)))
    place, n = {a: i for i, a in enumerate(authors)}, len(authors)
    step = np.zeros((n, n))
    for (a, b), w in links.items():
        step[place[b], place[a]] = w
    total = step.sum(axis=0)
    step = np.where(total > 0, step / np.where(total > 0, total, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = {r["author"]: r for r in influence(spark.createDataFrame([(*k, w) for k, w in links.items()], "source bigint, target bigint, weight bigint")).collect()}
    assert sorted(got) == authors
    for a in authors:
        assert got[a]["score"] == pytest.approx(exact[place[a]], rel=1e-3)
        assert got[a]["retweeters"] == sum(b == a for _, b in links)
    assert influence(spark.createDataFrame([], "source bigint, target bigint, weight bigint")).count() == 0


def test_influence_broadcasts_no_scores(spark, monkeypatch):
    plans, stored = [], ranking.stored
    monkeypatch.setattr(ranking, "stored", lambda df, name: plans.append((name, df._jdf.queryExecution().executedPlan().toString())) or stored(df, name))
    links = spark.createDataFrame([(1, 2, 1), (2, 3, 2), (3, 1, 1), (4, 1, 1)], "source bigint, target bigint, weight bigint")
    assert influence(links).count() == 4
    rounds = [plan for name, plan in plans if name == "scores"][1:]
    assert rounds and not any("Broadcast" in plan for plan in rounds)


def test_author_influence_reads_links(spark, odd):
    links = collections.defaultdict(set)
    for t in parsed(odd):
        status = json.loads(brute.decode(t["value"])).get("retweeted_status")
        target = brute._int((status.get("user") or {}).get("id")) if isinstance(status, dict) else None
        if None not in (t["id"], t["user_id"], target):
            links[t["user_id"], target].add(t["id"])
    got = retweets.author_influence(spark, odd).collect()
    assert {r["author"]: r["retweeters"] for r in got} == {a: sum(b == a for _, b in links) for a in set(itertools.chain(*links))}
    assert sum(r["score"] for r in got) == pytest.approx(1, rel=1e-3)


def test_word_vector_training(spark, odd, scratch):
    model = {r["word"]: np.array(r["vector"]) for r in vectors.word_vector_training(spark, odd, scratch).collect()}
    texts = [r["tokens"] for r in text.tokenized(spark, odd, LIVE_TOPIC).collect()]
    counts = collections.Counter(itertools.chain(*texts))
    assert model.keys() == {w for w, n in counts.items() if n >= 5}
    assert vectors.word_vector_load(spark, scratch).count() == len(model)
    holds = {w: {i for i, t in enumerate(texts) if w in t} for w in model}
    together, apart = [], []
    for a, b in itertools.combinations(sorted(model), 2):
        both = len(holds[a] & holds[b])
        if not both or 2 * both >= len(holds[a] | holds[b]):
            (together if both else apart).append(model[a] @ model[b] / np.linalg.norm(model[a]) / np.linalg.norm(model[b]))
    assert np.mean(together) > np.mean(apart) + 0.5


def test_cluster_centres(spark, sf01, scratch):
    got = clustering.cluster_centres(spark, sf01, f"{scratch}/centres").orderBy("cluster").collect()
    assert [r["cluster"] for r in got] == list(range(15)) and min(r["tweets"] for r in got) >= 1
    model = clustering.start_model(spark, f"{scratch}/centres")
    assert np.array_equal(model.centers, [r["centre"] for r in got])
    few = spark.createDataFrame([([0.0, 1.0],), ([0.0, 1.0],), ([2.0, 0.0],)], "vector array<double>")
    assert sorted(map(tuple, clustering.learn_centres(few).select("centre", "tweets").collect())) == [([0.0, 1.0], 2), ([2.0, 0.0], 1)]
