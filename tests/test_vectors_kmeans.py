"""Word vectors, document vectors and streaming k-means against hand cases and plain numpy."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.operators import blocks
from murmur.operators import embedding
from murmur.operators import kmeans as K
from murmur.operators import vectors as W
from murmur.plans import clustering as CL
from murmur.plans import sentiment as S
from murmur.plans import text as TX
from murmur.plans import vectors as PV
from tests import brute


def test_doc_vector_cases(spark):
    model = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([(0, ["aa", "aa", "bb"]), (1, ["aa", "zz"]), (2, ["zz"])], "k int, tokens array<string>")
    got = {r["k"]: (r["known_tokens"], r["vector"]) for r in W.doc_vectors(docs, ["k"], model, dim=2).collect()}
    assert got[0][0] == 3 and got[0][1] == pytest.approx([2 / 3, 1.0])
    assert got[1] == (1, [1.0, 0.0])
    assert got[2] == (0, [0.0, 0.0])


def plan_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_doc_vectors_are_summed_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(W, "in_blocks", lambda texts, key: blocks.in_blocks(texts, key, 2))
    model = spark.createDataFrame([("aa", [1.0, 0.0]), ("bb", [0.0, 3.0])], "word string, vector array<float>")
    docs = spark.createDataFrame([(i, ["aa", "bb", "zz"][:i % 4], i * 10) for i in range(20)] + [(None, ["bb"], 7)], "k int, tokens array<string>, c int")
    found = W.doc_vectors(docs, ["k"], model, dim=2, carry=["c"])
    # No vector is joined to a single token and summed from there.
    assert "FlatMapCoGroupsInArrow" in plan_of(found)
    means = [(0, [0.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.5]), (2, [0.5, 1.5])]
    want = {i: (i * 10, *means[i % 4]) for i in range(20)} | {None: (7, 1, [0.0, 3.0])}
    assert {r["k"]: (r["c"], r["known_tokens"], r["vector"]) for r in found.collect()} == want


def test_training_sums_in_blocks(spark, monkeypatch):
    texts = [[f"{i % 3}-{j}" for j in range(5) if j != i % 7] + [f"{i // 3 % 3}-0"] * (i % 4 == 0) for i in range(60)]
    tokens = spark.createDataFrame([(t,) for t in texts], "tokens array<string>")
    plans, stored = [], embedding.stored
    monkeypatch.setattr(embedding, "stored", lambda df, name: plans.append((name, plan_of(df))) or stored(df, name))
    learn = lambda: {r["word"]: np.array(r["vector"]) for r in embedding.train_word_vectors(tokens, dim=3, rounds=5).collect()}
    whole = learn()
    assert sum(name == "vectors" and "FlatMapCoGroupsInArrow" in plan for name, plan in plans) == 5
    monkeypatch.setattr(embedding, "in_blocks", lambda some, key: blocks.in_blocks(some, key, 4))
    parts = learn()
    words = sorted(whole)
    assert words == sorted(parts) == sorted({w for t in texts for w in t})
    # Against the leading singular vectors of the table of weighted counts.
    table = np.array([[t.count(w) for w in words] for t in texts], float)
    table /= np.sqrt(table.sum(0) * table.sum(1)[:, None])
    best = np.linalg.svd(table)[2][:3].T
    best /= np.linalg.norm(best, axis=1)[:, None]
    for found in (whole, parts):
        rows = np.array([found[w] for w in words])
        assert np.allclose(rows @ rows.T, best @ best.T, atol=1e-3)


def test_word_vector_checks(spark):
    rows = [("ok", [1.0, 2.0]), ("dup", [1.0, 1.0]), ("dup", [2.0, 2.0]), ("none", None), ("empty", []),
            ("short", [1.0]), ("nan", [float("nan"), 1.0]), ("inf", [float("inf"), 1.0])]
    valid, rejected = W.split_word_vectors(spark.createDataFrame(rows, "word string, vector array<float>"), dim=2)
    assert [r["word"] for r in valid.collect()] == ["ok"]
    reasons = sorted((r["word"], r["reason"]) for r in rejected.collect())
    assert reasons == [("dup", "repeated_word"), ("dup", "repeated_word"), ("empty", "wrong_length"),
                       ("inf", "non_finite"), ("nan", "non_finite"), ("none", "null_vector"),
                       ("short", "wrong_length")]


def _valid_model(path):
    rows = pq.read_table(f"{path}/word_vectors.parquet").to_pylist()
    counts = {}
    for r in rows:
        counts[r["word"]] = counts.get(r["word"], 0) + 1
    return {r["word"]: r["vector"] for r in rows
            if counts[r["word"]] == 1 and r["vector"] is not None and len(r["vector"]) == 100
            and all(x is not None and np.isfinite(x) for x in r["vector"])}


def test_word_vector_load_matches_python(spark, tables):
    want = _valid_model(tables)
    got = {r["word"]: r["vector"] for r in PV.word_vector_load(spark, tables).collect()}
    assert got.keys() == want.keys()


def test_doc_vectors_match_numpy(spark, tables):
    model = _valid_model(tables)
    tokens = {(r["topic"], r["partition"], r["offset"]): r["tokens"] for r in TX.nonempty_tokens(spark, tables).collect()}
    got = {(r["topic"], r["partition"], r["offset"]): r for r in PV.doc_vectors(spark, tables).collect()}
    assert got.keys() == tokens.keys()
    for k, toks in tokens.items():
        known, vec = brute.doc_vector(toks, model)
        assert got[k]["known_tokens"] == known
        assert np.allclose(got[k]["vector"], vec, rtol=1e-12, atol=1e-12)


def test_seeded_centres():
    m = K.initial_model()
    assert m.centers.shape == (15, 100)
    assert np.allclose(m.centers[0, :3], [1.788628, 0.436510, 0.096497], atol=1e-6)
    assert (m.weights == 1.0).all()


def _points(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(rows)], "k int, vector array<double>")


def test_kmeans_update_cases(spark):
    start = K.Model(np.array([[0.0, 0.0], [10.0, 10.0]]), np.array([1.0, 1.0]))
    one, counts = K.update_batch(_points(spark, [[1, 1], [3, 1]]), start)
    assert np.allclose(one.centers, [[1.538462, 0.769231], [10, 10]], atol=1e-6)
    assert np.allclose(one.weights, [2.6, 0.6]) and list(counts) == [2, 0]
    two, _ = K.update_batch(_points(spark, [[9, 9]]), one)
    assert np.allclose(two.centers, [[1.538462, 0.769231], [9.264706, 9.264706]], atol=1e-6)
    assert np.allclose(two.weights, [1.56, 1.36])
    empty, _ = K.update_batch(_points(spark, []), start)
    assert np.allclose(empty.centers, start.centers) and np.allclose(empty.weights, [0.6, 0.6])
    dying = K.Model(np.array([[0.0, 0.0], [10.0, 10.0]]), np.array([1.0, 1e-9]))
    split, _ = K.update_batch(_points(spark, [[1, 1], [3, 1]]), dying)
    assert np.allclose(split.weights, [1.3, 1.3])
    assert np.allclose(split.centers[0], [1.538462, 0.769231], atol=1e-6)
    assert np.allclose(split.centers[1], split.centers[0], atol=1e-12)
    assert (split.centers[0] != split.centers[1]).all()


def test_nearest_ties_to_lowest_index(spark):
    pts = _points(spark, [[1, 0]])
    centers = np.array([[0.0, 0.0], [2.0, 0.0]])
    got = K.assign(pts, centers).first()
    assert (got["cluster"], got["distance"]) == (0, 1.0)
    lit = pts.select(K.nearest(F.col("vector"), K.centers_literal(centers)).alias("b")).first()["b"]
    assert (lit["cluster"], lit["distance"]) == (0, 1.0)


def test_daily_training_matches_numpy(spark, sf01):
    points = CL.live_points(spark, sf01).collect()
    by_day = {}
    for r in points:
        by_day.setdefault(r["batch_id"], []).append(np.asarray(r["vector"]))
    centers, weights = K.initial_model().centers, K.initial_model().weights
    want = {}
    for day in sorted(by_day):
        centers, weights, _ = brute.kmeans_batch(centers, weights, by_day[day])
        want[day] = (centers.copy(), weights.copy())
    got = {}
    for r in CL.kmeans_stream_model(spark, sf01).collect():
        got.setdefault(r["batch_id"], {})[r["cluster"]] = (r["center"], r["weight"])
    assert sorted(got) == sorted(want)
    for day, (c, w) in want.items():
        assert np.allclose([got[day][j][1] for j in range(15)], w, rtol=1e-9)
        assert np.allclose([got[day][j][0] for j in range(15)], c, rtol=1e-9, atol=1e-12)
    assigned = {(r["topic"], r["partition"], r["offset"]): r["cluster"]
                for r in CL.cluster_assignments(spark, sf01).collect()}
    for r in points:
        j, _ = brute.nearest(r["vector"], want[r["batch_id"]][0])
        assert assigned[(r["topic"], r["partition"], r["offset"])] == j


def test_assign_clusters_matches_numpy(spark, tables):
    centers = K.initial_model().centers
    pts = {(r["topic"], r["partition"], r["offset"]): r["vector"] for r in CL.live_points(spark, tables).collect()}
    for r in CL.assign_clusters(spark, tables).collect():
        j, d = brute.nearest(pts[(r["topic"], r["partition"], r["offset"])], centers)
        assert r["cluster"] == j and r["distance"] == pytest.approx(d, rel=1e-12)


def test_cluster_sentiment_sums(spark, sf01):
    rows = CL.cluster_sentiment(spark, sf01).collect()
    assigned = CL.assign_clusters(spark, sf01)
    assert sum(r["tweets"] for r in rows) == assigned.count()
    scores = {(r["topic"], r["partition"], r["offset"]): r for r in S.token_sentiment(spark, sf01).collect()}
    sums = Counter()
    for r in assigned.collect():
        for name in ("pos", "neg", "neu"):
            sums[r["cluster"], name] += scores[r["topic"], r["partition"], r["offset"]][name]
    for r in rows:
        for name in ("pos", "neg", "neu"):
            assert r[f"{name}_sum"] == pytest.approx(sums[r["cluster"], name])
    for r in rows:
        assert r["pos_mean"] == pytest.approx(r["pos_sum"] / r["tweets"])
    assert assigned.where(F.col("cluster").isNull()).count() == 0


def test_cluster_terms_match_python(spark, sf01):
    tokens = {(r["topic"], r["partition"], r["offset"]): r["tokens"] for r in TX.nonempty_tokens(spark, sf01).collect()}
    sizes, containing, occurrences = Counter(), Counter(), defaultdict(Counter)
    for r in CL.cluster_assignments(spark, sf01).collect():
        words = tokens[r["topic"], r["partition"], r["offset"]]
        sizes[r["batch_id"]] += 1
        containing.update((r["batch_id"], w) for w in set(words))
        occurrences[r["batch_id"], r["cluster"]].update(words)
    want = set()
    for (day, cluster), words in occurrences.items():
        scored = sorted((-round(n * math.log((sizes[day] + 1) / (containing[day, w] + 1)), 6), w) for w, n in words.items())
        want |= {(day, cluster, rank, w, words[w]) for rank, (_, w) in enumerate(scored[:10], 1)}
    got = CL.cluster_terms(spark, sf01).select("batch_id", "cluster", "rank", "token", "occurrences")
    assert {tuple(r) for r in got.collect()} == want
