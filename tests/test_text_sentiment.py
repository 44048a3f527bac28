"""Tokenizer and lexicon sentiment: hand-worked cases and whole-table comparisons with plain Python."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from murmur.functions import text as X
from murmur.operators.sentiment import score_sentiment
from murmur.plans import sentiment as S
from murmur.plans import text as TX
from tests import brute

TOKEN_CASES = [
    ("RT @Bob: the GAME is great!!! https://t.co/Ab1", ["bob", "game", "great"]),
    ("café naïve 😀 ok", ["caf", "nave", "ok"]),
    ("see http://x.co/a#frag~end", ["see", "frag", "end"]),
    ("HTTP://X.CO/up", ["http", "co"]),
    ("http://t.co/a…more left", ["left"]),
    ("don't stop &amp; go_on", ["stop", "go"]),
    ("go go 42 x", ["go", "go", "42"]),
    ("not good", ["good"]),
    ("!!! a", []),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "k int, t string")
    got = {r["k"]: r["tokens"] for r in df.select("k", X.tokenize(F.col("t")).alias("tokens")).collect()}
    assert [got[i] for i in range(len(TOKEN_CASES))] == [toks for _, toks in TOKEN_CASES]


def test_cleaning_steps(spark):
    df = spark.createDataFrame([("Ab ć É!x\tY　z",)], "t string")
    r = df.select(X.strip_non_ascii(F.col("t")).alias("a"), X.punctuation_to_space(F.col("t")).alias("p"),
                  X.lower_split(F.col("t")).alias("w")).first()
    assert r["a"] == "Abc !x\tYz"
    assert r["p"] == "Ab ć É x\tY　z"
    assert r["w"] == ["ab ć", "É!x", "y　z"]


def _usable(path):
    out = {}
    for r in pq.read_table(f"{path}/feed_messages.parquet").to_pylist():
        cls, _, obj = brute.classify(r["value"])
        if cls == "kept" and isinstance(obj.get("text"), str) and obj["text"] != "":
            out[(r["topic"], r["partition"], r["offset"])] = obj["text"]
    return out


def test_tokenize_tweets_matches_python(spark, tables):
    expected = {k: brute.tokenize(t) for k, t in _usable(tables).items()}
    got = {(r["topic"], r["partition"], r["offset"]): r["tokens"] for r in TX.tokenize_tweets(spark, tables).collect()}
    assert got == expected
    joined = {(r["topic"], r["partition"], r["offset"]): r["joined"] for r in TX.join_tokens(spark, tables).collect()}
    assert joined == {k: " ".join(v) for k, v in expected.items() if v}


def _lookup_tables(path):
    lex = {r["word"]: r["valence"] for r in pq.read_table(f"{path}/lexicon.parquet").to_pylist()}
    shf = {r["word"]: (r["kind"], r["weight"]) for r in pq.read_table(f"{path}/valence_shifters.parquet").to_pylist()}
    return lex, shf


SENTIMENT_CASES = [
    ("good game", (0.75, 0.0, 0.25)),
    ("very good", (0.767, 0.0, 0.233)),
    ("GOOD game", (0.789, 0.0, 0.211)),
    ("good game!!", (0.782, 0.0, 0.218)),
    ("good but bad", (0.258, 0.613, 0.129)),
    ("not good", (0.0, 0.713, 0.287)),
    ("good", (1.0, 0.0, 0.0)),
    ("", (0.0, 0.0, 0.0)),
]


def test_sentiment_cases(spark):
    lex = spark.createDataFrame([("good", 2.0), ("great", 3.0), ("love", 3.0), ("best", 3.0), ("bad", -2.5),
                                 ("hate", -3.0), ("terrible", -2.0), ("stupid", -2.5), ("idiot", -2.0)],
                                "word string, valence double")
    shf = spark.createDataFrame([("very", "booster", 0.293), ("not", "negator", -0.74)],
                                "word string, kind string, weight double")
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SENTIMENT_CASES)] + [(99, None)], "k int, t string")
    got = {r["k"]: (r["pos"], r["neg"], r["neu"]) for r in score_sentiment(df, "t", ["k"], lex, shf).collect()}
    for i, (_, want) in enumerate(SENTIMENT_CASES):
        assert got[i] == pytest.approx(want, abs=1e-12)
    assert got[99] == (None, None, None)
    tokenized = spark.createDataFrame([(0, "not good")], "k int, t string").select(
        "k", X.join_tokens(X.tokenize(F.col("t"))).alias("t"))
    assert score_sentiment(tokenized, "t", ["k"], lex, shf).first()["pos"] == 1.0


def test_sentiment_scores_match_python(spark, tables):
    lex, shf = _lookup_tables(tables)
    expected = {k: brute.sentiment(t, lex, shf) for k, t in _usable(tables).items()}
    got = {(r["topic"], r["partition"], r["offset"]): (r["pos"], r["neg"], r["neu"])
           for r in S.sentiment_scores(spark, tables).collect()}
    assert got.keys() == expected.keys()
    bad = [k for k in expected if got[k] != pytest.approx(expected[k], abs=1e-9)]
    assert not bad, [(k, got[k], expected[k]) for k in bad[:5]]


def test_token_sentiment_matches_python(spark, sf01):
    lex, shf = _lookup_tables(sf01)
    expected = {}
    for k, t in _usable(sf01).items():
        toks = brute.tokenize(t)
        if toks:
            expected[k] = brute.sentiment(" ".join(toks), lex, shf)
    got = {(r["topic"], r["partition"], r["offset"]): (r["pos"], r["neg"], r["neu"])
           for r in S.token_sentiment(spark, sf01).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=1e-9) for k in expected)


def test_enriched_documents_keep_every_member(spark, tables):
    feed = {(r["topic"], r["partition"], r["offset"]): r["value"]
            for r in pq.read_table(f"{tables}/feed_messages.parquet").to_pylist()}
    scores = {(r["topic"], r["partition"], r["offset"]): r for r in S.enrich_tweets(spark, tables).collect()}
    docs = S.enriched_documents(spark, tables).collect()
    assert len(docs) == len(scores)
    for r in docs:
        key = (r["topic"], r["partition"], r["offset"])
        original = brute.strict_json(brute.decode(feed[key]))
        doc = brute.strict_json(r["document"])
        s = scores[key]
        for name in S.SCORE_NAMES:
            assert doc.pop(name) == s[name]
            original.pop(name, None)
        assert doc == original


def test_enrich_tweets_null_text_keeps_row(spark):
    from murmur.operators import messages as M
    log = spark.createDataFrame(
        [("t", 0, 0, None, None, bytearray(b'{"id":5}')), ("t", 0, 1, None, None, bytearray(b'{"id":6,"text":""}'))],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary")
    lex = spark.createDataFrame([("good", 2.0)], "word string, valence double")
    shf = spark.createDataFrame([("not", "negator", -0.74)], "word string, kind string, weight double")
    kept = M.kept_messages(M.with_classification(log))
    got = {r["offset"]: r for r in S.enrich_messages(kept, lex, shf, M.MESSAGE_KEY).collect()}
    assert got[0]["positive_sentiment"] is None and got[0]["id"] == 5
    assert (got[1]["positive_sentiment"], got[1]["negative_sentiment"], got[1]["neutral_sentiment"]) == (0, 0, 0)


def test_words_in_both_sentiment_tables(spark):
    """A booster of the lexicon scores nothing and shifts nothing; a negator keeps its valence."""
    lexicon, shifters = {"good": 2.0, "really": 1.5, "not": -1.0}, {"really": ("booster", 0.293), "very": ("booster", 0.293), "not": ("negator", -0.74)}
    texts = ["really good", "very good", "not good", "really really"]
    got = S.score_sentiment(spark.createDataFrame(list(enumerate(texts)), "k int, text string"), "text", ["k"],
                            spark.createDataFrame(list(lexicon.items()), "word string, valence double"),
                            spark.createDataFrame([(w, *s) for w, s in shifters.items()], "word string, kind string, weight double"))
    assert {r["k"]: (r["pos"], r["neg"], r["neu"]) for r in got.collect()} == {i: brute.sentiment(t, lexicon, shifters) for i, t in enumerate(texts)}
    assert brute.sentiment("really good", lexicon, shifters) == (0.75, 0.0, 0.25)
