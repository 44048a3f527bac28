"""Sentiment of tweets: raw text scores, enriched messages and documents, token scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC
from murmur.functions import json as J
from murmur.functions import payload as P
from murmur.functions import text as X
from murmur.operators import messages as M
from murmur.operators.sentiment import score_sentiment
from murmur.plans.feed import feed, usable_messages
from murmur.plans.text import nonempty, tokenized
from murmur.sources.tables import TableSet

SCORE_NAMES = ("positive_sentiment", "negative_sentiment", "neutral_sentiment")


def sentiment_scores(spark: SparkSession, tables: str) -> DataFrame:
    """pos, neg and neu of every usable text of the log (both topics)."""
    t = TableSet(spark, tables)
    return score_sentiment(usable_messages(spark, tables), "text", M.MESSAGE_KEY, t.lexicon(), t.shifters())


def enrich_messages(kept: DataFrame, lexicon: DataFrame, shifters: DataFrame,
                    key: list[str], with_document: bool = False) -> DataFrame:
    """Kept messages (with ``obj`` and ``payload``) with id, text and the three raw-text scores.

    With ``with_document`` the full JSON object is returned too, with the three score
    members set and every other member unchanged.
    """
    obj = F.col("obj")
    rows = kept.select(*key, obj["id"].alias("id"), P.json_string(obj["text"]).alias("text"),
                       *([F.col("payload"),
                          (obj["positive_sentiment"].isNotNull() | obj["negative_sentiment"].isNotNull()
                           | obj["neutral_sentiment"].isNotNull()).alias("_has_scores")]
                         if with_document else []))
    carry = ["id", "text"] + (["payload", "_has_scores"] if with_document else [])
    scored = score_sentiment(rows, "text", key, lexicon, shifters, carry=carry, names=SCORE_NAMES)
    if not with_document:
        return scored
    doc = J.set_members(F.col("payload"), {n: F.col(n) for n in SCORE_NAMES}, F.col("_has_scores"))
    return scored.select(*key, "id", "text", *SCORE_NAMES, doc.alias("document"))


def _live_kept(spark: SparkSession, tables: str) -> DataFrame:
    return M.kept_objects(feed(spark, tables).where(F.col("topic") == LIVE_TOPIC))


def enrich_tweets(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept live-topic message with id, text and the three scores of its raw text."""
    t = TableSet(spark, tables)
    return enrich_messages(_live_kept(spark, tables), t.lexicon(), t.shifters(), M.MESSAGE_KEY)


def enriched_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every kept live-topic message as its full JSON object with the three score members set."""
    t = TableSet(spark, tables)
    out = enrich_messages(_live_kept(spark, tables), t.lexicon(), t.shifters(), M.MESSAGE_KEY, True)
    return out.select(*M.MESSAGE_KEY, "document")


def token_scores(tokens: DataFrame, key: list[str], lexicon: DataFrame, shifters: DataFrame,
                 carry: list[str] | None = None) -> DataFrame:
    """Scores of the cleaned tokens joined by spaces, for rows with at least one token."""
    joined = nonempty(tokens).select(*key, *(carry or []), X.join_tokens(F.col("tokens")).alias("joined"))
    return score_sentiment(joined, "joined", key, lexicon, shifters, carry=carry)


def token_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """pos, neg and neu of each tweet's cleaned tokens rather than of its raw text."""
    t = TableSet(spark, tables)
    return token_scores(tokenized(spark, tables), M.MESSAGE_KEY, t.lexicon(), t.shifters())
