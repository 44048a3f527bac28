"""Tweet text cleaning and tokenization over the usable texts of the message log.

Usable texts are the top-level ``text`` members of kept objects (both topics) that
are non-empty JSON strings; a text of blanks stays. Each step of the tokenizer is
available on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.functions import text as X
from murmur.operators.messages import MESSAGE_KEY
from murmur.plans.feed import usable_messages


def usable_text(spark: SparkSession, tables: str) -> DataFrame:
    return usable_messages(spark, tables)


def strip_non_ascii(spark: SparkSession, tables: str) -> DataFrame:
    return usable_messages(spark, tables).select(*MESSAGE_KEY, X.strip_non_ascii(F.col("text")).alias("clean"))


def strip_urls(spark: SparkSession, tables: str) -> DataFrame:
    return usable_messages(spark, tables).select(*MESSAGE_KEY, X.strip_urls(F.col("text")).alias("clean"))


def punctuation_to_space(spark: SparkSession, tables: str) -> DataFrame:
    return usable_messages(spark, tables).select(*MESSAGE_KEY, X.punctuation_to_space(F.col("text")).alias("clean"))


def lower_split(spark: SparkSession, tables: str) -> DataFrame:
    return usable_messages(spark, tables).select(*MESSAGE_KEY, X.lower_split(F.col("text")).alias("words"))


def drop_stop_words(spark: SparkSession, tables: str) -> DataFrame:
    words = X.lower_split(F.col("text"))
    return usable_messages(spark, tables).select(*MESSAGE_KEY, X.drop_stop_words(words).alias("kept_words"))


def tokenized(spark: SparkSession, tables: str, topic: str | None = None) -> DataFrame:
    """Key and tokens of every usable text (tokens may be empty)."""
    return usable_messages(spark, tables, topic).select(*MESSAGE_KEY, X.tokenize(F.col("text")).alias("tokens"))


def tokenize_tweets(spark: SparkSession, tables: str) -> DataFrame:
    return tokenized(spark, tables).select("*", F.size("tokens").cast("int").alias("n_tokens"))


def nonempty(tokens: DataFrame) -> DataFrame:
    return tokens.where(F.size("tokens") > 0)


def nonempty_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return nonempty(tokenized(spark, tables))


def join_tokens(spark: SparkSession, tables: str) -> DataFrame:
    return nonempty_tokens(spark, tables).select(*MESSAGE_KEY, X.join_tokens(F.col("tokens")).alias("joined"))
