"""Word-vector model loading, token lookups and mean document vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.config import LIVE_TOPIC, VECTOR_DIM
from murmur.operators import vectors as W
from murmur.operators.embedding import train_word_vectors
from murmur.operators.messages import MESSAGE_KEY
from murmur.plans.text import nonempty, tokenized
from murmur.session import scratch_path
from murmur.sources.tables import TableSet

# Reference SQL (DuckDB): usable words occur once and have 100 finite values.
WORD_VECTOR_LOAD_SQL = """
SELECT word, vector FROM word_vectors
WHERE word IN (SELECT word FROM word_vectors GROUP BY word HAVING count(*) = 1)
  AND vector IS NOT NULL AND len(vector) = 100
  AND list_bool_and(list_transform(vector, lambda x: x IS NOT NULL AND isfinite(x)))
"""


def valid_vectors(spark: SparkSession, tables: str, dim: int = VECTOR_DIM) -> DataFrame:
    return W.split_word_vectors(TableSet(spark, tables).word_vectors(), dim)[0]


def word_vector_load(spark: SparkSession, tables: str, quarantine: str | None = None,
                     dim: int = VECTOR_DIM) -> DataFrame:
    """Usable model words; set-aside entries (word, vector length, reason) go to ``quarantine``."""
    valid, rejected = W.split_word_vectors(TableSet(spark, tables).word_vectors(), dim)
    rejected.write.mode("overwrite").parquet(quarantine or scratch_path(spark, "word-vector-quarantine"))
    return valid


def token_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """One row per token occurrence of every usable text, with its vector when the model has one."""
    return W.token_vectors(tokenized(spark, tables), MESSAGE_KEY, valid_vectors(spark, tables))


def doc_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Mean vector of the known token occurrences of each text with at least one token."""
    return W.doc_vectors(nonempty(tokenized(spark, tables)), MESSAGE_KEY, valid_vectors(spark, tables))


def word_vector_training(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Train word vectors on the live topic's texts and store them as ``word_vectors`` in the folder ``model``.

    ``word_vector_load`` and the clustering jobs read such a folder's table.
    """
    trained = train_word_vectors(tokenized(spark, tables, LIVE_TOPIC))
    folder = TableSet(spark, model or scratch_path(spark, "word-vector-model"))
    trained.write.mode("overwrite").parquet(folder.path("word_vectors"))
    return folder.word_vectors()
