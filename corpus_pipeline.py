"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

``STAGES`` lists the steps. Each takes (spark, docs, tables folder) and returns what it keeps of ``docs``;
``run`` applies them one after another to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from murmur.llm.staging import staged
from murmur.sources.tables import TableSet


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the classifier, trained on the labelled ones, rejects."""
    return toxicity.drop_toxic(docs, TableSet(spark, tables).read("labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with near fingerprints."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return decontamination.drop_leaks(docs, TableSet(spark, tables).read("benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: not at all, once or twice."""
    return mixing.take(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the shard of each document and its place there."""
    return sharding.interleave(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    docs = TableSet(spark, tables).read("documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
