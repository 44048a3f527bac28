"""Corpus jobs over a folder of tables: each takes (spark, tables folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.llm import bpe, decontamination, html_text, language_model, mixing, near_duplicates, quality, ranked_search, sharding, token_store, toxicity
from murmur.session import scratch_path
from murmur.sources.tables import TableSet


def rate_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Rate every document and say whether to keep it."""
    t = TableSet(spark, tables)
    return quality.rate(t.read("documents"), quality.sample_trusted(t.read("labels")))


def assign_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts, each with the corpus's mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = TableSet(spark, tables).read("documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.interleave(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                            F.lit(None).cast("int").alias("grown_shard"), "source")


def mix_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix with source weights 3, 1, 2, ... takes."""
    mixed = mixing.mix(TableSet(spark, tables).read("documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def find_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the edits and the place."""
    t = TableSet(spark, tables)
    return decontamination.leaks(t.read("documents"), t.read("benchmark"))


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    found = near_duplicates.groups(TableSet(spark, tables).read("documents"))
    return found.select("doc_id", near_duplicates.to_hex(F.col("print")).alias("fingerprint"), "component_id")


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document; a third of all ids is held out from the training."""
    t = TableSet(spark, tables)
    fold = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    docs = t.read("documents")
    model = toxicity.train(docs, t.read("labels").filter(fold() != 1))
    scored = docs.select("doc_id", (fold() == 1).alias("held_out"), model.scores(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def store_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to a store, and tell from its files where each document stands."""
    path = scratch_path(spark, "token-store")
    token_store.write_store(TableSet(spark, tables).read("documents"), path, _tokenizer())
    return token_store.read_documents(spark.read.parquet(path))


def extract_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(TableSet(spark, tables).read("pages"))


def score_language(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of every document under a language model; a seventh of all ids is held out."""
    docs = TableSet(spark, tables).read("documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = language_model.learn(docs.filter(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                    F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")


def encode_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the text that comes back."""
    encoded = bpe.encode(TableSet(spark, tables).read("documents"), _tokenizer())
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2(bpe.decode(F.col("ids"), _tokenizer()), 256).alias("decoded_sha256"))


def rank_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    t = TableSet(spark, tables)
    return ranked_search.search(t.read("documents"), t.read("benchmark"))


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
