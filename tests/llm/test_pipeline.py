"""The corpus pipeline on a small table, copies, toxic texts, benchmark passages and odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, sentence


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, odd_docs, scratch):
    rng = random.Random(8)
    item = sentence(rng, 25)
    clean = [(1_000 + i, sentence(rng, 80), "en", "s1", 1, None, None, None) for i in range(60)]
    # Made up for the test: one word marks toxic texts.
    toxic = [(2_000 + i, sentence(rng, 40) + " vile" * 6, "en", "s1", 1, None, None, None) for i in range(60)]
    leaks = [(3_000 + i, f"{sentence(rng, 40)} {item} {sentence(rng, 40)}", "en", "s2", 1, None, None, None) for i in range(5)]
    copies = [(4_000 + i, clean[0][1], "en", "s2", 1, None, None, None) for i in range(5)]
    spark.createDataFrame(clean + toxic + leaks + copies, SCHEMA).union(odd_docs).write.parquet(f"{scratch}/documents.parquet")
    labels = [(row[0], 1, int(row in toxic)) for row in (clean + toxic)[::2]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{scratch}/benchmark.parquet")

    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = {row["doc_id"] for row in docs.select("doc_id").collect()}
    after_toxicity, after_copies, after_leaks = kept.values()
    assert not after_toxicity & {row[0] for row in toxic} and {row[0] for row in clean + leaks + copies} <= after_toxicity
    assert after_copies & {row[0] for row in [clean[0], *copies]} == {clean[0][0]} and {row[0] for row in clean} <= after_copies
    assert after_copies - after_leaks == {row[0] for row in leaks}

    shards = corpus_pipeline.run(spark, scratch).collect()
    assert {row["doc_id"] for row in shards} <= after_leaks
    assert len(shards) > 0
