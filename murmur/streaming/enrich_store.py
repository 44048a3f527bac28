"""Enrich and store: score each relayed tweet's raw text and append the enriched documents.

Reads the relay's output as a stream. Each micro-batch is scored (the lexicon scoring
needs a regroup by message, so it runs on the batch inside ``foreachBatch``) and
appended to the enriched table as its own ``epoch`` folder, so a replayed batch is
not stored twice. The stored document is the whole tweet object with the three score
members set; every other member is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from murmur.operators import messages as M
from murmur.plans.sentiment import SCORE_NAMES, enrich_messages
from murmur.sources.tables import TableSet
from murmur.streaming.relay import relay_output, run_relay
from murmur.streaming.sinks import run, trigger_options, write_epoch

KEY = ["partition", "offset"]


def enrich_batch(batch: DataFrame, epoch_id: int, table: str, lexicon: DataFrame, shifters: DataFrame) -> None:
    kept = M.kept_objects(batch)
    enriched = enrich_messages(kept, lexicon, shifters, KEY, with_document=True)
    write_epoch(enriched.select(*KEY, "id", "text", *SCORE_NAMES, "document"), table, epoch_id)


def start_enrich_store(source: DataFrame, table: str, checkpoint: str, lexicon: DataFrame,
                       shifters: DataFrame, available_now: bool = True, processing_time: str | None = None):
    return (source.writeStream
            .foreachBatch(lambda df, eid: enrich_batch(df, eid, table, lexicon, shifters))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, processing_time)).start())


def feed_enrich_store(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Relay the live topic, then enrich and store the relayed tweets; returns the stored table.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    t = TableSet(spark, tables)
    root = run_relay(spark, tables, root)
    source = spark.readStream.schema(relay_output(spark, root).schema).parquet(f"{root}/out")
    table = f"{root}/enriched"
    run(start_enrich_store(source, table, f"{root}/enrich-checkpoint", t.lexicon(), t.shifters()))
    return spark.read.parquet(table).select(*KEY, "id", "text", *SCORE_NAMES, "document")
