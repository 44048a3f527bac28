"""The filtering relay: live topic in, clean topic out, unusable messages quarantined.

Each micro-batch is classified once (kept, control, rejected) and written twice:
kept values, byte for byte and unkeyed, to the output topic; rejected messages with
their raw value and reason to the quarantine table. Control notices are dropped.
Offsets are checkpointed, so a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC
from murmur.operators import messages as M
from murmur.session import scratch_path
from murmur.sources import kafka
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options, write_epoch


def relay_batch(batch: DataFrame, epoch_id: int, out: str, quarantine: str,
                bootstrap_servers: str | None = None, out_topic: str | None = None) -> None:
    classified = (M.with_classification(batch)
                  .select("partition", "offset", "value", "class", "reason").persist())
    try:
        kept = M.kept_messages(classified).select("partition", "offset", "value")
        if bootstrap_servers:
            kafka.write_topic(kept.select("value"), bootstrap_servers, out_topic)
        else:
            write_epoch(kept, out, epoch_id)
        write_epoch(M.rejected_messages(classified).select("partition", "offset", "value", "reason"),
                    quarantine, epoch_id)
    finally:
        classified.unpersist()


def start_relay(source: DataFrame, out: str, quarantine: str, checkpoint: str,
                bootstrap_servers: str | None = None, out_topic: str | None = None,
                available_now: bool = True, processing_time: str | None = None):
    """Start the relay over a stream of log rows (a file stream or a Kafka stream)."""
    return (source.writeStream
            .foreachBatch(lambda df, eid: relay_batch(df, eid, out, quarantine, bootstrap_servers, out_topic))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, processing_time)).start())


def run_relay(spark: SparkSession, tables: str, root: str | None = None) -> str:
    """Relay the live topic of ``tables`` to completion; returns the folder holding out/ and quarantine/."""
    root = root or scratch_path(spark, "relay")
    source = TableSet(spark, tables).feed_stream().where(F.col("topic") == LIVE_TOPIC)
    run(start_relay(source, f"{root}/out", f"{root}/quarantine", f"{root}/checkpoint"))
    return root


def relay_output(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/out")


def feed_relay(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The relayed messages (partition and offset of origin, value bytes unchanged).

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    return relay_output(spark, run_relay(spark, tables, root)).select("partition", "offset", "value")


def relay_output_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the relay's output topic with a streaming count over it: one row, ``forwarded``."""
    root = run_relay(spark, tables)
    schema = relay_output(spark, root).schema
    counted = spark.readStream.schema(schema).parquet(f"{root}/out").groupBy().agg(
        F.count(F.lit(1)).alias("forwarded"))
    table = f"{root}/forwarded"

    def store(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(table)

    run(counted.writeStream.outputMode("complete").foreachBatch(store)
        .option("checkpointLocation", f"{root}/count-checkpoint").trigger(availableNow=True).start())
    return spark.read.parquet(table)
