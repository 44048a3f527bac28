"""A store that holds each tweet once and forgets those that were deleted.

Messages are resent, so a tweet may arrive several times; its newest message counts. A delete notice removes
a tweet for good, also if a copy of the tweet comes later. Of a deleted tweet only the id stays, so that it is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions import payload as P
from murmur.operators import messages as M
from murmur.session import scratch_path
from murmur.sources.tables import TableSet
from murmur.streaming.keyed_table import KeyedTable
from murmur.streaming.sinks import run, trigger_options

FIELDS = T.StructType([
    *[f for f in P.PAYLOAD_FIELDS.fields if f.name in ("limit", "id")],
    T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
])


def tweet_changes(log: DataFrame) -> DataFrame:
    """``id, deleted, sent, document``: a row for each tweet message and each delete notice of some log rows.

    ``sent`` tells the newest message of a tweet: by time, then topic, partition and offset.
    """
    obj = F.col("obj")
    deleted = obj["id"].isNull()
    sent = F.when(~deleted, F.struct("timestamp", "topic", "partition", "offset"))
    return M.kept_objects(log, fields=FIELDS).select(
        F.coalesce(obj["id"], obj["delete"]["status"]["id"]).alias("id"), deleted.alias("deleted"), sent.alias("sent"),
        F.when(~deleted, F.col("payload")).alias("document")).filter("id is not null")


def stored_tweets(root: str) -> KeyedTable:
    gone = F.max("deleted")
    newest = F.when(~gone, F.max_by("document", "sent"))
    return KeyedTable(root, "id", [gone.alias("deleted"), F.max("sent").alias("sent"), newest.alias("document")])


def start_tweet_store(log: DataFrame, table: KeyedTable, checkpoint: str,
                      available_now: bool = True, processing_time: str | None = None):
    return (log.writeStream.foreachBatch(lambda batch, epoch: table.merge(tweet_changes(batch), epoch))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, processing_time)).start())


def read_tweets(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """``id, topic, partition, offset, document`` of every tweet that has not been deleted."""
    return table.read(spark).filter("not deleted").select("id", "sent.topic", "sent.partition", "sent.offset", "document")


def tweet_store(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Keep the store up over both topics and return its tweets.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    root = root or scratch_path(spark, "tweet-store")
    table = stored_tweets(f"{root}/tweets")
    run(start_tweet_store(TableSet(spark, tables).feed_stream(), table, f"{root}/checkpoint"))
    return read_tweets(spark, table)
