"""Retweets joined to their original's own message while both stream in.

Messages come in order of time, but for small steps back, and a retweet matches originals up to a day older. So Spark
drops a retweet once the stream has passed its time, and an original a day later. A tweet that everybody
retweets would keep one task busy: retweets are dealt out over ``SALTS`` tasks, each with a copy of the originals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmur.config import LIVE_TOPIC
from murmur.operators import messages as M
from murmur.session import scratch_path
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options

SALTS = 8
DISORDER = "1 hour"


def match_originals(log: DataFrame, salts: int = SALTS) -> DataFrame:
    """A row for each retweet and message of its original, with the milliseconds between them. ``log`` may be a stream or a table."""
    tweets = M.parse_tweets(log, carry=("timestamp",)).filter("id is not null")
    if log.isStreaming:
        tweets = tweets.withWatermark("timestamp", DISORDER)
    originals = tweets.filter("not is_retweet").select(
        F.col("id").alias("orig_id"), F.col("partition").alias("orig_partition"), F.col("offset").alias("orig_offset"),
        F.col("timestamp").alias("orig_time"), F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("orig_salt"))
    retweets = tweets.filter("is_retweet and rt_id is not null").select(
        "partition", "offset", "id", "rt_id", "timestamp", F.pmod(F.hash("partition", "offset"), F.lit(salts)).alias("salt"))
    pairs = retweets.join(originals, F.expr(
        "rt_id = orig_id and salt = orig_salt and timestamp >= orig_time and timestamp <= orig_time + interval 24 hours"))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("orig_time")) / 1000)
    return pairs.select("partition", "offset", "id", "orig_partition", "orig_offset", "orig_id", delay.alias("delay_ms"))


def start_matching(log: DataFrame, table: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    return (match_originals(log).writeStream.format("parquet").outputMode("append")
            .option("path", table).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, processing_time)).start())


def retweets_with_original(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Each retweet of the live topic with its original's message, where that came in the 24 hours before it.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    root = root or scratch_path(spark, "retweet-matches")
    live = TableSet(spark, tables).feed_stream().filter(F.col("topic") == LIVE_TOPIC)
    run(start_matching(live, f"{root}/pairs", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/pairs")
