"""Sentiment of each hashtag by the hour, kept up while the live topic streams in.

Each micro-batch stores the counts and score sums of its own messages, which add up whatever
the batch boundaries or the order of arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.config import LIVE_TOPIC
from murmur.functions import payload as P
from murmur.operators import messages as M
from murmur.operators.sentiment import score_sentiment
from murmur.session import scratch_path
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options, write_epoch

SCORES = ["pos", "neg", "neu"]
FIELDS = T.StructType([*P.TEXT_FIELDS.fields, T.StructField("entities", T.VariantType())])


def hashtags(entities: Column) -> Column:
    """The distinct lower-cased hashtags of a tweet's ``entities``; mistyped members give none."""
    found = F.try_variant_get(entities, "$.hashtags", "array<variant>")
    texts = F.transform(found, lambda h: F.lower(P.json_string(F.try_variant_get(h, "$.text", "variant"))))
    return F.array_distinct(F.filter(texts, lambda t: t != ""))


def hourly_sums(log: DataFrame, lexicon: DataFrame, shifters: DataFrame) -> DataFrame:
    """Per hour and hashtag of some log rows: the tweets and the sums of their scores."""
    obj = F.col("obj")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3600)
    tweets = M.kept_objects(log, fields=FIELDS).select(
        *M.MESSAGE_KEY, hour.alias("hour"), P.json_string(obj["text"]).alias("text"), hashtags(obj["entities"]).alias("tags"))
    tagged = tweets.where(F.col("text").isNotNull() & (F.size("tags") > 0))
    scored = score_sentiment(tagged, "text", M.MESSAGE_KEY, lexicon, shifters, carry=["hour", "tags"])
    return (scored.select("hour", *SCORES, F.explode("tags").alias("hashtag")).groupBy("hour", "hashtag")
            .agg(F.count("*").alias("tweets"), *[F.sum(s).alias(s) for s in SCORES]))


def start_hashtag_stream(log: DataFrame, table: str, checkpoint: str, lexicon: DataFrame, shifters: DataFrame,
                         available_now: bool = True, processing_time: str | None = None):
    return (log.writeStream.foreachBatch(lambda df, eid: write_epoch(hourly_sums(df, lexicon, shifters), table, eid))
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now, processing_time)).start())


def hashtag_sentiment(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Tweets and mean scores per UTC hour and hashtag of the live topic.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    root = root or scratch_path(spark, "hashtags")
    t = TableSet(spark, tables)
    live = t.feed_stream().where(F.col("topic") == LIVE_TOPIC)
    run(start_hashtag_stream(live, f"{root}/sums", f"{root}/checkpoint", t.lexicon(), t.shifters()))
    total = spark.read.parquet(f"{root}/sums").groupBy("hour", "hashtag").agg(
        F.sum("tweets").alias("tweets"), *[F.sum(s).alias(s) for s in SCORES])
    return total.select("hour", "hashtag", "tweets", *[(F.col(s) / F.col("tweets")).alias(f"{s}_mean") for s in SCORES])
