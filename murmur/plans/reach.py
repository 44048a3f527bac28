"""How many different authors use each hashtag, over any range of hours.

Each hashtag and hour has one small summary of its authors, a HyperLogLog sketch. Sketches of several hours merge
into that of the whole range, in which an author counts once. So ranges are answered from the stored summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions import payload as P
from murmur.operators import messages as M
from murmur.plans.feed import live_feed
from murmur.session import scratch_path
from murmur.streaming.hashtags import hashtags

#: A sketch has 2 ** SKETCH_BITS cells. Its error is then about 1.2 %, and beyond 4 % once in a thousand estimates.
SKETCH_BITS = 13
HOUR = 3600
FIELDS = T.StructType([*[f for f in P.PAYLOAD_FIELDS.fields if f.name in ("limit", "id", "user")], T.StructField("entities", T.VariantType())])


def hourly_authors(log: DataFrame) -> DataFrame:
    """``hashtag, hour, authors``: the summary of the authors of each hashtag and UTC hour of some log rows."""
    obj = F.col("obj")
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / (HOUR * 1_000_000)) * HOUR)
    tweets = M.kept_objects(log, fields=FIELDS).where(obj["id"].isNotNull() & obj["user"]["id"].isNotNull()).select(
        F.explode(hashtags(obj["entities"])).alias("hashtag"), hour.alias("hour"), obj["user"]["id"].alias("author"))
    return tweets.groupBy("hashtag", "hour").agg(F.hll_sketch_agg("author", F.lit(SKETCH_BITS)).alias("authors"))


def authors_between(summaries: DataFrame, start, end) -> DataFrame:
    """``hashtag, authors``: about how many authors used each hashtag from the hour ``start`` up to and without ``end``."""
    chosen = summaries.where((F.col("hour") >= F.lit(start)) & (F.col("hour") < F.lit(end)))
    return chosen.groupBy("hashtag").agg(F.hll_sketch_estimate(F.hll_union_agg("authors")).cast("double").alias("authors"))


def rolling_reach(summaries: DataFrame, hours: int = 24) -> DataFrame:
    """``hashtag, hour, authors``: about how many authors used it in the ``hours`` that end with each of its hours."""
    last = Window.partitionBy("hashtag").orderBy(F.unix_seconds("hour")).rangeBetween(-(hours - 1) * HOUR, 0)
    merged = F.hll_union_agg("authors").over(last)
    return summaries.select("hashtag", "hour", merged.alias("merged")).select(
        "hashtag", "hour", F.hll_sketch_estimate("merged").cast("double").alias("authors"))


def hashtag_reach(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Store the live topic's summaries in the folder ``store``, and tell each hashtag's reach over the last 24 hours."""
    store = store or scratch_path(spark, "hashtag-authors")
    hourly_authors(live_feed(spark, tables)).write.mode("overwrite").parquet(store)
    return rolling_reach(spark.read.parquet(store))
