"""Retweet analytics: versions of each tweet, latest snapshots and the four report queries.

Stored tweets are the live topic's tweets (kept objects with an integer id). The
report builds two derived tables, ``versions`` and ``latest``, and answers:
  query 1   latest_date     the date of each tweet's latest snapshot
  query 2   latest_counts   the retweet and favourite counts of that snapshot
  query 3a  most_retweeted  the version row with the most retweets
  query 3b  most_favorited  the version row with the most favourites
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions import payload as P
from murmur.functions.text import tweet_time
from murmur.operators import messages as M
from murmur.operators import versions as V
from murmur.operators.influence import influence
from murmur.operators.kmeans import batch_of
from murmur.plans.archive import archive_tweets
from murmur.plans.feed import DECODED_FEED_SQL, kept_tweets, live_feed
from murmur.session import scratch_path
from murmur.sources.tables import TableSet

AUTHOR = T.StructField("user", T.StructType([T.StructField("id", T.LongType())]))
AUTHOR_FIELDS = T.StructType([
    *[f for f in P.PAYLOAD_FIELDS.fields if f.name in ("limit", "id")], AUTHOR, T.StructField("retweeted_status", T.StructType([AUTHOR]))])
DATED_FIELDS = T.StructType([
    *[f for f in P.PAYLOAD_FIELDS.fields if f.name in ("limit", "id", "lang", "created_at")],
    T.StructField("retweeted_status", T.StructType([T.StructField("created_at", T.VariantType())]))])

# Reference SQL (DuckDB, tables registered as views under their names).
VERSIONS_CTE_SQL = DECODED_FEED_SQL + """,
versions AS (
  SELECT id,
    CASE WHEN is_retweet THEN rt_id ELSE id END AS orig_id,
    CASE WHEN is_retweet THEN rt_retweet_count ELSE 0 END AS ret_count,
    CASE WHEN is_retweet THEN rt_favorite_count ELSE favorite_count END AS favorite_count,
    created_at, is_retweet
  FROM tweets WHERE topic = 'tweet_feed' AND id IS NOT NULL
),
winners AS (
  SELECT *, row_number() OVER (PARTITION BY orig_id ORDER BY ret_count DESC, is_retweet ASC, id ASC) AS rn
  FROM versions WHERE ret_count > -1
),
latest AS (
  SELECT g.orig_id, coalesce(w.ret_count, -1) AS latest_ret_count, coalesce(w.id, -1) AS max_id,
         coalesce(w.created_at, '') AS latest_date, w.favorite_count AS latest_fav_count
  FROM (SELECT DISTINCT orig_id FROM versions) g
  LEFT JOIN winners w ON g.orig_id IS NOT DISTINCT FROM w.orig_id AND w.rn = 1
)
"""

TWEET_VERSIONS_SQL = "WITH " + VERSIONS_CTE_SQL + "SELECT * FROM versions"
LATEST_SNAPSHOT_SQL = "WITH " + VERSIONS_CTE_SQL + "SELECT * FROM latest"
LATEST_DATE_SQL = "WITH " + VERSIONS_CTE_SQL + "SELECT orig_id, latest_date FROM latest"
LATEST_COUNTS_SQL = ("WITH " + VERSIONS_CTE_SQL
                     + "SELECT orig_id, latest_ret_count, latest_fav_count FROM latest")
MOST_RETWEETED_SQL = ("WITH " + VERSIONS_CTE_SQL
                      + "SELECT * FROM versions ORDER BY ret_count DESC NULLS LAST, is_retweet, id LIMIT 1")
MOST_FAVORITED_SQL = ("WITH " + VERSIONS_CTE_SQL
                      + "SELECT * FROM versions ORDER BY favorite_count DESC NULLS LAST, is_retweet, id LIMIT 1")
TOP_RETWEETED_ORIGINALS_SQL = ("WITH " + VERSIONS_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY latest_ret_count DESC, orig_id ASC NULLS LAST) AS INTEGER) AS rank, *
FROM latest ORDER BY latest_ret_count DESC, orig_id ASC NULLS LAST LIMIT 10
""")


def originals(spark: SparkSession, tables: str) -> DataFrame:
    """Live-topic tweets that embed no retweeted tweet: id, favorite_count, created_at."""
    return V.originals(kept_tweets(spark, tables))


def retweets(spark: SparkSession, tables: str) -> DataFrame:
    """Live-topic retweets with the id and counts of the tweet they embed."""
    return V.retweets(kept_tweets(spark, tables))


def original_versions(spark: SparkSession, tables: str) -> DataFrame:
    return V.original_versions(kept_tweets(spark, tables))


def retweet_versions(spark: SparkSession, tables: str) -> DataFrame:
    return V.retweet_versions(kept_tweets(spark, tables))


def tweet_versions(spark: SparkSession, tables: str) -> DataFrame:
    """One version row per live-topic tweet, repeats kept."""
    return V.to_versions(kept_tweets(spark, tables))


def latest_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """One row per orig_id: the version with the most retweets (ties: original, then lowest id)."""
    return V.latest_snapshot(tweet_versions(spark, tables))


def latest_date(spark: SparkSession, tables: str) -> DataFrame:
    """Query 1: the date of each tweet's latest snapshot ("" when no version qualifies)."""
    return latest_snapshot(spark, tables).select("orig_id", "latest_date")


def latest_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Query 2: the retweet and favourite counts of each tweet's latest snapshot."""
    return latest_snapshot(spark, tables).select("orig_id", "latest_ret_count", "latest_fav_count")


def most_retweeted(spark: SparkSession, tables: str) -> DataFrame:
    """Query 3a: the version row with the highest retweet count."""
    return V.top_versions(tweet_versions(spark, tables), "ret_count")


def most_favorited(spark: SparkSession, tables: str) -> DataFrame:
    """Query 3b: the version row with the highest favourite count."""
    return V.top_versions(tweet_versions(spark, tables), "favorite_count")


def top_retweeted_originals(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ten tweets whose latest snapshot has the most retweets, ranked from 1."""
    return V.top_latest(latest_snapshot(spark, tables), k)


def retweet_growth(spark: SparkSession, tables: str) -> DataFrame:
    """How the retweet count of each tweet grows over the UTC days of the live topic."""
    day = F.date_from_unix_date(batch_of(F.col("timestamp")).cast("int")).alias("day")
    tweets = M.kept_objects(live_feed(spark, tables)).select(day, *M.tweet_columns(F.col("obj")))
    return V.daily_growth(V.to_versions(V.tweets_only(tweets), ("day",)))


def retweet_gain(spark: SparkSession, tables: str) -> DataFrame:
    """How many retweets each live-topic retweet's tweet has gained since it was last seen."""
    carry = ("partition", "offset", "timestamp")
    tweets = M.kept_objects(live_feed(spark, tables)).select(*carry, *M.tweet_columns(F.col("obj")))
    return V.gain_since_seen(V.to_versions(V.tweets_only(tweets), carry))


def retweet_delay(spark: SparkSession, tables: str) -> DataFrame:
    """How many seconds after a tweet its retweets come, by the retweet's UTC day and language.

    Messages that repeat a retweet count once. Without a valid date on both sides there is no delay.
    """
    obj, original = F.col("obj"), F.col("obj")["retweeted_status"]
    dated = M.kept_objects(live_feed(spark, tables), fields=DATED_FIELDS).where(original.isNotNull() & obj["id"].isNotNull()).select(
        obj["id"].alias("id"), P.json_string(obj["lang"]).alias("lang"), tweet_time(P.json_string(obj["created_at"])).alias("written"),
        tweet_time(P.json_string(original["created_at"])).alias("original_written"))
    delay = F.unix_seconds("written") - F.unix_seconds("original_written")
    once = dated.dropna(subset=["written", "original_written"]).distinct()
    return V.delay_quantiles(once.select(F.to_date("written").alias("day"), "lang", delay.alias("delay")))


def author_influence(spark: SparkSession, tables: str) -> DataFrame:
    """Authors of both topics by the retweets they get, those of influential authors counting for more."""
    obj = F.col("obj")
    retweets = M.kept_objects(TableSet(spark, tables).feed(), fields=AUTHOR_FIELDS).select(
        obj["id"].alias("id"), obj["user"]["id"].alias("source"), obj["retweeted_status"]["user"]["id"].alias("target"))
    return influence(retweets.dropna().groupBy("source", "target").agg(F.countDistinct("id").alias("weight")))


def build_report(spark: SparkSession, tables: str, out: str | None = None) -> dict[str, DataFrame]:
    """Write ``versions`` and ``latest`` under ``out`` (replacing earlier runs) and answer the queries.

    Rerunning overwrites all tables instead of adding to them. The answers are computed from
    the stored tables and stored beside them.
    """
    out = (out or scratch_path(spark, "retweet-report")).rstrip("/")
    tweet_versions(spark, tables).write.mode("overwrite").parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    V.latest_snapshot(versions).write.mode("overwrite").parquet(f"{out}/latest")
    latest = spark.read.parquet(f"{out}/latest")
    answers = {
        "latest_date": latest.select("orig_id", "latest_date"),
        "latest_counts": latest.select("orig_id", "latest_ret_count", "latest_fav_count"),
        "most_retweeted": V.top_versions(versions, "ret_count"),
        "most_favorited": V.top_versions(versions, "favorite_count"),
    }
    for name, answer in answers.items():
        answer.write.mode("overwrite").parquet(f"{out}/{name}")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in answers}
    return {"versions": versions, "latest": latest, **stored}


def retweet_report(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Run the report and return the stored latest-snapshot table."""
    return build_report(spark, tables, out)["latest"]


def all_versions(spark: SparkSession, tables: str) -> DataFrame:
    """Versions from both topics of the log and from the capture files, repeats kept."""
    cols = ["id", "is_retweet", "rt_id", "rt_retweet_count", "rt_favorite_count", "favorite_count", "created_at"]
    feed_tweets = kept_tweets(spark, tables, topic=None).select(*cols)
    archived = archive_tweets(TableSet(spark, tables).archive()).select(*cols)
    return V.to_versions(feed_tweets.unionByName(archived))


def retweet_report_all_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Latest snapshot per tweet over the live topic, the replay topic and the archive together."""
    return V.latest_snapshot(all_versions(spark, tables))

