"""Search over the stored tweets: an index from words to tweets, and the best matches of each search.

The index lists the tweets of each word with how often it occurs there. It is sorted by word, so a search reads
the parts of the files that hold its words and no text. Texts are fetched for the tweets that are returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from murmur.functions import payload as P
from murmur.functions import text as X
from murmur.session import scratch_path
from murmur.streaming.tweet_store import tweet_store

SEARCHES = ("never absolutely perfect", "really wrong, really sick", "Love great happy smile!")
FIELDS = T.StructType([*[f for f in P.PAYLOAD_FIELDS.fields if f.name == "text"], T.StructField("retweeted_status", T.StructType([T.StructField("id", T.LongType())]))])


def build_index(tweets: DataFrame, index: str) -> None:
    """Write the texts of ``tweets(id, document)`` that are no retweets, and their words, to the folder ``index``."""
    spark = tweets.sparkSession
    parsed = tweets.select("id", P.parse_object(F.col("document"), FIELDS).alias("obj"))
    texts = parsed.select("id", P.json_string(F.col("obj.text")).alias("text"), F.col("obj.retweeted_status").isNotNull().alias("is_retweet"))
    texts = texts.where("text <> '' and not is_retweet").select("id", "text")
    texts.repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{index}/texts")
    words = spark.read.parquet(f"{index}/texts").select("id", F.explode(X.tokenize(F.col("text"))).alias("word"))
    counts = words.groupBy("word", "id").agg(F.count("*").alias("times"))
    # Frequent words spread over several files; within a file the words are in order.
    counts.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{index}/words")


def search(spark: SparkSession, index: str, searches: tuple[str, ...] = SEARCHES, k: int = 10) -> DataFrame:
    """``search, rank, id, score, text``: the ``k`` best tweets for each of ``searches``, numbered from 1.

    A word counts by how often the tweet holds it and by how few tweets do. Words that are repeated in a search count once.
    """
    asked = spark.createDataFrame(list(enumerate(searches, 1)), "search int, query string")
    asked = asked.select("search", F.explode(F.array_distinct(X.tokenize(F.col("query")))).alias("word"))
    wanted = sorted({row["word"] for row in asked.collect()})
    postings = spark.read.parquet(f"{index}/words").where(F.col("word").isin(wanted))
    n = spark.read.parquet(f"{index}/texts").count()  # from the files' footers
    holders = postings.groupBy("word").agg(F.count("*").alias("n"))
    weights = asked.join(holders, "word").select("search", "word", F.log((F.lit(n) + 1) / (F.col("n") + 1)).alias("weight"))
    scores = postings.join(F.broadcast(weights), "word").groupBy("search", "id").agg(F.round(F.sum(F.col("times") * F.col("weight")), 6).alias("score"))
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    best = [tuple(row) for row in scores.where("score > 0").withColumn("rank", place).where(F.col("rank") <= k)
            .select("search", "rank", "id", "score").collect()]  # k rows a search
    found = spark.createDataFrame(best, "search int, rank int, id bigint, score double")
    texts = spark.read.parquet(f"{index}/texts").where(F.col("id").isin(sorted({row[2] for row in best})))
    return texts.join(F.broadcast(found), "id").select("search", "rank", "id", "score", "text")


def tweet_search(spark: SparkSession, tables: str, index: str | None = None) -> DataFrame:
    """Index the tweets of the store and return the ten best matches of each default search."""
    index = index or scratch_path(spark, "tweet-index")
    build_index(tweet_store(spark, tables), index)
    return search(spark, index)
