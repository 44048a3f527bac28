"""Sessions of each author's activity, from streams whose messages may come late, twice or out of order.

A tweet that comes half an hour or more after its author's last one opens a new session. A message that arrives more than a day
after its tweet was written is late: it is set aside and never counts.

Each micro-batch joins the tweets of sessions that are still open. A session is closed, and its state dropped,
once no message in time can change it any more. Tweets too old to be resent in time are kept as sums, one
row for each half hour and author, so neither the state nor a window grows with the messages of a busy author.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from murmur.functions.text import tweet_time
from murmur.operators import messages as M
from murmur.session import scratch_path
from murmur.sources.tables import TableSet
from murmur.streaming.sinks import run, trigger_options, write_epoch

GAP_SECONDS = 30 * 60
LATE_SECONDS = 24 * 3600
#: How far message times may run back within the stream before a session is closed too early.
DISORDER_SECONDS = 3600
#: Tweets of open sessions. ``id`` is null where ``tweets`` of them have been summed up; times are in seconds.
STATE = "author bigint, id bigint, first bigint, last bigint, tweets bigint, now bigint"


def written_tweets(log: DataFrame) -> DataFrame:
    """``author, id, written, sent`` with the message's place, for tweets of known author and time. Times are in seconds."""
    tweets = M.parse_tweets(log.select(*M.MESSAGE_KEY, "timestamp", "value"), carry=("timestamp",))
    return tweets.select(*M.MESSAGE_KEY, F.col("user_id").alias("author"), "id", F.unix_seconds(tweet_time(F.col("created_at"))).alias("written"),
                         (F.unix_micros("timestamp") / 1e6).alias("sent")).dropna(subset=["author", "id", "written"])


def sessions(state: DataFrame) -> DataFrame:
    """``author, session, slot, first, last, tweets``: the half hours of each author, numbered by session."""
    once = state.groupBy("author", "id", "first").agg(F.max("last").alias("last"), F.max("tweets").alias("tweets"))
    # Two tweets within one half hour of the clock always share a session.
    slots = once.groupBy("author", F.floor(F.col("first") / GAP_SECONDS).alias("slot")).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("tweets").alias("tweets"))
    order = Window.partitionBy("author").orderBy("slot")
    opens = F.coalesce((F.col("first") - F.lag("last").over(order) >= GAP_SECONDS).cast("int"), F.lit(0))
    return slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(order)).drop("opens")


class SessionJob:
    """The folders of one job: open state and closed sessions by micro-batch, and late messages."""

    def __init__(self, root: str):
        self.open, self.closed, self.late = (f"{root.rstrip('/')}/{name}" for name in ("open", "closed", "late"))

    def state(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The tweets of open sessions after the newest micro-batch, or after the newest ``before`` one."""
        try:
            stored = spark.read.parquet(self.open)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], STATE)
        stored = stored if before is None else stored.filter(F.col("epoch") < before)
        last = stored.agg(F.max("epoch")).first()[0]
        return stored.filter(F.col("epoch") == F.lit(last)).drop("epoch")

    def process(self, batch: DataFrame, epoch_id: int) -> None:
        spark, epoch = batch.sparkSession, int(epoch_id)
        tweets = written_tweets(batch).persist()
        try:
            late = F.col("sent") - F.col("written") > LATE_SECONDS
            write_epoch(tweets.filter(late).select(*M.MESSAGE_KEY), self.late, epoch)
            before = self.state(spark, epoch)
            new = tweets.filter(~late).select("author", "id", F.col("written").alias("first"), F.col("written").alias("last"),
                                              F.lit(1).cast("bigint").alias("tweets"))
            now = max(tweets.agg(F.max("sent")).first()[0] or 0, before.agg(F.max("now")).first()[0] or 0)
            state = before.drop("now").unionByName(new)
            write_epoch(*self._settle(state, int(now), epoch))
        finally:
            tweets.unpersist()

    def _settle(self, state: DataFrame, now: int, epoch: int) -> tuple[DataFrame, str, int]:
        """Store the sessions that are closed by ``now``; what is to be written of the others."""
        in_time = now - LATE_SECONDS - DISORDER_SECONDS  # the oldest tweet that may still come
        found = sessions(state).withColumn("end", F.max("last").over(Window.partitionBy("author", "session")))
        is_open = F.col("end") + GAP_SECONDS > in_time
        write_epoch(as_rows(found.filter(~is_open)), self.closed, epoch)
        slots = found.filter(is_open).select("author", "slot")
        slot = F.floor(F.col("first") / GAP_SECONDS)
        kept = state.withColumn("slot", slot).join(slots, ["author", "slot"], "left_semi")
        # A tweet that can still be resent keeps its id; older ones are summed up.
        fresh = kept.filter(F.col("first") >= in_time).select("author", "id", "first", "last", "tweets").distinct()
        old = kept.filter(F.col("first") < in_time).groupBy("author", "id", "first", "slot").agg(F.max("last").alias("last"), F.max("tweets").alias("tweets"))
        old = old.groupBy("author", "slot").agg(F.lit(None).cast("bigint").alias("id"), F.min("first").alias("first"),
                                                F.max("last").alias("last"), F.sum("tweets").alias("tweets")).drop("slot")
        return fresh.unionByName(old).withColumn("now", F.lit(now).cast("bigint")), self.open, epoch

    def start(self, log: DataFrame, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
        return (log.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
                .trigger(**trigger_options(available_now, processing_time)).start())

    def read(self, spark: SparkSession) -> DataFrame:
        """``author, first_tweet, last_tweet, tweets`` of every session, those still open as they stand."""
        return spark.read.parquet(self.closed).drop("epoch").unionByName(as_rows(sessions(self.state(spark))))


def as_rows(slots: DataFrame) -> DataFrame:
    found = slots.groupBy("author", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("tweets").alias("tweets"))
    return found.select("author", F.timestamp_seconds("first").alias("first_tweet"), F.timestamp_seconds("last").alias("last_tweet"), "tweets")


def author_sessions(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """The sessions of all authors on both topics.

    A run with the ``root`` of an earlier one goes on where that one stopped.
    """
    root = root or scratch_path(spark, "sessions")
    job = SessionJob(root)
    run(job.start(TableSet(spark, tables).feed_stream(), f"{root}/checkpoint"))
    return job.read(spark)
