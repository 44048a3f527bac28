"""Tweet versions and the latest snapshot of each tweet.

A *version* is what one stored tweet says about a tweet: an original speaks for
itself with a retweet count of 0, a retweet speaks for the tweet it embeds with that
tweet's counts as of the retweet. The *latest snapshot* of a tweet is its version
with the highest retweet count (not the newest date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_COLUMNS = ["id", "orig_id", "ret_count", "favorite_count", "created_at", "is_retweet"]
LATEST_COLUMNS = ["orig_id", "latest_ret_count", "max_id", "latest_date", "latest_fav_count"]


def tweets_only(parsed: DataFrame) -> DataFrame:
    """Kept objects with an integer top-level id."""
    return parsed.where(F.col("id").isNotNull())


def originals(tweets: DataFrame) -> DataFrame:
    return tweets.where(~F.col("is_retweet")).select("id", "favorite_count", "created_at")


def retweets(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("is_retweet")).select(
        "id", "created_at", "rt_id", "rt_retweet_count", "rt_favorite_count")


def original_versions(tweets: DataFrame) -> DataFrame:
    return to_versions(tweets.where(~F.col("is_retweet")))


def retweet_versions(tweets: DataFrame) -> DataFrame:
    return to_versions(tweets.where(F.col("is_retweet")))


def to_versions(tweets: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Originals and retweets as version rows, with ``carry``, in one projection (one scan, no union)."""
    rt = F.col("is_retweet")
    return tweets.select(
        *carry,
        F.col("id"),
        F.when(rt, F.col("rt_id")).otherwise(F.col("id")).alias("orig_id"),
        F.when(rt, F.col("rt_retweet_count")).otherwise(F.lit(0).cast("bigint")).alias("ret_count"),
        F.when(rt, F.col("rt_favorite_count")).otherwise(F.col("favorite_count")).alias("favorite_count"),
        F.col("created_at"),
        rt.alias("is_retweet"),
    )


def snapshot_order():
    """Winner order within a tweet: highest ret_count above -1, then the original, then the lowest id.

    NULL for versions that cannot win (NULL or non-positive-enough counts), which
    ``max_by`` skips. ``~id`` orders ids descending without overflow.
    """
    return F.when(F.col("ret_count") > -1,
                  F.struct(F.col("ret_count"), ~F.col("is_retweet"), F.bitwise_not(F.col("id"))))


def snapshot_aggregate():
    """The winning version of a group, as one struct (NULL when no version qualifies)."""
    winner = F.struct(F.col("ret_count").alias("r"), F.col("id").alias("i"),
                      F.col("created_at").alias("d"), F.col("favorite_count").alias("f"))
    return F.max_by(winner, snapshot_order()).alias("w")


def snapshot_columns(w: str = "w"):
    return [
        F.coalesce(F.col(f"{w}.r"), F.lit(-1).cast("bigint")).alias("latest_ret_count"),
        F.coalesce(F.col(f"{w}.i"), F.lit(-1).cast("bigint")).alias("max_id"),
        F.coalesce(F.col(f"{w}.d"), F.lit("")).alias("latest_date"),
        F.col(f"{w}.f").alias("latest_fav_count"),
    ]


def latest_snapshot(versions: DataFrame) -> DataFrame:
    """One row per orig_id (NULL is one group), from a partial-then-final aggregate.

    ``max_by`` combines on the map side, so a viral tweet holding a large share of all
    versions is reduced to one row per task before the shuffle.
    """
    agg = versions.groupBy("orig_id").agg(snapshot_aggregate())
    return agg.select("orig_id", *snapshot_columns())


def daily_growth(versions: DataFrame) -> DataFrame:
    """Per tweet and ``day``: the day's highest retweet count and its change since the tweet's day before.

    Versions without a count of 0 or more do not count. The window sees one row a day and tweet.
    """
    daily = (versions.where(F.col("ret_count") > -1).groupBy("orig_id", "day")
             .agg(F.max("ret_count").alias("latest_ret_count")))
    earlier = F.lag("latest_ret_count").over(Window.partitionBy("orig_id").orderBy("day"))
    return daily.withColumn("growth", F.col("latest_ret_count") - earlier)


def top_versions(versions: DataFrame, by: str, k: int = 1) -> DataFrame:
    """The k version rows with the highest ``by`` (NULLs last), originals first, then lowest id."""
    return versions.orderBy(F.col(by).desc_nulls_last(), F.col("is_retweet").asc(),
                            F.col("id").asc()).limit(k)


def top_latest(latest: DataFrame, k: int = 10) -> DataFrame:
    """The k snapshots with the most retweets, ties to the lower orig_id, NULL orig_id last."""
    order = [F.col("latest_ret_count").desc(), F.col("orig_id").asc_nulls_last()]
    top = latest.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *LATEST_COLUMNS)


def gain_since_seen(versions: DataFrame, span_seconds: int = 600) -> DataFrame:
    """For each retweet among ``versions``: its tweet's newest earlier snapshot and the retweets gained since.

    A snapshot is a version with a count of 0 or more and its message's ``timestamp``. Of several at the same time the highest
    count holds. A tweet's versions are searched span by span of time, so a viral tweet spreads over many tasks. What
    was last seen before each span comes from a table with one row a span.
    """
    seen = F.when(F.col("ret_count") > -1, F.struct(F.col("timestamp").alias("at"), F.col("ret_count").alias("count")))
    spans = (versions.where(F.col("orig_id").isNotNull()).withColumn("_at", F.unix_micros("timestamp"))
             .withColumn("_span", F.floor(F.col("_at") / (span_seconds * 1_000_000))))
    before = Window.partitionBy("orig_id").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (spans.groupBy("orig_id", "_span").agg(F.max(seen).alias("_last"))
               .select("orig_id", "_span", F.max("_last").over(before).alias("_carried")))
    earlier = Window.partitionBy("orig_id", "_span").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = (spans.withColumn("_seen", F.max(seen).over(earlier)).where("is_retweet").join(carried, ["orig_id", "_span"])
             .withColumn("_seen", F.coalesce("_seen", "_carried")))
    return found.select("partition", "offset", "orig_id", "ret_count", F.col("_seen.at").alias("seen_before"),
                        F.col("_seen.count").alias("previous_ret_count"), (F.col("ret_count") - F.col("_seen.count")).alias("gain"))


def delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per ``day`` and ``lang``: how many ``delay`` there are, and the delays at 50, 90 and 99 % of them.

    A quantile is one of the delays, and its rank is off by no more than one in ``accuracy``.
    """
    at = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    found = delays.groupBy("day", "lang").agg(F.count("*").alias("retweets"), at.alias("q"))
    return found.select("day", "lang", "retweets", *[F.get("q", F.lit(i)).alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
