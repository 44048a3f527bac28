"""Influence of authors: PageRank over who retweets whom."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.session import stored

DAMPING = 0.85
#: How far a score may be from the exact solution, as a share of it.
TOLERANCE = 0.001


def influence(links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """``author, score, retweeters`` for every end of ``links(source, target, weight)``, where each pair stands once.

    An author passes the share ``damping`` of the own score on along the links, by weight. The rest, and what authors without
    links would pass on, is spread evenly. Scores add up to 1. The shares received are summed before they are shuffled, so a famous
    author keeps no task busy. The rounds end when the scores are within ``tolerance`` of the solution.
    """
    total = links.groupBy("source").agg(F.sum("weight").alias("total"))
    shares = stored(links.join(total, "source").select("source", "target", (F.col("weight") / F.col("total")).alias("share")), "links")
    ends = shares.select(F.col("source").alias("author"), F.lit(1).alias("links"), F.lit(0).alias("by")).unionByName(
        shares.select(F.col("target").alias("author"), F.lit(0).alias("links"), F.lit(1).alias("by")))
    authors = stored(ends.groupBy("author").agg(F.sum("by").alias("retweeters"), (F.sum("links") == 0).alias("silent")), "authors")
    n = authors.count()
    scores = stored(authors.select("author", "retweeters", "silent", F.lit(1.0 / max(n, 1)).alias("score"), F.lit(1.0).alias("moved")), "scores")
    while n:
        state = scores.agg(F.sum(F.when(F.col("silent"), F.col("score")).otherwise(0.0)), F.max("moved")).first()
        # What is still missing of the solution is at most this multiple of the last move.
        if state[1] * damping / (1 - damping) < tolerance:
            break
        # Merge joins, since every broadcast table would pass through the driver, two a round.
        received = shares.join(scores.hint("merge"), F.col("source") == F.col("author")).groupBy("target").agg(F.sum(F.col("share") * F.col("score")).alias("received"))
        even = (1 - damping + damping * state[0]) / n
        score = F.lit(even) + damping * F.coalesce("received", F.lit(0.0))
        moved = F.abs(score - F.col("score")) / (F.lit((1 - damping) / n))
        scores = stored(scores.join(received.hint("merge"), F.col("author") == F.col("target"), "left").select(
            "author", "retweeters", "silent", score.alias("score"), moved.alias("moved")), "scores")
    return scores.select("author", "score", F.col("retweeters").cast("bigint").alias("retweeters"))
