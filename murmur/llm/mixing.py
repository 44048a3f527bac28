"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of documents in a seeded random order, repeated up to ``repeats``
times. A document leaves its queue at a virtual time: the words its source has sent by
then, divided by the source's target. Sorted by that time over all sources and cut where the
word budget is used up, every source has sent close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.ordering import bucket_count, bucket_totals, running_total
from murmur.llm.staging import staged
from murmur.llm.text import draw, n_words, source_key


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """Targets per source from ``(stratum, source_size)`` rows, of which there is one per source.

    The sources, by code point with null last, take the weights in turn and divide ``share``
    times all words among them. None gets more than ``repeats`` times its own words; what is
    over goes to the others by weight. Sorted by how soon they fill up, the first sources are
    full and the rest share what those leave, so running totals give the common level.
    """
    every = Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(every.orderBy("stratum")) - 1, F.lit(len(weights)))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", F.get(cycle, turn)).withColumn("most", F.col("source_size") * repeats)
    rows = rows.withColumn("full_at", F.col("most") / F.col("weight"))
    by_level = every.orderBy("full_at", "stratum")
    earlier, onward = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    rows = rows.withColumn("level", left / F.sum("weight").over(onward))
    # The first source that does not fill up sets the level of all others like it.
    common = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "stratum", "level"))).over(every)
    target = F.when(common.isNull(), F.col("most")).otherwise(F.least("most", F.col("weight") * common["level"]))
    return rows.select("stratum", "source_size", target.cast("double").alias("target"))


def _plan(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, repeats: int = 2,
          seed: int = 29) -> DataFrame:
    """Each row of ``docs`` as ``row``, with its size in words, its source's size and target, and its copies in the mix."""
    rows = docs.select(F.struct("*").alias("row"), n_words(F.col("text")).alias("size"), source_key(F.col("source")).alias("stratum"),
                       draw(seed, F.col("doc_id")).alias("draw"))
    queue = staged(rows.select("stratum", "draw", "size"), "mix-queue")
    buckets = bucket_count(queue.count())
    sizes = queue.groupBy("stratum").agg(F.sum("size").alias("source_size"))
    targets = staged(source_targets(sizes, weights, share, repeats), "mix-targets")

    sent = running_total(queue, bucket_totals(queue, ["stratum"], "draw", F.col("size"), buckets), ["stratum"], "draw",
                         ["draw"], F.col("size"), buckets, "sent")
    words_sent = F.col("sent") + F.col("pass") * F.col("source_size")
    finish = F.when(F.col("target") > 0, words_sent / F.col("target")).otherwise(0.0)
    departures = staged(
        sent.join(targets, "stratum").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", finish).select("stratum", "draw", "size", "pass", "finish",
                                             (F.col("finish") / (F.col("finish") + 1)).alias("along")), "mix-departures")
    budget = targets.agg(F.sum("target")).scalar()
    line = running_total(departures, bucket_totals(departures, [], "along", F.col("size"), buckets), [], "along",
                         ["finish", "stratum", "draw"], F.col("size"), buckets, "total")
    # Within a source documents leave in order, so its last departure before the cut tells all that were taken.
    last = (line.filter(F.col("total") <= budget).groupBy("stratum")
            .agg(F.max(F.struct("pass", "draw")).alias("last")))
    ends = staged(targets.join(last, "stratum", "left"), "mix-ends")
    copies = F.coalesce(F.col("last.pass") + (F.col("draw") <= F.col("last.draw")).cast("int"), F.lit(0))
    return rows.join(ends, "stratum").select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes it) to every row of ``docs``.

    ``size`` counts a document's words; a null text has none. The order within a source depends on
    the id and the seed, so rows that repeat an id are taken alike. Null sources form a source of
    their own, an empty table gives an empty result, and columns of the input with one of the
    added names are replaced. The options are those of ``_plan``.
    """
    added = ("size", "source_size", "target", "copies")
    return _plan(docs, **options).select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added)


def take(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    taken = _plan(docs, **options).filter("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
