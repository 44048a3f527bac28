"""Shards that each hold every source in the proportions of the whole corpus.

Proportional stratified interleaving: the rows of each source are shuffled by a seeded
hash and ranked. A row's fractional rank, (rank - 1/2) / rows of its source, says how far
through its source it stands. Sorted by that number, any stretch of the corpus holds each
source in its overall proportion, so the order is cut into stretches of equal length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.ordering import bucket_count, bucket_totals, running_total
from murmur.llm.staging import staged
from murmur.llm.text import draw, source_key


def interleave(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2, ... in the shard) to every row of ``docs``.

    Row counts of any two shards differ by one at most, and so do, up to rounding, the
    counts of any source. The same rows and seed give the same shards again. Null sources
    form a source of their own. Repeated rows are dealt like any others. An empty table gives an
    empty result. Columns named ``shard`` or ``slot`` in the input are replaced.
    """
    docs = docs.drop("shard", "slot")
    rows = docs.select(F.struct("*").alias("row"), source_key(F.col("source")).alias("stratum"),
                       draw(seed, *_hashable(docs)).alias("draw"))
    keys = staged(rows.select("stratum", "draw"), "shard-keys")
    n_rows = keys.count()
    buckets, one = bucket_count(n_rows), F.lit(1)
    in_source = bucket_totals(keys, ["stratum"], "draw", one, buckets)

    def with_fraction(df: DataFrame) -> DataFrame:
        ranked = running_total(df, in_source, ["stratum"], "draw", ["draw"], one, buckets, "rank")
        return ranked.withColumn("fraction", (F.col("rank") - 0.5) / F.col("rank_total")).drop("rank", "rank_total")

    overall = staged(bucket_totals(with_fraction(keys), [], "fraction", one, buckets), "shard-offsets")
    placed = running_total(with_fraction(rows), overall, [], "fraction", ["fraction", "stratum"], one, buckets, "place")
    shard = F.expr(f"((place - 1) * {shards}) div {max(n_rows, 1)}")
    first = F.expr(f"(shard * {n_rows} + {shards - 1}) div {shards}")
    return (placed.withColumn("shard", shard).withColumn("slot", F.col("place") - 1 - first)
            .select("row.*", F.col("shard").cast("int").alias("shard"), "slot"))


def _hashable(df: DataFrame) -> list[Column]:
    return [F.col(f"`{name}`") for name, kind in df.dtypes if "map<" not in kind and "variant" not in kind]
