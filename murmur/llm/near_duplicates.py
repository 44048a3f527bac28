"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles, so
similar texts get fingerprints that differ in few bits. Close fingerprints are found by the
pigeonhole principle: cut into ``distance + 2`` blocks, two fingerprints within ``distance``
bits agree in at least two blocks. Fingerprints that agree with another in two blocks go on to
the check of their distance.

That check does not compare all pairs, because a family of near copies may crowd one block.
Two fingerprints are within ``distance`` (an even number) bits exactly if some value lies
within half of it from both, so each goes to the values around it, and those that meet there are
linked. At most 65 fingerprints can meet at one value when the distance is 2.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.components import connected_components
from murmur.llm.staging import staged

BITS = 64
#: Shingles whose bits are counted in one numpy step.
CHUNK = 1 << 15


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text, lower-cased in A-Z, as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    stops = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    ones, n = np.zeros(BITS, np.int64), len(stops)
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts[at:at + CHUNK], stops[at:at + CHUNK])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle) for t in texts], pa.int64())

    return of_batch(text)


def _block_pairs(distance: int) -> Column:
    """What a fingerprint holds in each two of its ``distance + 2`` blocks."""
    n = distance + 2
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << j) - (1 << i) for i, j in zip(cuts, cuts[1:])]
    masks = np.array([a | b for a, b in combinations(blocks, 2)], np.uint64).view(np.int64).tolist()
    return F.array(*[F.struct(F.lit(k).alias("pair"), F.col("print").bitwiseAND(F.lit(mask)).alias("bits"))
                     for k, mask in enumerate(masks)])


def link(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints of ``prints(print)``, each there once, within ``distance`` bits."""
    if distance % 2:
        raise ValueError("the bit distance must be even")
    blocks = prints.select("print", F.explode(_block_pairs(distance)).alias("block"))
    shared = blocks.groupBy("block").agg(F.count("*").alias("n")).filter("n > 1").select("block")
    close = staged(blocks.join(shared.hint("merge"), "block").select("print").distinct(), "close-prints")
    flips = [sum(1 << bit for bit in bits) for r in range(distance // 2 + 1) for bits in combinations(range(BITS), r)]
    around = F.transform(F.lit(np.array(flips, np.uint64).view(np.int64).tolist()), lambda flip: F.col("print").bitwiseXOR(flip))
    met = (close.select("print", F.explode(around).alias("value")).groupBy("value")
           .agg(F.array_sort(F.collect_list("print")).alias("prints")).filter(F.size("prints") > 1))
    links = met.select(F.col("prints")[0].alias("a"), F.explode(F.slice("prints", 2, F.size("prints") - 1)).alias("b"))
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).distinct()


def groups(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``text_hash``, ``print``, ``root`` and ``component_id`` for every row of ``docs``.

    Rows whose fingerprints are linked, directly or through others, form one component, named by
    its smallest ``doc_id`` and, as ``root``, by its smallest fingerprint. Null and empty texts have fingerprint 0 and are linked like any
    other. A component whose ids are all null has a null ``component_id``. Repeated rows fall into
    one component. An empty table gives an empty result.
    """
    rows = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprints(F.col("text"), shingle).alias("print")),
                  "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    roots = connected_components(link(prints, distance)).withColumnRenamed("node", "print")
    rooted = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    # The smallest ids are found before rows are shuffled, so a component of any size keeps no task busy.
    ids = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(rooted.join(ids, "root").select("print", "root", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates: the one with the smallest id.

    Rows that repeat that id and its text are one document, of which one row stays. The columns stay as they are.
    """
    member = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    kept = (groups(docs, shingle, distance).groupBy("root").agg(F.min(member).alias("kept"))
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash")))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("kept_id")) & (F.col("row_hash") == F.col("kept_hash"))
    once = Window.partitionBy("row_id", "row_hash").orderBy(F.lit(0))
    return (rows.join(kept, same, "left_semi").withColumn("copy", F.row_number().over(once)).filter("copy = 1")
            .select("row.*"))


def to_hex(number: Column) -> Column:
    """A 64-bit number as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(number), 16, "0"))
