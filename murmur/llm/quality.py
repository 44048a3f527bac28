"""Quality rules: simple counts per document, and likeness to trusted text by hashed n-grams.

The likeness is a log-likelihood ratio between two multinomials over hashed words and word
pairs, one fitted on trusted documents and one on the whole corpus, divided by the number of
features. Text that reads like the trusted set scores above zero.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import sample, words

FEATURE_BITS = 14
#: Words in a window that counts as repeated text; two pairs and a word make one.
WINDOW = 5
SYMBOLS = r"[#*$%&|<>]"


def sample_trusted(labels: DataFrame, about: int = 20_000) -> DataFrame:
    """Ids of about ``about`` documents labelled as good, or of all if there are fewer, picked by a hash of the id."""
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return sample(good, about, "doc_id")


def rate(docs: DataFrame, trusted: DataFrame, threshold: float = -0.08) -> DataFrame:
    """Counts, likeness and verdict for every row of ``docs``.

    ``trusted`` holds the ids of trusted documents and is sent to every task, so it must be a bounded
    sample. A document is kept when the plain rules pass it and its mean log ratio reaches
    ``threshold``. Null and empty texts have no words and fail the plain rules. Repeated rows are
    rated alike. Other columns of ``docs`` are left out.
    """
    hashed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("words", words(F.col("text")))
    hashed = hashed.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = hashed.withColumn("pairs", _chain("hashes", "hashes", 1))
    ratios = _log_ratios(hashed, trusted)
    kept = ~F.col("base_failed") & (F.col("likeness") >= threshold)
    rated = _with_counts(hashed).withColumn("likeness", _likeness(ratios)).select(F.struct(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"), "likeness").alias("r"))
    # Filters on the result stop at this generator; below it they would repeat the whole computation.
    return rated.select(F.inline(F.array("r")))


def _chain(left: str, right: str, skip: int) -> Column:
    """A hash for each element of ``left`` with the element of ``right`` that stands ``skip`` places on."""
    n = F.greatest(F.size(right) - skip, F.lit(0))
    return F.zip_with(F.slice(left, 1, n), F.slice(right, skip + 1, n), lambda a, b: F.xxhash64(a, b))


def _slot(h: Column) -> Column:
    return F.shiftrightunsigned(h, 64 - FEATURE_BITS).cast("int")


def _log_ratios(hashed: DataFrame, trusted: DataFrame) -> Column:
    """The log ratio of each feature as one array, counted over all documents.

    The trusted counts are smoothed towards the corpus, so with few or no trusted documents the ratios are near zero.
    """
    marked = hashed.join(F.broadcast(trusted.withColumn("good", F.lit(1))), "doc_id", "left")
    seen = marked.select("good", F.explode(F.concat("hashes", "pairs")).alias("h"))
    counts = seen.groupBy(_slot(F.col("h")).alias("slot")).agg(F.count("*").alias("all"), F.count("good").alias("good"))
    # At most one row per slot reaches the driver; the ratios go back as one constant array.
    size = 1 << FEATURE_BITS
    totals = [(0, 0)] * size
    for row in counts.collect():
        totals[row["slot"]] = (row["good"], row["all"])
    good, every = (sum(column) for column in zip(*totals))
    shares = ((g, (n + 1) / (every + size)) for g, n in totals)
    ratios = (math.log((g / share + size) / (good + size)) for g, share in shares)
    return F.split(F.lit(" ".join(f"{r:.5f}" for r in ratios)), " ").cast("array<double>")


def _likeness(ratios: Column) -> Column:
    add = lambda total, h: total + F.get(ratios, _slot(h))
    total = F.aggregate("hashes", F.lit(0.0), add) + F.aggregate("pairs", F.lit(0.0), add)
    return total / F.greatest(2 * F.size("hashes") - 1, F.lit(1))


def _with_counts(hashed: DataFrame) -> DataFrame:
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x09-\x0D\x20]"))
    fours = hashed.withColumn("lines", lines).withColumn("fours", _chain("pairs", "pairs", 2))
    df = (fours.withColumn("windows", _chain("fours", "hashes", WINDOW - 1))
          .withColumn("n_words", F.size("words").cast("long"))
          .withColumn("word_chars", F.length(F.array_join("words", "")).cast("long"))
          .withColumn("n_symbols", (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long"))
          .withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")))
    # Most texts repeat no window; only the others are sorted to find which ones repeat.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("sorted", F.when(repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("sorted", lambda x, i: F.coalesce(x["h"] == F.get("sorted", i + 1)["h"], F.lit(False))
                     | ((i > 0) & F.coalesce(x["h"] == F.get("sorted", F.greatest(i - 1, F.lit(0)))["h"], F.lit(False))))
    df = df.withColumn("starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    covered = F.aggregate(F.transform("starts", lambda s, i: F.least(F.coalesce(F.get("starts", i + 1) - s, F.lit(WINDOW)), F.lit(WINDOW))),
                          F.lit(0), lambda total, n: total + n)
    df = df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long"))
    return df.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
