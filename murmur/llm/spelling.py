"""Words of a corpus that are one edit apart, each with the more common form it varies.

The vocabulary is an acceptor, an automaton that reads exactly its words. Composed with a transducer that
makes one edit, and with the acceptor again, it reads one word and writes another a letter away.

No task holds that machine whole. A word is cut into blocks, and the edit lies in one of them. Words that read
alike up to a block and after it meet in one partition: the state that the shared letters lead to is its initial
state. There the acceptor of what stands between, the gap, is built, minimised and composed. A partition with too
many words is cut again, each half of its gap becoming a block of its own, until none has too many or the gap is one letter.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.automata import add_words
from murmur.llm.staging import staged

#: Letters: those of ASCII and of the Latin-1 block.
LETTERS = "[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_LENGTH = 5
MIN_COUNT = 3
#: Words that one partition may hold, unless they differ in one letter alone.
PARTITION_WORDS = 20_000
PLACE = ["start", "stop", "short", "outside"]


def letter_runs(docs: DataFrame, *carry: str, min_length: int = MIN_LENGTH) -> DataFrame:
    """A row with ``word`` and the ``carry`` columns for each maximal run of ``min_length`` letters or more in ``docs(text)``.

    Of its letters only A to Z are put in lower case. A null text has no words.
    """
    run = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    # Plain lower-casing is much faster, and right where all letters are ASCII and so take one byte each.
    lower = F.when(F.octet_length("run") == F.length("run"), F.lower("run")).otherwise(F.translate("run", UPPER, LOWER))
    return docs.select(*carry, F.explode(run).alias("run")).select(*carry, lower.alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n``: the distinct words of ``words(word)`` that are long and frequent enough, and how often they occur."""
    return (words.filter(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
            .filter(F.col("n") >= min_count))


def variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of ``docs(text)``; see ``link_variants``."""
    return link_variants(vocabulary(letter_runs(docs)))


def link_variants(words: DataFrame, partition_words: int = PARTITION_WORDS) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every row of ``words(word, n)``, where a word stands once.

    Two words are near if they differ by one inserted, deleted or replaced code point. ``n_near`` counts a word's
    near words. ``form`` is the one of largest ``n`` (ties: the smallest in code-point order) if it
    is at least twice as frequent, else null. ``root`` is where the forms lead in the end: the word itself if it has none.
    Null and empty words are left out. An empty table gives an empty result.
    """
    words = staged(words.select("word", F.col("n").cast("long").alias("n")).filter("word <> ''"), "vocabulary")
    found = (_partitions(words, partition_words).mapInArrow(_compose, "word string, near bigint, best_n bigint, best string")
             .groupBy("word").agg(F.sum("near").alias("n_near"), F.max("best_n").alias("best_n"),
                                  F.min_by("best", F.struct(-F.col("best_n"), "best")).alias("best")))
    form = lambda column: F.when(F.col("best_n") >= 2 * F.col("n"), F.col(column))
    linked = staged(words.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form("best").alias("form"), form("best_n").alias("form_n")), "forms")
    return linked.join(_roots(linked), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _partitions(words: DataFrame, most: int) -> DataFrame:
    """Each word's ``gap`` in every block with others alike outside it, in partitions sorted by place.

    ``short`` is the length of the shorter words of a place; the others are one longer. A gap from ``start`` to
    ``stop`` is counted in a shorter word.
    """
    length = F.length("word")
    half = (F.col("short") / 2).cast("int")
    blocks = F.array(F.struct(F.lit(0).alias("start"), half.alias("stop")), F.struct(half.alias("start"), F.col("short").alias("stop")))
    cut = (words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short")).filter("short > 0")
           .select("*", F.explode(blocks).alias("block")).select("word", "n", "short", "block.*").filter("start < stop"))
    done = None
    while True:
        placed = cut.withColumn("outside", F.concat(F.substring("word", F.lit(1), F.col("start")), F.lit(" "),
                                                    F.substring("word", F.col("stop") + 1 + length - F.col("short"), length)))
        # A place is worth a look if one of its shorter words has company.
        sizes = placed.groupBy(*PLACE).agg(F.count("*").alias("size"), F.count_if(length == F.col("short")).alias("shorter"))
        sizes = staged(sizes.filter("size > 1 and shorter > 0").drop("shorter"), "places")
        full = (F.col("size") > most) & (F.col("stop") - F.col("start") > 1)
        shared = placed.join(sizes.filter(~full).select(*PLACE), PLACE, "left_semi")
        done = shared if done is None else done.unionByName(shared)
        if sizes.filter(full).isEmpty():
            break
        middle = ((F.col("start") + F.col("stop")) / 2).cast("int")
        halves = F.array(F.struct("start", middle.alias("stop")), F.struct(middle.alias("start"), "stop"))
        cut = staged(placed.join(sizes.filter(full).select(*PLACE), PLACE, "left_semi")
                     .select("word", "n", "short", F.explode(halves).alias("block")).select("word", "n", "short", "block.*"), "full-places")
    gap = F.substring("word", F.col("start") + 1, F.col("stop") - F.col("start") + length - F.col("short"))
    return (done.select(*PLACE, gap.alias("gap"), "n").repartition(*PLACE)
            .sortWithinPartitions(*PLACE, F.length("gap"), "gap"))


def _compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per place, each word with near words: how many, and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    out: list[tuple] = []
    for (start, stop, short, outside), members in groupby(rows, itemgetter(0, 1, 2, 3)):
        counts = {row[4]: row[5] for row in members}
        found: dict[str, list] = {}
        for pair in near_pairs(list(counts), stop - start, stop == short):
            for gap, other in (pair, pair[::-1]):
                best = found.setdefault(gap, [0, 0, ""])
                best[0] += 1
                if (-counts[other], other) < (-best[1], best[2]):
                    best[1:] = counts[other], other
        whole = lambda gap: outside[:start] + gap + outside[start + 1:]
        out += [(whole(gap), near, n, whole(other)) for gap, (near, n, other) in found.items()]
        if len(out) > 20_000:
            yield _batch(out)
            out = []
    yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"word": pa.string(), "near": pa.int64(), "best_n": pa.int64(), "best": pa.string()}
    return pa.record_batch([pa.array([row[i] for row in rows], t) for i, t in enumerate(types.values())], names=list(types))


def near_pairs(gaps: list[str], width: int, last: bool) -> Iterator[tuple[str, str]]:
    """All pairs of ``gaps`` one edit apart, each once, of which one at least has ``width`` letters and the other no fewer.

    ``gaps`` are sorted by length, then by code point, and have ``width`` letters or one more. An insertion behind
    all letters of a gap counts only in the ``last`` block of a word; elsewhere the next block has it.
    """
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 3 * width + 1_000))  # the longest words nest that deep
    states: dict[tuple, int] = {}
    arcs: list[dict[str, int]] = []
    cut = next((i for i, gap in enumerate(gaps) if len(gap) > width), len(gaps))
    short, long = add_words(gaps[:cut], states, arcs), add_words(gaps[cut:], states, arcs)
    shared: dict[tuple[int, int], list[str]] = {}

    def common(p: int, q: int) -> list[str]:
        """What can be read from both states to the end."""
        if p > q:
            p, q = q, p
        if (p, q) not in shared:
            shared[p, q] = from_here(p, q)
        return shared[p, q]

    def from_here(p: int, q: int, but: str = "") -> list[str]:
        """The same, without what begins with the letter ``but``."""
        read = []
        while len(letters := [letter for letter in arcs[p] if letter in arcs[q] and letter != but]) == 1:
            read += letters
            p, q, but = arcs[p][letters[0]], arcs[q][letters[0]], ""
        ends = [letter + rest for letter in letters for rest in common(arcs[p][letter], arcs[q][letter])]
        return ["".join(read) + end for end in (ends if arcs[p] or arcs[q] else [""])]

    replaced: dict[int, list[tuple[str, str]]] = {}
    walk = [("", short, long)] if cut else []
    while walk:  # before the edit both words read the same letters
        read, p, q = walk.pop()
        if p not in replaced:
            replaced[p] = [(a + rest, b + rest) for a, b in combinations(arcs[p], 2) for rest in common(arcs[p][a], arcs[p][b])]
        for a, b in replaced[p]:
            yield read + a, read + b
        if q is not None and (last or len(read) < width):
            for letter, after in arcs[q].items():
                for rest in from_here(p, after, letter):  # before the same letter an insertion gives the same word as behind it
                    yield read + rest, read + letter + rest
        walk += [(read + letter, after, arcs[q].get(letter) if q is not None else None) for letter, after in arcs[p].items()]


def _roots(linked: DataFrame) -> DataFrame:
    """``word, root`` for the words that have a form. Each round a word takes over what its goal points to."""
    roots = linked.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = staged(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return roots
