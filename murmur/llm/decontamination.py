"""Finding benchmark passages in documents, also with small edits.

A passage within ``budget`` edits of a test item must hold at least one of ``budget + 1`` pieces
of the item unchanged. One scan of a text by an Aho-Corasick automaton finds all exact
piece hits; around each, Myers' bit-parallel algorithm measures the edit distance of the
whole item to the best-fitting passage. Short items must occur unchanged, as whole words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Items are sent to the tasks in blocks of at most this many characters (or one longer item).
BLOCK_CHARS = 1_000_000
#: Items with fewer characters must be found unchanged and as whole words.
SHORT = 20
#: Letters of scripts that put no spaces between words (Thai to Burmese, Khmer, kana, Chinese characters); any place is a boundary there.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
HIT = "array<struct<item_id: bigint, errors: int, start: int, stop: int>>"


def normal(text: str) -> str:
    """Lower case, with one space for each run of white space."""
    return " ".join(text.lower().split())


def whole_words(text: str, start: int, stop: int) -> bool:
    """Whether no word of ``text`` runs across either end of the passage."""
    def parted(at: int) -> bool:
        around = text[at - 1:at + 1] if 0 < at < len(text) else ""
        return not around.isalnum() or UNSPACED.search(around) is not None

    return parted(start) and parted(stop)


def item_blocks(benchmark: DataFrame, least: int) -> Iterator[list[tuple[int, str]]]:
    """The items with at least ``least`` characters, and one at any rate, a bounded block at a time."""
    block, chars = [], 0
    for row in benchmark.select("item_id", "text").filter("text IS NOT NULL").toLocalIterator():
        text = normal(row["text"])
        if len(text) < max(least, 1):
            continue
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((row["item_id"], text))
        chars += len(text)
    if block:
        yield block


class Matcher:
    """Finds the passages of a text that are within an item's error budget of the item."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, int(len(text) * error_rate) if len(text) >= SHORT else 0) for item_id, text in items]
        places = defaultdict(list)
        for k, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for i, j in zip(cuts, cuts[1:]):
                places[text[i:j]].append((k, j - 1))
        self.pieces = ahocorasick.Automaton()
        for piece, found in places.items():
            self.pieces.add_word(piece, found)
        self.pieces.make_automaton()
        self.masks = {}

    def find(self, text: str | None) -> list[dict]:
        """The best passage for each item that the text holds; positions count in the normalised text."""
        text = normal(text or "")
        starts = defaultdict(set)
        for end, places in self.pieces.iter(text):
            for k, last in places:
                starts[k].add(end - last)
        found = []
        for k, at in starts.items():
            item_id, item, budget = self.items[k]
            if len(item) < SHORT:
                start = min((s for s in at if whole_words(text, s, s + len(item))), default=None)
                if start is not None:
                    found.append({"item_id": item_id, "errors": 0, "start": start, "stop": start + len(item)})
                continue
            best = min((self._fit(k, text, lo, hi) for lo, hi in _runs(sorted(at), 2 * budget + 1)), default=(budget + 1, 0))
            if best[0] <= budget:
                found.append({"item_id": item_id, "errors": best[0], "start": max(0, best[1] - len(item)), "stop": best[1]})
        return found

    def _fit(self, k: int, text: str, first: int, last: int) -> tuple[int, int]:
        """Least edit distance of the item to a passage that starts about first to last, and where that passage ends."""
        _, item, budget = self.items[k]
        if text.startswith(item, max(first, 0)):
            return 0, max(first, 0) + len(item)
        if k not in self.masks:
            masks = defaultdict(int)
            for i, char in enumerate(item):
                masks[char] |= 1 << i
            self.masks[k] = dict(masks)
        lo = max(0, first - budget)
        errors, stop = least_distance(self.masks[k], len(item), text[lo:last + len(item) + budget])
        return errors, lo + stop


def _runs(starts: list[int], gap: int) -> Iterator[tuple[int, int]]:
    """First and last of each run of starts that lie close together."""
    first = last = starts[0]
    for s in starts[1:]:
        if s - last > gap:
            yield first, last
            first = s
        last = s
    yield first, last


def least_distance(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """Myers' search: the least edit distance of a pattern to any part of ``text``, and where that part ends.

    Bit i of a mask says that the pattern's character i is that character. The vertical
    differences of a whole column of the distance matrix are held as bits of two integers.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    up, down, score = full, 0, length
    best = (length, 0)
    for stop, char in enumerate(text, 1):
        same = masks.get(char, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(same | down | rise)), rise & (same | down)
        if score < best[0]:
            best = (score, stop)
    return best


def benchmark_hits(text: Column, benchmark: DataFrame, error_rate: float = 0.05, least: int = 1) -> Column:
    """The benchmark items whose text occurs in ``text`` with at most ``error_rate`` edits a character.

    Letter case and the kind of white space don't count. Items of fewer than
    ``SHORT`` characters must occur without edits, as whole words. Null and empty items are left out, and so are
    those shorter than ``least`` characters, for benchmarks with answers like "yes". A null text has no hits.
    """
    context = benchmark.sparkSession.sparkContext

    def hits(block: list[tuple[int, str]]) -> Column:
        items = context.broadcast(block)

        @F.arrow_udf(HIT)
        def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            matcher = Matcher(items.value, error_rate)
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("errors", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())]))
            for texts in batches:
                yield pa.array([matcher.find(t.as_py()) for t in texts], kind)

        return of_batches(text)

    found = [hits(block) for block in item_blocks(benchmark, least)]
    return F.concat(*found) if found else F.array().cast(HIT)


def leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, least: int = 1) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id, item_id, errors, start, stop``."""
    found = docs.select("doc_id", F.explode(benchmark_hits(F.col("text"), benchmark, error_rate, least)).alias("hit"))
    return found.select("doc_id", "hit.*")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, error_rate: float = 0.05, least: int = 1) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item; all columns stay as they are."""
    return docs.filter(F.size(benchmark_hits(F.col("text"), benchmark, error_rate, least)) == 0)
