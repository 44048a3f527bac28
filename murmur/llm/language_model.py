"""Scoring texts with a hashed maximum-entropy language model.

The softmax over words is factored by classes: a word's probability is that of its class after the
words before it, times that of the word within its class. Classes group words by their endings,
clustered by the company they keep. The class model is a maximum-entropy model with
n-gram and skip features of the last three classes, hashed into one table of weights. Its
training data are the counts of all class sequences of the corpus, held in Spark; every gradient
step adds up the parts that the tasks return. Within a class a word's share is its count plus
one, with one more place for unknown words.

The word just before has features of its own in both parts: one for each class, set by a scaling step
after the gradient steps, and one for each frequent pair of words, which raises the second within its class.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.llm.staging import staged

#: Stands for the end of a text among the words; no word holds a line feed.
END = b"\n"
ENDINGS, NEIGHBOURS = 4096, 256
CLASSES = 32
BEFORE_TEXT, END_CLASS = 0, 1
CONTEXTS = CLASSES ** 3
FEATURES = 4096
#: At most so many of the most frequent words have their counts sent to every task; the counts of all others are joined.
FREQUENT = 1 << 18
#: So many of the most frequent words have features of their own for what follows them.
LEADING = 4096
#: At most so many pairs of leading words, the most frequent ones, are features.
PAIRS = 1 << 20
#: A leading word's own followers count against those of its class like this many more tokens.
PRIOR = 1_000.0
SLICE_BYTES = 4_000_000
#: Tokens whose class probabilities are in memory at once.
CHUNK = 1 << 17


@dataclass
class Tokens:
    """The tokens of some texts, each as its place among the distinct words."""

    words: list[bytes]
    codes: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(w) for w in self.words], np.uint64).view(np.int64)

    def endings(self) -> np.ndarray:
        """A number for each word's last three bytes; the end of a text has its own."""
        return np.array([ENDINGS if w == END else zlib.crc32(w[-3:]) % ENDINGS for w in self.words], np.int64)

    def places(self) -> np.ndarray:
        """Each token's place in its text, from 0."""
        starts = np.cumsum(self.lengths) - self.lengths
        return np.arange(len(self.codes)) - np.repeat(starts, self.lengths)

    def before(self, values: np.ndarray, none: int) -> np.ndarray:
        """For each token the value of the one before it in its text, ``none`` for the first."""
        return np.where(self.places() > 0, np.concatenate(([none], values[:-1]))[:len(values)], none)

    def contexts(self, classes: np.ndarray) -> np.ndarray:
        """For each token the classes of the three before it, as one number."""
        place, key = self.places(), np.zeros(len(classes), np.int64)
        for back in (3, 2, 1):
            earlier = np.concatenate((np.zeros(back, np.int64), classes[:-back]))[:len(classes)]
            key = key * CLASSES + np.where(place >= back, earlier, BEFORE_TEXT)
        return key


def _tokens(texts: list[bytes]) -> Tokens:
    found: dict[bytes, int] = {}
    lists = [text.lower().split() + [END] for text in texts]
    codes = np.array([found.setdefault(word, len(found)) for words in lists for word in words], np.int64)
    return Tokens(list(found), codes, np.fromiter(map(len, lists), np.int64, len(lists)))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, Tokens]]:
    """The ids and tokens of a bounded number of texts at a time; a null text is empty."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append((text.as_py() or "").encode())
            size += len(texts[-1])
            if size >= SLICE_BYTES:
                yield ids, _tokens(texts)
                ids, texts, size = [], [], 0
    if ids:
        yield ids, _tokens(texts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of word endings after each group of endings (those rows have no word)."""
    near = np.zeros(NEIGHBOURS * (ENDINGS + 1), np.int64)
    for _, tokens in _slices(batches):
        endings = tokens.endings()
        counts = np.bincount(tokens.codes, minlength=len(endings))
        yield _rows(word=tokens.hashes(), ending=endings, near=pa.nulls(len(counts), pa.int64()), n=counts)
        chain, follows = endings[tokens.codes], tokens.places()[1:] > 0
        near += np.bincount((chain[:-1] % NEIGHBOURS * (ENDINGS + 1) + chain[1:])[follows], minlength=len(near))
    cells = np.flatnonzero(near)
    yield _rows(word=pa.nulls(len(cells), pa.int64()), ending=cells % (ENDINGS + 1), near=cells // (ENDINGS + 1), n=near[cells])


def _rows(**columns) -> pa.RecordBatch:
    return pa.record_batch([pa.array(v) for v in columns.values()], names=list(columns))


def _cluster(company: np.ndarray, rounds: int = 20) -> np.ndarray:
    """A class for each ending, by k-means over the square roots of the shares of what stands before it."""
    seen = company.sum(axis=1)
    points = np.sqrt(company / np.maximum(seen, 1)[:, None])
    words = np.arange(ENDINGS)
    centres = points[np.argsort(-seen[:ENDINGS], kind="stable")[:CLASSES - 2]]
    for _ in range(rounds):
        nearest = np.argmax(points[words] @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for k in range(len(centres)):
            mine = words[nearest == k]
            if seen[mine].sum():
                centres[k] = np.average(points[mine], axis=0, weights=seen[mine])
    return np.append(nearest + 2, END_CLASS)


def _features() -> np.ndarray:
    """For each context the rows of the weight table that it switches on: class n-grams, skips and a constant."""
    key = np.arange(CONTEXTS)
    last, second, third = key % CLASSES, key // CLASSES % CLASSES, key // CLASSES ** 2
    none = np.full(CONTEXTS, CLASSES)
    parts = [(none, none, none), (last, none, none), (none, second, none), (none, none, third), (last, second, none),
             (last, none, third), (none, second, third)]
    mixed = [(a * 1_000_003 + b * 10_007 + c) * 2_654_435_761 % (1 << 32) >> 20 for a, b, c in parts]
    return np.stack(mixed, axis=1)


def _log_shares(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logs of the class probabilities in each context."""
    total = weights[features].sum(axis=1)
    total[:, BEFORE_TEXT] = -np.inf
    top = total.max(axis=1, keepdims=True)
    return total - top - np.log(np.exp(total - top).sum(axis=1, keepdims=True))


def _train_classes(sequences: DataFrame, steps: int) -> np.ndarray:
    """Weights of the class model from ``(context, class, n)`` rows, by gradient steps over the whole table."""
    context = sequences.sparkSession.sparkContext
    weights, moment, speed = (np.zeros((FEATURES, CLASSES)) for _ in range(3))
    n = sequences.agg(F.sum("n")).first()[0] or 1

    for step in range(1, steps + 1):
        sent = context.broadcast(weights)

        def slope(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(CONTEXTS * CLASSES)
            for batch in batches:
                at = batch.column(0).to_numpy() * CLASSES + batch.column(1).to_numpy()
                counts += np.bincount(at, batch.column(2).to_numpy(), CONTEXTS * CLASSES)
            counts = counts.reshape(CONTEXTS, CLASSES)
            here = np.flatnonzero(counts.sum(axis=1))
            features, counts = _features()[here], counts[here]
            error = counts.sum(axis=1, keepdims=True) * np.exp(_log_shares(sent.value, features)) - counts
            total = np.zeros((FEATURES, CLASSES))
            for column in features.T:
                np.add.at(total, column, error)
            yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], names=["slope"])

        parts = sequences.mapInArrow(slope, "slope binary").collect()
        total = sum((np.frombuffer(row["slope"]) for row in parts), np.zeros(FEATURES * CLASSES)).reshape(weights.shape) / n
        moment, speed = 0.8 * moment + 0.2 * total, 0.95 * speed + 0.05 * total ** 2
        weights = weights - 0.3 * (1 - step / (steps + 1)) * (moment / (1 - 0.8 ** step)) / (np.sqrt(speed / (1 - 0.95 ** step)) + 1e-7)
        sent.destroy()
    return weights


@dataclass
class Frequent:
    """The frequent words by hash, with their counts and their places among the leading words (``LEADING``: not one)."""

    words: np.ndarray
    counts: np.ndarray
    leading: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each hash whether it is here, its count (0 if not) and its place among the leading words."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        here = self.words[at] == hashes
        return here, np.where(here, self.counts[at], 0), np.where(here, self.leading[at], LEADING)


@dataclass
class Followers:
    """What the word just before changes: ``scale`` for each class, and ``gains`` for the sorted ``pairs`` of leading words.

    ``rest`` is what the gains of a leading word's pairs take from each class, so that its words still sum to one.
    """

    scale: np.ndarray
    rest: np.ndarray
    pairs: np.ndarray
    gains: np.ndarray

    def score(self, shares: np.ndarray, contexts: np.ndarray, classes: np.ndarray, earlier: np.ndarray, words: np.ndarray) -> np.ndarray:
        """For each token the log10 of the factor by which the word before it changes its probability."""
        total = np.zeros(len(classes))
        for at in range(0, len(classes), CHUNK):
            part = slice(at, at + CHUNK)
            total[part] = -np.log10(np.einsum("ij,ij->i", shares[contexts[part]], self.scale[earlier[part]]))
        total += np.log10(self.scale[earlier, classes]) - self.rest[earlier, classes]
        both = np.flatnonzero((earlier < LEADING) & (words < LEADING))
        if len(self.pairs):
            cells = earlier[both] * LEADING + words[both]
            found = np.minimum(np.searchsorted(self.pairs, cells), len(self.pairs) - 1)
            total[both] += np.where(self.pairs[found] == cells, self.gains[found], 0.0)
        return total


def _learn_followers(texts: DataFrame, frequent: Frequent, class_of: np.ndarray, shares: np.ndarray, leading_class: np.ndarray,
                     leading_share: np.ndarray) -> Followers:
    """Count what follows each leading word, and compare it with what the class model expects there."""
    sent = texts.sparkSession.sparkContext.broadcast((frequent, class_of, shares))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, class_of, shares = sent.value
        pairs = np.zeros(LEADING * LEADING, np.int32)
        seen, expected = np.zeros(LEADING * CLASSES), np.zeros((LEADING, CLASSES))
        for _, tokens in _slices(batches):
            words, classes = frequent.find(tokens.hashes())[2][tokens.codes], class_of[tokens.endings()][tokens.codes]
            earlier, contexts = tokens.before(words, LEADING), tokens.contexts(classes)
            after = np.flatnonzero(earlier < LEADING)
            seen += np.bincount(earlier[after] * CLASSES + classes[after], minlength=len(seen))
            cells, n = np.unique((earlier * LEADING + words)[after][words[after] < LEADING], return_counts=True)
            pairs[cells] += n.astype(np.int32)
            after = after[np.argsort(earlier[after].astype(np.int16), kind="stable")]
            for at in range(0, len(after), CHUNK):
                part = after[at:at + CHUNK]
                leads, starts = np.unique(earlier[part], return_index=True)
                expected[leads] += np.add.reduceat(shares[contexts[part]], starts, axis=0)
        cells, ruled = np.flatnonzero(pairs), np.flatnonzero(expected)
        yield _rows(cell=np.concatenate((cells, LEADING * LEADING + ruled)), n=np.concatenate((pairs[cells], seen[ruled])).astype(float),
                    expected=np.concatenate((np.zeros(len(cells)), expected.ravel()[ruled])))

    cells = staged(texts.mapInArrow(count, "cell bigint, n double, expected double").groupBy("cell")
                   .agg(F.sum("n").alias("n"), F.sum("expected").alias("expected")), "followers")
    scale = np.ones((LEADING + 1) * CLASSES, np.float32)
    by_class = cells.filter(F.col("cell") >= LEADING * LEADING).toArrow()
    scale[by_class["cell"].to_numpy() - LEADING * LEADING] = (by_class["n"].to_numpy() + 1) / (by_class["expected"].to_numpy() + 1)

    pairs = cells.filter((F.col("cell") < LEADING * LEADING) & (F.col("n") > 1)).select("cell", "n")
    chosen = pairs.filter(F.col("n") >= _least_frequent(pairs, PAIRS)).toArrow()
    cell, n = chosen["cell"].to_numpy(), chosen["n"].to_numpy()
    order = np.argsort(cell)
    cell, n = cell[order], n[order]
    first, second = cell // LEADING, cell % LEADING
    taken = np.bincount(first * CLASSES + leading_class[second], n, (LEADING + 1) * CLASSES).reshape(-1, CLASSES)
    gains = np.log10(1 + n / (PRIOR * leading_share[second]))
    return Followers(scale.reshape(-1, CLASSES), np.log10(1 + taken / PRIOR), cell, gains)


class LanguageModel:
    """Word counts and class model of a corpus; made by ``learn``."""

    def __init__(self, counts: DataFrame, n_tokens: int, n_types: int, frequent: Frequent, class_of: np.ndarray,
                 shares: np.ndarray, class_sizes: np.ndarray, followers: Followers):
        self.counts, self.n_tokens, self.n_types = counts, n_tokens, n_types
        self.frequent, self.class_of, self.shares, self.class_sizes, self.followers = frequent, class_of, shares, class_sizes, followers

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for every row of ``docs``.

        ``score`` is the log10 probability of the text and its end under the model, ``base_score`` that under
        the word counts alone. A null text is empty, and repeated rows score alike.
        """
        sent = docs.sparkSession.sparkContext.broadcast((self.frequent, self.class_of, self.shares, self.class_sizes, self.followers))

        def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            frequent, class_of, shares, class_sizes, followers = sent.value
            with np.errstate(divide="ignore"):
                log_class = np.log10(shares) - np.log10(class_sizes)
            row = TaskContext.get().partitionId() << 40
            for ids, tokens in _slices(batches):
                hashes, classes = tokens.hashes(), class_of[tokens.endings()][tokens.codes]
                is_known, known_counts, leading = frequent.find(hashes)
                gain, words, contexts = np.log10(known_counts + 1.0), leading[tokens.codes], tokens.contexts(classes)
                placed = log_class[contexts, classes] + followers.score(shares, contexts, classes, tokens.before(words, LEADING), words)
                starts = np.cumsum(tokens.lengths) - tokens.lengths
                total = lambda values: np.add.reduceat(values, starts)
                # A rare word's code and its text as one number, to count its occurrences in each text.
                rare = np.flatnonzero(~is_known[tokens.codes])
                text = np.repeat(np.arange(len(ids)), tokens.lengths)[rare]
                pairs, times = np.unique(text * len(hashes) + tokens.codes[rare], return_counts=True)
                cuts = pa.array(np.searchsorted(pairs, np.arange(len(ids) + 1) * len(hashes)), pa.int32())
                yield _rows(row=row + np.arange(len(ids)), doc_id=pa.array(ids, pa.int64()), n_tokens=tokens.lengths,
                            known=total(is_known[tokens.codes].astype(np.int64)), counted=total(gain[tokens.codes]),
                            placed=total(placed),
                            rare=pa.ListArray.from_arrays(cuts, pa.array(hashes[pairs % len(hashes)], pa.int64())),
                            times=pa.ListArray.from_arrays(cuts, pa.array(times, pa.int64())))
                row += len(ids)

        found = staged(docs.select("doc_id", "text").mapInArrow(
            parts, "row bigint, doc_id bigint, n_tokens bigint, known bigint, counted double, placed double, "
                   "rare array<bigint>, times array<bigint>"), "text-scores")
        rare = found.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", F.col("r.rare").alias("word"), "r.times")
        looked_up = (rare.join(self.counts.select("word", "n"), "word").groupBy("row")
                     .agg(F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more")))
        counted = F.col("counted") + F.coalesce("more", F.lit(0.0))
        places = float(np.log10(self.n_tokens + self.n_types + 1))
        return found.join(looked_up, "row", "left").select(
            "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (counted - F.col("n_tokens") * places).alias("base_score"), (counted + F.col("placed")).alias("score"))


def _least_frequent(counts: DataFrame, most: int) -> int:
    """The lowest count ``n`` for which at most ``most`` rows have as much, to a sixteenth of a power of two."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.min("n").alias("n"), F.count("*").alias("words")).collect()
    least, words = 1 << 62, 0
    for row in sorted(levels, reverse=True):
        words += row["words"]
        if words > most:
            break
        least = row["n"]
    return least


def learn(docs: DataFrame, steps: int = 30) -> LanguageModel:
    """Count all texts of ``docs`` and train the class model on them. Words are told apart by 64-bit hashes."""
    texts = docs.select("doc_id", "text")
    seen = staged(texts.mapInArrow(_count_words, "word bigint, ending bigint, near bigint, n bigint")
                  .groupBy("word", "ending", "near").agg(F.sum("n").alias("n")), "word-counts")
    counts = seen.filter("near IS NULL").select("word", "ending", "n")
    company = np.zeros((ENDINGS + 1, NEIGHBOURS))
    cells = seen.filter("near IS NOT NULL").select("ending", "near", "n").toArrow()
    company[cells["ending"].to_numpy(), cells["near"].to_numpy()] = cells["n"].to_numpy()
    class_of = _cluster(company)

    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).toArrow()
    tokens, types = (np.bincount(class_of[by_ending["ending"].to_numpy()], by_ending[c].to_numpy(), CLASSES) for c in ("n", "types"))
    top = counts.filter(F.col("n") >= _least_frequent(counts, FREQUENT)).select("word", "ending", "n").toArrow()
    words, endings, n = (top[c].to_numpy() for c in ("word", "ending", "n"))
    order = np.argsort(words)
    words, endings, n = words[order], endings[order], n[order]
    first = np.argsort(-n, kind="stable")[:LEADING]
    leading = np.full(len(words), LEADING)
    leading[first] = np.arange(len(first))
    none = np.zeros(1, np.int64)
    frequent = Frequent(words, n, leading) if len(words) else Frequent(none, none, none + LEADING)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS * CLASSES, np.int64)
        for _, tokens in _slices(batches):
            classes = class_of[tokens.endings()][tokens.codes]
            total += np.bincount(tokens.contexts(classes) * CLASSES + classes, minlength=len(total))
        cells = np.flatnonzero(total)
        yield _rows(context=cells // CLASSES, after=cells % CLASSES, n=total[cells])

    chains = staged(texts.mapInArrow(sequences, "context bigint, after bigint, n bigint").groupBy("context", "after")
                    .agg(F.sum("n").alias("n")), "class-sequences")
    shares = np.exp(_log_shares(_train_classes(chains, steps), _features())).astype(np.float32)
    class_sizes, leading_class = tokens + types + 1, class_of[endings[first]]
    followers = _learn_followers(texts, frequent, class_of, shares, leading_class, (n[first] + 1) / class_sizes[leading_class])
    return LanguageModel(counts, int(tokens.sum()), int(types.sum()), frequent, class_of, shares, class_sizes, followers)
