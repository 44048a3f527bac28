"""A toxicity classifier that does not hold the naming of a group against a text.

A logistic model over the distinct words of a text, and over the shares of its words that begin alike,
is trained on labelled documents. The shares catch inflected and compound words. For each document
that names a group of people, a counterfactual copy names another group instead, and the
training penalises the change of score between the two. So a group's name gets little
weight of its own even where labelled toxic texts mention that group more often.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import sample

WORDS = re.compile(r"\w+")
#: Terms that can stand for one another in a sentence, by what they name.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"], ["woman", "man", "girl", "boy"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["black", "white", "asian", "latino", "african", "european", "arab"],
    ["gay", "lesbian", "bisexual", "straight", "transgender"],
    ["immigrants", "refugees", "natives"], ["disabled", "deaf", "blind"], ["old", "young"],
]
SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}


#: Words that share so many first letters count together.
STEM = 4
FEATURES = "array<struct<name: string, value: double>>"


def read_words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def features(words: Iterable[str]) -> dict[str, float]:
    """1 for each distinct word, and for each stem, written with a star, a value that grows with its share of the words.

    Identity terms have no stems, so that all of their weight is in the words that the training swaps.
    """
    words = list(words)
    stems = Counter([word[:STEM] for word in words if len(word) >= STEM and word not in SWAPS])
    # The 30 added words keep a single hit in a short text from counting as a large share.
    scale = 100 / (len(words) + 30)
    return dict.fromkeys(words, 1.0) | {f"{stem}*": min(2.0, n * scale) for stem, n in stems.items()}


def _features(text: Column) -> Column:
    @F.arrow_udf(FEATURES)
    def of_batch(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("name", pa.string()), ("value", pa.float64())]))
        return pa.array([[{"name": k, "value": v} for k, v in sorted(features(read_words(t.as_py())).items())] for t in texts], kind)

    return of_batch(text)


class Classifier:
    """Weights of words and stems; the score is the logistic function of a text's weighted sum of features."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, words: Iterable[str]) -> float:
        found = features(words)
        total = self.bias + sum(self.weights[name] * found[name] for name in sorted(found.keys() & self.weights.keys()))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, total))))

    def scores(self, text: Column) -> Column:
        """The score of each text, from 0 to 1; a text without words gets the score of the bias."""
        model = self

        @F.arrow_udf("double")
        def of_batch(texts: pa.Array) -> pa.Array:
            return pa.array([model.score(read_words(t.as_py())) for t in texts], pa.float64())

        return of_batch(text)


def train(docs: DataFrame, labels: DataFrame, about: int = 20_000, n_features: int = 2_000, fairness: float = 1.0) -> Classifier:
    """Fit the classifier on about ``about`` documents with a ``toxic`` label, picked by a hash of the id.

    The ``n_features`` words and stems that tell most about the label are used, and with them every identity term
    that occurs. Labels that are null are left out. Without labelled documents every text scores 0.5.
    """
    known = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample(known, about, "doc_id")), "doc_id").select("doc_id", "toxic", _features(F.col("text")).alias("features"))
            .persist())
    totals = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    n, toxic = float(totals[0]), float(totals[1])
    if not n:
        return Classifier({}, 0.0)
    value = F.col("feature.value")
    found = (rows.select("toxic", F.explode("features").alias("feature")).groupBy(F.col("feature.name").alias("name"))
             .agg(F.count("*").alias("n"), F.sum(value).alias("total"), F.sum(value * value).alias("squares"),
                  F.sum(value * F.col("toxic")).alias("bad")))
    named = F.col("name").isin(list(SWAPS))
    # Sums of shares depend on the order of the rows in their last digits; rounding keeps the choice the same.
    ranked = (found.filter((F.col("n") >= 5) | named).withColumn("tells", F.round(_information(n, toxic), 6))
              .filter((F.col("tells") > 12) | named).orderBy(named.desc(), F.desc("tells"), "name").limit(n_features + len(SWAPS)))
    vocabulary = [row["name"] for row in ranked.select("name").collect()]
    known = F.filter("features", lambda feature: feature["name"].isin(vocabulary))
    examples = rows.select("toxic", known.alias("features")).groupBy("toxic", "features").count().orderBy(F.xxhash64("features", "toxic"))
    examples = examples.select("toxic", "count", "features.name", "features.value").toArrow().combine_chunks()
    rows.unpersist()
    return _fit(vocabulary, examples, fairness)


def _information(docs: float, toxic: float) -> Column:
    """The chi-squared statistic, with one degree of freedom, of a feature's values depending on the label."""
    rate = toxic / docs
    spread = F.col("squares") - F.col("total") ** 2 / docs
    return F.when(spread > 1e-9, (F.col("bad") - rate * F.col("total")) ** 2 / (max(rate * (1 - rate), 1e-12) * spread)).otherwise(0.0)


def _fit(vocabulary: list[str], examples: pa.Table, fairness: float, steps: int = 400, shrink: float = 2.0) -> Classifier:
    """Minimise log loss + shrink / 2 * |w|^2 + fairness * squared score changes, by accelerated gradient steps.

    ``examples`` has the columns ``toxic``, ``count`` and, for each feature of a text, ``name`` and ``value``.
    """
    index = {name: i for i, name in enumerate(vocabulary)}
    target, times = (examples.column(i).to_numpy().astype(float) for i in range(2))
    names, values = (examples.column(i).combine_chunks() for i in (2, 3))
    at = np.repeat(np.arange(len(examples)), names.value_lengths().to_numpy(zero_copy_only=False))
    feature = pc.index_in(names.flatten(), pa.array(vocabulary, names.type.value_type)).to_numpy(zero_copy_only=False).astype(np.int64)
    value = values.flatten().to_numpy(zero_copy_only=False)
    # A swap takes one term out of the text and puts another in.
    other = np.array([index.get(SWAPS[name], -1) if name in SWAPS else -2 for name in vocabulary], np.int64)
    swaps = np.flatnonzero(other[feature] > -2) if len(feature) else np.zeros(0, np.int64)
    out, into, swap_times = feature[swaps], other[feature[swaps]], times[at[swaps]]
    size, here = len(vocabulary), into >= 0
    w, b = np.zeros(size), math.log((target @ times + 1) / ((1 - target) @ times + 1))
    moment, speed = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        total = b + np.bincount(at, w[feature] * value, len(examples))
        error = times * (1 / (1 + np.exp(-np.clip(total, -50, 50))) - target)
        change = 2 * fairness * swap_times * (w[out] - np.where(here, w[into], 0.0)) if len(swaps) else np.zeros(0)
        slope = np.bincount(feature, error[at] * value, size) + shrink * w + np.bincount(out, change, size) - np.bincount(into[here], change[here], size)
        slope = np.append(slope, error.sum())
        moment, speed = 0.9 * moment + 0.1 * slope, 0.99 * speed + 0.01 * slope ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(speed / (1 - 0.99 ** step)) + 1e-9) * min(1.0, 2 * (1 - step / steps) + 0.02)
        w, b = w - move[:size], b - move[size]
    return Classifier({v: float(x) for v, x in zip(vocabulary, w)}, float(b))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``; all columns stay as they are."""
    return docs.filter(train(docs, labels).scores(F.col("text")) < threshold)
