"""Word vectors learned from which words occur in the same texts.

Words and texts form a table of counts. Scaled by how often each word and text occurs, its leading singular vectors place words
near each other that are used in like contexts. They are found by subspace iteration: every word starts with random numbers;
a text's vector is the sum of its words' vectors, a word's next vector the sum of its texts'. After each round the
vectors are made independent again, for which a small table of their products suffices.

No pairs of words are built. Equal texts count as one with a weight. Texts are dealt into blocks, and a round brings each block the vectors
of its words, each once, and takes one sum for each word from it; the texts' own vectors never leave it. The driver
handles ``dim`` times ``dim`` numbers a round, whatever the vocabulary.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from murmur.config import VECTOR_DIM
from murmur.operators.blocks import BLOCK_TEXTS, columns, in_blocks, occurrences, vector_array
from murmur.session import stored

MIN_COUNT = 5
ROUNDS = 4
SEED = 7


def train_word_vectors(tokens: DataFrame, dim: int = VECTOR_DIM, min_count: int = MIN_COUNT, rounds: int = ROUNDS,
                       seed: int = SEED) -> DataFrame:
    """``word, vector`` for every token that occurs ``min_count`` times or more in ``tokens(tokens array<string>)``.

    Each row is one text. A vector has ``dim`` finite numbers, length 1, and does not depend on the order of rows.
    """
    texts = stored(tokens.groupBy("tokens").agg(F.count("*").alias("copies")), "texts")
    texts = in_blocks(texts, ["tokens"])
    held = texts.select(F.col("block").alias("in_block"), "copies", F.explode("tokens").alias("word"))
    held = stored(held.groupBy("in_block", "word").agg(F.sum("copies").alias("n")), "block-words")
    counts = stored(held.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), "word-counts")
    held = stored(held.select("in_block", "word").join(counts, "word"), "block-words")
    groups = -(-held.count() // BLOCK_TEXTS) or 1
    start = F.transform(F.sequence(F.lit(1), F.lit(dim)), lambda i: F.xxhash64(F.lit(seed), "word", i) / F.lit(2.0 ** 63))
    vectors = _independent(stored(counts.select("word", start.alias("vector")), "vectors"), dim)
    for _ in range(rounds):
        vectors = _independent(stored(_next_vectors(texts, held, vectors, dim, groups), "vectors"), dim)
    # A rare word that shares no text with others may come out as next to nothing; it then keeps its start.
    norm = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda total, x: total + x * x))
    chosen = F.when(norm(F.col("vector")) > 1e-9, F.col("vector")).otherwise(start)
    return (vectors.select("word", chosen.alias("vector")).withColumn("norm", norm(F.col("vector")))
            .select("word", F.transform("vector", lambda x: x / F.col("norm")).cast("array<float>").alias("vector")))


def _next_vectors(texts: DataFrame, held: DataFrame, vectors: DataFrame, dim: int, groups: int) -> DataFrame:
    """``word, vector``: the weighted sum of the vectors of a word's texts, each the weighted sum of its words' vectors.

    Blocks' sums are added up in ``groups`` groups of words.
    """
    def through_texts(some: pa.Table, known: pa.Table) -> pa.Table:
        text, place = occurrences(some["tokens"], known["word"])
        # Weighted so that long texts and frequent words do not prevail.
        weight = 1 / np.sqrt(known["n"].to_numpy()[place] * np.bincount(text, minlength=len(some))[text])
        back = weight * some["copies"].to_numpy()[text]
        sums = [np.bincount(place, back * np.bincount(text, weight * column[place], len(some))[text], len(known))
                for column in columns(known["vector"], dim)]
        return pa.table({"word": known["word"], "vector": vector_array(np.stack(sums, axis=1), pa.float32())})

    def added(parts: pa.Table) -> pa.Table:
        words = parts["word"].combine_chunks().dictionary_encode()
        place = words.indices.to_numpy()
        sums = [np.bincount(place, column, len(words.dictionary)) for column in columns(parts["vector"], dim)]
        return pa.table({"word": words.dictionary, "vector": vector_array(np.stack(sums, axis=1), pa.float64())})

    sent = held.join(vectors.select("word", F.col("vector").cast("array<float>").alias("vector")), "word")
    parts = texts.groupBy("block").cogroup(sent.groupBy("in_block")).applyInArrow(through_texts, "word string, vector array<float>")
    return parts.groupBy(F.pmod(F.xxhash64("word"), F.lit(groups))).applyInArrow(added, "word string, vector array<double>")


def _independent(vectors: DataFrame, dim: int) -> DataFrame:
    """``word, vector`` turned and scaled so that the columns of all vectors together are orthogonal and of length 1."""
    def products(batches):
        total = np.zeros((dim, dim))
        for pdf in batches:
            rows = np.stack(pdf["vector"].to_numpy()) if len(pdf) else np.zeros((0, dim))
            total += rows.T @ rows
        yield pd.DataFrame({"row": np.arange(dim), "products": list(total)})

    parts = vectors.select("vector").mapInPandas(products, "row int, products array<double>")
    summed = parts.groupBy("row").agg(Summarizer.sum(array_to_vector("products")).alias("products")).orderBy("row").collect()  # dim rows
    if not summed:
        return vectors
    values, turn = np.linalg.eigh(np.array([row["products"].toArray() for row in summed]))
    solid = values > values.max() * 1e-12  # fewer words than columns leave some empty
    basis = turn * np.where(solid, 1 / np.sqrt(np.where(solid, values, 1)), 0)

    def turned(batches):
        for pdf in batches:
            yield pd.DataFrame({"word": pdf["word"], "vector": list(np.stack(pdf["vector"].to_numpy()) @ basis) if len(pdf) else []})

    return vectors.mapInPandas(turned, "word string, vector array<double>")
