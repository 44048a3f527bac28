"""Texts dealt into blocks of bounded size, each of which gets the vector of every word it holds once.

Joining vectors to single tokens would move or sort hundreds of bytes for each of them. A block holds most of its words many
times over, so far fewer vectors travel, and sums over its texts are formed in place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts in a block, on average.
BLOCK_TEXTS = 50_000


def in_blocks(texts: DataFrame, key: list[str], size: int = BLOCK_TEXTS) -> DataFrame:
    """``texts`` with the number of their ``block``, which depends on ``key``. They are counted, so they should be stored."""
    return texts.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(-(-texts.count() // size) or 1)))


def block_words(texts: DataFrame, tokens: str) -> DataFrame:
    """``in_block, word``: the distinct words of each block."""
    return texts.select(F.col("block").alias("in_block"), F.explode(tokens).alias("word")).distinct()


def occurrences(tokens: pa.ChunkedArray, words: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """``text, place`` of each token found in ``words``: the number of its text and its place in ``words``."""
    text = np.repeat(np.arange(len(tokens)), pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())
    place = pc.fill_null(pc.index_in(pc.list_flatten(tokens), value_set=words.combine_chunks()), -1).to_numpy()
    return text[place >= 0], place[place >= 0]


def columns(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """The numbers of equally long vectors as an array of ``dim`` rows, one for each column."""
    return np.ascontiguousarray(pc.list_flatten(vectors).to_numpy().reshape(-1, dim).T, np.float64)


def vector_array(rows: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of an array as lists."""
    n, dim = rows.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * dim, pa.int32()), pa.array(rows.ravel(), kind))
