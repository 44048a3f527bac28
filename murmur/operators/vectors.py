"""Word-vector lookup and mean document vectors.

A token matches a model word by exact, case-sensitive equality. Only words with a
non-null vector of exactly ``dim`` finite values, found once in the model, are
usable. A document vector is the element-wise mean (in double) of the vectors of the
token occurrences that have one; with none it is the zero vector.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from murmur.config import VECTOR_DIM
from murmur.operators.blocks import block_words, columns, in_blocks, occurrences, vector_array
from murmur.session import stored


def split_word_vectors(model: DataFrame, dim: int = VECTOR_DIM) -> tuple[DataFrame, DataFrame]:
    """(usable words with their vectors unchanged, set-aside entries with word, length and reason)."""
    repeated = model.groupBy("word").count().where("count > 1").select("word", F.lit(True).alias("_repeated"))
    vec = F.col("vector")
    finite = F.forall(vec, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    reason = (F.when(F.col("_repeated"), F.lit("repeated_word"))
              .when(vec.isNull(), F.lit("null_vector"))
              .when(F.size(vec) != dim, F.lit("wrong_length"))
              .when(~finite, F.lit("non_finite")))
    checked = model.select("word", "vector").join(repeated, "word", "left").withColumn("reason", reason)
    valid = checked.where(F.col("reason").isNull()).select("word", "vector")
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "word", F.size(vec).alias("vector_length"), "reason")
    return valid, rejected


def _lookup(valid: DataFrame) -> DataFrame:
    return valid.select(F.col("word").alias("_word"), F.col("vector").cast("array<double>").alias("_vec"))


def token_vectors(tokens: DataFrame, key: list[str], valid: DataFrame) -> DataFrame:
    """One row per token occurrence: key, pos, token, known, vector (double) or NULL."""
    occ = tokens.select(*key, F.posexplode("tokens").alias("pos", "token"))
    joined = occ.join(_lookup(valid), F.col("token") == F.col("_word"), "left")
    return joined.select(*key, F.col("pos").cast("int").alias("pos"), "token",
                         F.col("_vec").isNotNull().alias("known"), F.col("_vec").alias("vector"))


def doc_vectors(tokens: DataFrame, key: list[str], valid: DataFrame, dim: int = VECTOR_DIM,
                carry: list[str] | None = None) -> DataFrame:
    """key + carry, known_tokens and the mean vector of the rows' non-empty ``tokens``.

    Vectors are brought to blocks of rows, each once for a block, and summed there. Rows that share
    a key count as one. ``carry`` columns must be determined by ``key``.
    """
    carry = [c for c in (carry or []) if c not in key]
    row = F.any_value(F.struct(F.lit(True).alias("first"), *carry)).alias("_row")
    merged = tokens.groupBy(*key).agg(F.flatten(F.collect_list("tokens")).alias("_tokens"), row)
    texts = in_blocks(stored(merged.select(*key, "_tokens", *[F.col("_row")[c].alias(c) for c in carry]), "texts"), key)
    model = block_words(texts, "_tokens").join(valid, "word")

    def means(some: pa.Table, known: pa.Table) -> pa.Table:
        text, place = occurrences(some["_tokens"], known["word"])
        n = np.bincount(text, minlength=len(some))
        sums = [np.bincount(text, column[place], len(some)) for column in columns(known["vector"], dim)]
        out = some.select([*key, *carry]).append_column("known_tokens", pa.array(n, pa.int32()))
        return out.append_column("vector", vector_array(np.stack(sums, axis=1) / np.maximum(n, 1)[:, None], pa.float64()))

    schema = texts.select(*key, *carry).schema.add("known_tokens", IntegerType()).add("vector", ArrayType(DoubleType()))
    return texts.groupBy("block").cogroup(model.groupBy("in_block")).applyInArrow(means, schema)
