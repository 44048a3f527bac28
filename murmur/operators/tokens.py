"""Exploding texts into tokens without copying the rest of the row onto each of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tokens(texts: DataFrame, key: list[str], tokens: str, carry: list[str]) -> DataFrame:
    """One row per token: ``key``, its place ``pos`` from 0, and ``token``.

    A text's first row alone has ``row``, a struct of the ``carry`` columns; the others have NULL
    there. A text without tokens keeps that one row, with a NULL token.
    """
    row = F.struct(F.lit(True).alias("first"), *carry)
    placed = F.transform(tokens, lambda token, i: F.struct(
        i.alias("pos"), token.alias("token"), F.when(i == 0, row).alias("row")))
    alone = F.array(F.struct(F.lit(0).alias("pos"), F.lit(None).cast("string").alias("token"), row.alias("row")))
    at = F.explode(F.when(F.size(tokens) > 0, placed).otherwise(alone)).alias("at")
    return texts.select(*key, at).select(*key, "at.*")
