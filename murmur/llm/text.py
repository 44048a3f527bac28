"""Column expressions that several corpus operators share."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words, besides the plain space.
OTHER_GAPS = "\t\n\x0b\x0c\r"
#: A space behind white space of any kind.
WIDE_GAP = re.compile(r"\s ")


def words(text: Column) -> Column:
    """The words of a text in order, as divided by ASCII white space; a null text has none.

    Plain replacements and a one-character split take a third of the time of a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for gap in OTHER_GAPS:
        text = F.replace(text, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def n_words(text: Column) -> Column:
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that is never null, keeps the order of the names by code point and puts null last."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit("~"))


def draw(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends on the seed and the given values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11).cast("double") * F.lit(2.0 ** -53)


def sample(df: DataFrame, about: int, key: str, seed: int = 5) -> DataFrame:
    """About ``about`` rows, picked by a hash of ``key``; all of them if there are no more than that."""
    n = df.count()
    return df.filter(draw(seed, F.col(key)) < about / n) if n > about else df


def pieces(text: str) -> list[str]:
    """The text cut at each space behind a character other than white space; all pieces but the first follow such a space.

    A byte-level BPE tokenizer joins nothing across these places, so the ids of the pieces make up those of the text.
    """
    parts = text.split(" ")
    if text[:1] != " " and not WIDE_GAP.search(text):
        return parts
    whole = parts[:1]
    for part in parts[1:]:
        if whole[-1] and not whole[-1][-1].isspace():
            whole.append(part)
        else:
            whole[-1] += " " + part
    return whole
