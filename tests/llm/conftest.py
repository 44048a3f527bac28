"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, row string, shard string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "dek", "fil", "gor", "han", "jup", "lim")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty and long texts, repeated rows and columns with clashing names."""
    rng = random.Random(3)
    rows = [(i, sentence(rng, rng.randrange(5, 60)), "en", f"s{i % 3 if i % 2 else 0}", 1, "big", "r", "x") for i in range(300)]
    rows += [rows[7]] * 3 + [(300, None, None, None, None, None, None, None), (None, "alone", "en", "s1", 1, None, None, None),
                             (None, None, None, None, None, None, None, None), (301, "", "", "", 0, "", "", ""),
                             (302, " \t\n ", "en", "s1", 4, "", "", ""), (303, sentence(rng, 30_000), "en", "s2", 1, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
