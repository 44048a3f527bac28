"""Spelling variants, BPE encoding and ranked search against plain versions of their rules."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from tokenizers import Tokenizer

from murmur.llm import bpe, ranked_search, spelling

LETTERS = "abcdé"


def near(a: str, b: str) -> bool:
    """Whether one edit turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(counts: dict[str, int]) -> set[tuple]:
    forms, found = {}, {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = best if best and counts[best] >= 2 * n else None
        found[word] = len(others)
    rows = set()
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, n, found[word], forms[word], counts.get(forms[word]), root))
    return rows


@pytest.mark.parametrize("partition_words", [20_000, 4])
def test_spelling_variants(spark, partition_words):
    """Also when full partitions are cut again and again; one word is very long."""
    rng = random.Random(2)
    words = {"".join(rng.choice(LETTERS) for _ in range(rng.randrange(1, 8))) for _ in range(300)}
    words |= {"a" * 3_000, "a" * 3_001, "a" * 1_500 + "b" + "a" * 1_500}
    counts = {word: rng.randrange(1, 60) for word in sorted(words)}
    table = spark.createDataFrame([*counts.items(), (None, 5), ("", 5)], "word string, n int")
    got = spelling.link_variants(table, partition_words)
    assert {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()} == variants_by_hand(counts)


def test_spelling_vocabulary(spark, odd_docs, no_docs):
    rows = [("Straße straßE STRASSE, l'été ÉTÉS",), ("straße-strasse 12strasse",), (None,), ("",)]
    counts = spelling.vocabulary(spelling.letter_runs(spark.createDataFrame(rows, "text string"), min_length=4), 4, 1)
    assert {tuple(r) for r in counts.collect()} == {("straße", 3), ("strasse", 3), ("ÉtÉs", 1)}
    assert spelling.variants(odd_docs).count() > 0
    assert spelling.variants(no_docs).count() == 0


def tokenizer_file() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


# Made up to hold every kind of gap, repeated letters, a special token's text and characters of several bytes.
HARD_TEXTS = ["", " ", "  two  gaps ", "a<|endoftext|> b <|endoftext|>c", "aaaaaaa aaaaa aaa", "don't I'LL we'll 12a 3٣", "x\t y \n\n z\r\n ",
              "\x00 \x00\x01 a", "naïve café 日本 語 😀😀 ﬁ", "no break   wide", "," * 50 + " " + "ab" * 4_000]


def test_bpe_equals_the_tokenizer(spark, odd_docs, no_docs):
    own = Tokenizer.from_file(tokenizer_file())
    hard = spark.createDataFrame([(1_000 + i, text) for i, text in enumerate(HARD_TEXTS)], "doc_id bigint, text string")
    docs = odd_docs.select("doc_id", "text").union(hard)
    encoded = bpe.encode(docs, tokenizer_file())
    got = encoded.select("doc_id", "ids", bpe.decode(encoded.ids, tokenizer_file()).alias("text")).collect()
    want = [(r.doc_id, own.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()]
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.ids) for r in got), key=key) == sorted(want, key=key)
    assert all(r.text == own.decode(r.ids, skip_special_tokens=False) for r in got)
    assert bpe.encode(no_docs, tokenizer_file()).count() == 0


def test_lexicon_finds_its_words_alone(tmp_path):
    with open(tokenizer_file(), encoding="utf-8") as file:
        merger = bpe.Merger(file.read())
    words = ["the", "then", "hen", "été", "a", "a,b"]
    (tmp_path / "lexicon").write_bytes(bpe.compile_lexicon(words, merger))
    lexicon = bpe.Lexicon(str(tmp_path / "lexicon"))
    places = lexicon.places([*words, "th", "thens", "", "b", "eté"])
    assert sorted(places[:6]) == list(range(6)) and set(places[6:]) == {-1}
    for word, place in zip(words, places):
        ids = lexicon.ids[lexicon.starts[place]:lexicon.starts[place + 1]].tolist()
        assert ids == merger.tokenizer.encode(" " + word).ids


def ranked_by_hand(docs: list[tuple], items: set[tuple], k: int = 10) -> list[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    terms = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, length = len(held), sum(sum(c.values()) for _, c in held)
    with_term = Counter(term for _, c in held for term in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c in held:
            m = 100 - 75 + 75 * sum(c.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * with_term[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms(text) if t in c)
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] if score else []
        rows += [(item_id, rank + 1, row[3], -row[0]) for rank, row in enumerate(sorted(scores, key=lambda s: s[:3])[:k])]
    return rows


def test_ranked_search(spark, odd_docs, no_docs, monkeypatch):
    """In one part and in many, where lists are read only so far."""
    docs = [tuple(r) for r in odd_docs.select("doc_id", "text").collect()]
    rng = random.Random(5)
    items = [(i, " ".join(rng.choice(text.split() or ["x"]) for _ in range(12))) for i, (_, text) in enumerate(docs[:40]) if text]
    items += [items[0], (items[0][0], "KABAN, kaban"), (None, "lodek"), (99, None), (98, "unheard")]
    queries = spark.createDataFrame(items, "item_id int, text string")
    key = lambda row: tuple((x is not None, x or 0) for x in row)
    want = sorted(ranked_by_hand(docs, set(items)), key=key)
    assert sorted(map(tuple, ranked_search.search(odd_docs, queries).collect()), key=key) == want
    monkeypatch.setattr(ranked_search, "QUERIES", 15)
    assert sorted(map(tuple, ranked_search.search(odd_docs.coalesce(1), queries).collect()), key=key) == want
    assert ranked_search.search(no_docs, queries).count() == 0
    assert ranked_search.search(odd_docs, queries.limit(0)).count() == 0
