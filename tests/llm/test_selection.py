"""Quality rules, shards and mixes against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from murmur.llm import mixing, quality, sharding
from tests.llm.conftest import sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def test_counts_match_plain_python(spark, odd_docs):
    more = ["a b c d e f a b c d e", "x x x x x x x x", "a b c d e a b c d e a b c d e", "l1\nl1\n \n \nl2 # *\nl1", "é ü ñ <b> 日本 | x",
            "w " * 40, "one two three four five six seven eight nine ten"]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 1000)), "doc_id bigint, text string"))
    want = Counter((r["doc_id"], *counts(r["text"])) for r in docs.collect())
    rated = quality.rate(docs, docs.select("doc_id").limit(0))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert Counter(tuple(r) for r in rated.select(*names).collect()) == want
    assert rated.filter("base_failed AND kept").count() == 0


def test_text_unlike_the_trusted_set_is_dropped(spark):
    rng = random.Random(1)
    good = [(i, sentence(rng, 40)) for i in range(80)]
    # Made-up junk: words with symbols stuck to them.
    junk = [(i, " ".join(w + "%%#" for w in sentence(rng, 40).split())) for i in range(80, 100)]
    docs = spark.createDataFrame(good + junk, "doc_id bigint, text string")
    kept = {r["doc_id"] for r in quality.rate(docs, docs.filter("doc_id < 40").select("doc_id")).filter("kept").collect()}
    assert kept == set(range(80))


def test_shards_are_even_overall_and_for_each_source(odd_docs):
    out = sharding.interleave(odd_docs, shards=7)
    rows = out.collect()
    assert out.columns == [c for c in odd_docs.columns if c != "shard"] + ["shard", "slot"]
    assert len(rows) == odd_docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    for source in ("s0", "s1", "s2"):
        n = Counter(r["shard"] for r in rows if r["source"] == source)
        assert max(n[k] for k in range(7)) - min(n[k] for k in range(7)) <= 2
    again = {(r["doc_id"], r["text"], r["shard"]) for r in sharding.interleave(odd_docs.repartition(3), shards=7).collect()}
    assert {(r["doc_id"], r["text"], r["shard"]) for r in rows if r["doc_id"] != 7} == {x for x in again if x[0] != 7}


def plain_targets(sizes, weights=(3, 1, 2)):
    """Share 150 % by weight, again and again, until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, target, free = 1.5 * sum(sizes.values()), {}, set(names)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2 * sizes[s] for s in full}
        left, free = left - sum(2 * sizes[s] for s in full), free - full
    return target


def test_mix_reaches_its_targets(odd_docs):
    docs = odd_docs.filter("doc_id IS NULL OR doc_id < 303")
    rows = mixing.mix(docs).collect()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(r["text"] or "")) and 0 <= r["copies"] <= 2
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    want = plain_targets(sizes)
    for r in rows:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - want[r["source"]]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 5 * longest[s] for s in sizes)
    kept = mixing.take(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r["copies"] for r in rows)


def test_empty_tables(no_docs):
    assert quality.rate(no_docs, no_docs.select("doc_id")).count() == 0
    assert sharding.interleave(no_docs).count() == 0
    assert mixing.mix(no_docs).count() == 0
