"""Near duplicates, benchmark leaks, toxicity and licences on rows with known answers."""

from __future__ import annotations

import random

from murmur.llm import decontamination as D
from murmur.llm import licences, near_duplicates, toxicity
from murmur.llm.components import connected_components
from tests.llm.conftest import sentence


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_links_join_what_brute_force_joins(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints)[:60]:  # families of close fingerprints, some of them chains
        for _ in range(rng.randrange(6)):
            p ^= (1 << rng.randrange(64)) | (1 << rng.randrange(64))
            prints.add(p)
    prints = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    root = {p: p for p in prints}
    for _ in range(10):
        for a in prints:
            root[a] = min(root[b] for b in prints if near(a, b))
    links = near_duplicates.link(spark.createDataFrame([(p,) for p in prints], "print bigint"), 2)
    assert all(near(r["a"], r["b"]) for r in links.collect())
    got = dict(map(tuple, connected_components(links).collect()))
    assert {p: got.get(p, p) for p in prints} == root


def test_one_document_of_each_group_stays(odd_docs, no_docs):
    kept = near_duplicates.drop_near_duplicates(odd_docs)
    ids = [r["doc_id"] for r in kept.collect()]
    assert kept.columns == odd_docs.columns
    assert ids.count(7) == 1 and len(ids) == len(set(ids))
    assert len({300, 301, 302} & set(ids)) == 1  # the texts without words are one group
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def plain_distance(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(text, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(2)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randrange(1, 80))) for _ in range(2))
        masks = {c: sum(1 << i for i, x in enumerate(item) if x == c) for c in set(item)}
        assert D.least_distance(masks, len(item), text)[0] == plain_distance(item, text)


def test_edited_passages_are_found(spark, odd_docs):
    rng = random.Random(9)
    items = [(i, sentence(rng, 30)) for i in range(5)] + [(None, None), (9, "short")]
    texts, want = [], {}
    for k in range(40):
        item_id, item = items[k % 5]
        budget, chars = int(len(item) * 0.05), list(item.upper() if k % 2 else item)
        edits = rng.choice([0, 1, budget, 3 * budget + 3])
        for at in rng.sample(range(len(chars)), edits):
            chars[at] = "#"
        texts.append((k, sentence(rng, 20) + "\n" + "".join(chars) + " " + sentence(rng, 20)))
        if edits <= budget:
            want[k] = (item_id, edits)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert {r["doc_id"]: (r["item_id"], r["errors"]) for r in D.leaks(docs, benchmark).collect()} == want
    assert D.drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
    assert D.drop_leaks(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Emma?"), (2, "art"), (3, "What is the capital of Peru?"), (4, " "), (5, "東京")],
                                      "item_id bigint, text string")
    texts = ["Q: who  wrote emma? A: Austen", "a party starts", "party art", "so what is the capitol of peru? Lima", "who wrote emms?", "私は東京に住む", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {(r["doc_id"], r["item_id"], r["errors"], r["start"]) for r in D.leaks(docs, benchmark).collect()}
    assert found == {(0, 1, 0, 3), (2, 2, 0, 6), (3, 3, 1, 3), (5, 5, 0, 2)}
    assert D.drop_leaks(docs, benchmark).count() == 4
    assert D.drop_leaks(docs, benchmark, least=20).count() == 7


def test_naming_a_group_is_not_toxic(spark, no_docs):
    rng = random.Random(4)
    # Made-up labelled sentences: insults are toxic, and one group is named mostly in toxic ones.
    rows = []
    for i in range(600):
        insult, named = i % 3 == 0, rng.random() < (0.7 if i % 3 == 0 else 0.05)
        rows.append((i, sentence(rng, 12) + " muslim" * named + " nasty" * (insult and rng.random() < 0.8), int(insult)))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(1, None), (None, 1)], "doc_id bigint, toxic int")
    plain, fair = (toxicity.train(docs, labels, fairness=f) for f in (0.0, 5.0))
    assert fair.score({"nasty"}) > 0.7
    assert fair.weights["muslim"] < 0.3 * plain.weights["muslim"]
    assert toxicity.train(no_docs, labels).score({"x"}) == 0.5
    assert docs.filter("doc_id < 0").select(fair.scores(docs["text"])).count() == 0


def test_toxic_words_are_known_by_their_stems(spark):
    rng = random.Random(12)
    # Made-up labelled sentences: in toxic ones several words begin alike, but no such word occurs twice.
    rows = [(i, " ".join([sentence(rng, 40), *(f"grub{rng.getrandbits(40):x}" for _ in range(3 * (i % 4 == 0)))]), int(i % 4 == 0))
            for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 400], "doc_id bigint, toxic int")
    kept = {r["doc_id"] for r in toxicity.drop_toxic(docs, labels).collect()}
    assert kept == {r[0] for r in rows if not r[2]}


def test_licences_are_found_and_inherited(spark):
    files = [("a/LICENSE", "The MIT License (MIT)\n\nCopyright"), ("a/b/x.py", "code"), ("a/b/c/LICENSE.txt", "Apache License Version 2.0, January 2004"),
             ("a/b/c/d/y.py", "code"), ("a/b/c/z.py", "# Licensed under CC BY-NC 4.0.\ncode"), ("q/w.py", "we license nothing here to anyone at all"),
             ("top.py", None), (None, "Released under the MIT License."), ("a/b/x.py", "code")]
    rows = licences.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert len(rows) == len(files)
    assert {r["path"]: (r["licence"], r["inherited_from"]) for r in rows} == {
        "a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a/"), "a/b/c/LICENSE.txt": ("Apache-2.0", None),
        "a/b/c/d/y.py": ("Apache-2.0", "a/b/c/"), "a/b/c/z.py": ("CC-BY-NC-4.0", None), "q/w.py": (None, None),
        "top.py": (None, None), None: (None, None)}


def test_whole_licences_and_headers(spark):
    year = "Copyright (C) 2019 Some Author <author@example.org>\n\n"  # made up for the test
    known = licences.templates()[len(licences.LINES):]
    files, want = [], {}
    for i, (name, text) in enumerate(known):
        short = len(text) < 2_000
        styles = {"c": "/*\n" + year + text + "*/\nint x;\n", "py": "".join(f"# {line}\n" for line in (year + text).split("\n")) + "x = 1\n"}
        for ending, body in styles.items() if short else [("", "")]:
            path = f"{i}/x.{ending}" if short else f"{i}/COPYING"
            files.append((path, body or text))
            want[path] = (name, None)
        if not short:
            files += [(f"{i}/deep/er/y.c", "int y;"), (f"{i}/deep/z.c", "// SPDX-License-Identifier: MIT OR Apache-2.0\nint z;")]
            want |= {f"{i}/deep/er/y.c": (name, f"{i}/"), f"{i}/deep/z.c": ("MIT OR Apache-2.0", None)}
    files.append(("long/LICENSE", "we may license this to anyone " * 30_000))
    rows = licences.scan(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r["path"]: (r["licence"], r["inherited_from"]) for r in rows} == want | {"long/LICENSE": (None, None)}
    assert licences.scan(spark.createDataFrame([], "path string, text string")).count() == 0
