"""Token store, page text and language model by round trips, known pages and held-out texts."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from math import log10

import numpy as np
from tokenizers import Tokenizer

from murmur.llm import html_text, language_model, token_store
from tests.llm.conftest import sentence


def test_codes_give_back_every_id():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 20_000):
        ids = (rng.integers(0, 1 << 32, n, np.uint64) >> rng.integers(0, 32, n, np.uint64)).astype(np.uint32)
        codes = token_store.Codes(token_store.pack(ids))
        assert len(codes) == n and (codes.read(0, n) == ids).all()
        for i in rng.integers(0, n, 50) if n else ():
            assert codes[int(i)] == ids[i] and (codes.read(int(i), n) == ids[i:]).all()


def test_store_holds_what_the_tokenizer_gives(spark, odd_docs, no_docs, scratch):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(8)
    odd = ["".join(rng.choice([" ", "  ", "a", "b1", "'s", "\n", "é", " ", ".", "<|endoftext|>", "x "]) for _ in range(12)) for _ in range(200)]
    docs = odd_docs.select("doc_id", "text").filter("doc_id <> 7").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id bigint, text string"))
    token_store.write_store(docs, f"{scratch}/store", file)
    got = token_store.read_documents(spark.read.parquet(f"{scratch}/store")).orderBy("doc_id").collect()
    start, tokenizer = 0, Tokenizer.from_file(file)
    want = []
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert list(map(tuple, got)) == want
    token_store.write_store(no_docs, f"{scratch}/none", file)
    assert token_store.read_documents(spark.read.parquet(f"{scratch}/none")).count() == 0


def test_page_text(spark):
    # Made-up pages: the second has no element that names its article.
    body = ("<h1>A&amp;B</h1><p>First  part<br>goes on &copy; here with more words to read.</p><form>Mail <input> now</form>"
            "<p>Second <b>par</b>t ends the text with some more words.</p><div class='comments'><p>I am a reader</p></div>")
    around = "<body><nav><a href='/'>Home</a></nav><div class=ad>Buy this now</div>{}<footer>All about us</footer><script>x='<p>no</p>'</script></body>"
    text = "A&B\nFirst part goes on © here with more words to read.\nSecond part ends the text with some more words."
    pages = [(i, "u", around.format(f"<article>{body}</article>")) for i in range(20)] + [(20, "u", around.format(f"<div>{body}</div>")),
                                                                                          (21, None, None), (22, "u", ""), (None, "u", "<p>a < b")]
    rows = html_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    got = {r["page_id"]: r["text"] for r in rows}
    assert got == {i: text for i in range(21)} | {21: "", 22: "", None: "a < b"}
    assert all(r["n_chars"] == len(r["text"]) for r in rows)
    assert html_text.extract_text(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_wrappers_are_not_set_apart():
    # Made-up pages whose wrappers have names that elsewhere mark a side part.
    story = "<p>" + "This story goes on for quite some words. " * 5 + "</p>"
    text = " ".join(["This story goes on for quite some words."] * 5)
    replies = "<div class=comments>" + "<p>I am a reader with much to say.</p>" * 20 + "</div>"
    side = "<div class=sidebar><p>Read this as well</p></div>"
    for page in ("<body class='has-sidebar'>{}</body>", "<body><div id=page class='with-sidebar'>{}</div></body>",
                 "<body><article class='post category-social'>{}</article></body>", "<body><form action='/'><div>{}</div></form></body>"):
        assert html_text.Extractor({}).extract(page.format(story + side)) == text
    assert html_text.Extractor({}).extract(f"<body class='no-sidebar'><article>{story}</article>{replies}</body>") == text


def test_weights_come_from_the_few_pages_that_name_an_article(spark):
    # Made-up pages, of which one in a hundred names its article.
    pages = [(i, "<body><article><p>a b c</p></article></body>" if i % 100 == 0 else "<body><p>a b c</p></body>") for i in range(1_000)]
    learned = html_text.learn(spark.createDataFrame(pages, "page_id bigint, html string"), about=10)
    assert learned.weights["in article"] > 0


def test_language_model(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 20)  # so that most words are looked up by the join
    rng = random.Random(6)
    # Two made-up languages: what comes before tells which words may follow.
    lines = [(i, " ".join(w + ("us" if i % 2 else "ing") for w in sentence(rng, 30).split())) for i in range(400)]
    docs = spark.createDataFrame(lines, "doc_id bigint, text string")
    model = language_model.learn(docs.filter("doc_id < 300"))
    seen = Counter(w for i, text in lines if i < 300 for w in [*text.lower().split(), "\n"])
    n, v = sum(seen.values()), len(seen)
    rows = model.score(docs).collect()
    assert len(rows) == len(lines) and (model.n_tokens, model.n_types) == (n, v)
    text_of = dict(lines)
    for r in rows:
        words = [*text_of[r["doc_id"]].split(), "\n"]
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(w in seen for w in words))
        assert abs(r["base_score"] - sum(log10((seen[w] + 1) / (n + v + 1)) for w in words)) < 1e-6
    held_out = [r for r in rows if r["doc_id"] >= 300]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.2 * sum(r["n_tokens"] for r in held_out)
    assert model.score(odd_docs).count() == odd_docs.count()
    # Given any word, the shares of all words of a class sum to one: those in pairs, those in none and the unknown one.
    f, leading = model.followers, language_model.LEADING
    gained = np.zeros_like(f.rest)
    place = dict(zip(model.frequent.leading.tolist(), range(len(model.frequent.words))))
    class_of = {w["word"]: model.class_of[w["ending"]] for w in model.counts.collect()}
    for pair, gain in zip(f.pairs.tolist(), f.gains):
        at = place[pair % leading]
        k = class_of[model.frequent.words[at]]
        gained[pair // leading, k] += (10 ** gain - 1) * (model.frequent.counts[at] + 1) / model.class_sizes[k]
    assert len(f.pairs) and np.allclose(1 + gained, 10 ** f.rest)
    assert language_model.learn(no_docs, steps=1).score(no_docs).count() == 0


def test_word_order_within_a_class_matters(spark):
    # Made-up texts: the words all end alike, so they share a class, and each is followed by one other.
    ring = [f"{a}{b}xing" for a in "bcdfg" for b in "aeiou"]
    texts = [(i, " ".join(ring[(i + k) % len(ring)] for k in range(40))) for i in range(200)]
    model = language_model.learn(spark.createDataFrame(texts, "doc_id bigint, text string"), steps=2)
    swapped = texts[0][1].split()
    swapped[3], swapped[9] = swapped[9], swapped[3]
    pair = spark.createDataFrame([(0, texts[0][1]), (1, " ".join(swapped))], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in model.score(pair).collect()}
    assert score[0] > score[1] + 1
