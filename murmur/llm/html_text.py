"""The main text of web pages by a maximum-scoring subsequence.

A page is a sequence of words and tags. Words raise the score of a region and tags lower it, by
weights learned from pages whose markup names its article: how much likelier each kind of token
is inside than outside. One linear scan finds the contiguous region with the highest score.
What a page sets apart inside that region, such as a form or the readers' comments, is left out,
unless it holds most of the page's running text: then it is a wrapper around the page.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.llm.text import sample

#: Comments, elements whose content is not text, tags, and text.
TOKENS = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"""
                    r"""|<(/?)([a-z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>|[^<]+|<""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
#: Elements that stand for a part of the page; they are closed in order.
PARTS = {"body", "nav", "header", "footer", "aside", "main", "article", "section", "div", "form", "ul", "ol", "table", "menu",
         "dialog", "figure", "button"}
#: Parts that are never main text.
APART = {"nav", "footer", "aside", "menu", "dialog", "button"}
#: Parts that are main text whatever their names say.
NEVER_APART = {"body", "main", "article"}
#: Words in class, id and role names that hint, as a form does, that a part is not main text.
APART_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
               "consent", "cookie", "cookies", "disqus", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice",
               "popup", "promo", "related", "replies", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
BLOCKS = PARTS | {"address", "blockquote", "dd", "dl", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "hr", "li", "p", "pre",
                  "td", "th", "tr"}


@dataclass
class Part:
    """A part of a page, with the words of running text in it and how many of them stand in an article."""

    name: str
    parent: int
    article: bool
    never_main: bool
    doubtful: bool
    words: int = 0
    article_words: int = 0
    apart: bool = False


def read_tokens(html: str) -> Iterator[tuple[str, str, bool, bool]]:
    """``(kind, text, apart, article)`` for each tag and text of a page, in order.

    The kind of a tag is its name, that of a text the part of the page it stands in; ``apart`` says that it
    belongs to a part that is not main text, ``article`` that it stands in the page's named article.
    """
    parts, open_parts, tokens, linked = [Part("page", -1, False, False, False)], [0], [], False
    for token in TOKENS.finditer(html):
        text, name = token[0], (token[3] or "").lower()
        at = open_parts[-1]
        part = parts[at]
        if not name:
            if text[0] != "<" or text == "<":
                tokens.append(("", text, at))
                if not linked and not part.never_main:
                    n = len(text.split())
                    part.words += n
                    part.article_words += n * part.article
            continue
        if name == "a" or name in BLOCKS:
            linked = name == "a" and not token[2]
        if token[2]:
            if name in PARTS and any(name == parts[k].name for k in open_parts[1:]):
                while parts[open_parts.pop()].name != name:
                    pass
            tokens.append((f"/{name}", "", at))
            continue
        if name in PARTS:
            words = {w for found in NAMES.findall(token[4]) for w in re.split(r"[^a-z]+", "".join(found).lower())}
            # A header inside the article holds its title; elsewhere it is the page's own.
            never_main = part.never_main or name in APART or (name == "header" and not part.article)
            doubtful = name == "form" or (name not in NEVER_APART and bool(words & APART_NAMES))
            parts.append(Part(name, at, part.article or name in ("article", "main"), never_main, doubtful))
            at = len(parts) - 1
            open_parts.append(at)
        tokens.append((name, "", at))
    _set_apart(parts)
    for kind, text, at in tokens:
        part = parts[at]
        yield kind or f"in {'apart' if part.apart else part.name}", text, part.apart, part.article


def _set_apart(parts: list[Part]) -> None:
    """Decide which parts are not main text; parts come after those around them."""
    for part in reversed(parts[1:]):
        parts[part.parent].words += part.words
        parts[part.parent].article_words += part.article_words
    page = parts[0]
    for part in parts[1:]:
        # Long comments can hold most of the words too, but a wrapper leaves hardly any of the article outside.
        wraps = 2 * part.words > page.words and 10 * part.article_words >= 9 * page.article_words
        part.apart = parts[part.parent].apart or part.never_main or (part.doubtful and not wraps)


def count_tokens(html: str) -> dict[str, list[int]]:
    """How often each kind of token stands inside and outside the article of a page that names one."""
    found: dict[str, list[int]] = {}
    for kind, text, apart, article in read_tokens(html):
        inside = article and not apart
        found.setdefault(kind, [0, 0])[0 if inside else 1] += len(text.split()) if text else 1
    return found


class Extractor:
    """Finds the main text of a page by the weights of its tokens."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def extract(self, html: str | None) -> str:
        """The text of the best region: one line per block, white space as single spaces; empty if no words score."""
        tokens = list(read_tokens(html or ""))
        best, first, last, total, start = 0.0, 0, 0, 0.0, 0
        for i, (kind, text, apart, _) in enumerate(tokens):
            total += self._score(kind, text, apart)
            if total > best:
                best, first, last = total, start, i + 1
            if total <= 0:
                total, start = 0.0, i + 1
        lines, line = [], []
        for kind, text, apart, _ in tokens[first:last]:
            if text and not apart:
                line.append(unescape(text))
            elif kind.lstrip("/") in BLOCKS:
                lines.append("".join(line))
                line = []
            elif kind == "br":
                line.append(" ")
        return "\n".join(filter(None, (" ".join(part.split()) for part in [*lines, "".join(line)])))

    def _score(self, kind: str, text: str, apart: bool) -> float:
        """Words score above zero and tags below; all of a part that is set apart costs a little."""
        weight, n = self.weights.get(kind, 0.0), len(text.split())
        if apart:
            return -0.1 * min(n, 20) if text else -0.1
        return n * max(weight, 0.5) if text else min(weight, 0.0) - 0.1

    def texts(self, html: Column) -> Column:
        extractor = self

        @F.arrow_udf("string")
        def of_batch(pages: pa.Array) -> pa.Array:
            return pa.array([extractor.extract(p.as_py()) for p in pages], pa.string())

        return of_batch(html)


def learn(pages: DataFrame, about: int = 2_000) -> Extractor:
    """Learn the weights from about ``about`` of the pages that name their article, picked by a hash of the id.

    A weight is the log ratio of a kind's share of the tokens inside and outside the articles, one added to
    each count. Without such pages all words count alike and so do all tags.
    """
    named = sample(pages.filter(F.col("html").rlike(f"(?i){ARTICLE.pattern}")), about, "page_id").select("html")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0):
                for kind, (n_in, n_out) in count_tokens(page.as_py()).items():
                    inside[kind] += n_in
                    outside[kind] += n_out
        kinds = sorted(outside)
        yield pa.record_batch([pa.array(kinds, pa.string()), pa.array([inside[k] for k in kinds], pa.int64()),
                               pa.array([outside[k] for k in kinds], pa.int64())], names=["kind", "inside", "outside"])

    found = (named.mapInArrow(counts, "kind string, inside bigint, outside bigint").groupBy("kind")
             .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
             .orderBy(F.desc(F.col("inside") + F.col("outside")), "kind").limit(1_000).collect())
    all_in, all_out = (sum(row[side] + 1 for row in found) for side in ("inside", "outside"))
    return Extractor({row["kind"]: math.log((row["inside"] + 1) / all_in) - math.log((row["outside"] + 1) / all_out) for row in found})


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; a page without main text, or a null one, has an empty text."""
    text = learn(pages).texts(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
