"""The best documents for each of a set of queries, by impact lists and the Best Position Algorithm.

A document's score for a query is the sum of its terms' impacts. Each term has a list of the documents
that hold it, highest impact first. The lists of a query are read from the top, side by side. A document met
in one of them is looked up in the others at once, so its score is complete. The best position of a list is the end of
the unbroken run of places that are known from its top, whether by reading or by looking up. No document that is
still unknown can score more than the impacts at these places together, and once that is less than the k-th best score the
query is answered.

Documents are indexed in parts, each with its own lists but with the weights of the whole corpus, so the
best of the parts' best are the best of all.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from murmur.llm.staging import staged

#: Queries whose terms and results are handled in one pass over the documents.
QUERIES = 20_000
#: Entries of the lists that one part of the index holds.
PART_ENTRIES = 2_000_000
#: Places of each list that are read at first before the lists are compared; later ever more.
FIRST_PLACES = 64
ENTRY = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
#: What separates terms becomes a space, A to Z lower case. All bytes of other characters than ASCII belong to terms.
TERM_BYTES = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of ASCII letters, digits and all characters beyond ASCII. Null has none."""
    return (text or b"").translate(TERM_BYTES).split()


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each row of ``queries(item_id, text)`` the ``k`` best of ``docs(doc_id, text)``.

    Only scores above 0 count, and equal scores go by ``doc_id``, null first. Rows that repeat a document are documents of their own.
    Rows that repeat a query are answered once; the same id with another text is another query. A query
    without terms has no result, and neither has an empty table.
    """
    asked = queries.select("item_id", "text").distinct()
    blocks = max(1, math.ceil(asked.count() / QUERIES))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    found = [_search_block(docs, asked.filter(F.col("block") == block), k) for block in range(blocks)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _search_block(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    rows = queries.select("item_id", F.col("text").cast("binary").alias("text")).collect()  # about QUERIES rows
    wanted = [Counter(terms_of(row["text"])) for row in rows]
    numbers = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    index = staged(_index(docs, numbers), "search-index")
    whole = index.agg(F.count("*").alias("n"), F.sum("length").alias("length")).first()
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()  # one row a term of the queries
    weights = np.zeros(len(numbers), np.int64)
    for row in held:
        weights[row["term"]] = math.floor(1000 * math.log((2 * whole["n"] + 2) / (2 * row["count"] + 1)))
    asked = [(np.array([numbers[t] for t in terms], np.int64), np.array(list(terms.values()), np.int64)) for terms in wanted]
    shared = docs.sparkSession.sparkContext.broadcast((asked, weights, whole["n"], whole["length"]))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights, n_docs, total = shared.value
        for part in _parts(batches):
            lists = ImpactLists(*part, weights, n_docs, total)
            for number, (terms, times) in enumerate(asked):
                ids, scores = lists.best(terms, times, k)
                if len(ids):
                    yield pa.record_batch([pa.array(np.full(len(ids), number, np.int32)), ids, pa.array(scores)], names=["query", "doc_id", "score"])

    found = index.mapInArrow(best, "query int, doc_id bigint, score bigint")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    top = found.withColumn("rank", place).filter(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                            f"query int, item_id {queries.schema['item_id'].dataType.simpleString()}")
    return top.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def _index(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Each document that has terms: how many, and which of ``numbers`` how often."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column(1):
                words = terms_of(text.as_py())
                found = [(i, n) for word, n in Counter(words).items() if (i := number(word)) is not None]
                lengths.append(len(words))
                terms.append([i for i, _ in found])
                counts.append([n for _, n in found])
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(counts, pa.list_(pa.int32()))], names=["doc_id", "length", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(entries, ENTRY).filter("length > 0")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``ids, lengths, entries per document, terms, counts`` of as many documents as one part holds."""
    kept, entries = [], 0
    for batch in batches:
        kept.append(batch)
        entries += len(batch.column(2).flatten())
        if entries >= PART_ENTRIES:
            yield _part(kept)
            kept, entries = [], 0
    if kept:
        yield _part(kept)


def _part(batches: list[pa.RecordBatch]) -> tuple:
    table = pa.Table.from_batches(batches).combine_chunks()
    ids, lengths, terms, counts = (table.column(i).combine_chunks() for i in range(4))
    sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
    return ids, lengths.to_numpy(), sizes, terms.flatten().to_numpy(), counts.flatten().to_numpy()


class ImpactLists:
    """The lists of one part of the documents, and for each document its places in them."""

    def __init__(self, ids: pa.Array, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, total: int):
        order = pa.compute.sort_indices(ids, null_placement="at_start").to_numpy()
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.ids = ids.take(pa.array(order))  # documents are numbered in the order that settles ties
        doc = np.repeat(rank, sizes)
        long_as = np.repeat(25 + 75 * lengths.astype(np.int64) * n_docs // total, sizes)
        count = counts.astype(np.int64)
        impact = weights[terms] * (1_000_000_000 * count // (1_000 * count + 8 * long_as))

        by_impact = np.lexsort((doc, -impact, terms))
        self.docs, self.impacts = doc[by_impact], impact[by_impact]
        self.starts = np.searchsorted(terms[by_impact], np.arange(len(weights) + 1))
        place = np.empty(len(doc), np.int64)
        place[by_impact] = np.arange(len(doc))
        by_doc = np.argsort(doc, kind="stable")
        self.doc_terms, self.doc_places = terms[by_doc], place[by_doc]
        self.doc_starts = np.concatenate(([0], np.cumsum(sizes[order])))

    def best(self, terms: np.ndarray, times: np.ndarray, k: int) -> tuple[pa.Array, np.ndarray]:
        """Ids and scores of the ``k`` best documents for a query that holds ``terms`` so many ``times``."""
        held = self.starts[terms + 1] > self.starts[terms]
        terms, times = terms[held], times[held]
        starts, ends = self.starts[terms], self.starts[terms + 1]
        slot = np.full(len(self.starts), -1)
        slot[terms] = np.arange(len(terms))
        known = [np.zeros(end - start + 1, bool) for start, end in zip(starts, ends)]  # the last place stays unknown
        met = np.zeros(len(self.ids), bool)
        positions = np.zeros(len(terms), np.int64)
        top_docs, top_scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at, step = 0, FIRST_PLACES
        while len(terms) and (at < ends - starts).any():
            read = np.concatenate([self.docs[start + at:min(start + at + step, end)] for start, end in zip(starts, ends)])
            new = np.unique(read[~met[read]])
            met[new] = True
            scores = self._look_up(new, slot, times, starts, known)
            docs, scores = np.concatenate((top_docs, new)), np.concatenate((top_scores, scores))
            order = np.lexsort((docs, -scores))[:k]
            top_docs, top_scores = docs[order], scores[order]
            at, step = at + step, 2 * step
            positions = np.array([place + int(np.argmin(seen[place:])) for place, seen in zip(positions, known)])
            open_lists = positions < ends - starts
            # The next place bounds all that are still unknown: it is the best of them.
            limit = int((times * self.impacts[np.minimum(starts + positions, ends - 1)])[open_lists].sum())
            if len(top_scores) == k and limit < top_scores[-1]:
                break
        above = top_scores > 0
        return self.ids.take(pa.array(top_docs[above])), top_scores[above]

    def _look_up(self, docs: np.ndarray, slot: np.ndarray, times: np.ndarray, starts: np.ndarray, known: list[np.ndarray]) -> np.ndarray:
        """The whole scores of ``docs``; marks their places in the query's lists as known."""
        first, size = self.doc_starts[docs], self.doc_starts[docs + 1] - self.doc_starts[docs]
        entries = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        lists = slot[self.doc_terms[entries]]
        wanted = np.flatnonzero(lists >= 0)
        lists, places, owner = lists[wanted], self.doc_places[entries[wanted]], np.repeat(np.arange(len(docs)), size)[wanted]
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, owner, times[lists] * self.impacts[places])
        by_list = np.argsort(lists, kind="stable")
        for number, some in enumerate(np.split(places[by_list], np.searchsorted(lists[by_list], np.arange(1, len(starts))))):
            known[number][some - starts[number]] = True
        return scores
