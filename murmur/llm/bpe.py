"""Byte-level BPE encoding by a lexicon of frequent words, with exact merges for all others.

A text is cut at each space behind a character other than white space, since such a tokenizer joins nothing
across it. Most of these pieces are a few frequent words. Their ids stand in a lexicon: the smallest acyclic automaton of the words, which shares
their endings as well as their beginnings. Each arc carries a number, and a word's numbers add up to
its place in the list of all words, where its ids are. The lexicon is one file that Spark brings to every executor and that
its workers map into memory together. All other pieces are merged pair by pair, in the tokenizer's order.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.automata import add_words
from murmur.llm.staging import staged, stored_file
from murmur.llm.text import pieces, words

#: A word is frequent if it makes up one in so many words of the corpus, so no more than that can be.
LEXICON_SHARE = 1_000_000
#: Characters of text that are encoded at a time.
SLICE_CHARS = 3_000_000
END = " "
WHITE = re.compile(r"\s")
NEVER = np.iinfo(np.int32).max


def frequent_words(docs: DataFrame, share: int = LEXICON_SHARE) -> list[str]:
    """The words that make up at least one in ``share`` of those that occur twice or more in ``docs(text)``."""
    counts = docs.select(F.explode(words(F.col("text"))).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = staged(counts.filter("n > 1"), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return [row["word"] for row in counts.filter(F.col("n") * share >= total).select("word").collect()]  # at most ``share`` rows


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, ids`` for every row of ``docs(doc_id, text)``: its ids under a byte-level BPE tokenizer.

    They are those that the tokenizer itself gives without adding special tokens. A null or empty text has none.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    lexicon = compile_lexicon(frequent_words(docs), Merger(definition))
    path = stored_file(spark, "lexicon", lexicon)
    spark.sparkContext.addFile(path)
    name, shared = os.path.basename(path), spark.sparkContext.broadcast(definition)

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(name, shared.value)
        for doc_ids, texts in _slices(batches):
            yield pa.record_batch([pa.array(doc_ids, pa.int64()), encoder.encode(texts)], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(ids, "doc_id bigint, ids array<int>")


def decode(ids: Column, tokenizer_file: str) -> Column:
    """The text of an array of ids, special tokens included. Bytes that are no valid UTF-8 become U+FFFD, null an empty text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = _token_bytes(json.loads(file.read()))

    @F.arrow_udf("string")
    def text(batch: pa.Array) -> pa.Array:
        rows = (row.values.to_numpy().tolist() if row.is_valid else () for row in batch)
        return pa.array([b"".join(map(tokens.__getitem__, row)).decode("utf-8", "replace") for row in rows], pa.string())

    return text(ids)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    doc_ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            doc_ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= SLICE_CHARS:
                yield doc_ids, texts
                doc_ids, texts, chars = [], [], 0
    if doc_ids:
        yield doc_ids, texts


def compile_lexicon(frequent: list[str], merger: Merger) -> bytes:
    """The lexicon file of words without spaces: their automaton, and their ids where they follow a space.

    It holds the number of arcs and of words, then the arcs (key, goal, number) sorted by key, and the ids with their starts.
    """
    states: dict[tuple, int] = {}
    arcs: list[dict[str, int]] = []
    # Each byte is one letter here, so that an arc's key is its state's number and a byte.
    coded = sorted(word.encode().decode("latin-1") + END for word in set(frequent) if word and END not in word)
    first = add_words(coded, states, arcs)
    below = []  # words that can be read from each state; its followers come before it
    for out in arcs:
        below.append(sum(below[goal] for goal in out.values()) if out else 1)
    rows = []
    for state, out in enumerate(arcs):
        passed = 0
        for letter, goal in out.items():
            rows.append((state << 8 | ord(letter), goal, passed))
            passed += below[goal]
    table = np.array(sorted(rows), np.int64).reshape(-1, 3)
    starts, ids = merger.ids([word[:-1].encode("latin-1").decode() for word in coded])
    head = np.array([len(table), len(coded), first if coded else 0], np.int64)
    return b"".join(part.tobytes() for part in (head, table.T.copy(), starts.astype(np.int64), ids.astype(np.int32)))


class Lexicon:
    """Finds the ids of many words at once in a file made by ``compile_lexicon``."""

    def __init__(self, path: str):
        numbers = np.memmap(path, np.int64, "r", shape=os.path.getsize(path) // 8)
        n_arcs, n_words, self.first = map(int, numbers[:3])
        self.keys, self.goals, self.passed = (numbers[3 + i * n_arcs:3 + (i + 1) * n_arcs] for i in range(3))
        self.starts = numbers[3 + 3 * n_arcs:4 + 3 * n_arcs + n_words]
        self.ids = np.memmap(path, np.int32, "r", offset=8 * (4 + 3 * n_arcs + n_words), shape=int(self.starts[-1])) if n_words else np.zeros(0, np.int32)

    def places(self, some: list[str]) -> np.ndarray:
        """The place of each word in the lexicon, -1 for those that it lacks."""
        coded = [word.encode() + END.encode() for word in some]
        size = np.fromiter(map(len, coded), np.int64, len(coded))
        text, at = np.frombuffer(b"".join(coded), np.uint8), np.cumsum(size) - size
        found, alive = np.full(len(some), -1), np.arange(len(some) if len(self.keys) else 0)
        state, place = np.full(len(alive), self.first), np.zeros(len(alive), np.int64)
        step = 0
        while len(alive):  # all words go on by one letter
            key = state << 8 | text[at[alive] + step]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            reads = self.keys[arc] == key
            alive, arc = alive[reads], arc[reads]
            state, place = self.goals[arc], place[reads] + self.passed[arc]
            step += 1
            ends = size[alive] == step
            found[alive[ends]] = place[ends]
            alive, state, place = alive[~ends], state[~ends], place[~ends]
        return found


class Merger:
    """Encodes pieces that follow a space by a byte-level BPE tokenizer's own merges, many at once."""

    def __init__(self, definition: str):
        model = json.loads(definition)["model"]
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = model["vocab"]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        self.order = np.argsort(keys)  # a merge's rank is its place in the tokenizer's list
        self.keys = keys[self.order]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.letters = np.array([vocabulary[letter] for letter in BYTE_LETTERS], np.int64)

    def ids(self, some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``starts, ids``: the ids of ``some[i]`` stand from ``starts[i]`` up to ``starts[i + 1]``."""
        # 0: one part, its Latin letters; 1: several parts; 2: white space or added tokens within, left to the tokenizer
        kind = np.fromiter((0 if piece.isalpha() and (piece.isascii() or max(piece) < "\u0250") else
                            2 if not piece or WHITE.search(piece) or any(token in piece for token in self.added) else 1
                            for piece in some), np.int8, len(some))
        words, mixed, others = ([some[i] for i in np.flatnonzero(kind == k)] for k in range(3))
        # Joined by spaces, mixed pieces come apart again where a part begins with one.
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str("".join(" " + piece for piece in mixed))]
        opens = np.flatnonzero(np.fromiter((part[0] == "Ġ" for part in parts), bool, len(parts)))
        whole = [found.ids for found in self.tokenizer.encode_batch_fast([" " + piece for piece in others], add_special_tokens=False)]

        word_ids, word_sizes = self._merge([(" " + word).encode() for word in words])
        part_ids, part_sizes = self._merge([bytes(map(BYTE_OF.__getitem__, part)) for part in parts])
        sizes = np.zeros(len(some), np.int64)
        sizes[kind == 0] = word_sizes
        sizes[kind == 1] = np.add.reduceat(part_sizes, opens) if parts else 0
        sizes[kind == 2] = list(map(len, whole))
        ids, kinds = np.zeros(sizes.sum(), np.int64), np.repeat(kind, sizes)
        ids[kinds == 0], ids[kinds == 1], ids[kinds == 2] = word_ids, part_ids, list(chain.from_iterable(whole))
        return np.concatenate(([0], np.cumsum(sizes))), ids

    def _merge(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in a row, and how many each part has."""
        symbols = self.letters[np.frombuffer(b"".join(parts), np.uint8)]
        owner = np.repeat(np.arange(len(parts)), np.fromiter(map(len, parts), np.int64, len(parts)))
        rank = self._ranks(symbols, owner, np.arange(len(symbols)))
        owners, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(symbols):
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            stay = best != NEVER
            owners.append(owner[~stay])
            ids.append(symbols[~stay])
            at = np.flatnonzero((rank == best) & stay)
            # In a row of one letter, each pair takes the first two that are left.
            runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            at = at[(np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stay[at + 1] = False
            moved = (np.cumsum(stay) - 1)[at]
            symbols, owner, rank = symbols[stay], owner[stay], rank[stay]
            changed = np.concatenate((moved, moved[moved > 0] - 1))
            rank[changed] = self._ranks(symbols, owner, changed)
        owner = np.concatenate(owners)
        return np.concatenate(ids)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(parts))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each symbol ``at`` a place with the next one of its part, ``NEVER`` if there is none."""
        after = np.minimum(at + 1, len(symbols) - 1)
        key = symbols[at] << 32 | symbols[after]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[place] == key) & (owner[at] == owner[after]) & (after > at), self.order[place], NEVER)


class Encoder:
    """Encodes whole texts with a lexicon, and by merging what it lacks."""

    def __init__(self, lexicon: Lexicon, merger: Merger):
        self.lexicon, self.merger = lexicon, merger

    def encode(self, texts: list[str]) -> pa.ListArray:
        cut = [pieces(text) for text in texts]
        numbers: dict[str, int] = defaultdict(count().__next__)
        rows = np.fromiter(map(numbers.__getitem__, chain.from_iterable(some[1:] for some in cut)), np.int64)
        starts, ids = self._known(list(numbers))
        # The first piece of a text follows no space.
        heads = [found.ids for found in self.merger.tokenizer.encode_batch_fast([some[0] for some in cut], add_special_tokens=False)]
        sizes, out, at = np.diff(starts), [], 0
        for some, head in zip(cut, heads):
            mine = rows[at:at + len(some) - 1]
            at += len(some) - 1
            size = sizes[mine]
            place = np.repeat(starts[mine] - np.cumsum(size) + size, size) + np.arange(size.sum())
            out.append(np.concatenate((np.array(head, np.int32), ids[place])))
        ends = np.concatenate(([0], np.cumsum([len(row) for row in out])))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(out).astype(np.int32)))

    def _known(self, some: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of each piece, as ``Merger.ids`` gives them."""
        place = self.lexicon.places(some)
        lacks = np.flatnonzero(place < 0)
        merged_starts, merged = self.merger.ids([some[i] for i in lacks])
        first, last = (np.zeros(len(some), np.int64) for _ in range(2))
        has = place >= 0
        first[has], last[has] = self.lexicon.starts[place[has]], self.lexicon.starts[place[has] + 1]
        first[lacks], last[lacks] = merged_starts[:-1] + len(self.lexicon.ids), merged_starts[1:] + len(self.lexicon.ids)
        size = last - first
        ids = np.concatenate((self.lexicon.ids, merged))[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]
        return np.concatenate(([0], np.cumsum(size))), ids


@lru_cache(maxsize=1)
def _encoder(lexicon: str, definition: str) -> Encoder:
    """The encoder of this worker process, kept from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(Lexicon(SparkFiles.get(lexicon)), Merger(definition))


def _byte_letters() -> str:
    """The letter that stands for each byte in the vocabulary: printable ones for themselves, the others from U+0100 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return "".join(chr(byte if byte in own else next(others)) for byte in range(256))


BYTE_LETTERS = _byte_letters()
BYTE_OF = {letter: byte for byte, letter in enumerate(BYTE_LETTERS)}


def _token_bytes(definition: dict) -> dict[int, bytes]:
    """The bytes of every token; an added token's are its own text."""
    tokens = {i: bytes(map(BYTE_OF.__getitem__, token)) if all(letter in BYTE_OF for letter in token) else token.encode()
              for token, i in definition["model"]["vocab"].items()}
    return tokens | {token["id"]: token["content"].encode() for token in definition["added_tokens"]}
