"""Token ids in files that give any token without decoding a block.

Directly addressable codes: an id is cut into chunks of eight bits, lowest first. Level 0 holds
the first chunk of every id; a bitmap beside it says which ids go on, and those have their next
chunk in level 1, and so on. The chunk of an id in the next level stands where the bitmap's
count of ones before it says, and a directory holds that count for every 512th bit. So a
token is found by one look-up and a short count per level.

A store is a Parquet table of segments. A segment holds the ids of consecutive documents
as one such code (``payload``), with the documents' ids and the places where they start.
Each writing task makes one part of the order; ``before`` counts the ids in a part's earlier segments.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from murmur.llm.text import pieces

#: Bytes between two entries of a rank directory.
STEP = 64
SEGMENT_TOKENS = 500_000
CACHED_WORDS = 600_000
#: Characters of text that are encoded at a time.
SLICE_CHARS = 2_000_000
SEGMENT = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
                     ("doc_ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("payload", pa.binary())])
SEGMENT_SQL = "part int, segment int, before bigint, n_tokens bigint, doc_ids array<bigint>, starts array<bigint>, payload binary"


def pack(ids: np.ndarray) -> bytes:
    """The code of unsigned 32-bit ids: per level a header (chunks, bitmap bytes), chunks, bitmap and directory."""
    out, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(np.pad(bits, (0, -len(bits) % STEP)).reshape(-1, STEP)).sum(axis=1, dtype=np.uint32)
        ranks = np.concatenate((np.zeros(1, np.uint32), np.cumsum(ones, dtype=np.uint32)))
        out += [struct.pack("<II", len(rest), len(bits)), (rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), ranks.astype("<u4").tobytes()]
        rest = rest[more] >> 8
    return b"".join(out)


class Codes:
    """Reads ids from a code made by ``pack``."""

    def __init__(self, payload: bytes):
        self.levels, at = [], 0
        while at < len(payload):
            n, n_bits = struct.unpack_from("<II", payload, at)
            chunks = np.frombuffer(payload, np.uint8, n, at + 8)
            bits = np.frombuffer(payload, np.uint8, n_bits, at + 8 + n)
            n_ranks = -(-n_bits // STEP) + 1
            ranks = np.frombuffer(payload, "<u4", n_ranks, at + 8 + n + n_bits)
            self.levels.append((chunks, bits, ranks))
            at += 8 + n + n_bits + 4 * n_ranks

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, read from its own chunks alone."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[i]) << (8 * level)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            i = self._rank(level, i)
        return value

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, as unsigned 32-bit numbers."""
        ids, where, lo, hi = np.zeros(stop - start, np.uint32), slice(None), start, stop
        for level, (chunks, bits, _) in enumerate(self.levels):
            if lo == hi:
                break
            ids[where] |= chunks[lo:hi].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[lo >> 3:(hi + 7) >> 3], bitorder="little")[lo & 7:(lo & 7) + hi - lo].astype(bool)
            where = np.flatnonzero(more) if level == 0 else where[more]
            lo = self._rank(level, lo)
            hi = lo + len(where)
        return ids

    def _rank(self, level: int, i: int) -> int:
        """The ones in a level's bitmap before bit ``i``."""
        _, bits, ranks = self.levels[level]
        block = (i >> 3) // STEP
        count = int(ranks[block]) + int(np.bitwise_count(bits[block * STEP:i >> 3]).sum())
        return count + (int(bits[i >> 3]) & ((1 << (i & 7)) - 1)).bit_count() if i & 7 else count


class Encoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct word once.

    Such a tokenizer never joins characters across a single space that follows a character other than white
    space, so a text can be cut there and the ids of its pieces put together.
    """

    def __init__(self, definition: str, end_id: int):
        self.tokenizer = Tokenizer.from_str(definition)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.end = np.array([end_id], "<u4").tobytes()
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids and the end id, as little-endian unsigned 32-bit numbers."""
        cut = [pieces(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        firsts = {pieces[0] for pieces in cut}
        heads = dict(zip(firsts, map(_ids, self.tokenizer.encode_batch_fast(list(firsts), add_special_tokens=False))))
        self._learn(set().union(*(pieces[1:] for pieces in cut)) - self.known.keys())
        find = self.known.__getitem__
        return [b"".join((heads[pieces[0]], *map(find, pieces[1:]), self.end)) for pieces in cut]

    def _learn(self, new: set[str]) -> None:
        """Encode pieces that follow a space. Joined, they are told apart by the tokens that open with a space."""
        plain = [piece for piece in new if " " not in piece]
        for at in range(0, len(plain), 5_000):
            some = plain[at:at + 5_000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            starts = np.flatnonzero(self.opens[ids])
            if len(starts) == len(some):
                code, cuts = ids.tobytes(), [*(starts * 4).tolist(), len(ids) * 4]
                self.known.update(zip(some, [code[i:j] for i, j in zip(cuts, cuts[1:])]))
            else:
                new = new | set(some)
        rest = [piece for piece in new if piece not in self.known]
        found = self.tokenizer.encode_batch_fast([" " + piece for piece in rest], add_special_tokens=False)
        self.known.update(zip(rest, map(_ids, found)))


@lru_cache(maxsize=1)
def _encoder(definition: str, end_id: int) -> Encoder:
    """The encoder of this worker process, kept from task to task with the words it knows."""
    return Encoder(definition, end_id)


def _ids(encoding) -> bytes:
    return np.array(encoding.ids, "<u4").tobytes()


def write_store(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2) -> None:
    """Write the ids of every text of ``docs``, each followed by ``end_id``, in ascending order of ``doc_id``.

    A null text counts as empty, a null id comes first, and rows that repeat an id follow each
    other by a hash of the text. An empty table gives a store without segments.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, part, number = _encoder(definition.value, end_id), TaskContext.get().partitionId(), 0
        ids, codes, size, before = [], [], 0, 0
        for doc_id, code in _encoded(batches, encoder):
            ids.append(doc_id)
            codes.append(code)
            size += len(code) // 4
            if size >= SEGMENT_TOKENS:
                yield _segment(part, number, before, ids, codes)
                ids, codes, size, number, before = [], [], 0, number + 1, before + size
        if ids:
            yield _segment(part, number, before, ids, codes)

    # The range is cut by small keys: Spark samples them to the driver.
    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(segments, SEGMENT_SQL).write.parquet(path)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[int | None, bytes]]:
    ids, texts, chars = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            chars += len(texts[-1])
            if chars >= SLICE_CHARS:
                yield from zip(ids, encoder.encode(texts))
                ids, texts, chars = [], [], 0
    if ids:
        yield from zip(ids, encoder.encode(texts))


def _segment(part: int, number: int, before: int, ids: list[int | None], codes: list[bytes]) -> pa.RecordBatch:
    lengths = np.fromiter(map(len, codes), np.int64, len(codes)) // 4
    starts = np.cumsum(lengths) - lengths
    values = [[part], [number], [before], [int(lengths.sum())], [ids], [starts], [pack(np.frombuffer(b"".join(codes), "<u4"))]]
    return pa.record_batch([pa.array(v, field.type) for v, field in zip(values, SEGMENT)], schema=SEGMENT)


def read_documents(store: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document of a store, from its files.

    ``start`` counts the ids of all documents before it.
    """
    # One number for each task that wrote the store reaches the driver.
    sizes = {row["part"]: row["n"] for row in store.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}
    bases = store.sparkSession.sparkContext.broadcast(dict(zip(sorted(sizes), accumulate((sizes[p] for p in sorted(sizes)), initial=0))))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                codes, starts = Codes(row["payload"]), row["starts"]
                stops = [*starts[1:], row["n_tokens"]]
                sums = [zlib.crc32(codes.read(i, j).astype("<u4")) for i, j in zip(starts, stops)]
                starts, stops, base = np.array(starts), np.array(stops), bases.value[row["part"]] + row["before"]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + base, pa.int64()),
                                       pa.array(stops - starts, pa.int64()), pa.array(sums, pa.int64())],
                                      names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return store.mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
