"""Token ids in files of fixed-width packed blocks.

A token table is a Parquet folder with one row per block:

======== ============= ==========================================================
shard    int           shards in ascending order hold ascending document ids
first    long          position of the block's first id within its shard
doc_ids  array<long>   the documents whose ids the block holds, in order
lengths  array<long>   ids of each document, its end id included
width    int           bits per id: the fewest that hold every id of the vocabulary
ids      binary        the ids, ``width`` bits each, lowest bit first
======== ============= ==========================================================

Blocks hold whole documents and close after ``BLOCK_IDS`` ids, so any block
can be read alone, and any id within it lies at bit ``width * position``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.llm.columns import bounded, span_hashes, text_bytes, word_spans

BLOCK_IDS = 1 << 17
#: Distinct words an encoder remembers before it starts afresh, at some 30 bytes each.
KNOWN_WORDS = 2_000_000

_NOT_SPACE = ~np.isin(np.arange(256), [0x20, 0x0A])

BLOCKS = "shard int, first long, doc_ids array<long>, lengths array<long>, width int, ids binary"


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids below ``2 ** width`` as a string of ``width``-bit numbers."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :width]
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(data: bytes, width: int, count: int, start: int = 0) -> np.ndarray:
    """``count`` ids from position ``start`` of a packed block, without reading what lies before them."""
    at = np.arange(start, start + count, dtype=np.int64) * width
    raw = np.frombuffer(data + b"\0" * 8, np.uint8)
    low = at >> 3
    value = sum(raw[low + k].astype(np.uint64) << np.uint64(8 * k) for k in range((width + 14) // 8))
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << width) - 1)).astype(np.uint32)


class Encoder:
    """Token ids of texts, by the tokenizers library.

    With ``by_word`` each distinct word is encoded once and remembered by its
    hash. That is right for tokenizers that split at white space and drop it.
    """

    def __init__(self, tokenizer_file: str, by_word: bool):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.width = max(1, int(self.tokenizer.get_vocab_size() - 1).bit_length())
        self.by_word = by_word
        self._forget()

    def _forget(self) -> None:
        # Hashes of known words in ascending order, where each word's ids begin in the pool, and how many they are.
        self.known = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)
        self.pool = np.empty(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(words))
        starts = len(self.pool) + np.cumsum(sizes) - sizes
        at = np.searchsorted(self.known[0], hashes)
        self.known = tuple(np.insert(old, at, new) for old, new in zip(self.known, (hashes, starts, sizes), strict=True))
        self.pool = np.concatenate([self.pool, np.array(found.ids, np.uint32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of each text's ids."""
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.fill_null("").to_pylist(), add_special_tokens=False)]
            return np.fromiter((i for ids in found for i in ids), np.uint32), np.array([len(ids) for ids in found], np.int64)
        if len(self.known[0]) > KNOWN_WORDS:
            self._forget()
        data, offsets = text_bytes(texts)
        starts, ends, bounds = word_spans(data, offsets, _NOT_SPACE)
        hashes, first, word = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.known[0], assume_unique=True)
        if new.any():
            raw = data.tobytes()
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[first[new]], ends[first[new]], strict=True)])
        at = np.searchsorted(self.known[0], hashes)[word]
        lengths = self.known[2][at].astype(np.int64)
        total = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.pool[np.arange(total[-1]) + np.repeat(self.known[1][at] - total[:-1], lengths)]
        return ids, np.diff(total[bounds])


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, by_word: bool) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    return Encoder(tokenizer_file, by_word)


def _blocks(tokenizer_file: str, end_id: int, by_word: bool):
    """Task that encodes the texts of one sorted partition and cuts its ids into blocks."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, first = _encoder(tokenizer_file, by_word), TaskContext.get().partitionId(), 0
        held: list[tuple[np.ndarray, np.ndarray, pa.Array]] = []

        def block() -> pa.RecordBatch:
            ids, lengths = (np.concatenate([h[k] for h in held]) for k in (0, 1))
            docs = [i for h in held for i in h[2].to_pylist()]
            row = [shard, first, docs, lengths.tolist(), encoder.width, pack(ids, encoder.width)]
            types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary()]
            names = ["shard", "first", "doc_ids", "lengths", "width", "ids"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in bounded(batches, "text", max_bytes=1 << 20):
            ids, lengths = encoder.encode(batch.column("text"))
            ids = np.insert(ids, np.cumsum(lengths), end_id)
            held.append((ids, lengths + 1, batch.column("doc_id")))
            if (size := sum(len(h[0]) for h in held)) >= BLOCK_IDS:
                yield block()
                held, first = [], first + size
        if held:
            yield block()

    return task


def write_token_table(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2, by_word: bool = True) -> None:
    """Encode every text of ``docs(doc_id, text)`` and write the ids to a new token table at ``path``.

    Documents follow each other by ascending ``doc_id``, null first; rows that
    share an id follow each other by text. Each ends with ``end_id``, which is
    all that a null or empty text has. Other columns are ignored. An empty
    input gives a table without blocks.
    """
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    blocks = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(_blocks(tokenizer_file, end_id, by_word), BLOCKS)
    blocks.write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that unpacks blocks into one row per document."""
    for batch in batches:
        for row in range(len(batch)):
            one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
            ends = np.cumsum(one["lengths"])
            ids = unpack(one["ids"], one["width"], int(ends[-1])).astype("<u4")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(one["doc_ids"], pa.int64()),
                    pa.array(one["first"] + ends - one["lengths"], pa.int64()),
                    pa.array([part.tobytes() for part in np.split(ids, ends[:-1])], pa.binary()),
                ],
                ["doc_id", "start", "ids"],
            )


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a token table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, as ``numpy.frombuffer(ids, "<u4")`` reads them.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    held = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    shards = blocks.groupBy("shard").agg(F.max(F.col("first") + held).alias("size"))
    before = F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard")  # one row per written partition
    placed = placed.select((F.col("first") + F.col("before")).alias("first"), "doc_ids", "lengths", "width", "ids")
    return placed.mapInArrow(_documents, "doc_id long, start long, ids binary")
