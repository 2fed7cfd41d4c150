"""Remove passages that documents share, in whole sentences, keeping the first document's copy.

A sentence ends at a word closed by ``.``, ``!`` or ``?`` or at a line's end.
A span is a run of at least ``MIN_SENTENCES`` consecutive sentences with
``MIN_WORDS`` words, or a single sentence of ``LONG_SENTENCE`` words. The
shortest span from each sentence and the shortest one up to it are hashed and
joined over all documents: together they cover whatever any longer shared
span covers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import LOWER, bounded, combine, span_hashes, text_bytes, word_spans

MIN_SENTENCES = 2
MIN_WORDS = 20
LONG_SENTENCE = 50


@dataclass
class Spans:
    """Sentences and spans of a text column, both in order of their start, with each row's bounds in them."""

    data: np.ndarray
    offsets: np.ndarray
    rows: np.ndarray  # first sentence of each row, and one more
    starts: np.ndarray  # first byte of each sentence
    row_spans: np.ndarray  # first span of each row, and one more
    first: np.ndarray  # first sentence of each span
    last: np.ndarray  # last sentence of each span
    hashes: np.ndarray  # hash of each span


def spans(texts: pa.Array) -> Spans:
    data, offsets = text_bytes(texts)
    starts, ends, first_word = word_spans(data, offsets)
    hashed = span_hashes(LOWER[data], starts, ends)
    closes = np.isin(data[ends - 1], np.frombuffer(b".!?", np.uint8))
    newlines = np.concatenate([[0], np.cumsum(data == 0x0A)])
    closes[:-1] |= newlines[starts[1:]] > newlines[ends[:-1]]
    closes[first_word[1:][np.diff(first_word) > 0] - 1] = True
    stop = np.flatnonzero(closes) + 1  # word after each sentence
    begin = np.concatenate([[0], stop])[:-1]
    rows = np.searchsorted(begin, first_word)
    each, long = np.arange(len(begin)), stop - begin >= LONG_SENTENCE
    until = np.where(long, each, np.maximum(np.searchsorted(stop, begin + MIN_WORDS), each + MIN_SENTENCES - 1))
    since = np.where(long, each, np.minimum(np.searchsorted(begin, stop - MIN_WORDS, "right") - 1, each - MIN_SENTENCES + 1))
    onward = until < np.repeat(rows[1:], np.diff(rows))
    back = (since >= np.repeat(rows[:-1], np.diff(rows))) & (until[since] != each)  # without those that are in both lists
    first, last = np.concatenate([each[onward], since[back]]), np.concatenate([until[onward], each[back]])
    order = np.argsort(first, kind="stable")
    first, last = first[order], last[order]
    hashes = combine(hashed, begin[first], stop[last])
    return Spans(data, offsets, rows, starts[begin], np.searchsorted(first, rows), first, last, hashes)


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that lists each document's distinct spans."""
    for batch in bounded(batches, "text"):
        found = spans(batch.column("text"))
        own = [np.unique(found.hashes[a:b]) for a, b in zip(found.row_spans[:-1], found.row_spans[1:], strict=True)]
        ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in own])))
        hashes = np.concatenate(own).view(np.int64) if own else np.empty(0, np.int64)
        yield pa.RecordBatch.from_arrays([ids, pa.array(hashes)], ["doc_id", "span"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that removes each document's spans listed in ``repeated``, and its own later copies of any span."""
    for batch in bounded(batches, "text"):
        found = spans(batch.column("text"))
        rows = []
        for k, repeated in enumerate(batch.column("repeated").to_pylist()):
            a, b = found.rows[k], found.rows[k + 1]
            own = slice(found.row_spans[k], found.row_spans[k + 1])
            first, last, hashes = found.first[own] - a, found.last[own] - a, found.hashes[own]
            drop = np.isin(hashes, np.array(repeated or [], np.int64).view(np.uint64))
            drop |= ~np.isin(np.arange(len(hashes)), np.unique(hashes, return_index=True)[1])
            change = np.zeros(b - a + 1, np.int64)
            np.add.at(change, first[drop], 1)
            np.add.at(change, last[drop] + 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            cuts = np.append(found.starts[a:b], found.offsets[k + 1])
            head = found.data[found.offsets[k] : cuts[0]].tobytes()
            text = head + b"".join(found.data[cuts[i] : cuts[i + 1]].tobytes() for i in np.flatnonzero(~gone))
            rows.append((len(gone), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), text.decode()))
        columns = list(zip(*rows, strict=True))
        types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        arrays = [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_sentences", "n_removed", "n_spans", "text"])


def drop_repeated_sentences(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_sentences``, ``n_removed``, ``n_spans`` (removed stretches) and the ``text`` left.

    A sentence goes if any span covering it also lies in a document with a
    smaller ``doc_id`` or earlier in its own document. Case and white space do
    not matter; shorter texts have no span and stay whole.

    A null text gives an empty one. Rows sharing a ``doc_id`` count as one
    document, and rows without one are only compared with themselves. Other
    columns are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    listed = docs.where("doc_id is not null").mapInArrow(_hashes, "doc_id long, span long")
    first = listed.groupBy("span").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    later = listed.join(first, "span").where("doc_id > first_id")
    repeated = later.groupBy("doc_id").agg(F.collect_set("span").alias("repeated"))
    return docs.join(repeated, "doc_id", "left").mapInArrow(
        _cut, "doc_id long, n_sentences long, n_removed long, n_spans long, text string"
    )
