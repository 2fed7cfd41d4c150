"""Stretches of text that repeat one phrase over and over, wherever they lie and however long the phrase.

At each scale ``B`` (1, 2, 4, ...) the words are cut into blocks of ``B``. The
sums of squared differences between a block and the words ``B`` to ``2 B - 1``
places on come from one exact number-theoretic transform per block; where a
sum is zero, the block occurs again. A run of period ``q`` and at least four
rounds holds such a block at the scale ``B <= q < 2 B``, so every run is seeded.
Seeds of one distance in neighbouring blocks are joined and extended word by
word to the run's ends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import bounded, combine, span_hashes, text_bytes, word_spans
from wakeline.llm.number_transform import PRIME, fold, inverse_first_half, mirrored, remainder, transform

ROUNDS = 4
LEAST_WORDS = 6

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _block_matches(words: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Distances from ``block`` to ``2 * block - 1`` at which blocks occur again, and the blocks, by distance then block."""
    blocks = len(words) // block
    codes = np.zeros((blocks + 2) * block, np.uint64)
    # Codes are small enough for a sum over a block to stay below the modulus, so it is zero only without differences.
    codes[: len(words)] = words & np.uint64((1 << (31 - block.bit_length()) // 2) - 1)
    square = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * codes)])
    padded = np.zeros((2 * block, blocks + 2), np.uint64)
    padded[:block] = codes.reshape(-1, block).T
    spectrum = transform(padded)
    # What follows a block is the next block and, half a transform later, the one after: every other frequency changes sign.
    after, later = spectrum[:, 1:-1], spectrum[:, 2:]
    following = fold(np.concatenate([after[:block] + later[:block], after[block:] + (np.uint64(PRIME) - later[block:])]))
    common = inverse_first_half(remainder(following * spectrum[mirrored(2 * block), :-2]))
    ends = square[block:] - square[:-block]
    own, other = ends[: blocks * block : block], ends[block : (blocks + 1) * block].reshape(-1, block).T
    distance, at = np.nonzero(remainder((own + other) * np.uint64(2 * block)) == fold(2 * common))
    return distance + block, at


def _extend(words: np.ndarray, doc: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal the word ``distance`` places later in the same document."""
    length, open_to, ahead = np.zeros(len(at), np.int64), np.arange(len(at)), np.arange(32) * step
    while len(open_to):
        here = (at[open_to] + step * length[open_to])[:, None] + ahead
        there = here + distance[open_to][:, None]
        inside = (here >= 0) & (there < len(words))
        here, there = np.where(inside, here, 0), np.where(inside, there, 0)
        equal = inside & (words[here] == words[there]) & (doc[here] == doc[there])
        run = np.where(equal.all(axis=1), len(ahead), equal.argmin(axis=1))
        length[open_to] += run
        open_to = open_to[run == len(ahead)]
    return length


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of every run in documents of hashed words, by start, then period.

    ``bounds`` are the documents' first words, and the number of all words.
    """
    sizes = np.diff(bounds)
    document = np.repeat(np.arange(len(sizes)), sizes)
    found, block = np.empty((3, 0), np.int64), 1
    while len(sizes) and ROUNDS * block <= sizes.max():
        place = np.flatnonzero(sizes[document] >= ROUNDS * block)
        own, doc = words[place], document[place]
        distance, at = _block_matches(own, block)
        at *= block
        keep = at + distance + block <= len(own)
        distance, at = distance[keep], at[keep]
        keep = doc[at] == doc[at + distance + block - 1]
        # Within a run of a shorter period nothing new begins.
        reach = np.zeros(len(words) + 1, np.int64)
        np.maximum.at(reach, found[0], found[1])
        keep &= np.maximum.accumulate(reach)[place[at]] < place[at] + distance + block
        distance, at = distance[keep], at[keep]
        keep = combine(own, at, at + block) == combine(own, at + distance, at + distance + block)
        distance, at = distance[keep], at[keep]

        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) != block) | (np.diff(distance) != 0)
        chain = np.flatnonzero(first)
        start, distance = at[chain], distance[chain]
        end = start + np.diff(np.append(chain, len(at))) * block
        need = np.maximum(LEAST_WORDS, ROUNDS * distance) - distance  # words that equal the word one period on
        keep = end - start + 2 * (block - 1) >= need
        start, end, distance = start[keep], end[keep], distance[keep]
        start = start - _extend(own, doc, start - 1, distance, -1)
        end = end + _extend(own, doc, end, distance, 1)
        keep = end - start >= np.maximum(LEAST_WORDS, ROUNDS * distance) - distance
        start, length, distance = place[start[keep]], (end - start + distance)[keep], distance[keep]
        found = np.concatenate([found, np.stack([start, start + length, distance])], axis=1)
        # A stretch found at several distances has the smallest as its period.
        found = found[:, np.lexsort((found[2], found[1], found[0]))]
        found = found[:, np.append(True, np.diff(found[:2], axis=1).any(axis=0))] if found.size else found
        block *= 2
    return tuple(found[:, np.lexsort((found[2], found[0]))])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that lists each text's runs and keeps the words outside them and in their first rounds."""
    for batch in bounded(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, bounds = word_spans(data, offsets)
        start, end, period = periodic_runs(span_hashes(data, starts, ends), bounds)
        runs = pa.StructArray.from_arrays(
            [pa.array(start - bounds[np.searchsorted(bounds, start, "right") - 1]), pa.array(end - start), pa.array(period)],
            ["start", "length", "period"],
        )
        runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(start, bounds), pa.int32()), runs)

        open_runs = np.zeros(len(starts) + 1, np.int64)
        np.add.at(open_runs, start + period, 1)
        np.add.at(open_runs, end, -1)
        kept = np.flatnonzero(np.cumsum(open_runs)[:-1] == 0)
        edge = np.zeros(len(data) + 1, np.int8)
        edge[starts[kept]] = 1
        edge[ends[kept]] -= 1
        keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
        # A kept word that another follows in its text keeps one character of the white space after it, as a space.
        row = np.searchsorted(bounds, kept, "right")
        gap = ends[kept[:-1][row[:-1] == row[1:]]]
        out = data.copy()
        out[gap], keep[gap] = 0x20, True
        size = np.concatenate([[0], np.cumsum(keep)])[offsets]
        text = pa.LargeStringArray.from_buffers(len(batch), pa.py_buffer(size.astype(np.int64)), pa.py_buffer(out[keep]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text.cast(pa.string()), runs], ["doc_id", "text", "runs"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` with its periodic runs collapsed to one round each, one row per row.

    A run is a stretch of words in which every word equals the one a period
    before, for the smallest such period, over at least four periods and six
    words, and which no neighbouring word continues. ``runs`` lists them by
    first word (counted from 0), then period. Runs may overlap; a word goes if
    any run holds it after its first period. The words left are joined by one
    space. Null and empty texts, and texts of white space, become empty and
    have no runs. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(_collapse, f"doc_id long, text string, runs {RUNS}")
