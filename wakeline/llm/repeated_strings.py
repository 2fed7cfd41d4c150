"""Remove every byte that lies in a long string occurring more than once in the corpus.

All strings of ``LENGTH`` bytes are compared, in three steps that keep any
group of copies spread over tasks:

1. The string from each byte belongs to its anchor, the place in it where a
   hashed 32-byte gram is smallest. Equal strings have equal anchors, so up to
   50 neighbouring strings with one anchor form a block and share a core.
   Cores are counted over the corpus; where a core occurs once, none of its
   block's strings is repeated.
2. Where a whole block occurs again, all its strings are repeated.
3. Only strings of the blocks left, at the edges of copied passages, are
   hashed and counted one by one.

A core, block or string that a large share of all documents holds is looked up
in several tasks at once. Equality is that of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import bounded, mix, span_hashes, text_bytes
from wakeline.sinks.writers import stored

LENGTH = 400
GRAM = 32
BLOCK = 50
#: A key with more than this fraction of all rows is dealt over several tasks, so fewer than this many keys are.
SHARES = 2_000
_PLACE = np.uint64((1 << 28) - 1)  # low bits of a gram's hash give way to its place, so that ties go to the first


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values, from running minima over blocks in both directions."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:n], ahead[width - 1 : width - 1 + n])


def _blocks(length: int):
    """Task that lists the blocks of each text: first string, number of strings, and hashes of core and whole."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", max_bytes=1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            if len(data) < length:
                continue
            counts = np.maximum(np.diff(offsets) - length + 1, 0)
            rows = np.repeat(np.arange(len(batch)), counts)
            at = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
            grams = np.arange(len(data) - GRAM + 1)
            order = (span_hashes(data, grams, grams + GRAM) & ~_PLACE) | grams.astype(np.uint64)
            anchor = (_sliding_minimum(order, length - GRAM + 1)[at] & _PLACE).astype(np.int64)
            part = (anchor - at) // BLOCK
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (part[1:] != part[:-1]) | (rows[1:] != rows[:-1]))[: len(at)]
            first = np.flatnonzero(new)
            n = np.diff(np.append(first, len(at)))
            start, core = at[first], (anchor - part * BLOCK)[first]
            cores = mix(span_hashes(data, core, core + length - BLOCK + 1) + part[first].astype(np.uint64))
            wholes = mix(span_hashes(data, start, start + n - 1 + length) + (anchor[first] - start).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key").take(pa.array(rows[first])),
                    pa.array(start - offsets[rows[first]]),
                    pa.array(n),
                    pa.array(cores.view(np.int64)),
                    pa.array(wholes.view(np.int64)),
                ],
                ["key", "start", "n", "core", "whole"],
            )

    return task


def _listed(lists: pa.ListArray, offsets: np.ndarray, field: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of all rows' lists: their row, their start within the batch's bytes, and another field."""
    rows = np.repeat(np.arange(len(lists)), pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
    entries = lists.flatten()
    start, other = (pc.struct_field(entries, f).to_numpy(zero_copy_only=False) for f in ("start", field))
    return rows, start + offsets[rows], other


def _strings(length: int):
    """Task that hashes each string of the listed blocks."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", max_bytes=1 << 20):
            data, offsets = text_bytes(batch.column("text"))
            rows, start, n = _listed(batch.column("open"), offsets, "n")
            at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
            rows = np.repeat(rows, n)
            hashed = span_hashes(data, at, at + length).view(np.int64)
            columns = [batch.column("key").take(pa.array(rows)), pa.array(at - offsets[rows]), pa.array(hashed)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "start", "string"])

    return task


def _cut(length: int):
    """Task that removes the strings of the copied blocks and the single ones, which are bits from a start on."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            _, start, n = _listed(batch.column("copied"), offsets, "n")
            _, base, bits = _listed(batch.column("single"), offsets, "bits")
            which, bit = np.nonzero(np.unpackbits(bits.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            start, n = np.append(start, base[which] + bit), np.append(n, np.ones(len(bit), np.int64))
            size = len(data) + 1
            change = np.bincount(start, minlength=size) - np.bincount(start + n - 1 + length, minlength=size)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            first = offsets[:-1][np.diff(offsets) > 0]
            begins[first] = gone[first]
            removed, spans = (np.concatenate([[0], np.cumsum(x)])[offsets] for x in (gone, begins))
            kept = pa.LargeBinaryArray.from_buffers(
                pa.large_binary(), len(batch), [None, pa.py_buffer(offsets - removed), pa.py_buffer(data[~gone])]
            )
            counts = [pa.array(np.diff(x).astype(np.int64)) for x in (offsets, removed, spans)]
            columns = [batch.column("doc_id"), *counts, kept.cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return task


def _look_up(rows: DataFrame, counted: DataFrame, keys: list[str], spread_by: list[str]) -> DataFrame:
    """``rows`` joined with ``counted``, which holds each of its ``keys`` once with the number of rows (``times``).

    Keys with many rows are repeated under several part numbers, and their rows dealt over these.
    """
    total = counted.agg(F.sum("times")).first()[0] or 1
    counted = counted.withColumn("parts", F.ceil(F.col("times") * SHARES / total).cast("int"))
    frequent = counted.where("parts > 1").select(*keys, "parts")  # fewer than SHARES rows
    part = F.coalesce(F.pmod(F.xxhash64(*spread_by), F.col("parts")), F.lit(0)).cast("int")
    rows = rows.join(F.broadcast(frequent), keys, "left").withColumn("part", part).drop("parts")
    counted = counted.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return rows.join(counted, [*keys, "part"]).drop("part")


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and the bytes ``kept``.

    A byte goes if any string of ``length`` bytes that covers it also starts
    anywhere else, in the same text or another; every copy goes, the first
    included. ``length`` must exceed 82 bytes. ``kept`` may cut a character.

    A null text counts as empty; shorter texts stay whole; repeated rows and
    rows sharing a ``doc_id`` are compared like any others. Other columns are
    ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    times = F.count("*").alias("times")
    blocks = docs.select("key", "text").mapInArrow(_blocks(length), "key long, start long, n long, core long, whole long")
    shared = stored(blocks.groupBy("core").agg(times).where("times > 1"))
    blocks = stored(_look_up(blocks, shared, ["core"], ["key", "start"]).drop("times"))

    classes = stored(blocks.groupBy("core", "whole").agg(times, F.min("key").alias("one")))
    cores = stored(classes.groupBy("core").agg(times, F.bool_or(F.col("times") == 1).alias("edge")))
    classes = _look_up(classes.withColumnRenamed("times", "copies"), cores, ["core"], ["whole"]).drop("times")
    found = _look_up(blocks, classes.withColumnRenamed("copies", "times"), ["core", "whole"], ["key", "start"])
    block = F.struct("start", "n")
    # One text stands for all that hold a copied block when edge strings look for partners.
    found = found.groupBy("key").agg(
        F.collect_set(F.when(F.col("times") > 1, block)).alias("copied"),
        F.collect_set(F.when(F.col("edge") & (F.col("one") == F.col("key")), block)).alias("open"),
    )
    found = stored(found)

    texts = docs.select("key", "text").join(found.where(F.size("open") > 0).select("key", "open"), "key").dropDuplicates(["key"])
    strings = stored(texts.mapInArrow(_strings(length), "key long, start long, string long"))
    again = stored(strings.groupBy("string").agg(times).where("times > 1"))
    single = _look_up(strings, again, ["string"], ["key", "start"])
    single = single.groupBy("key", F.expr("start DIV 64 * 64").alias("start")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(start % 64 AS INT))")).alias("bits")
    )
    single = single.groupBy("key").agg(F.collect_list(F.struct("start", "bits")).alias("single"))
    repeated = found.select("key", "copied").join(single, "key", "left")
    return docs.join(repeated, "key", "left").select("doc_id", "text", "copied", "single").mapInArrow(
        _cut(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
