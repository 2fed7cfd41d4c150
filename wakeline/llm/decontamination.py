"""Find documents that hold test items, whole or with a few characters changed.

By the pigeonhole principle, an item copied with at most k edits keeps at
least one of any k + 1 pieces intact. One automaton finds all pieces in a
single pass over a text; around each hit, Myers' bit-parallel algorithm
measures the item's edit distance to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import bounded, text_bytes

#: Share of an item's characters that may differ.
EDIT_SHARE = 0.05
#: Pieces are at least this long, so short items allow fewer edits; items shorter than this are no evidence.
MIN_PIECE = 12
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 20_000_000

#: Punctuation, white space, accents standing alone and invisible characters of any script.
IGNORED = r"[\p{P}\p{Z}\p{Sk}\p{Cc}\p{Cf}]+"
# Of ASCII, letters and digits stay.
_KEEP = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def normalised(texts: pa.Array) -> list[str]:
    """Texts in lower case without white space, punctuation and ASCII symbols, one character per UTF-8 byte."""
    data, offsets = text_bytes(pc.replace_substring_regex(pc.utf8_lower(texts.fill_null("")), IGNORED, ""))
    keep = _KEEP[data]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    whole = data[keep].tobytes().decode("latin-1")
    return [whole[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]


def edit_distance_within(item: str, text: str) -> int:
    """Fewest edits that turn ``item`` into some part of ``text``.

    Myers' algorithm: the differences down one column of the alignment table
    are bits of two integers as long as the item, updated once per character.
    """
    where: dict[str, int] = {}
    for k, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << k
    full, last = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, score = full, 0, len(item)
    best = score
    for c in text:
        equal = where.get(c, 0)
        diagonal = ((((equal & up) + up) ^ up) | equal | down) & full
        rise, fall = down | (~(diagonal | up) & full), up & diagonal
        score += bool(rise & last) - bool(fall & last)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (~(equal | down | rise) & full), rise & (equal | down)
        best = min(best, score)
    return best


@dataclass(frozen=True)
class Leak:
    item_id: int
    edits: int


class ItemFinder:
    """Looks for many normalised items in normalised texts."""

    def __init__(self, items: tuple[tuple[int, str], ...], edit_share: float):
        pieces: dict[str, list[tuple[int, int]]] = {}
        self.items, self.budgets = items, []
        for n, (_, item) in enumerate(items):
            budget = max(0, min(int(len(item) * edit_share), len(item) // MIN_PIECE - 1))
            self.budgets.append(budget)
            cuts = [len(item) * k // (budget + 1) for k in range(budget + 2)]
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(item[a:b], []).append((n, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[Leak]:
        """Each item that some part of the text matches within its budget, with its fewest edits."""
        starts: dict[int, set[int]] = {}
        for end, (length, places) in self.automaton.iter(text):
            for n, offset in places:
                starts.setdefault(n, set()).add(end + 1 - length - offset)
        found = []
        for n, own in starts.items():
            (item_id, item), budget = self.items[n], self.budgets[n]
            edits = budget + 1
            for at in sorted(own):
                if edits:
                    edits = min(edits, edit_distance_within(item, text[max(0, at - budget) : at + len(item) + budget]))
            if edits <= budget:
                found.append(Leak(item_id, edits))
        return found


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[int, str], ...], edit_share: float) -> ItemFinder:
    """One finder for all tasks of a Python worker."""
    return ItemFinder(items, edit_share)


def item_blocks(items: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The normalised texts of ``items(item_id, text)`` in blocks of bounded size.

    Items are dealt into blocks by hash, so the driver and the tasks hold one
    block at a time. Null texts and items under ``MIN_PIECE`` characters are
    left out: they would match anywhere.
    """
    items = items.select("item_id", "text").where("item_id is not null and text is not null").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = total // BLOCK_CHARS + 1
    for k in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k).collect()
        texts = normalised(pa.array([r.text for r in rows], pa.string()))
        yield tuple(sorted((r.item_id, t) for r, t in zip(rows, texts, strict=True) if len(t) >= MIN_PIECE))


def find_leaks(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` and ``edits``: documents holding a test item.

    An item matches if at most ``edit_share`` of its characters differ, case,
    white space and punctuation aside. Every piece between two edits must be
    ``MIN_PIECE`` characters long: items below twice that length must match
    exactly, and items shorter than one piece are left out, since common words
    would match them. Whole texts are searched. A null or
    empty text holds nothing; repeated rows are reported for each row; an
    empty table on either side gives no rows.
    """
    out = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, edits int")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    for block in item_blocks(items):

        def task(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = _finder(block, edit_share)
            for batch in bounded(batches, "text"):
                texts, ids = normalised(batch.column("text")), batch.column("doc_id").to_pylist()
                rows = [(i, leak.item_id, leak.edits) for i, text in zip(ids, texts, strict=True) for leak in finder.find(text)]
                columns = list(zip(*rows, strict=True)) or [(), (), ()]
                arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "item_id", "edits"])

        if block:
            out = out.union(docs.mapInArrow(task, out.schema))
    return out


def drop_leaking_documents(docs: DataFrame, items: DataFrame, edit_share: float = EDIT_SHARE) -> DataFrame:
    """The rows of ``docs`` whose text holds no test item, columns unchanged; each row is judged by itself."""
    for block in item_blocks(items):

        def task(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            finder = _finder(block, edit_share)
            for batch in bounded(batches, "text"):
                clean = [not finder.find(text) for text in normalised(batch.column("text"))]
                yield batch.filter(pa.array(clean, pa.bool_()))

        if block:
            docs = docs.mapInArrow(task, docs.schema)
    return docs
