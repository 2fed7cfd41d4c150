"""Recognise texts that are a known licence: bring them to a canonical form and look up its digest."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import bounded
from wakeline.llm.licence_texts import LICENCE_TEXTS

#: Spellings that count as the same, in lower-case words with a space on either side.
EQUIVALENT = [("licence", "license"), ("merchantibility", "merchantability"), (" version ", " "), (" https ", " http ")]

#: How a copyright line begins in lower-case words; running text may also start with the word.
COPYRIGHT_LINE = re.compile(r"(copyright (c|by|\d{4}) |c (copyright )?\d{4} |all rights reserved$)")

#: Characters of a known text's beginning that tell where it may start.
OPENING = 24

_GAP = re.compile(r"(?:[^\w\n]|_)+")


def canonical_lines(text: str) -> list[str]:
    """The letters and digits of each line, without lines that have none and copyright lines.

    This form ignores case, punctuation, white space, hyphens and the spellings in ``EQUIVALENT``.
    """
    lines = []
    for line, words in zip(text.split("\n"), _GAP.sub(" ", text.lower()).split("\n"), strict=True):
        words = words.strip()
        if words and "©" not in line and not COPYRIGHT_LINE.match(words):
            words = f" {words} "
            for spelling, same in EQUIVALENT:
                words = words.replace(spelling, same)
            lines.append(words.replace(" ", ""))
    return [line for line in lines if line]


def _digest(canonical: str) -> bytes:
    return sha256(canonical.encode("utf-8", "surrogatepass")).digest()


class KnownLicences:
    """Digests of known texts, and the lengths that a text may have given how its first line begins."""

    def __init__(self, known: list[tuple[str, str]]):
        self.names: dict[bytes, set[str]] = defaultdict(set)
        lengths: dict[str, set[int]] = defaultdict(set)
        for name, text in known:
            canonical = "".join(canonical_lines(text))
            self.names[_digest(canonical)].add(name)
            for k in range(1, min(OPENING, len(canonical)) + 1):
                lengths[canonical[:k]].add(len(canonical))
        self.lengths = {opening: sorted(own, reverse=True) for opening, own in lengths.items()}

    def find(self, text: str) -> list[tuple[str, bool]]:
        """Licence and whether it is the whole text, for the text and for each run of its lines not inside a longer one."""
        lines = canonical_lines(text)
        starts = [0, *accumulate(map(len, lines))]
        whole, bounds, found, covered = "".join(lines), set(starts), [], 0
        for line, start in zip(lines, starts[:-1], strict=True):
            for length in self.lengths.get(line[:OPENING], ()):
                end = start + length
                if end <= covered:
                    break
                if end in bounds and (names := self.names.get(_digest(whole[start:end]))):
                    if length == len(whole):
                        found += [(name, True) for name in names]
                    if length < len(whole) or len(lines) == 1:
                        found += [(name, False) for name in names]
                    covered = end
                    break
        return found


def licence_scan(docs: DataFrame, known: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """Licences that documents carry: ``doc_id``, ``licence``, ``whole_document`` and ``n_texts``.

    Each document and each run of its consecutive lines is one text. A text
    carries a licence if all of it, in canonical form, is a known licence text
    or notice; one inside a longer such text is part of that. ``n_texts``
    counts the texts (a document of one line counts twice), ``whole_document``
    tells whether the document as a whole is one. The list of known digests is
    fixed and small, so every task has it and the lookup moves no document.

    A null or empty text carries none; repeated rows are counted together;
    other columns are ignored; an empty table gives no rows.
    """
    licences = KnownLicences(known)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [(k, *hit) for k, text in enumerate(batch.column("text").to_pylist()) for hit in licences.find(text or "")]
            rows, names, whole = zip(*found, strict=True) if found else ((), (), ())
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(names, pa.string()), pa.array(whole, pa.bool_())], ["doc_id", "licence", "whole"])

    docs = docs.select("doc_id", "text")
    texts = docs.mapInArrow(task, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, licence string, whole boolean")
    return texts.groupBy("doc_id", "licence").agg(F.bool_or("whole").alias("whole_document"), F.count("*").alias("n_texts"))
