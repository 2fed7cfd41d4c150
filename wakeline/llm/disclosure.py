"""Remove personal data, and the words that give it away.

Addresses and numbers are found by their form (:mod:`wakeline.llm.personal_data`).
Words around them can still tell whose they are: a name that stands near one
mail address again and again, and hardly anywhere else. How strongly a term
reveals an entity is measured over the whole corpus, by how much more often
both occur together than by chance (their pointwise mutual information), as a
share of all the information that the entity carries. Terms that reveal much
are replaced by their general form, terms that reveal nearly all are removed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import LOWER, bounded, combine, span_hashes, text_bytes, word_spans
from wakeline.llm.personal_data import KINDS, personal_spans
from wakeline.sinks.writers import stored

#: Terms looked at on each side of an entity, and how far away they may begin.
TERMS, REACH = 5, 120
#: Shares of an entity's information from which a term is generalised, and from which it is removed.
GENERALISE, REMOVE = 0.7, 0.9

# A term is a run of letters and digits of any script.
_TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_TERM_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])

NEIGHBOURS = "text_key long, entity long, term long, around long, first boolean, start long, end long"
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


def _entity(kind: int, value: str) -> int:
    """A key for one address or number, however it is written."""
    value = value.lower() if kind == 0 else value if kind == 1 else re.sub("[^0-9]", "", value)
    return int.from_bytes(blake2b(f"{kind}:{value}".encode(), digest_size=8).digest(), "little", signed=True)


def _near(text: str) -> Iterator[tuple[int, list[re.Match]]]:
    """Every entity of a text with the terms around it. Terms within personal data do not count."""
    spans = personal_spans(text)
    pieces, free = [], 0
    for start, _, end in spans:
        pieces += [text[free:start], "\0" * (end - max(free, start))]
        free = max(free, end)
    blank = "".join([*pieces, text[free:]])
    for start, kind, end in spans:
        low = max(0, start - REACH)
        if low and _TERM.match(blank, low - 1):  # the window begins within a term
            low = _TERM.match(blank, low - 1).end()
        before = list(_TERM.finditer(blank, low, max(low, start)))[-TERMS:]
        after = (m for m in islice(_TERM.finditer(blank, end), TERMS) if m.start() < end + REACH)
        yield _entity(kind, text[start:end]), [*before, *after]


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that lists the terms around every entity, and each entity of a text once without a term."""
    for batch in bounded(batches, "text"):
        rows, terms, sizes = [], [], []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").fill_null("").to_pylist(), strict=True):
            seen = set()
            for entity, near in _near(text):
                rows += [(key, entity, (entity, m[0].lower()) not in seen, m.start(), m.end()) for m in near]
                seen.update((entity, m[0].lower()) for m in near)
                terms += [m[0] for m in near]
                sizes.append(len(near))
                if entity not in seen:
                    seen.add(entity)
                    rows.append((key, entity, True, None, None))
                    terms.append("")
                    sizes.append(1)
        if not rows:
            continue
        data, offsets = text_bytes(pa.array(terms, pa.string()))
        hashed = span_hashes(LOWER[data], offsets[:-1], offsets[1:])
        ends = np.cumsum(sizes)
        around = np.repeat(combine(hashed, ends - sizes, ends), sizes)
        key, entity, first, start, end = zip(*rows, strict=True)
        columns = [
            pa.array(key, pa.int64()), pa.array(entity, pa.int64()), pa.array(hashed.view(np.int64), mask=np.array([s is None for s in start])),
            pa.array(around.view(np.int64)), pa.array(first), pa.array(start, pa.int64()), pa.array(end, pa.int64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["text_key", "entity", "term", "around", "first", "start", "end"])


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that counts the texts that hold each term, and all texts under no term."""
    for batch in bounded(batches, "text", max_bytes=8 << 20):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, bounds = word_spans(data, offsets, _TERM_BYTE)
        hashed = span_hashes(LOWER[data], starts, ends)
        order = np.lexsort((np.repeat(np.arange(len(batch)), np.diff(bounds)), hashed))
        rows = np.repeat(np.arange(len(batch)), np.diff(bounds))[order]
        hashed = hashed[order]
        new_term = np.append(True, hashed[1:] != hashed[:-1])[: len(hashed)]
        texts = np.cumsum(new_term | np.append(True, rows[1:] != rows[:-1])[: len(rows)])
        first = np.flatnonzero(new_term)
        counts = np.diff(np.append(texts[first], texts[-1] + 1 if len(texts) else 0)) if len(first) else np.empty(0, np.int64)
        term = pa.concat_arrays([pa.array(hashed[first].view(np.int64)), pa.nulls(1, pa.int64())])
        yield pa.RecordBatch.from_arrays([term, pa.array(np.append(counts, len(batch)).astype(np.int64))], ["term", "texts"])


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """Places of terms that give away an entity near them, per text.

    Returns ``text_key`` (a hash of the text) and ``terms``, an array of
    ``(start, end, share)`` in characters. ``share`` is the term's mutual
    information with the entity over the entity's own information, both from
    the numbers of texts that hold them. A term counts only if it stands near
    the entity in two different surroundings, so that copies of one text prove
    nothing.
    """
    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text")
    near = stored(keyed.mapInArrow(_neighbours, NEIGHBOURS))
    together = near.groupBy("entity", "term").agg(
        F.count_if("first").alias("texts"), (F.min("around") < F.max("around")).alias("varied")
    )
    entities = together.where("term IS NULL").select("entity", F.col("texts").alias("entity_texts"))
    counts = docs.select("text").mapInArrow(_terms, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("term_texts"))
    candidates = together.where("term IS NOT NULL AND varied")
    wanted = candidates.select(F.col("term").alias("wanted")).union(docs.sparkSession.range(1).select(F.lit(None).cast("long")))
    counts = stored(counts.join(wanted.distinct(), F.col("term").eqNullSafe(F.col("wanted")), "left_semi"))  # no term: all texts
    total = counts.where("term IS NULL").select(F.col("term_texts").alias("total"))
    rated = candidates.join(counts, "term").join(entities, "entity").join(F.broadcast(total))  # total is one row
    own = F.log2(F.col("total") / F.col("entity_texts"))
    mutual = F.log2(F.col("texts") * F.col("total") / (F.col("entity_texts") * F.col("term_texts")))
    telling = rated.where(own > 0).select("entity", "term", (mutual / own).alias("share")).where(F.col("share") >= GENERALISE)
    places = near.join(stored(telling), ["entity", "term"]).select("text_key", F.struct("start", "end", "share").alias("place"))
    return places.groupBy("text_key").agg(F.sort_array(F.collect_set("place")).alias("terms"))


def _general(term: str) -> str:
    """A term's general form."""
    return "[number]" if term[0].isdigit() else "[name]" if term[0].isupper() else "[word]"


def _sanitise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that replaces personal data and telling terms."""
    for batch in bounded(batches, "text"):
        texts, spans = [], []
        for text, terms in zip(batch.column("text").fill_null("").to_pylist(), batch.column("terms").to_pylist(), strict=True):
            found = [(start, KINDS[kind], end, f"[{KINDS[kind]}]") for start, kind, end in personal_spans(text)]
            telling = {(t["start"], t["end"]): t["share"] for t in terms or ()}  # the greatest share comes last
            found += [(a, "term", b, "" if share >= REMOVE else _general(text[a:b])) for (a, b), share in telling.items()]
            found.sort(key=lambda s: s[0])
            pieces, free = [], 0
            for start, _, end, general in found:
                if start >= free:
                    pieces += [text[free:start], general]
                free = max(free, end)
            texts.append("".join([*pieces, text[free:]]) if found else text)
            spans.append([{"kind": kind, "start": start, "end": end} for start, kind, end, _ in found])
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        columns = [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(spans, pa.list_(kind))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "spans"])


def sanitise(docs: DataFrame) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` without personal data, one row per row.

    Personal data become ``[email]``, ``[ip]``, ``[card]`` or ``[phone]``; terms
    that give away much of an entity become ``[name]``, ``[number]`` or
    ``[word]``, and those that give away nearly all of it go. ``spans`` lists
    what was replaced (kind, start and end in characters of the old text, end
    exclusive) by start, then kind, terms last; where spans overlap, the first
    one's replacement stands for all. A null text becomes empty. Rows that share
    an id keep their own texts. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    marked = rows.join(stored(disclosing_terms(docs)), "text_key", "left").select("doc_id", "text", "terms")
    return marked.mapInArrow(_sanitise, f"doc_id long, text string, spans {SPANS}")
