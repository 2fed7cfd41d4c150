"""Digests of formatted conversations, to compare what can be read back with what went in."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wakeline.llm.chat_format import format_conversations, read_turns, unescape

DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    names = [part.split()[0] for part in DIGESTS.split(", ")]
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, turns = row["formatted"], read_turns(row["formatted"])
            learned = "".join(unescape(text[a:b]) for a, b in zip(row["loss_starts"], row["loss_ends"], strict=True))
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((row["conv_id"], len(turns), sha(whole), len(learned), sha(learned), len(text)))
        if rows:
            types = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and describe what reading them back yields.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the text under the loss mask.
    """
    return format_conversations(turns).mapInArrow(_digests, DIGESTS)
