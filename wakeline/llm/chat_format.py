"""Conversations as training text with a loss mask, and back.

| turn      | written as                              |
| --------- | --------------------------------------- |
| user      | ``[INST] text [/INST]``                 |
| assistant | a space, the text, ``</s>``             |
| any other | ``[ROLE] role``, newline, ``text [/ROLE]`` |

A control string inside a text gets a backslash after its first character
(``[\\INST]``), one more than it already has there, so every text can be read
back exactly. The loss mask covers the assistants' texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wakeline.llm.columns import text_bytes

CONTROL = r"(/?(?:INST\]|ROLE\]|s>))"
_ESCAPED = re.compile(r"([\[<])\\(\\*)" + CONTROL)
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[ROLE\] ([^\n]*)\n(.*?) \[/ROLE\]| (.*?)</s>", re.S)

#: Parts of a turn besides role and text: before the role, between role and text, after the text.
PARTS = {"user": ("[INST] ", "", " [/INST]"), "assistant": (" ", "", "</s>"), "": ("[ROLE] ", "\n", " [/ROLE]")}

FORMATTED = "conv_id long, n_turns long, formatted string, loss_starts array<long>, loss_ends array<long>"


def _escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, r"([\[<])(\\*)" + CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    turns = []
    for user, role, other, assistant in (m.groups() for m in _TURN.finditer(formatted)):
        if user is not None:
            turns.append(("user", unescape(user)))
        elif assistant is not None:
            turns.append(("assistant", unescape(assistant)))
        else:
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))
            turns.append((role, unescape(other)))
    return turns


def _assemble(turns: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
    """Format whole conversations; ``first`` has the row where each begins.

    Every turn consists of five segments: three fixed parts, role and text.
    Their lengths give each segment's place in the output, and one indexed
    copy moves all bytes from the sources into a buffer of the final size.
    """
    roles = turns.column("role").fill_null("")
    kind = pc.index_in(roles, pa.array(["user", "assistant"])).fill_null(2).to_numpy(zero_copy_only=False)
    named = pc.replace_substring(pc.replace_substring(roles, "\\", "\\\\"), "\n", "\\n")
    named = pc.if_else(pa.array(kind == 2), _escape(named), "")
    fixed = [part.encode() for parts in PARTS.values() for part in parts]
    role_bytes, role_at = text_bytes(named)
    said_bytes, text_at = text_bytes(_escape(turns.column("text").fill_null("")))
    sources = [np.frombuffer(b"".join(fixed), np.uint8), role_bytes, said_bytes]
    fixed_lengths = np.array([len(p) for p in fixed]).reshape(3, 3)
    fixed_starts = (np.cumsum(fixed_lengths) - fixed_lengths.ravel()).reshape(3, 3)
    role_base, text_base = len(sources[0]), len(sources[0]) + len(sources[1])

    starts = np.stack([fixed_starts[kind, 0], role_base + role_at[:-1], fixed_starts[kind, 1], text_base + text_at[:-1], fixed_starts[kind, 2]], 1)
    lengths = np.stack([fixed_lengths[kind, 0], np.diff(role_at), fixed_lengths[kind, 1], np.diff(text_at), fixed_lengths[kind, 2]], 1)
    ends = np.cumsum(lengths.ravel())
    places = ends - lengths.ravel()
    buffer = pa.allocate_buffer(int(ends[-1]))
    out = np.frombuffer(buffer, np.uint8)
    np.take(np.concatenate(sources), np.arange(ends[-1]) + np.repeat(starts.ravel() - places, lengths.ravel()), out=out)

    offsets = np.append(places.reshape(-1, 5)[first, 0], ends[-1])
    texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)), buffer).cast(pa.string())
    characters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    answers = np.flatnonzero(kind == 1)
    owner = np.searchsorted(first, answers, "right") - 1
    text_start = places.reshape(-1, 5)[answers, 3]
    text_end = text_start + lengths[answers, 3]
    per_conversation = pa.array(np.searchsorted(owner, np.arange(len(first) + 1)), pa.int32())
    spans = [pa.ListArray.from_arrays(per_conversation, pa.array(characters[x] - characters[offsets[owner]], pa.int64())) for x in (text_start, text_end)]
    n_turns = pa.array(np.diff(np.append(first, len(turns))), pa.int64())
    names = ["conv_id", "n_turns", "formatted", "loss_starts", "loss_ends"]
    return pa.RecordBatch.from_arrays([turns.column("conv_id").take(pa.array(first)), n_turns, texts, *spans], names)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task over turns sorted by conversation; a conversation that a batch cuts waits for its rest."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        ids = batch.column("conv_id")
        filled, missing = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.append(True, (filled[1:] != filled[:-1]) | (missing[1:] != missing[:-1])))
        if held and held[-1].column("conv_id")[-1] != ids[0] and not (missing[0] and not held[-1].column("conv_id")[-1].is_valid):
            yield _assemble(pa.Table.from_batches(held).combine_chunks().to_batches()[0], np.array([0]))
            held = []
        last = int(first[-1])
        if last:
            whole = pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks().to_batches()[0]
            before = sum(map(len, held))
            yield _assemble(whole, np.where(first[:-1] > 0, first[:-1] + before, 0))
            held = []
        held.append(batch.slice(last))
    if held:
        yield _assemble(pa.Table.from_batches(held).combine_chunks().to_batches()[0], np.array([0]))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``n_turns``, the text ``formatted`` and the loss mask:
    ``loss_starts`` and ``loss_ends``, in characters of ``formatted``.

    Turns follow each other by ``turn`` (null first), ties by role and text, so
    repeated rows appear as often as they occur. A null role or text counts as
    empty, turns without ``conv_id`` form one conversation, other columns are
    ignored, and an empty table gives no rows.
    """
    turns = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text")
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_format, FORMATTED)
