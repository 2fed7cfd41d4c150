"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A model trained on them learns to continue from both sides of a gap. Cuts fall
between whole words or lines. Where they fall comes from a wavelet matrix over
the classes of a text's bytes: the classes that end a word or a line are
counted by ranks, and bisection on the counts finds the chosen boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import WORD_BYTE, bounded, text_bytes
from wakeline.llm.wavelet import WaveletMatrix

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")

# A byte's class has one bit for each of these.
_ENDS_WORD, _ENDS_LINE, _WITHIN_CHARACTER = 1, 2, 4
_ENDS = {"word": _ENDS_WORD, "line": _ENDS_LINE}

EXAMPLES = "doc_id long, text string, form string, units long, prefix_chars long, middle_chars long"


def _holding(bit: int) -> list[int]:
    """The classes that have a bit."""
    return [c for c in range(8) if c & bit]


def byte_classes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The class of every byte of a text column.

    A word ends with its last byte; white space after a text's last word, or a
    text of white space, counts as a word. A text's last byte ends its last line.
    """
    last = offsets[1:][np.diff(offsets) > 0] - 1
    word = WORD_BYTE[data]
    more = np.zeros(len(data), bool)
    more[:-1] = word[1:]
    ends_word, ends_line = word & ~more, data == 0x0A
    ends_word[last] = ends_line[last] = True
    return ends_word * np.uint8(_ENDS_WORD) | ends_line * np.uint8(_ENDS_LINE) | (data >> 6 == 2) * np.uint8(_WITHIN_CHARACTER)


def _cut(unit: str, percent: int, suffix_first_percent: int):
    """Task that rearranges texts by the four draws of each."""
    p_mark, s_mark, m_mark = (mark.encode() for mark in MARKS)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            texts = batch.column("text").fill_null("")
            data, offsets = text_bytes(texts)
            first, last = offsets[:-1], offsets[1:]
            classes = WaveletMatrix(byte_classes(data, offsets), 3)
            units = classes.count(_holding(_ENDS[unit]), first, last)
            draws = np.stack([batch.column(f"draw{k}").to_numpy() for k in range(4)])
            cuts = np.sort(draws[:2] % (units + 1), axis=0)
            one, two = (classes.locate(_holding(_ENDS[unit]), first, last, cut) for cut in cuts)
            chars = [b - a - classes.count(_holding(_WITHIN_CHARACTER), a, b) for a, b in ((first, one), (one, two))]

            marked = np.zeros(len(batch), bool)
            for mark in MARKS:
                marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
            plain = (first == last) | marked | (draws[2] % 100 >= percent)
            forms = np.where(plain, "plain", np.where(draws[3] % 100 < suffix_first_percent, "spm", "psm"))

            raw, out = data.tobytes(), []
            for form, a, b, c, d in zip(forms, first, one, two, last, strict=True):
                if form == "plain":
                    out.append(raw[a:d])
                elif form == "spm":
                    out.append(b"".join((s_mark, raw[c:d], p_mark, raw[a:b], m_mark, raw[b:c])))
                else:
                    out.append(b"".join((p_mark, raw[a:b], s_mark, raw[c:d], m_mark, raw[b:c])))
            columns = [
                batch.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(forms, pa.string()),
                pa.array(units), *(pa.array(n, mask=plain) for n in chars),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "form", "units", "prefix_chars", "middle_chars"])

    return task


def fill_in_middle(
    docs: DataFrame, percent: int = 50, suffix_first_percent: int = 80, unit: str = "word", seed: int = 42
) -> DataFrame:
    """Every text of ``docs(doc_id, text)`` as a training example, one row per row.

    ``percent`` of the documents are rearranged, of these ``suffix_first_percent``
    with the suffix before the prefix (form ``spm``) and the others with the
    prefix first (``psm``). The rest stay as they are (``plain``), as do empty
    texts and texts that hold a mark. Cuts fall between ``word`` or ``line``
    units, ``units`` of which the text has; parts may be empty. All draws come
    from ``seed`` and the document id, so reruns agree, and rows that share an
    id share their draws. A null text is empty, a null id draws like an empty
    one. Other columns are ignored.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *draws)
    return rows.mapInArrow(_cut(unit, percent, suffix_first_percent), EXAMPLES)


def original_text(text: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(text, "|".join(MARKS))
    one, two, middle = (F.get(parts, F.lit(k)) for k in (1, 2, 3))
    around = F.when(form == "psm", F.concat(one, middle, two)).otherwise(F.concat(two, middle, one))
    return F.when(form == "plain", text).otherwise(around)
