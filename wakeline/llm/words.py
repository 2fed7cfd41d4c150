"""Word and line statistics of a text as Spark column expressions.

A word is a run of characters other than space, tab, newline, vertical tab,
form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, in order."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def count_characters(text: Column, characters: str) -> Column:
    """How many characters of a text belong to a regular-expression class, given without its brackets."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def repeated_words(tokens: Column, span: int = 3) -> Column:
    """Words lying in a run of ``span`` words that occurs twice or more in the text, first occurrence included.

    Runs are compared by 64-bit hashes. Only texts that repeat a run sort
    their runs, so cost stays near linear in the text's length.
    """

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda p: F.filter(
            p, lambda x, i: F.coalesce(x.h == F.get(p, i - 1).h, F.lit(False)) | F.coalesce(x.h == F.get(p, i + 1).h, F.lit(False))
        )
        starts = bind(placed, lambda p: F.sort_array(F.transform(again(p), lambda x: x.i)))
        steps = bind(starts, lambda s: F.transform(s, lambda p, i: F.least(F.lit(span), F.coalesce(F.get(s, i + 1) - p, F.lit(span)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, x: total + x)

    runs = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - (span - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(tokens, i + k) for k in range(1, span))),
    )
    return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0).cast("long")).otherwise(covered(r)))


def text_statistics(text: Column) -> Column:
    """A struct of word, symbol, capital, duplicate-line and repeated-word counts of a whole text."""
    whole = F.coalesce(text, F.lit(""))
    return bind(
        words(whole),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            count_characters(whole, "#*$%&|<>").alias("n_symbols"),
            count_characters(whole, r"\p{Lu}").alias("n_capitals"),
            duplicate_lines(whole).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )
