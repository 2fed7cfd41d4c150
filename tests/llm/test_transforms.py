"""Periodic runs, fill-in-the-middle examples and personal data against plain versions, on rows made up here."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import queries
from wakeline.llm.disclosure import sanitise
from wakeline.llm.fill_middle import fill_in_middle, original_text
from wakeline.llm.number_transform import PRIME, inverse_first_half, mirrored, transform
from wakeline.llm.periodic_runs import collapse_runs
from wakeline.llm.personal_data import passes_luhn, personal_spans
from wakeline.llm.wavelet import WaveletMatrix

SCHEMA = "doc_id long, text string, form string, runs int, terms string, text_key string"


def repetitive_texts(rng):
    """Random words over small and large vocabularies with repeated phrases let in, and odd texts."""
    texts = [None, "", " \n ", "one", "a a a a a a", "tail\x1cunit\xa0joined " * 5, "é è é è é è é è é"]
    for _ in range(150):
        size = rng.choice([1, 2, 3, 50])
        words = [f"w{rng.randrange(size)}" for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            phrase, at = [f"w{rng.randrange(size)}" for _ in range(rng.randint(1, 15))], rng.randint(0, len(words))
            words[at:at] = (phrase * rng.randint(3, 8))[: -rng.randint(1, 3)]
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    return texts


@pytest.fixture(scope="module")
def rows():
    texts = repetitive_texts(random.Random(5))
    return [(k, text, "x", k, "x", "x") for k, text in enumerate(texts)] + [(3, "same id", "x", 0, "x", "x"), (None, "no id", "x", 0, "x", "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def plain_runs(w):
    found = []
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start
            while end + q < len(w) and w[end] == w[end + q]:
                end += 1
            length = end - start + q
            smaller = any(w[start : start + length - p] == w[start + p : start + length] for p in range(1, q))
            if length >= max(6, 4 * q) and not smaller:
                found.append((start, length, q))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_every_period(docs, rows):
    want = []
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(w)
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        want.append((i, " ".join(x for k, x in enumerate(w) if k not in gone), runs))
    got = [(r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(runs) for *_, runs in want) > 100


def test_a_long_text_of_one_word_is_one_run(spark):
    docs = spark.createDataFrame([(1, "again " * 500_000)], "doc_id long, text string")
    r = collapse_runs(docs).first()
    assert (r.text, [tuple(x) for x in r.runs]) == ("again", [(0, 500_000, 1)])


def test_transform_correlates_exactly():
    rng = np.random.default_rng(1)
    for size in (2, 4, 16, 128):
        a, b = np.zeros((2, size, 3), np.uint64)
        a[: size // 2] = rng.integers(0, 50, (size // 2, 3))
        b[:] = rng.integers(0, 50, (size, 3))
        got = inverse_first_half(transform(b) * transform(a)[mirrored(size)] % np.uint64(PRIME))
        for k in range(size // 2):
            want = (a[: size // 2] * b[k : k + size // 2]).sum(axis=0) * np.uint64(size)
            assert (got[k] == want % np.uint64(PRIME)).all()


def test_ranks_equal_counts():
    symbols = np.random.default_rng(2).integers(0, 8, 1000).astype(np.uint8)
    matrix, at = WaveletMatrix(symbols, 3), np.arange(1001)
    for s in range(8):
        assert (matrix.rank(s, at) == np.concatenate([[0], np.cumsum(symbols == s)])).all()
    nth = np.arange(1 + (symbols == 3).sum())
    places = matrix.locate([3], np.zeros_like(nth), np.full_like(nth, 1000), nth)
    assert places.tolist() == [0, *(np.flatnonzero(symbols == 3) + 1)]


@pytest.mark.parametrize("unit, pattern", [("word", r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+"), ("line", r"[^\n]*\n|[^\n]+")])
def test_examples_cut_between_units_and_read_back(docs, rows, unit, pattern):
    made = fill_in_middle(docs, percent=90, suffix_first_percent=50, unit=unit)
    got = made.select("*", original_text(F.col("text"), F.col("form")).alias("original")).collect()
    assert sorted((r.doc_id or -1, r.original) for r in got) == sorted((i or -1, text or "") for i, text, *_ in rows)
    assert {r.form for r in got} == {"plain", "spm", "psm"}
    for r in got:
        pieces = re.findall(pattern, r.original)
        ends = {len("".join(pieces[:k])) for k in range(len(pieces) + 1)}
        assert r.units == len(pieces)
        assert r.form == "plain" or {r.prefix_chars, r.prefix_chars + r.middle_chars} <= ends


def test_texts_with_marks_stay_plain(spark):
    texts = [(k, f"before <{m}> after") for k, m in enumerate("PSM" * 5)]
    assert {r.form for r in fill_in_middle(spark.createDataFrame(texts, "doc_id long, text string"), percent=100).collect()} == {"plain"}


def test_personal_data_by_form():
    # All values are made up for this test.
    text = "a.b@mail.example.com, x@y, 1.2.3.4 256.1.1.1 1.2.3.4.5; 4111 1111 1111 1111 or 4111-1111-1111-1112, +1 (555) 010-0199 +12"
    assert [(kind, text[a:b]) for a, kind, b in personal_spans(text)] == [
        (0, "a.b@mail.example.com"), (1, "1.2.3.4"), (1, "1.2.3.4"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 010-0199"),
    ]
    assert personal_spans("a@b.c_d@e.f") == [(0, 0, 5), (5, 0, 11)]
    assert passes_luhn("79927398713") and not passes_luhn("79927398710")
    assert personal_spans("x" * 300_000 + "0" * 300_000) == []


def test_terms_that_disclose_an_entity_are_removed(spark):
    """A made-up name stands near one made-up address in different sentences; common words stand everywhere."""
    rng = random.Random(8)
    words = [a + b for a in "bdfgklmnprst" for b in ("a", "en", "il", "ot")]
    said = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [said(40) for _ in range(300)]
    for k in range(0, 60, 10):
        texts[k] = f"{said(20)} {said(2)} Quellborn {said(1)} quell@mail.example.com {said(20)}"
    texts += [f"{said(9)} Onlyonce other@mail.example.com"] * 50 + [None, ""]
    out = sanitise(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in out:
        old = texts[r.doc_id] or ""
        found = [(s.kind, old[s.start : s.end]) for s in r.spans]
        if "quell@" in old:
            assert found == [("term", "Quellborn"), ("email", "quell@mail.example.com")]
            assert "Quellborn" not in r.text and "[email]" in r.text
        else:
            assert [kind for kind, _ in found] == ["email"] * old.count("@")
            assert "@" in old or r.text == old


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert collapse_runs(none).count() == fill_in_middle(none).count() == sanitise(none).count() == 0


def test_digests_of_runs(spark):
    got = queries.run_digests(spark.createDataFrame([(1, "x x x x x x y"), (2, None)], "doc_id long, text string")).collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert [tuple(r) for r in sorted(got)] == [
        (1, 1, 0, 6, 1, 6000, sha("0,6,1\n"), sha("x y")), (2, 0, None, None, None, None, sha(""), sha("")),
    ]
