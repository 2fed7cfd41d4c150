"""Document operators against brute force, on small rows made up here that include odd ones."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from wakeline.llm import decontamination, near_duplicates, queries, quality_rules, source_mix, token_shards, toxicity
from wakeline.llm.licence_texts import LICENCE_TEXTS
from wakeline.llm.licences import licence_scan
from wakeline.llm.repeated_strings import drop_repeated_strings
from wakeline.llm.sentence_dedup import drop_repeated_sentences
from wakeline.llm.words import text_statistics, word_count

SCHEMA = "doc_id long, text string, source string, n_words int, row string, size string"
WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ilo", "ut", "or", "é")]


def prose(rng, n):
    """``n`` words in sentences of four to twelve words."""
    out, left = [], 0
    for k in range(n):
        left = left or rng.randint(4, 12)
        left -= 1
        out.append(rng.choice(WORDS) + ("." if not left else ""))
    return " ".join(out)


def texts():
    rng = random.Random(7)
    base, passage = prose(rng, 150), prose(rng, 90)
    edited = base.split(" ")
    edited[40] = "other"
    out = [prose(rng, rng.randint(1, 260)) for _ in range(40)]
    out += [base, base, " ".join(edited), base.upper(), passage, prose(rng, 60) + "\n" + passage + "\n" + prose(rng, 60)]
    out += [passage + "\n" + prose(rng, 50), "again and " * 120, prose(rng, 9000) + " " + passage]
    return out + [None, "", " \n\t ", "one", "two words", "two words", "tail\x1cunit\xa0joined", "$$ %% ## || &&"]


@pytest.fixture(scope="module")
def rows():
    return [(k * 3 + 1, text, None if k % 11 == 0 else f"s{k % 4}", k, "x", None) for k, text in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, words):
    w = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set()


def smallest_reachable(sets, percent):
    root = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x & y and 100 * len(x & y) >= percent * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize("words, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, rows, words, percent):
    sets = {r[0]: shingle_set(r[1], words) for r in rows}
    root = smallest_reachable(sets, percent)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, words, percent).collect()}
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets
    }
    left = near_duplicates.drop_near_duplicates(docs, words, percent)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in root if root[i] == i}


def test_links_within_a_crowd_from_one_template(spark):
    """Most of these texts are similar but not linked; chains of links among them are all found."""
    rng = random.Random(11)
    crowd = [prose(rng, 200).split(" ")]
    for _ in range(70):
        text = list(rng.choice(crowd[-12:] + crowd[:1]))
        for k in range(rng.choice((3, 5, 6, 8))):
            text[rng.randrange(len(text))] = f"new{len(crowd)}x{k}"
        crowd.append(text)
    rows = [(i, " ".join(text)) for i, text in enumerate(crowd)]
    root = smallest_reachable({i: shingle_set(text, 3) for i, text in rows}, 85)
    assert 5 < len(set(root.values())) < 65
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == root


def test_near_duplicates_of_repeated_and_missing_ids(spark):
    a, b, c = (" ".join(f"{x}{k}" for k in range(30)) for x in "abc")
    rows = [(5, a), (5, b), (7, a), (9, b), (9, c), (2, c), (None, a), (None, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got if r.doc_id} == {2}
    assert [r.kept for r in got if r.doc_id is None] == [True, True]


def test_repeated_strings_equal_brute_force(docs, rows):
    length, data = 150, {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(x[k : k + length] for x in data.values() for k in range(len(x) - length + 1))
    for r in drop_repeated_strings(docs, length).collect():
        text, gone = data[r.doc_id], set()
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone.update(range(k, k + length))
        kept = bytes(c for k, c in enumerate(text) if k not in gone)
        assert (r.n_bytes, r.n_removed, bytes(r.kept)) == (len(text), len(gone), kept)
        assert r.n_spans == sum(k - 1 not in gone for k in gone)


def test_repeated_sentences_leave_the_first_copy(docs, rows):
    original = {r[0]: r[1] or "" for r in rows}
    got = {r.doc_id: r for r in drop_repeated_sentences(docs).collect()}
    assert got.keys() == original.keys()
    passage = original[1 + 3 * 44]
    holders = [i for i, text in original.items() if passage in text]
    inner = passage[passage.index(".") + 2 : passage.rindex(".")]
    assert [inner in got[i].text for i in holders] == [True, False, False, False]
    assert got[1 + 3 * 41].text == "" and got[1 + 3 * 40].n_removed == 0
    for i, r in got.items():
        assert (r.n_removed == 0) == (r.text == original[i])


def test_exact_copies_and_shared_passages_leave_nothing(spark):
    rng = random.Random(12)
    passages = [prose(rng, n).rstrip(".") + "." for n in range(50, 90)] + [prose(rng, 60).replace(".", "")]
    rows = []
    for k, passage in enumerate(passages):
        rows += [(3 * k, passage), (3 * k + 1, passage), (3 * k + 2, f"Before {k}.\n{passage}\nAfter {k}.")]
    got = {r.doc_id: r.text for r in drop_repeated_sentences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert (got[3 * k], got[3 * k + 1], got[3 * k + 2]) == (passage, "", f"Before {k}.\nAfter {k}.")


def test_repeated_sentences_equal_all_runs(spark):
    """A sentence goes exactly if some run of sentences around it, long enough, occurred before."""
    rng = random.Random(13)
    pool = [" ".join(rng.choice(WORDS) for _ in range(n)) + "." for n in (1, 2, 4, 7, 9, 12, 19, 21, 49, 50, 55)]
    texts, seen, want = [[rng.choice(pool) for _ in range(rng.randint(1, 9))] for _ in range(60)], set(), []
    for text in texts:
        gone = set()
        for a in range(len(text)):
            runs = {b: tuple(text[a:b]) for b in range(a + 1, len(text) + 1)}
            long_enough = {b: run for b, run in runs.items() if len(" ".join(run).split()) >= (20 if len(run) > 1 else 50)}
            for b, run in long_enough.items():
                gone.update(range(a, b) if run in seen else ())
            seen.update(long_enough.values())
        want.append([x for k, x in enumerate(text) if k not in gone])
    frame = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.text.split() for r in drop_repeated_sentences(frame).collect()}
    assert got == {k: " ".join(text).split() for k, text in enumerate(want)}


def test_statistics_equal_plain_counts(docs):
    for r in docs.select("text", text_statistics(F.col("text")).alias("s"), word_count(F.col("text")).alias("n")).collect():
        w = split(r.text)
        runs = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) for j in range(3) if runs[tuple(w[k : k + 3])] > 1}
        lines = [x for x in (r.text or "").split("\n") if split(x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", r.text or "")), len(lines) - len(set(lines)), len(inside))
        assert (r.s.n_words, r.s.word_chars, r.s.n_symbols, r.s.n_dup_lines, r.s.n_repeat_words) == want
        assert r.n == len(w)


def test_quality_rules_separate_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(k, prose(rng, 80) if k % 4 else " ".join(w + "$%" for w in prose(rng, 80).split()), k % 4 > 0) for k in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, stats string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i % 3] + [(1, None), (None, 0), (9999, 0)], "doc_id long, quality int")
    kept = quality_rules.drop_poor_documents(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, _, good in rows if good}
    assert quality_rules.drop_poor_documents(docs, labels.limit(0)).count() == len(rows)


def shares(sizes, weights, most):
    """Share the total by weight, cap, and share the excess again until nothing is above its cap."""
    target, open_to = dict.fromkeys(sizes, 0.0), set(sizes)
    left = float(sum(sizes.values()))
    while open_to and left > 1e-9:
        total = sum(weights[s] for s in open_to)
        for s in open_to:
            target[s] += left * weights[s] / total
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_to)
        full = {s for s in open_to if target[s] >= most * sizes[s]}
        target |= {s: float(most * sizes[s]) for s in full}
        open_to -= full
    return target


def test_source_targets_equal_repeated_sharing(spark):
    rng = random.Random(5)
    for _ in range(4):
        names = ["", "B", "a", "z", "é", "\U0001F600", None][: rng.randint(1, 7)]
        sizes = {s: rng.choice([0, 1, 7, 50, 900]) for s in names}
        frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        want = shares(sizes, {s: k % 3 + 1 for k, s in enumerate(names)}, 3)
        assert {r.source: pytest.approx(r.target) for r in source_mix.source_targets(frame).collect()} == want


def test_mix_takes_whole_copies_near_the_target(spark):
    rows = [(k, "big" if k % 10 else "small", "w " * 10) for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("size", F.lit("x"))
    mixed = source_mix.mix_sources(docs, word_count(F.col("text")))
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == docs.columns
    assert counts["small"] == 1200 and counts["big"] == pytest.approx(2800, rel=0.05)
    assert sorted(mixed.select("doc_id").collect()) == sorted(source_mix.mix_sources(docs, word_count(F.col("text"))).select("doc_id").collect())


@pytest.mark.parametrize("by_word", [True, False])
def test_token_table_holds_what_the_tokenizer_gives(spark, docs, rows, tmp_path, by_word):
    path = str(tmp_path / "tokens")
    token_shards.write_token_table(docs, path, queries.tokenizer_file(), by_word=by_word)
    tokenizer = token_shards.Tokenizer.from_file(queries.tokenizer_file())
    start = 0
    for r in sorted(token_shards.read_token_table(spark, path).collect()):
        ids = tokenizer.encode(dict(x[:2] for x in rows)[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, np.frombuffer(r.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 31])
def test_packed_ids_can_be_read_from_any_position(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000)
    data = token_shards.pack(ids, width)
    assert len(data) == -(-1000 * width // 8)
    assert (token_shards.unpack(data, width, 1000) == ids).all()
    assert (token_shards.unpack(data, width, 10, 333) == ids[333:343]).all()


def distance(item, text):
    row = list(range(len(item) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for k, x in enumerate(item):
            new.append(min(row[k] + (x != c), row[k + 1] + 1, new[k] + 1))
        row, best = new, min(best, new[-1])
    return best


def test_edit_distance_equals_the_alignment_table():
    rng = random.Random(1)
    for _ in range(300):
        item, text = ("".join(rng.choice("abc") for _ in range(rng.randint(a, 14))) for a in (1, 0))
        assert decontamination.edit_distance_within(item, text) == distance(item, text)


def test_leaks_are_found_with_a_few_edits(spark):
    rng = random.Random(2)
    items = [(k, prose(rng, 40)) for k in range(5)]
    typo = items[1][1][:90] + "q" + items[1][1][91:]
    rows = [(10, "x " + items[0][1].upper() + " y"), (11, prose(rng, 30) + typo), (12, items[2][1][:100]), (13, prose(rng, 200)), (14, None), (None, items[3][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(0))
    bench = spark.createDataFrame([*items, (8, None), (9, ""), (None, "x")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in decontamination.find_leaks(docs, bench).collect()}
    assert found == {(10, 0): 0, (11, 1): 1, (None, 3): 0}
    assert sorted(r.doc_id for r in decontamination.drop_leaking_documents(docs, bench).collect()) == [12, 13, 14]


def test_leaks_are_found_whatever_their_typography(spark):
    item = "It's the baker's dog - \"Rex\" - that didn't bark, isn't it? So who's there... and why?"
    typeset = "It\u2019s the baker\u2019s dog\u2009\u2014\u2009\u201cRex\u201d\u00a0\u2013 that didn\u2019t bark, isn\u00b4t it? So who\u2019s the\u00adre\u2026 and\u200b why\uff1f"
    docs = spark.createDataFrame([(1, typeset), (2, "Before: \u00ab" + typeset + "\u00bb"), (3, "It\u2019s another dog.")], "doc_id long, text string")
    for bench in (spark.createDataFrame([(7, text)], "item_id long, text string") for text in (item, typeset)):
        assert sorted(decontamination.find_leaks(docs, bench).collect()) == [(1, 7, 0), (2, 7, 0)]
        assert [r.doc_id for r in decontamination.drop_leaking_documents(docs, bench).collect()] == [3]


def test_licences_are_found_whatever_their_spelling(spark):
    mit = next(text for name, text in LICENCE_TEXTS if name == "MIT")
    variant = "Copyright (c) 2020 Somebody\n\n" + mit.replace("sublicense", "sub-license").replace("\n", "  ").upper()
    rows = [(1, variant), (2, "Some text.\nReleased under the MIT Licence\nMore."), (3, "MIT License"), (4, None), (5, ""), (6, mit + " Except me.")]
    got = licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.licence, r.whole_document) for r in got} == {(1, "MIT", True), (2, "MIT", False)}


def test_licences_inside_longer_documents_are_found(spark):
    mit = next(text for name, text in LICENCE_TEXTS if name == "MIT")
    gpl = max((text for name, text in LICENCE_TEXTS if name == "GPL-3.0-only"), key=len)
    header = "/*\n * The MIT License\n *\n * Copyright (c) 2020 Somebody\n *\n" + "".join(f" * {line}\n" for line in mit.split("\n")) + " */\n"
    narrow = "\n".join(mit.split())
    rows = [(1, header + "int main() {}\n"), (2, f"Intro.\n{narrow}\nReleased under the MIT License.\nEnd."), (3, f"Both:\n{gpl}\n{mit}"), (4, gpl), (5, f"See:\n{mit} Except me.")]
    got = licence_scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(got) == [(1, "MIT", False, 1), (2, "MIT", False, 2), (3, "GPL-3.0-only", False, 1), (3, "MIT", False, 1), (4, "GPL-3.0-only", True, 1)]


def test_full_texts_and_notices_of_common_licences_are_known(spark):
    openings = {
        "Apache-2.0": "Apache License", "BSD-2-Clause": "Redistribution and use", "BSD-3-Clause": "Redistribution and use", "GPL-2.0-only": "GNU GENERAL PUBLIC",
        "GPL-3.0-only": "GNU GENERAL PUBLIC", "LGPL-2.1-only": "GNU LESSER GENERAL", "MPL-2.0": "Mozilla Public License", "Unlicense": "This is free and unencumbered",
    }
    full = {name: max((text for own, text in LICENCE_TEXTS if own == name), key=len) for name in openings}
    assert all(opening in full[name][:200] and len(full[name]) > 1000 for name, opening in openings.items())
    grant = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    rows = [*((text, name) for name, text in full.items()), (grant, "GPL-2.0-or-later"), ("SPDX-License-Identifier: AGPL-3.0-or-later", "AGPL-3.0-or-later")]
    docs = spark.createDataFrame([(k, "Copyright (c) 1999 Somebody\n" + text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")
    assert {(r.doc_id, r.licence) for r in licence_scan(docs).collect() if r.whole_document} == {(k, name) for k, (_, name) in enumerate(rows)}


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = []
    for k in range(900):  # "vilewort" is a made-up insult
        words = prose(rng, 60).split()
        if k % 3 == 0:
            words[rng.randrange(60)] = "Vilewort"
        rows.append((k, " ".join(words)))
    docs = spark.createDataFrame([*rows, (-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(600)] + [(700, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    got = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = sum((got[k] >= 0.5) == (k % 3 == 0) for k in range(600, 900))
    assert right >= 294 and 0 <= got[-1] == got[-2] < 0.5
    assert {r.score < 0.5 for r in toxicity.score(docs, toxicity.train(docs, labels.where("toxic = 0"))).collect()} == {True}


def test_empty_tables_give_empty_results(spark, none, tmp_path):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    token_shards.write_token_table(none, str(tmp_path / "t"), queries.tokenizer_file())
    for frame in (
        near_duplicates.near_duplicates(none),
        drop_repeated_strings(none),
        drop_repeated_sentences(none),
        licence_scan(none),
        quality_rules.drop_poor_documents(none, labels),
        source_mix.mix_sources(none, word_count(F.col("text"))),
        decontamination.find_leaks(none, items),
        toxicity.score(none, toxicity.train(none, labels)),
        token_shards.read_token_table(spark, str(tmp_path / "t")),
    ):
        assert frame.count() == 0


def test_checksums_cover_little_endian_ids(spark, docs, rows):
    got = {r.doc_id: r for r in queries.token_table(spark, docs).collect()}
    tokenizer = token_shards.Tokenizer.from_file(queries.tokenizer_file())
    for i, text, *_ in rows[:5]:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert (got[i].n_tokens, got[i].ids_crc32) == (len(ids), zlib.crc32(ids.tobytes()))
