"""The corpus pipeline from documents to token ids, on rows made up here that include odd ones."""

import random

import pytest

import corpus_pipeline
from wakeline.llm import near_duplicates

WORDS = [a + b for a in "bcdfglmnprst" for b in ("a", "en", "ilo", "ut", "or", "é")]


def said(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, path = random.Random(4), tmp_path_factory.mktemp("tables")
    item = said(rng, 20)
    texts = [said(rng, 120) if k % 4 else " ".join(w + "$%" for w in said(rng, 120).split()) for k in range(200)]
    texts[5] = texts[1]
    texts[6] = f"{said(rng, 50)} {item} {said(rng, 50)}"
    rows = [(k, text, None if k % 7 == 0 else f"s{k % 3}", "x", "x") for k, text in enumerate(texts)]
    rows += [(900, None, "s1", None, None), (901, "", None, "x", "x"), rows[9]]
    spark.createDataFrame(rows, "doc_id long, text string, source string, words string, dropped_id string").write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 4 > 0), 0) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_all_stages_take_effect(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in got}
    assert kept <= {k for k in range(200) if k % 4} - {5, 6} | {900, 901}
    assert len(kept) > 60
    start = 0
    for r in sorted(got, key=lambda r: r.start):  # documents that the mix repeats follow each other
        assert r.start == start and r.n_tokens >= 1
        start += r.n_tokens


def test_stages_keep_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns


def test_no_documents(spark, folder, tmp_path):
    for name in ("labels", "benchmark", "documents"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name == "documents" else table).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_near_duplicates_with_a_clashing_column(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = {r.doc_id for r in near_duplicates.drop_near_duplicates(docs).select("doc_id").collect()}
    assert 1 in left and 5 not in left and 900 in left
