"""Ready queries over a folder of tables: each takes a session and the folder and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm import decontamination, near_duplicates, quality_rules, source_mix, token_shards, toxicity
from wakeline.llm.disclosure import sanitise
from wakeline.llm.fill_middle import fill_in_middle, original_text
from wakeline.llm.licences import licence_scan
from wakeline.llm.periodic_runs import collapse_runs
from wakeline.llm.personal_data import KINDS
from wakeline.llm.repeated_strings import drop_repeated_strings
from wakeline.llm.sentence_dedup import drop_repeated_sentences
from wakeline.llm.words import word_count
from wakeline.sinks.writers import shared_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The word-piece tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_table(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write the documents' token ids to a new token table and summarise what it holds, per document."""
    path = f"{shared_folder(docs)}/token-tables/{uuid.uuid4().hex}"
    token_shards.write_token_table(docs, path, tokenizer_file())
    read = token_shards.read_token_table(spark, path)
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents, written and read back: position, number and checksum per document."""
    return token_table(spark, table(spark, folder, "documents"))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing at least 85% of their three-word shingles, and the one each group keeps."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), words=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, given its source's target."""
    docs = table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    plan = source_mix.mixing_plan(docs, F.col("words"))
    return plan.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and how many characters differ."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and verdict per document: the base limits first, then the learned rules."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = quality_rules.judge(docs, table(spark, folder, "labels"))
    failed = (F.col("stats.n_words") < 50) | (100 * F.col("stats.n_repeat_words") > 50 * F.col("stats.n_words"))
    counts = [f"stats.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select(
        "row.doc_id", *counts, failed.alias("base_failed"), (~failed & F.col("rejected_by").isNull()).alias("kept"), "rejected_by"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that documents, or runs of their lines, consist of."""
    return licence_scan(table(spark, folder, "documents"))


def documents_without_repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return drop_repeated_sentences(table(spark, folder, "documents"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document lies in 400-byte strings that occur again, and a digest of the rest."""
    cut = drop_repeated_strings(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score per document; every fifth label, by a checksum of the id, is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    scored = toxicity.score(docs, toxicity.train(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs counted, the one with the most rounds, and digests of all runs and of the collapsed text."""
    cut = collapse_runs(docs).withColumn(
        "best",
        F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)),
    )
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return cut.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length DIV best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda r: F.concat(r, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many addresses and numbers it held, and where they and the words that gave them away stood."""
    clean = sanitise(table(spark, folder, "documents"))

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return clean.select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def middle_filled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the form and parts of its fill-in-the-middle example, and digests of the example and of the text read back."""
    made = fill_in_middle(table(spark, folder, "documents"))
    return made.select(
        "doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("text"), F.col("form")), 256).alias("restored_sha256"),
    )
