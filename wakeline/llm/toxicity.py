"""Toxicity scores from a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A text's features are the hashed n-grams it holds (``SIZES`` bytes long,
A-Z lower-cased, each run of white space one blank). A feature's value is the
log ratio of its smoothed frequencies in toxic and other texts; a logistic
regression weighs those values. Training takes a sample of bounded size,
scoring every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import LOWER, WORD_BYTE, bounded, prefix_hash, text_bytes
from wakeline.sinks.writers import stored

SIZES = (4, 5, 6)
BUCKET_BITS = 20
#: Labelled documents that training uses, at most on average; they are chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Features that the regression weighs: those whose log-count ratio stands out most for the texts that hold them.
#: More of them fit chance patterns of the training texts and find fewer toxic ones.
MAX_FEATURES = 2_048
#: Fewest training texts that must hold a feature.
MIN_TEXTS = 5


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the bucket of every n-gram of a text column."""
    data, offsets = text_bytes(texts)
    blank = ~WORD_BYTE[data]
    data = np.where(blank, np.uint8(0x20), LOWER[data])
    keep = np.append(True, ~(blank[1:] & blank[:-1]))[: len(data)]
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = True
    offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
    data = data[keep]
    total, shift = prefix_hash(data)
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))
    rows, buckets = [], []
    for size in SIZES:
        n = max(0, len(data) - size + 1)
        within = np.flatnonzero(row[:n] == row[len(data) - n :])
        hashed = (total[within + size] - total[within]) * shift[within] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)
        rows.append(row[within])
        buckets.append((hashed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
    return np.concatenate(rows), np.concatenate(buckets)


@dataclass(frozen=True)
class Model:
    """``weights`` of the features that a bucket's entry in ``index`` points to, -1 for none."""

    index: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, buckets = ngrams(texts)
        features = self.index[buckets]
        known = features >= 0
        pairs = np.unique(rows[known] * len(self.weights) + features[known]) if len(self.weights) else np.empty(0, np.int64)
        total = np.bincount(pairs // max(1, len(self.weights)), self.weights[pairs % max(1, len(self.weights))], len(texts))
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -30, 30)))


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task that counts the toxic and the other texts holding each bucket."""
    counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
    for batch in bounded(batches, "text"):
        rows, buckets = ngrams(batch.column("text"))
        pairs = np.unique((rows << BUCKET_BITS) | buckets)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)[pairs >> BUCKET_BITS]
        for k in (0, 1):
            counts[k] += np.bincount(pairs[toxic == k] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "other", "toxic"])


def _regress(rows: np.ndarray, features: np.ndarray, values: np.ndarray, toxic: np.ndarray, rounds: int = 400) -> tuple[np.ndarray, float]:
    """Logistic regression with a small ridge penalty, by accelerated gradient descent on sparse binary features.

    Both kinds of text weigh the same in total, so that the rarer toxic ones are not given up for the others.
    """
    weights, bias = np.zeros(len(values)), 0.0
    share = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (len(toxic) - toxic.sum()))
    ahead, ahead_bias, x = weights, bias, values[features]
    step = 4 / (1 + (np.bincount(rows, x * x, len(toxic)) * share).sum() * 4)
    for k in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(np.bincount(rows, ahead[features] * x, len(toxic)) + ahead_bias, -30, 30)))
        wrong = (guess - toxic) * share
        slope = np.bincount(features, wrong[rows] * x, len(values)) + 1e-5 * ahead
        new, new_bias = ahead - step * slope, ahead_bias - step * wrong.sum()
        pull = k / (k + 3)
        ahead, ahead_bias = new + pull * (new - weights), new_bias + pull * (new_bias - bias)
        weights, bias = new, new_bias
    return weights * values, bias


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Fit the classifier to the texts of ``docs(doc_id, text)`` that ``labels(doc_id, toxic)`` marks 0 or 1.

    The sample of labels is small enough to send to every task, so no text
    moves to find its label. Without both kinds of label every text scores the
    share of toxic labels.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_ROWS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    n = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not (n.get(0) and n.get(1)):
        empty = np.full(1 << BUCKET_BITS, -1, np.int64)
        return Model(empty, np.empty(0), 30.0 if n.get(1) else -30.0)

    counts = sample.mapInArrow(_held, "bucket long, other long, toxic long").groupBy("bucket").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
    ratio = F.log((F.col("toxic") + 1) / F.lit(n[1] + 2)) - F.log((F.col("other") + 1) / F.lit(n[0] + 2))
    texts = F.col("toxic") + F.col("other")
    counts = counts.where(texts >= MIN_TEXTS).select("bucket", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(texts)).alias("strength"))
    strongest = counts.orderBy(F.desc("strength"), "bucket").limit(MAX_FEATURES).toPandas()
    index = np.full(1 << BUCKET_BITS, -1, np.int64)
    index[strongest.bucket] = np.arange(len(strongest))

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            rows, buckets = ngrams(batch.column("text"))
            pairs = np.unique((rows << BUCKET_BITS) | buckets)
            pairs = pairs[index[pairs & ((1 << BUCKET_BITS) - 1)] >= 0]
            found = index[pairs & ((1 << BUCKET_BITS) - 1)]
            cuts = np.searchsorted(pairs >> BUCKET_BITS, np.arange(len(batch) + 1))
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found))
            yield pa.RecordBatch.from_arrays([lists, batch.column("toxic").cast(pa.int32())], ["features", "toxic"])

    examples = sample.mapInArrow(present, "features array<long>, toxic int").toPandas()
    rows = np.repeat(np.arange(len(examples)), examples.features.map(len))
    features = np.concatenate(examples.features.to_numpy()).astype(np.int64)
    weights, bias = _regress(rows, features, strongest.ratio.to_numpy(), examples.toxic.to_numpy(float))
    return Model(index, weights, bias)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every whole text.

    Null and empty texts hold no n-gram and get the score of the bias alone;
    repeated rows score alike; other columns are ignored; an empty table gives no rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(task, "doc_id long, score double")
