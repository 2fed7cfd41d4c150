"""Near-duplicate documents: MinHash signatures, banding, confirmation on full shingle sets, connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.columns import bounded, mix, seeds, shingles
from wakeline.llm.components import connected_components
from wakeline.sinks.writers import stored

#: Universal hash functions a signature holds; their low bits fill three longs.
N_HASHES = 192

#: Buckets in which shingles are counted to tell common from rare ones; 8 MB, whatever the corpus size.
BUCKETS = 1 << 20

SIGNATURE = "doc_id long, n_shingles long, set_a long, set_b long, bits array<long>, bands array<long>"


def band_rows(percent: int) -> int:
    """Most signature rows a band can have while a link at the threshold is missed less than once in a million."""
    miss = lambda rows: (1 - (percent / 100) ** rows) ** (N_HASHES // rows)
    return max((r for r in range(1, 17) if miss(r) < 1e-6), default=1)


def _minima(values: np.ndarray, factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """The minimum of each universal hash function over a document's shingles."""
    out = np.full(N_HASHES, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(values), 1024):
        np.minimum(out, (values[k : k + 1024, None] * factors + terms).min(axis=0), out=out)
    return out


def _signatures(words: int, rows: int):
    """Task that turns (doc_id, text) into signatures; a document without words has no bands."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, terms = (seeds(N_HASHES, s).astype(np.uint32) for s in (20_000, 30_000))
        factors |= np.uint32(1)
        n_bands = N_HASHES // rows
        mixers, band_no = seeds(rows, 40_000) | np.uint64(1), seeds(n_bands, 50_000)
        for batch in bounded(batches, "text"):
            values, at = shingles(batch.column("text"), words)
            sets = [np.unique(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)]
            minima = np.array([_minima((s >> np.uint64(32)).astype(np.uint32), factors, terms) for s in sets])
            bits = np.packbits((minima >> np.uint32(9)) & np.uint32(1), axis=1).view(np.int64)
            bands = minima[:, : n_bands * rows].reshape(-1, n_bands, rows).astype(np.uint64) * mixers
            bands = mix(bands.sum(axis=2) + band_no).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([int(s.sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array([int(mix(s + np.uint64(7)).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                    pa.array(list(bits), pa.list_(pa.int64())),
                    pa.array([b if len(s) else [] for b, s in zip(bands, sets, strict=True)], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bits", "bands"],
            )

    return task


def _confirm(words: int, percent: int):
    """Task that keeps the pairs whose full shingle sets are similar enough."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(bounded(batches, "text_a"), "text_b"):
            (left, at), (right, to) = shingles(batch.column("text_a"), words), shingles(batch.column("text_b"), words)
            linked = []
            for k in range(len(batch)):
                x, y = np.unique(left[at[k] : at[k + 1]]), np.unique(right[to[k] : to[k + 1]])
                common = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(common > 0 and 100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return task


def _bucket_counts(words: int):
    """Task that counts its documents' shingles in a fixed number of buckets."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in bounded(batches, "text"):
            values, _ = shingles(batch.column("text"), words)
            buckets, n = np.unique(values % np.uint64(BUCKETS), return_counts=True)
            counts[buckets.astype(np.int64)] += n
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], ["bucket", "n"])

    return task


def _rarest(words: int, percent: int, frequency: np.ndarray):
    """Task that lists the shingles, rarest first, of which a document shares at least one with every link.

    ``frequency`` only sets the order, the same for all documents; buckets
    shared by several shingles cost time but lose nothing.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            values, at = shingles(batch.column("text"), words)
            found, sizes = [], []
            for a, b in zip(at[:-1], at[1:], strict=True):
                own = np.unique(values[a:b])
                sizes.append(len(own))
                order = np.lexsort((own, frequency[(own % np.uint64(BUCKETS)).astype(np.int64)]))
                found.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]])
            kept = np.array([len(f) for f in found])
            rows = np.repeat(np.arange(len(batch)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate(found).view(np.int64)),
                    batch.column("doc_id").take(pa.array(rows)),
                    batch.column("root").take(pa.array(rows)),
                    pa.array(np.arange(len(rows)) - np.repeat(np.cumsum(kept) - kept, kept), pa.int32()),
                    pa.array(np.repeat(sizes, kept), pa.int32()),
                ],
                ["shingle", "doc_id", "root", "place", "n"],
            )

    return task


def _plausible(percent: int, x: str, y: str):
    """Whether two documents can reach the threshold, by set sizes and by the bits of their signatures.

    Unequal minima agree in their bit half of the time. The limit lies five
    standard deviations above what a pair at the threshold shows.
    """
    odds = (1 - percent / 100) / 2
    limit = int(N_HASHES * odds + 5 * (N_HASHES * odds * (1 - odds)) ** 0.5) + 1
    apart = sum((F.bit_count(F.col(f"{x}.bits")[k].bitwiseXOR(F.col(f"{y}.bits")[k])) for k in range(N_HASHES // 64)), F.lit(0))
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    return apart, (apart <= limit) & (100 * F.least(n, m) >= percent * F.greatest(n, m))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles overlap by at least ``percent`` of their union; components follow
    chains of links, carry their smallest ``doc_id`` and keep that document.

    Documents with equal sets count as one until the end. The others meet in
    signature bands: each first with the most similar of its bands' end
    members, then components with each other in the same way. Members of one
    band that are still in different components meet last, by rare shingles
    they share, so no all-pairs list arises within a group of copies.

    A null, empty or blank text has no shingles, is linked with nothing and
    kept. Rows without a ``doc_id`` are kept with a null component. Rows
    sharing a ``doc_id`` are one document holding several texts. Other columns
    of ``docs`` are ignored; an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(docs.mapInArrow(_signatures(words, band_rows(percent)), SIGNATURE))
    classes = stored(
        signed.where("doc_id is not null and n_shingles > 0")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("class_id"), *(F.first(c).alias(c) for c in ("n_shingles", "bits", "bands")))
    )
    ids = classes.select("set_a", "set_b", "class_id")
    rows = stored(signed.select("doc_id", "n_shingles", "set_a", "set_b").join(ids, ["set_a", "set_b"], "left"))

    buckets = classes.select("class_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"))
    members = stored(buckets.join(shared.where("low < high"), "band").distinct())
    texts = stored(docs.join(members.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi"))
    sketches = classes.join(members.select("class_id").distinct(), "class_id", "left_semi")
    sketches = stored(sketches.select("class_id", "n_shingles", "bits"))

    # Rows that share a doc_id belong together whatever their texts.
    repeated = rows.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    links = rows.join(repeated, "doc_id").where("class_id != doc_id").select(F.col("doc_id").alias("a"), F.col("class_id").alias("b"))
    ends = stored(_band_ends(members, sketches, percent))
    nearest = ends.groupBy("a").agg(F.min(F.struct("apart", "b")).alias("best")).select("a", "best.b")
    links = stored(links.union(_confirmed(nearest, texts, words, percent)))
    nearest = _nearest_between_components(ends, connected_components(links))
    links = stored(links.union(_confirmed(nearest, texts, words, percent)))
    open_pairs = _pairs_between_components(members, texts, sketches, connected_components(links), words, percent)
    more = stored(_confirmed(open_pairs, texts, words, percent))
    roots = connected_components(links.union(more))

    found = rows.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
    return found.select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "class_id", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("root", "class_id", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _band_ends(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each document with the first and last members of its bands, where plausible, and how far their bits are apart."""
    ends = members.select(F.col("class_id").alias("a"), F.explode(F.array("low", "high")).alias("b"))
    apart, plausible = _plausible(percent, "x", "y")
    return (
        ends.where("a != b").distinct()
        .join(sketches.alias("x"), F.col("a") == F.col("x.class_id"))
        .join(sketches.alias("y"), F.col("b") == F.col("y.class_id"))
        .where(plausible)
        .select("a", "b", apart.alias("apart"))
    )


def _nearest_between_components(ends: DataFrame, roots: DataFrame) -> DataFrame:
    """For every two components that band ends connect, the most similar such pair."""
    for side in ("a", "b"):
        ends = ends.join(roots.toDF(side, f"root_{side}"), side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    apart = ends.where("root_a != root_b").groupBy(F.least("root_a", "root_b"), F.greatest("root_a", "root_b"))
    return apart.agg(F.min(F.struct("apart", "a", "b")).alias("best")).select("best.a", "best.b")


def _pairs_between_components(members: DataFrame, texts: DataFrame, sketches: DataFrame, roots: DataFrame, words: int, percent: int) -> DataFrame:
    """Plausible pairs of documents that share bands but that links so far leave in different components.

    A crowd of texts from one template can share every band while few of its
    pairs are links. Its documents therefore meet by their rarest shingles:
    sets that overlap enough for a link share one among the first few of each
    in any common order, and with rare ones first, those are the texts' own.
    Members of a shingle's largest component only serve as partners of the rest.
    """
    roots = roots.withColumnRenamed("node", "class_id")
    placed = members.select("band", "class_id").join(roots, "class_id", "left").withColumn("root", F.coalesce("root", "class_id"))
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_ = placed.join(split.select("band"), "band").select(F.col("class_id").alias("doc_id"), "root").distinct()
    texts = stored(texts.join(open_, "doc_id"))

    counted = texts.select("text").mapInArrow(_bucket_counts(words), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(BUCKETS, np.int64)
    frequency[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    rare = stored(texts.mapInArrow(_rarest(words, percent, frequency), "shingle long, doc_id long, root long, place int, n int"))

    sizes = rare.groupBy("shingle", "root").agg(F.count("*").alias("members"))
    split = sizes.groupBy("shingle").agg(F.count("*").alias("parts"), F.max(F.struct("members", "root")).alias("most")).where("parts > 1")
    rare = stored(rare.join(split.select("shingle", F.col("most.root").alias("main")), "shingle"))
    x, y = rare.where("root != main").alias("x"), rare.alias("y")
    once = (F.col("y.root") == F.col("y.main")) | (F.col("x.doc_id") < F.col("y.doc_id"))
    left = F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place"))
    enough = (100 + percent) * left >= percent * (F.col("x.n") + F.col("y.n"))
    pairs = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & once & enough)
    pairs = pairs.select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()
    _, plausible = _plausible(percent, "x", "y")
    pairs = pairs.join(sketches.alias("x"), F.col("a") == F.col("x.class_id")).join(sketches.alias("y"), F.col("b") == F.col("y.class_id"))
    return pairs.where(plausible).select("a", "b").distinct()


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs that hold on the full shingle sets of their texts."""
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").mapInArrow(_confirm(words, percent), "a long, b long").distinct()


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that their group keeps, columns unchanged.

    Rows sharing a ``doc_id`` are one document and stay or go together.
    """
    dropped = stored(near_duplicates(docs, words, percent).where("not kept").select(F.col("doc_id").alias("dropped_id")).distinct())
    return docs.join(dropped, docs["doc_id"] == dropped["dropped_id"], "left_anti")
