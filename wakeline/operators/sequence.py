"""Per-vessel sequence steps that stay parallel when one vessel id is huge.

A plain ``Window.partitionBy("mmsi")`` sends every row of an id to one task.
Shared ids (the factory default ``111111111`` among them) can hold a large
share of all reports, so these helpers split each id's rows into time chunks
``(key, chunk)``. Each chunk is windowed on its own, and what crosses a chunk
boundary (the previous row, a running total) is carried in from a small
per-chunk summary: one row per ``(key, chunk)``, windowed per key. The
summary has at most one row per chunk of the covered period, whatever the
number of reports, and the join that brings it back reuses the
``(key, chunk)`` partitioning of the row side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"


def time_chunk(ts, seconds: int) -> Column:
    """Chunk index of a timestamp: whole ``seconds``-long periods since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_seconds(c) / seconds)


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _chunked(df: DataFrame, key, chunk: Column) -> DataFrame:
    """Rows hashed once on ``(key, chunk)`` for the per-chunk window."""
    return df.withColumn(CHUNK, chunk).repartition(*_keys(key), CHUNK)


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def _extreme(vals: Column, values, order, pick_max: bool) -> Column:
    """Aggregate for the last (or first) values of a chunk in ``order``.

    When the values are the leading order columns, the struct of values is
    itself the ordering, so a plain max/min suffices and the summary reads
    only those columns.
    """
    if list(values) == list(order[: len(values)]):
        return F.max(vals) if pick_max else F.min(vals)
    ordering = F.struct(*_cols(order))
    return F.max_by(vals, ordering) if pick_max else F.min_by(vals, ordering)


def with_previous(
    df: DataFrame,
    key,
    order: list[str],
    values: list[str],
    chunk: Column,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``<prefix><value>`` holding each value of the previous row of the same key.

    Rows are ordered by ``order`` (ascending, NULLs first). ``chunk`` must never
    decrease along that order (a time chunk of the first order column does
    this). ``values`` should be leading columns of ``order`` so that rows tied
    on the order carry equal values; the first row of a key gets NULLs.
    """
    vals = F.struct(*_cols(values))
    within = Window.partitionBy(*_keys(key), CHUNK).orderBy(*_cols(order))
    local = _chunked(df, key, chunk).withColumn("_prev", F.lag(vals).over(within))
    # Summed up before the shuffle, so only one row per chunk and task moves, not every row a second time.
    tails = df.withColumn(CHUNK, chunk).groupBy(*_keys(key), CHUNK).agg(_extreme(vals, values, order, True).alias("_tail"))
    carry = tails.select(
        *_keys(key), CHUNK, F.lag("_tail").over(Window.partitionBy(*_keys(key)).orderBy(CHUNK)).alias("_carry")
    )
    joined = local.join(carry, [*_keys(key), CHUNK], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(v).alias(prefix + v) for v in values],
    )
    return out


def with_next(
    df: DataFrame,
    key,
    order: list[str],
    values: list[str],
    chunk: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><value>`` from the next row of the same key; the mirror of :func:`with_previous`."""
    vals = F.struct(*_cols(values))
    d = _chunked(df, key, chunk)
    within = Window.partitionBy(*_keys(key), CHUNK).orderBy(*_cols(order))
    local = d.withColumn("_next", F.lead(vals).over(within))
    heads = d.groupBy(*_keys(key), CHUNK).agg(_extreme(vals, values, order, False).alias("_head"))
    carry = heads.select(
        *_keys(key), CHUNK, F.lead("_head").over(Window.partitionBy(*_keys(key)).orderBy(CHUNK)).alias("_carry")
    )
    joined = local.join(carry, [*_keys(key), CHUNK], "left")
    nxt = F.coalesce(F.col("_next"), F.col("_carry"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[nxt.getField(v).alias(prefix + v) for v in values],
    )


def with_last_seen(df: DataFrame, key, order: list[str], value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the last non-NULL ``value`` among the earlier rows of the same key, however long ago."""
    d = _chunked(df, key, chunk)
    earlier = Window.partitionBy(*_keys(key), CHUNK).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_local", F.last(value, ignorenulls=True).over(earlier))
    tails = d.where(F.col(value).isNotNull()).groupBy(*_keys(key), CHUNK).agg(F.max_by(value, F.struct(*_cols(order))).alias("_tail"))
    chunks = d.select(*_keys(key), CHUNK).distinct().join(tails, [*_keys(key), CHUNK], "left")
    before = Window.partitionBy(*_keys(key)).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select(*_keys(key), CHUNK, F.last("_tail", ignorenulls=True).over(before).alias("_carry"))
    joined = local.join(carry, [*_keys(key), CHUNK], "left")
    return joined.select(*[F.col(c) for c in df.columns], F.coalesce("_local", "_carry").alias(out))


def with_running_sum(
    df: DataFrame,
    key,
    order: list[str],
    value: str,
    chunk: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the running sum of ``value`` per key in ``order``, current row included.

    Rows tied on the whole order are peers and share one sum, so a run or
    episode number built from it never splits tied rows. Chunk totals are
    summed per key in a small window to give each chunk its starting offset.
    """
    d = _chunked(df, key, chunk)
    within = (
        Window.partitionBy(*_keys(key), CHUNK)
        .orderBy(*_cols(order))
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = d.withColumn("_local", F.sum(value).over(within))
    totals = d.groupBy(*_keys(key), CHUNK).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*_keys(key)).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*_keys(key), CHUNK, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*_keys(key), CHUNK], "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).alias(out),
    )


def with_row_number(df: DataFrame, key, order: list[str], chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the number of rows before each row of its key in ``order``. Tied rows are numbered one by one.

    The sizes of chunks are summed per key, which gives each chunk's first number.
    """
    d = _chunked(df, key, chunk)
    local = d.withColumn("_local", F.row_number().over(Window.partitionBy(*_keys(key), CHUNK).orderBy(*_cols(order))))
    before = Window.partitionBy(*_keys(key)).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy(*_keys(key), CHUNK).agg(F.count("*").alias("_rows"))
    offsets = sizes.select(*_keys(key), CHUNK, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [*_keys(key), CHUNK])
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_local") - 1 + F.col("_offset")).alias(out))


def with_neighbors(
    df: DataFrame,
    key,
    order: list[str],
    values: list[str],
    chunk: Column,
) -> DataFrame:
    """Add ``prev_<value>`` and ``next_<value>`` in one pass: one window, one chunk summary, one join."""
    vals = F.struct(*_cols(values))
    d = _chunked(df, key, chunk)
    within = Window.partitionBy(*_keys(key), CHUNK).orderBy(*_cols(order))
    local = d.withColumns({"_prev": F.lag(vals).over(within), "_next": F.lead(vals).over(within)})
    ends = d.groupBy(*_keys(key), CHUNK).agg(
        _extreme(vals, values, order, False).alias("_head"), _extreme(vals, values, order, True).alias("_tail")
    )
    per_key = Window.partitionBy(*_keys(key)).orderBy(CHUNK)
    carry = ends.select(
        *_keys(key),
        CHUNK,
        F.lag("_tail").over(per_key).alias("_carry_prev"),
        F.lead("_head").over(per_key).alias("_carry_next"),
    )
    joined = local.join(carry, [*_keys(key), CHUNK], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_carry_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_carry_next"))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(v).alias("prev_" + v) for v in values],
        *[nxt.getField(v).alias("next_" + v) for v in values],
    )
