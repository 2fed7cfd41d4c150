"""Writers for job results: headed CSV, the JSON run summary and Parquet tables.

Bounded results (a top-k list, a trajectory slice, a one-row summary) are
written as a single part so they read as one file; everything else keeps
Spark's parallel part files. Writers never delete anything but the target
they overwrite.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# ISO-8601 timestamps with an explicit UTC offset.
ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ssXXX"


def write_csv(df: DataFrame, path: str, single_file: bool = False, order: list[str] | None = None) -> None:
    """Overwrite ``path`` with headed CSV: ISO-8601 timestamps, nothing for NULL, ``""`` for empty text.

    ``single_file`` writes one part and should only be used for results whose
    size is bounded by construction; ``order`` sorts rows within it.
    """
    out = df.coalesce(1) if single_file else df
    if order:
        out = out.sortWithinPartitions(*order)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("timestampFormat", ISO_TIMESTAMP)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV as :func:`write_csv` writes it, every column as text; texts may hold quotes and line breaks."""
    return spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(path)


def write_summary_json(summary: DataFrame, path: str) -> None:
    """Overwrite ``path`` with the run summary (one row, nested parameters kept) as one JSON part."""
    summary.coalesce(1).write.mode("overwrite").option("timestampFormat", ISO_TIMESTAMP).json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a Parquet table, optionally partitioned."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; every other partition of the table stays as it is.

    Spark stages the new partitions and swaps them in at job commit, so a
    failed run leaves the previous partitions in place.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def shared_folder(df: DataFrame) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    spark = df.sparkSession
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("this job needs a shared checkpoint directory (spark.checkpoint.dir)")
    return root.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    Used where a result is read several times (both sides of a join, each
    round of an iterative job): it is computed once, cuts the lineage so a
    lost executor never recomputes earlier rounds, and is read column-pruned.
    """
    path = f"{shared_folder(df)}/stored/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
