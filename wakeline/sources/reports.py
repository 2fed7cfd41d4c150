"""Raw position reports: the fixed 26-field delivery format and its typing.

Every delivered field is text. Reading never infers a schema, and typing
turns unreadable text into NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.functions.timecols import parse_report_time

# The 26 fields of one delivered report line, in delivery order.
RAW_FIELDS = [
    "ts", "mobile_type", "mmsi", "latitude", "longitude", "nav_status", "rot", "sog", "cog",
    "heading", "imo", "callsign", "name", "ship_type", "cargo_type", "width", "length",
    "fix_device", "draught", "destination", "eta", "data_source", "a", "b", "c", "d",
]

RAW_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_FIELDS])

# Raw fields with the file each report arrived in.
RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("file_name", T.StringType(), True)])

TYPED_COLUMNS = [
    "event_time", "mobile_type", "mmsi", "lat", "lon", "nav_status", "sog", "cog",
    "name", "ship_type", "length_m", "width_m", "file_name",
]

TYPED_SCHEMA = T.StructType(
    [
        T.StructField("event_time", T.TimestampType(), True),
        T.StructField("mobile_type", T.StringType(), True),
        T.StructField("mmsi", T.LongType(), True),
        T.StructField("lat", T.DoubleType(), True),
        T.StructField("lon", T.DoubleType(), True),
        T.StructField("nav_status", T.StringType(), True),
        T.StructField("sog", T.DoubleType(), True),
        T.StructField("cog", T.DoubleType(), True),
        T.StructField("name", T.StringType(), True),
        T.StructField("ship_type", T.StringType(), True),
        T.StructField("length_m", T.DoubleType(), True),
        T.StructField("width_m", T.DoubleType(), True),
        T.StructField("file_name", T.StringType(), True),
    ]
)


def delivered_name() -> Column:
    """``<receiver>/<file>`` of the file that a row comes from."""
    return F.substring_index(F.url_decode("_metadata.file_path"), "/", -2)


def read_report_csv(spark: SparkSession, path, multi_line: bool = False) -> DataFrame:
    """Read delivered CSV files (a file, glob, directory or list) with a header line.

    Fields bind by position to :data:`RAW_FIELDS`; the header text is ignored,
    short lines are padded with NULL. ``file_name`` is the file's folder and name,
    as manifests list it. Quotes within a text are doubled; ``multi_line``
    accepts line breaks in texts, at the price of one task per file.
    """
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("escape", '"')
        .option("multiLine", multi_line)
        .schema(RAW_SCHEMA)
        .csv(path)
    )
    return raw.select(*RAW_FIELDS, delivered_name().alias("file_name"))


def read_report_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table of raw reports (26 text fields plus ``file_name``)."""
    return spark.read.parquet(path)


def as_long(text) -> Column:
    """Whole number from text, NULL for decimals or anything unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c).try_cast("bigint")


def has_type_letter(text: Column) -> Column:
    """Whether a text is a number with a Java type letter (14f or 55.2d), which a cast reads but no receiver means."""
    return text.rlike(r"[0-9.][dDfF]\s*$")


def as_double(text) -> Column:
    """Number from text, NULL for anything unreadable."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(~has_type_letter(c), c.try_cast("double"))


def typed_columns(required: Sequence[str] = ()) -> list[Column]:
    """Projection from raw text to the twelve typed fields plus ``file_name``.

    The numbers ``required`` must be known to have no type letter; they are
    cast alone, which keeps filters on them short enough to compile.
    """

    def number(field: str) -> Column:
        return F.col(field).try_cast("double") if field in required else as_double(field)

    return [
        parse_report_time("ts").alias("event_time"),
        F.col("mobile_type"),
        as_long("mmsi").alias("mmsi"),
        number("latitude").alias("lat"),
        number("longitude").alias("lon"),
        F.lower(F.coalesce(F.col("nav_status"), F.lit(""))).alias("nav_status"),
        number("sog").alias("sog"),
        number("cog").alias("cog"),
        F.trim(F.coalesce(F.col("name"), F.lit(""))).alias("name"),
        F.col("ship_type"),
        number("length").alias("length_m"),
        number("width").alias("width_m"),
        F.col("file_name"),
    ]


def type_reports(raw: DataFrame, keep_raw: Sequence[str] = (), required: Sequence[str] = ()) -> DataFrame:
    """Type raw reports; one output row per input row, never raising on content.

    ``keep_raw`` names raw fields to carry along, prefixed ``raw_``, for jobs
    that must report the original text of a row. ``required`` names numeric raw
    fields that the job cannot do without: rows where one is missing or
    unreadable are left out, and filters on them reach the scan.
    """
    for field in required:
        raw = raw.where(F.col(field).try_cast("double").isNotNull() & ~has_type_letter(F.col(field)))
    extra = [F.col(c).alias(f"raw_{c}") for c in keep_raw]
    return raw.select(*typed_columns(required), *extra)
