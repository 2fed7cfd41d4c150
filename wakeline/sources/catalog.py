"""Where the report tables live: one folder holding the raw reports, the file manifest and the areas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.reports import read_report_table, type_reports


@dataclass(frozen=True)
class ReportStore:
    """Tables of one delivery folder: ``ais_reports``, ``report_files`` and ``study_areas`` (Parquet)."""

    spark: SparkSession
    base_dir: str

    def path(self, table: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{table}.parquet"

    def raw_reports(self) -> DataFrame:
        """Raw report rows: 26 text fields plus ``file_name``."""
        return read_report_table(self.spark, self.path("ais_reports"))

    def typed_reports(self, keep_raw=()) -> DataFrame:
        return type_reports(self.raw_reports(), keep_raw)

    def moving_reports(self) -> DataFrame:
        """Typed reports with a readable position and speed, for jobs whose rules drop all others."""
        return type_reports(self.raw_reports(), required=("latitude", "longitude", "sog"))

    def located_reports(self) -> DataFrame:
        """Typed reports with a readable position."""
        return type_reports(self.raw_reports(), required=("latitude", "longitude"))

    def report_files(self) -> DataFrame:
        return self.spark.read.parquet(self.path("report_files"))

    def study_areas(self) -> DataFrame:
        return self.spark.read.parquet(self.path("study_areas"))
