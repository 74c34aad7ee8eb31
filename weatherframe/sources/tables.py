"""Readers for the archive's stored tables.

Each table is a Parquet dataset named ``<table>.parquet`` inside a tables
directory the caller passes in. Parquet keeps reads columnar: Catalyst
prunes unused columns at the scan and pushes filters on stored columns
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATION_LINES = "observation_lines"
YEAR_PARTIALS = "year_partials"
RECORD_EXPORTS = "record_exports"
PEAK_EXPORTS = "peak_exports"

# Layout of landed line files: one row per text line of a landed file.
LINES_SCHEMA = "source string, byte_offset bigint, value string, file_modified timestamp"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a tables directory."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def observation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of every landed file: source, byte_offset, value, file_modified."""
    return read_table(spark, tables_dir, OBSERVATION_LINES)


def year_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch yearly partial sums left by earlier summary runs."""
    return read_table(spark, tables_dir, YEAR_PARTIALS)


def record_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-reading exports of earlier runs, in the weather-record layout."""
    return read_table(spark, tables_dir, RECORD_EXPORTS)


def peak_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly-peak exports of earlier runs, as (key, value) pairs."""
    return read_table(spark, tables_dir, PEAK_EXPORTS)


def earlier_and_later(rows: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
    """Rows up to the middle of the time they span, and the others."""
    middle = rows.agg(F.min(time) + (F.max(time) - F.min(time)) / 2).first()[0]
    earlier = F.coalesce(F.col(time) <= F.lit(middle), F.lit(True))
    return rows.where(earlier), rows.where(~earlier)
