"""Data-quality profiles of the landed archive.

Each public function taking ``(spark, tables_dir)`` profiles the landed
lines; the ``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherframe.functions import fields
from weatherframe.operators import ingest, policies, profiling
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.sources import tables


def _with_parsed(select: str) -> str:
    return f"WITH {PARSED_LINES_SQL}\n{select}"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.observation_lines(spark, tables_dir)


STATUS_COUNTS_SQL = _with_parsed("SELECT status, count(*) AS lines FROM parsed GROUP BY status")


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines per status."""
    statuses = _lines(spark, tables_dir).select(fields.status().alias("status"))
    return profiling.status_counts(statuses)


STATUS_COUNTS_BY_YEAR_SQL = _with_parsed(
    "SELECT year_text, status, count(*) AS lines FROM parsed GROUP BY year_text, status"
)


def status_counts_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of lines per raw year text and status."""
    statuses = _lines(spark, tables_dir).select(
        fields.year_text().alias("year_text"), fields.status().alias("status")
    )
    return profiling.status_counts(statuses, keys=("year_text",))


FILE_QUALITY_REPORT_SQL = _with_parsed(
    "SELECT source, file_modified, count(*) AS lines,"
    " count(*) FILTER (WHERE status = 'valid') AS valid,"
    " count(*) FILTER (WHERE status = 'missing') AS missing,"
    " count(*) FILTER (WHERE status = 'bad_quality') AS bad_quality,"
    " count(*) FILTER (WHERE status = 'malformed') AS malformed,"
    " count(*) FILTER (WHERE status = 'short') AS short"
    " FROM parsed GROUP BY source, file_modified"
)


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file version: lines and lines per status."""
    statuses = _lines(spark, tables_dir).select(
        "source", "file_modified", fields.status().alias("status")
    )
    return profiling.file_quality_report(statuses)


DUPLICATE_LINES_SQL = (
    "SELECT value, count(*) AS copies, count(DISTINCT source) AS files,"
    " count(DISTINCT (source, file_modified)) AS versions"
    " FROM observation_lines GROUP BY value HAVING count(*) >= 2"
)


def duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line texts that occur in two or more rows, and where."""
    return profiling.duplicate_lines(_lines(spark, tables_dir))


OUT_OF_ORDER_LINES_SQL = _with_parsed(
    "SELECT source, file_modified, byte_offset, observed_at, prior_latest FROM ("
    " SELECT *, max(observed_at) OVER (PARTITION BY source, file_modified ORDER BY byte_offset"
    "   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_latest"
    " FROM (SELECT DISTINCT source, file_modified, byte_offset, observed_at FROM parsed"
    "       WHERE observed_at IS NOT NULL))"
    " WHERE observed_at < prior_latest"
)


def out_of_order_lines(
    spark: SparkSession, tables_dir: str, block_width: int = profiling.DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Lines observed earlier than a line before them in the same file version."""
    timed = _lines(spark, tables_dir).select(
        "source", "byte_offset", "file_modified", fields.observed_at().alias("observed_at")
    )
    return profiling.out_of_order_lines(timed, block_width)


BACKFILLED_YEARS_SQL = _with_parsed(
    "SELECT a.station_id, a.year, a.first_landed,"
    " coalesce(bool_or(b.year > a.year AND b.file_modified < a.first_landed), false) AS backfilled"
    " FROM (SELECT station_id, year, min(file_modified) AS first_landed FROM parsed"
    "       WHERE status = 'valid' GROUP BY station_id, year) a"
    " LEFT JOIN (SELECT DISTINCT station_id, year, file_modified FROM parsed WHERE status = 'valid') b"
    "   ON a.station_id = b.station_id AND b.year > a.year"
    " GROUP BY a.station_id, a.year, a.first_landed"
)


def backfilled_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station years that landed after later years of the same station."""
    observations = ingest.ingest_observations(_lines(spark, tables_dir))
    return profiling.backfilled_years(policies.filter_valid(observations, policies.STRICT))


FILE_CORRECTIONS_SQL = _with_parsed(
    "SELECT source, byte_offset, old_modified, new_modified, old_value, new_value,"
    " old_temp_tenths, new_temp_tenths FROM ("
    " SELECT source, byte_offset,"
    "  lag(file_modified) OVER w AS old_modified, file_modified AS new_modified,"
    "  lag(value) OVER w AS old_value, value AS new_value,"
    "  lag(temp_tenths) OVER w AS old_temp_tenths, temp_tenths AS new_temp_tenths"
    " FROM (SELECT DISTINCT source, byte_offset, file_modified, value, temp_tenths FROM parsed)"
    " WINDOW w AS (PARTITION BY source, byte_offset ORDER BY file_modified))"
    " WHERE old_modified IS NOT NULL AND old_value <> new_value"
)


def file_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines changed by a re-delivered version of their file, old and new."""
    return profiling.file_corrections(_lines(spark, tables_dir))
