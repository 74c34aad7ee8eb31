"""Jobs that read the landed archive into typed observations.

Each public function taking ``(spark, tables_dir)`` runs one job over the
tables in ``tables_dir`` and returns its result as a DataFrame. Jobs with
an output write it under the session's shared folder and return what they
read back, so the returned rows are what a reader of the output sees.

The ``*_SQL`` constants state the same results in plain SQL over the
stored tables (DuckDB dialect); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe import session
from weatherframe.functions import fields
from weatherframe.operators import ingest, policies
from weatherframe.sources import bucketed, tables, text

# Every line parsed as the field rules define, as a SQL common table expression.
PARSED_LINES_SQL = """parsed AS (
  SELECT source, byte_offset, file_modified, value,
    CASE WHEN length(value) >= 15
         THEN substring(value, 5, 6) || '-' || substring(value, 11, 5) END AS station_id,
    CASE WHEN length(value) >= 19 THEN substring(value, 16, 4) END AS year_text,
    CASE WHEN length(value) >= 19 AND regexp_full_match(substring(value, 16, 4), '[0-9]{4}')
         THEN TRY_CAST(substring(value, 16, 4) AS INTEGER) END AS year,
    CASE WHEN length(value) >= 92 AND regexp_full_match(substring(value, 88, 5), '[+-]?[0-9]+')
         THEN TRY_CAST(substring(value, 88, 5) AS INTEGER) END AS temp_tenths,
    CASE WHEN length(value) >= 92 AND regexp_full_match(substring(value, 88, 5), '[+-]?[0-9]+')
         THEN TRY_CAST(substring(value, 88, 5) AS INTEGER) / 10.0::DOUBLE END AS temperature,
    CASE WHEN length(value) >= 93 THEN substring(value, 93, 1) END AS quality,
    CASE WHEN length(value) >= 27 AND regexp_full_match(substring(value, 16, 12), '[0-9]{12}')
              AND substring(value, 16, 4) <> '0000'
         THEN try_strptime(substring(value, 16, 12), '%Y%m%d%H%M') END AS observed_at,
    CASE WHEN length(value) < 92 THEN 'short'
         WHEN substring(value, 88, 1) NOT IN ('+', '-')
           OR NOT regexp_full_match(substring(value, 89, 4), '[0-9]{4}')
           OR length(value) < 19
           OR NOT regexp_full_match(substring(value, 16, 4), '[0-9]{4}') THEN 'malformed'
         WHEN substring(value, 88, 5) = '+9999' THEN 'missing'
         WHEN length(value) < 93 OR substring(value, 93, 1) NOT IN ('0', '1', '4', '5', '9')
           THEN 'bad_quality'
         ELSE 'valid' END AS status
  FROM observation_lines
)"""


def _with_parsed(select: str) -> str:
    return f"WITH {PARSED_LINES_SQL}\n{select}"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.observation_lines(spark, tables_dir)


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_observations(_lines(spark, tables_dir))


SCAN_LINES_SQL = "SELECT source, value FROM observation_lines"


def scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored line with the file it came from, exactly as stored."""
    return text.scan_lines(_lines(spark, tables_dir))


PARSE_OBSERVATIONS_SQL = _with_parsed(
    "SELECT source, byte_offset, station_id, year_text, year, temp_tenths, temperature,"
    " quality, observed_at, status FROM parsed"
)


def parse_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed fields and a status for every line, one row per line."""
    return ingest.parse_observations(_lines(spark, tables_dir), keep=("source", "byte_offset"))


INGEST_OBSERVATIONS_SQL = _with_parsed(
    "SELECT source, byte_offset, file_modified, station_id, year_text, year, temp_tenths,"
    " temperature, quality, observed_at, status FROM parsed"
)


def ingest_archive(lines: DataFrame, table_path: str) -> None:
    """Write the typed observation table of ``lines`` to ``table_path``.

    A re-run replaces the table at that path and nothing else.
    """
    ingest.ingest_observations(lines).write.mode("overwrite").parquet(table_path)


def ingest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the archive into a typed table and return the table as written."""
    out = session.fresh_path(spark, "observations")
    ingest_archive(_lines(spark, tables_dir), out)
    return spark.read.parquet(out)


def ingest_fail_fast(lines: DataFrame, table_path: str) -> None:
    """Ingest in strict mode: the job fails at the first line whose year or
    temperature cannot be read, and no table is written."""
    checked = ingest.fail_on_unreadable(ingest.ingest_observations(lines))
    checked.write.mode("overwrite").parquet(table_path)


QUARANTINE_BAD_LINES_SQL = _with_parsed(
    "SELECT source, byte_offset, file_modified, value, status FROM parsed"
    " WHERE status IN ('short', 'malformed')"
)


def quarantine_archive(lines: DataFrame, root_path: str) -> tuple[str, str]:
    """Split the archive in one pass: readable lines to the typed observation
    table, short and malformed lines to a quarantine with raw line and reason.

    Both tables are folders of one dataset written by a single scan and
    parse (``destination=observations`` and ``destination=quarantine``
    under ``root_path``); every input line lands in exactly one of them.
    Returns the two table paths.
    """
    ingest.split_for_quarantine(lines).write.mode("overwrite").partitionBy("destination").parquet(
        root_path
    )
    return f"{root_path}/destination=observations", f"{root_path}/destination=quarantine"


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantined lines: file columns, the raw line and the reason."""
    return spark.read.parquet(path).select(
        "source", "byte_offset", "file_modified", "value", F.col("status")
    )


def read_typed_observations(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a typed observation table written by the quarantine split."""
    return spark.read.parquet(path).select(*ingest.OBSERVATION_COLUMNS)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quarantine split and return the quarantined lines."""
    _, quarantined = quarantine_archive(_lines(spark, tables_dir), session.fresh_path(spark, "quarantine"))
    return read_quarantine(spark, quarantined)


DERIVE_STATION_ID_SQL = _with_parsed("SELECT source, byte_offset, station_id FROM parsed")


def derive_station_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(
        "source", "byte_offset", fields.station_id().alias("station_id")
    )


DERIVE_YEAR_SQL = _with_parsed("SELECT source, byte_offset, year_text, year FROM parsed")


def derive_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(
        "source",
        "byte_offset",
        fields.year_text().alias("year_text"),
        fields.year().alias("year"),
    )


DERIVE_TEMPERATURE_SQL = _with_parsed(
    "SELECT source, byte_offset, temp_tenths, temperature,"
    " CASE WHEN length(value) >= 92 THEN CASE WHEN substring(value, 88, 1) = '+'"
    " THEN substring(value, 89, 4) ELSE substring(value, 88, 5) END END AS temp_text"
    " FROM parsed"
)


def derive_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    tenths = fields.temp_tenths()
    return _lines(spark, tables_dir).select(
        "source",
        "byte_offset",
        tenths.alias("temp_tenths"),
        fields.tenths_to_degrees(tenths).alias("temperature"),
        fields.temp_text().alias("temp_text"),
    )


DERIVE_OBSERVED_AT_SQL = _with_parsed("SELECT source, byte_offset, observed_at FROM parsed")


def derive_observed_at(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _lines(spark, tables_dir).select(
        "source", "byte_offset", fields.observed_at().alias("observed_at")
    )


PROJECT_READINGS_SQL = _with_parsed(
    "SELECT station_id, temperature, year FROM parsed"
    " WHERE year IS NOT NULL AND temp_tenths IS NOT NULL"
)


def project_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(station, temperature, year) of every readable reading, repeats kept."""
    return policies.project_readings(_observations(spark, tables_dir), policies.UNFILTERED)


FILTER_QUALITY_SQL = _with_parsed(
    "SELECT source, byte_offset, station_id, year, temp_tenths, quality FROM parsed"
    " WHERE quality IN ('0', '1', '4', '5', '9')"
)


def filter_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose quality code is accepted, whatever else they hold."""
    return policies.filter_quality(_observations(spark, tables_dir)).select(
        "source", "byte_offset", "station_id", "year", "temp_tenths", "quality"
    )


FILTER_VALID_QUALITY_SQL = _with_parsed(
    "SELECT source, byte_offset, station_id, year, temp_tenths, quality, status FROM parsed"
    " WHERE status = 'valid' OR (status = 'missing' AND quality IN ('0', '1', '4', '5', '9'))"
)


def filter_valid_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings as the exporting jobs kept them: sentinel with accepted code stays.

    A kept row is either valid or the sentinel, so its status is read off the
    temperature instead of being evaluated a second time after the filter.
    """
    kept = policies.filter_valid(_observations(spark, tables_dir), policies.QUALITY)
    status = F.when(F.col("temp_tenths") == fields.MISSING_TENTHS, F.lit(fields.MISSING)).otherwise(
        F.lit(fields.VALID)
    )
    return kept.select(
        "source", "byte_offset", "station_id", "year", "temp_tenths", "quality", status.alias("status")
    )


FILTER_VALID_STRICT_SQL = _with_parsed(
    "SELECT source, byte_offset, station_id, year, temp_tenths, quality FROM parsed"
    " WHERE status = 'valid'"
)


def filter_valid_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully valid readings only."""
    return policies.filter_valid(_observations(spark, tables_dir), policies.STRICT).select(
        "source", "byte_offset", "station_id", "year", "temp_tenths", "quality"
    )


FIND_MALFORMED_SQL = _with_parsed(
    "SELECT source, byte_offset, file_modified, value FROM parsed WHERE status = 'malformed'"
)


def find_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose temperature sign, temperature digits or year cannot be read."""
    lines = _lines(spark, tables_dir)
    return lines.where(fields.status("value") == fields.MALFORMED).select(
        "source", "byte_offset", "file_modified", "value"
    )


FIND_MISSING_SQL = _with_parsed(
    "SELECT source, byte_offset, station_id, year, quality FROM parsed WHERE status = 'missing'"
)


def find_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that carry the missing sentinel, whatever their quality code."""
    return policies.find_missing(_observations(spark, tables_dir)).select(
        "source", "byte_offset", "station_id", "year", "quality"
    )


UPSERT_OBSERVATIONS_SQL = _with_parsed(
    "SELECT source, byte_offset, file_modified, station_id, year, temp_tenths, quality, status"
    " FROM (SELECT *, row_number() OVER (PARTITION BY source, byte_offset"
    "       ORDER BY file_modified DESC) AS rn FROM parsed) WHERE rn = 1"
)


def upsert_lines(lines: DataFrame, table_path: str, buckets: int = bucketed.DEFAULT_BUCKETS) -> DataFrame:
    """Merge landed lines into the current observation table at ``table_path``.

    New lines are inserted; a line from a later version of its file replaces
    the older one; offsets found only in an older version stay. Merging the
    same lines again, or versions in any order, gives the same table. The
    table is bucketed by landing folder, and a merge rewrites only the buckets
    of the folders it brings. Returns the current table.
    """
    incoming = ingest.ingest_observations(lines).select(*ingest.CURRENT_COLUMNS)
    return bucketed.merge_into(
        incoming,
        table_path,
        [F.regexp_replace("source", r"/[^/]*\z", "")],
        lambda rows: ingest.latest_line_versions(rows, carry=(bucketed.BUCKET,)),
        buckets,
    )


def upsert_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current observation table: what landed first, with what landed later merged into it."""
    table = session.fresh_path(spark, "current_observations")
    for wave in tables.earlier_and_later(_lines(spark, tables_dir), "file_modified"):
        current = upsert_lines(wave, table)
    return current
