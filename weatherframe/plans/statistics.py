"""Weather statistics of the archive: means, extremes, counts and coverage.

Each public function taking ``(spark, tables_dir)`` reads the landed
lines, parses them, applies a validity policy and aggregates. The
``*_SQL`` constants state the same results in SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import aggregates, ingest, policies
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.sources import tables


def _with_parsed(select: str) -> str:
    return f"WITH {PARSED_LINES_SQL}\n{select}"


def valid_observations(spark: SparkSession, tables_dir: str, policy: str = policies.STRICT) -> DataFrame:
    """Parsed rows of the archive that a validity policy keeps."""
    observations = ingest.ingest_observations(tables.observation_lines(spark, tables_dir))
    return policies.filter_valid(observations, policy)


MEAN_BY_YEAR_SQL = _with_parsed(
    "SELECT year, count(*) AS n, sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE status = 'valid' GROUP BY year"
)


def mean_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid temperature per year, each reading weighted equally."""
    return aggregates.mean_by(valid_observations(spark, tables_dir), "year")


MEAN_BY_STATION_YEAR_SQL = _with_parsed(
    "SELECT station_id, year, count(*) AS n,"
    " sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE status = 'valid' GROUP BY station_id, year"
)


def mean_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean valid temperature per station and year."""
    return aggregates.mean_by(valid_observations(spark, tables_dir), ["station_id", "year"])


YEAR_SUMMARIES_SQL = _with_parsed(
    "SELECT source, year, sum(temp_tenths)::BIGINT AS sum_tenths, count(*) AS n"
    " FROM parsed WHERE status = 'valid' GROUP BY source, year"
)


def year_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mergeable (sum, count) of valid readings per source file and year."""
    return aggregates.sums_by(valid_observations(spark, tables_dir), ["source", "year"])


HOTTEST_BY_STATION_YEAR_SQL = _with_parsed(
    "SELECT station_id, year, max(temp_tenths) / 10.0::DOUBLE AS max_temperature,"
    " count(*) FILTER (WHERE temp_tenths = mx) AS readings_at_max"
    " FROM (SELECT *, max(temp_tenths) OVER (PARTITION BY station_id, year) AS mx"
    "       FROM parsed WHERE status = 'valid')"
    " GROUP BY station_id, year"
)


def hottest_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest valid temperature per station and year, with how many rows hold it."""
    peaks = aggregates.peak_count_by(valid_observations(spark, tables_dir), ["station_id", "year"])
    return peaks.select(
        "station_id",
        "year",
        fields.tenths_to_degrees("max_tenths").alias("max_temperature"),
        "readings_at_max",
    )


COLDEST_BY_YEAR_SQL = _with_parsed(
    "SELECT year, min(temp_tenths) / 10.0::DOUBLE AS min_temperature,"
    " arg_min(station_id, (temp_tenths, station_id)) AS station_id"
    " FROM parsed WHERE status = 'valid' GROUP BY year"
)


def coldest_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lowest valid temperature per year and the smallest station recording it."""
    coldest = aggregates.coldest_by(valid_observations(spark, tables_dir), "year")
    return coldest.select(
        "year", fields.tenths_to_degrees("temp_tenths").alias("min_temperature"), "station_id"
    )


YEARLY_STATS_SQL = _with_parsed(
    "SELECT year, count(*) AS n, count(DISTINCT station_id) AS stations,"
    " min(temp_tenths) / 10.0::DOUBLE AS min_temperature,"
    " max(temp_tenths) / 10.0::DOUBLE AS max_temperature,"
    " sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE status = 'valid' GROUP BY year"
)


def yearly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: valid readings, stations, lowest, highest and mean temperature."""
    return aggregates.yearly_stats(valid_observations(spark, tables_dir))


READINGS_PER_STATION_SQL = _with_parsed(
    "SELECT station_id, count(*) AS readings,"
    " count(*) FILTER (WHERE status = 'valid') AS valid_readings,"
    " min(year) AS first_year, max(year) AS last_year"
    " FROM parsed WHERE year IS NOT NULL AND temp_tenths IS NOT NULL AND station_id IS NOT NULL"
    " GROUP BY station_id"
)


def readings_per_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: readable readings as the station report lists them, and valid ones."""
    readable = valid_observations(spark, tables_dir, policies.UNFILTERED)
    return aggregates.readings_per_station(readable)


DISTINCT_READINGS_COUNT_BY_YEAR_SQL = _with_parsed(
    "SELECT year, count(DISTINCT (station_id, temp_tenths)) AS distinct_readings,"
    " count(*) AS rows FROM parsed WHERE status = 'valid' GROUP BY year"
)


def distinct_readings_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct valid (station, temperature) readings per year."""
    return aggregates.distinct_readings_count_by(valid_observations(spark, tables_dir), "year")


MEAN_BY_STATION_MONTH_SQL = _with_parsed(
    "SELECT station_id, year(observed_at)::INTEGER AS year, month(observed_at)::INTEGER AS month,"
    " count(*) AS n, sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE status = 'valid' AND observed_at IS NOT NULL"
    " GROUP BY ALL"
)


def mean_by_station_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean valid temperature per station, by observation time."""
    return aggregates.mean_by_station_month(valid_observations(spark, tables_dir))


MEAN_BY_YEAR_DISTINCT_LINES_SQL = (
    "WITH "
    + PARSED_LINES_SQL.replace(
        "FROM observation_lines", "FROM (SELECT DISTINCT value, NULL::VARCHAR AS source,"
        " NULL::BIGINT AS byte_offset, NULL::TIMESTAMPTZ AS file_modified FROM observation_lines)"
    )
    + "\nSELECT year, count(*) AS n, sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE status = 'valid' GROUP BY year"
)


def mean_by_year_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean counting each distinct line text once.

    Status depends on the text alone, so valid lines are selected before
    the de-duplication. Two 64-bit hashes stand for a text there, so that
    no text is shuffled.
    """
    lines = tables.observation_lines(spark, tables_dir)
    readings = lines.where(fields.status("value") == fields.VALID).select(
        fields.year().alias("year"),
        fields.temp_tenths().alias("temp_tenths"),
        F.xxhash64("value").alias("hash"),
        F.xxhash64(F.lit("second"), "value").alias("second_hash"),
    )
    return aggregates.mean_by(readings.distinct(), "year")


STATION_YEAR_COVERAGE_SQL = _with_parsed(
    "SELECT station_id, year, count(*) AS readings,"
    " count(DISTINCT observed_at::DATE) AS days,"
    " min(observed_at) AS first_observed, max(observed_at) AS last_observed"
    " FROM parsed WHERE status = 'valid' GROUP BY station_id, year"
)


def station_year_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid readings, observation days and first/last time per station-year."""
    return aggregates.station_year_coverage(valid_observations(spark, tables_dir))


FROST_SPELLS_SQL = _with_parsed(
    "SELECT station_id, min(day) AS first_day, max(day) AS last_day, count(*) AS days,"
    " min(low) / 10.0::DOUBLE AS min_temperature FROM ("
    " SELECT station_id, day, low,"
    "  day - (row_number() OVER (PARTITION BY station_id ORDER BY day))::INTEGER AS run"
    " FROM (SELECT station_id, observed_at::DATE AS day, min(temp_tenths) AS low FROM parsed"
    "       WHERE status = 'valid' AND observed_at IS NOT NULL GROUP BY station_id, day)"
    " WHERE low < 0) GROUP BY station_id, run"
)


def frost_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive days on which a station's temperature fell below zero."""
    return aggregates.frost_spells(valid_observations(spark, tables_dir))


MISSING_RATE_BY_STATION_SQL = _with_parsed(
    "SELECT station_id, count(*) AS readable, count(*) FILTER (WHERE status = 'missing') AS missing,"
    " (count(*) FILTER (WHERE status = 'missing'))::DOUBLE / count(*) AS missing_share"
    " FROM parsed WHERE status IN ('valid', 'missing', 'bad_quality') GROUP BY station_id"
)


def missing_rate_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each station's readable readings that carry the missing sentinel."""
    observations = ingest.ingest_observations(tables.observation_lines(spark, tables_dir))
    return aggregates.missing_rate_by_station(observations)
