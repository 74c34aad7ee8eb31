"""Text reports: yearly means (ascending, descending, split by era) and the
station temperature report.

Each report job reads the raw archive with the ``unfiltered`` policy (every
readable reading counts, the sentinel as 999.9), writes ordered text, and
the ``(spark, tables_dir)`` functions return the report as read back from
the written files. A re-run overwrites only the requested output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe import session
from weatherframe.operators import aggregates, ingest, policies, reports
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.plans.statistics import valid_observations
from weatherframe.sources import tables, text


def _with_parsed(select: str) -> str:
    return f"WITH {PARSED_LINES_SQL}\n{select}"


def readable_means(lines: DataFrame) -> DataFrame:
    """Yearly means of every readable reading (policy ``unfiltered``)."""
    readable = policies.filter_valid(ingest.ingest_observations(lines), policies.UNFILTERED)
    return aggregates.mean_by(readable, "year").select("year", "mean_temperature")


def read_mean_report(spark: SparkSession, path: str) -> DataFrame:
    """A written ``year<TAB>mean`` report as (year, mean_temperature) rows."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.option("lineSep", "\n").text(path).select(
        parts.getItem(0).cast("int").alias("year"),
        parts.getItem(1).cast("double").alias("mean_temperature"),
    )


def write_mean_report(means: DataFrame, path: str, descending: bool = False) -> None:
    """Write yearly means as ``year<TAB>mean`` lines, no header, in year order."""
    ordered = (
        reports.order_year_descending(means) if descending else reports.order_year_ascending(means)
    )
    text.write_lines(reports.mean_lines(ordered), path)


YEARLY_MEAN_REPORT_SQL = _with_parsed(
    "SELECT year, sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE year IS NOT NULL AND temp_tenths IS NOT NULL GROUP BY year"
)


def yearly_mean_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly mean report of every readable reading, years ascending."""
    out = session.fresh_path(spark, "yearly_mean_report")
    write_mean_report(readable_means(tables.observation_lines(spark, tables_dir)), out)
    return read_mean_report(spark, out)


YEARLY_MEAN_REPORT_DESC_SQL = YEARLY_MEAN_REPORT_SQL


def yearly_mean_report_desc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The yearly mean report with years descending."""
    out = session.fresh_path(spark, "yearly_mean_report_desc")
    write_mean_report(readable_means(tables.observation_lines(spark, tables_dir)), out, True)
    return read_mean_report(spark, out)


def write_means_by_era(means: DataFrame, path: str, boundaries=(reports.ERA_BOUNDARY,)) -> None:
    """Write yearly means as one output folder per era (``era=0``, ``era=1``),
    each holding ``year<TAB>mean`` lines in descending year order."""
    by_era = reports.bucket_by_era(means, boundaries)
    ordered = by_era.orderBy(F.col("era").asc(), F.col("year").desc())
    lines = reports.mean_lines(ordered).select("era", "value")
    lines.write.mode("overwrite").partitionBy("era").option("lineSep", "\n").text(path)


def read_means_by_era(spark: SparkSession, path: str) -> DataFrame:
    """A written era-split report as (era, year, mean_temperature) rows."""
    parts = F.split(F.col("value"), "\t")
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("era").cast("int").alias("era"),
        parts.getItem(0).cast("int").alias("year"),
        parts.getItem(1).cast("double").alias("mean_temperature"),
    )


YEARLY_MEAN_BY_ERA_SQL = _with_parsed(
    "SELECT CASE WHEN year < 1930 THEN 0 ELSE 1 END AS era, year,"
    " sum(temp_tenths)::DOUBLE / (10 * count(*)) AS mean_temperature"
    " FROM parsed WHERE year IS NOT NULL AND temp_tenths IS NOT NULL GROUP BY year"
)


def yearly_mean_by_era(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means written as two outputs split at 1930, years descending in each."""
    out = session.fresh_path(spark, "yearly_mean_by_era")
    write_means_by_era(readable_means(tables.observation_lines(spark, tables_dir)), out)
    return read_means_by_era(spark, out)


def write_station_report(readings: DataFrame, path: str) -> None:
    """Write the station temperature report of (station_id, temp_tenths, year) rows.

    Their counts are stored first, so the rows are read and parsed once.
    """
    counts = session.materialize(reports.report_counts(readings), "report-counts")
    text.write_lines(reports.station_report_lines(counts), path)


def read_station_report(spark: SparkSession, path: str) -> DataFrame:
    """A written station report regrouped as (station_id, temperature, years)."""
    pattern = r"(?s)\A(.*) {8}(-?[0-9]+\.[0-9]) {5}([0-9]{4})\z"
    rows = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .where(F.col("value") != "")
        .select(
            F.regexp_extract("value", pattern, 1).alias("station_id"),
            text.tenths_from_decimal(F.regexp_extract("value", pattern, 2)).alias("temp_tenths"),
            F.regexp_extract("value", pattern, 3).cast("int").alias("year"),
        )
    )
    return aggregates.years_by_station_temperature(rows)


STATION_TEMPERATURE_REPORT_SQL = _with_parsed(
    "SELECT station_id, temperature, list(year ORDER BY year) AS years FROM parsed"
    " WHERE year IS NOT NULL AND temp_tenths IS NOT NULL GROUP BY station_id, temperature"
)


def station_temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every readable reading's year, grouped by station and temperature, as a
    text report ordered by station and falling temperature."""
    readings = valid_observations(spark, tables_dir, policies.UNFILTERED).select(
        "station_id", "temp_tenths", "year"
    )
    out = session.fresh_path(spark, "station_temperature_report")
    write_station_report(readings, out)
    return read_station_report(spark, out)
