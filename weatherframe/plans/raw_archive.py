"""Jobs that read a raw text archive and write a report or export: path in,
path out.

The input is a file or folder of fixed-width text files, one observation
per line. The jobs:

* :func:`yearly_mean_text` - mean temperature per year as ``year<TAB>mean``
  lines, ascending or descending;
* :func:`yearly_mean_by_era_text` - the same, one output folder per era;
* :func:`station_report_text` - the grouped station temperature report;
* :func:`distinct_readings_avro` - distinct (station, temperature, year)
  as Avro weather records;
* :func:`yearly_peaks_avro` - the hottest reading per year (or per year
  and input file) as Avro key/value pairs.

Each takes the validity policy as a parameter. By default reports count
every readable reading (``unfiltered``) and exports keep lines with an
accepted quality code, the sentinel included (``quality``), as the
archive's established report and export files do.
Outputs are overwritten at the given path only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weatherframe.operators import aggregates, exports, ingest, policies, reports
from weatherframe.plans import exports as export_jobs
from weatherframe.plans import reports as report_jobs
from weatherframe.sources import avro, text


def read_observations(spark: SparkSession, input_path: str, policy: str) -> DataFrame:
    """Parsed readings of a raw text archive that ``policy`` keeps, with their file."""
    lines = text.scan_text_files(spark, input_path)
    parsed = ingest.parse_observations(lines, keep=("source",))
    return policies.filter_valid(parsed, policy)


def yearly_mean_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    descending: bool = False,
    policy: str = policies.UNFILTERED,
) -> None:
    """Mean temperature per year written as ``year<TAB>mean`` lines."""
    readings = read_observations(spark, input_path, policy)
    means = aggregates.mean_by(readings, "year").select("year", "mean_temperature")
    report_jobs.write_mean_report(means, output_path, descending)


def yearly_mean_by_era_text(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    boundaries: Sequence[int] = (reports.ERA_BOUNDARY,),
    policy: str = policies.UNFILTERED,
) -> None:
    """Yearly means written as one ``era=N`` folder per year range, years descending."""
    readings = read_observations(spark, input_path, policy)
    means = aggregates.mean_by(readings, "year").select("year", "mean_temperature")
    report_jobs.write_means_by_era(means, output_path, boundaries)


def station_report_text(
    spark: SparkSession, input_path: str, output_path: str, policy: str = policies.UNFILTERED
) -> None:
    """The station temperature report of every kept reading."""
    readings = read_observations(spark, input_path, policy)
    report_jobs.write_station_report(readings.select("station_id", "temp_tenths", "year"), output_path)


def distinct_readings_avro(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    schema: str = avro.WEATHER_RECORD_SCHEMA,
    policy: str = policies.QUALITY,
) -> None:
    """Distinct (station, temperature, year) readings as Avro weather records,
    shaped and ordered by ``schema``."""
    readings = read_observations(spark, input_path, policy)
    avro.write_weather_records(aggregates.distinct_readings(readings), output_path, schema)


def yearly_peaks_avro(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    key_schema: str = avro.PEAK_KEY_SCHEMA,
    policy: str = policies.QUALITY,
    per_file: bool = False,
) -> None:
    """The hottest reading of each year and its station as Avro key/value pairs.

    With ``per_file`` the peak is taken within each input file first, and
    every distinct (year, peak) is kept: the shape of an export made split
    by split.
    """
    readings = read_observations(spark, input_path, policy)
    peaks = (
        aggregates.peaks_per_batch(readings, "source")
        if per_file
        else aggregates.hottest_by(readings, "year")
    )
    pairs = exports.as_peak_pairs(exports.valid_as_peak_candidates(peaks))
    avro.write_peak_pairs(pairs, output_path, key_schema)


def read_peak_export(spark: SparkSession, path: str) -> DataFrame:
    """A written peak export as (year, temperature, station_id) rows."""
    return export_jobs.read_peak_pairs(spark, path)
