"""Avro exports of distinct readings and yearly peaks, and merges with
earlier exports.

Each public function taking ``(spark, tables_dir)`` builds an export from
the stored tables, writes it under the session's shared folder, and
returns the rows read back from the written Avro files. The ``*_SQL``
constants state the same rows in SQL.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe import session
from weatherframe.operators import aggregates, exports, policies
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.plans.statistics import valid_observations
from weatherframe.sources import avro, paths, tables


def _with_parsed(select: str) -> str:
    return f"WITH {PARSED_LINES_SQL}\n{select}"


def read_peak_pairs(spark: SparkSession, path: str) -> DataFrame:
    """A written peak export as (year, temperature, station_id) rows."""
    return avro.read_avro(spark, path).select(
        F.col("key.year").alias("year"),
        F.col("key.temperature").alias("temperature"),
        F.col("value").alias("station_id"),
    )


def export_weather_records(records: DataFrame, path: str) -> DataFrame:
    """Write weather records as Avro and return them as read back."""
    avro.write_weather_records(records, path)
    return avro.read_avro(records.sparkSession, path)


def export_peaks(peaks: DataFrame, path: str) -> DataFrame:
    """Write (year, temperature, station_id) peaks as Avro pairs; read them back."""
    avro.write_peak_pairs(exports.as_peak_pairs(peaks), path)
    return read_peak_pairs(peaks.sparkSession, path)


# Valid readings in the weather-record layout.
_VALID_RECORDS = (
    "SELECT station_id AS stationId, (temp_tenths / 10.0::DOUBLE)::FLOAT AS temperature,"
    " year_text AS year FROM parsed WHERE status = 'valid'"
)

# Peak-export rows usable for merging: key complete and not the sentinel.
_PEAK_CANDIDATES = (
    "SELECT key.year AS year,"
    " CASE WHEN key.temperature = 0 THEN 0.0::FLOAT ELSE key.temperature END AS temperature,"
    " value AS station_id FROM peak_exports"
    " WHERE key.year IS NOT NULL AND key.temperature IS NOT NULL"
    " AND key.temperature <> 999.9::FLOAT"
)

# Greatest temperature per year and the smallest station holding it.
_PEAK_PER_YEAR = (
    "SELECT c.year, c.temperature, min(c.station_id) AS station_id FROM candidates c"
    " JOIN (SELECT year, max(temperature) AS t FROM candidates GROUP BY year) m"
    " ON c.year = m.year AND c.temperature = m.t GROUP BY c.year, c.temperature"
)


DISTINCT_READINGS_EXPORT_SQL = _with_parsed(f"SELECT DISTINCT * FROM ({_VALID_RECORDS})")


def distinct_readings_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export each distinct valid reading once as Avro weather records."""
    records = aggregates.distinct_readings(valid_observations(spark, tables_dir))
    return export_weather_records(records, session.fresh_path(spark, "distinct_readings"))


# An export with one row per station and temperature: the year takes no part in sorting and grouping.
STATION_TEMPERATURE_SCHEMA = Path(__file__).with_name("station_temperature.avsc")

DISTINCT_READINGS_BY_SCHEMA_SQL = _with_parsed(
    f"SELECT stationId, temperature, min(year) AS year FROM ({_VALID_RECORDS}) GROUP BY stationId, temperature"
)


def distinct_readings_by_schema(
    spark: SparkSession, tables_dir: str, schema_path: str | Path = STATION_TEMPERATURE_SCHEMA
) -> DataFrame:
    """Export distinct valid readings under an Avro schema file.

    The orders of its fields decide how rows are sorted and which are distinct. A field
    that is ignored takes its smallest value.
    """
    schema = Path(schema_path).read_text(encoding="utf-8")
    path = session.fresh_path(spark, "readings_by_schema")
    avro.write_weather_records(aggregates.distinct_readings(valid_observations(spark, tables_dir)), path, schema)
    return avro.read_avro(spark, path)


DEDUPE_RECORD_EXPORTS_SQL = (
    "SELECT stationId, CASE WHEN temperature = 0 THEN 0.0::FLOAT ELSE temperature END"
    " AS temperature, year, count(*) AS copies FROM record_exports"
    " WHERE temperature <> 999.9::FLOAT GROUP BY ALL"
)


def dedupe_record_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier distinct-reading exports compacted into one clean distinct set."""
    return exports.dedupe_records(tables.record_exports(spark, tables_dir))


MERGE_DISTINCT_READINGS_SQL = _with_parsed(
    "SELECT DISTINCT stationId, CASE WHEN temperature = 0 THEN 0.0::FLOAT ELSE temperature END"
    " AS temperature, year FROM ("
    " SELECT stationId, temperature, year FROM record_exports WHERE temperature <> 999.9::FLOAT"
    f" UNION ALL {_VALID_RECORDS})"
)


def merge_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier exports plus new valid readings, exported as one distinct set."""
    new = exports.valid_as_records(valid_observations(spark, tables_dir))
    merged = exports.merge_records(tables.record_exports(spark, tables_dir), new)
    return export_weather_records(merged, session.fresh_path(spark, "merged_readings"))


COMBINE_PEAK_EXPORTS_SQL = f"WITH candidates AS ({_PEAK_CANDIDATES})\n{_PEAK_PER_YEAR}"


def combine_peak_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One true peak per year from earlier per-split peak exports."""
    candidates = exports.peak_candidates(tables.peak_exports(spark, tables_dir))
    peaks = exports.yearly_peaks(candidates)
    return export_peaks(peaks, session.fresh_path(spark, "combined_peaks"))


MERGE_YEARLY_PEAKS_SQL = (
    f"WITH {PARSED_LINES_SQL},\n"
    f"candidates AS ({_PEAK_CANDIDATES} UNION ALL"
    " SELECT year_text AS year, (temp_tenths / 10.0::DOUBLE)::FLOAT AS temperature, station_id"
    " FROM parsed WHERE status = 'valid')\n"
    f"{_PEAK_PER_YEAR}"
)


def update_peak_export(candidates: DataFrame, path: str) -> DataFrame:
    """Add a version to the peak export at ``path``: its yearly peaks merged with new candidates.

    The export is the latest complete ``version=N`` folder. Earlier ones stay as they
    are, so a job that dies on the way loses nothing.
    """
    spark = candidates.sparkSession
    last = max(paths.partition_values(spark, path, "version", complete=True), default=0)
    if last:
        candidates = read_peak_pairs(spark, f"{path}/version={last}").unionByName(candidates)
    return export_peaks(exports.yearly_peaks(candidates), f"{path}/version={last + 1}")


def merge_yearly_peaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly peaks of earlier exports updated with newly landed valid readings."""
    path = session.fresh_path(spark, "yearly_peaks")
    update_peak_export(exports.peak_candidates(tables.peak_exports(spark, tables_dir)), path)
    return update_peak_export(exports.valid_as_peak_candidates(valid_observations(spark, tables_dir)), path)


RECONCILE_RECORD_EXPORTS_SQL = _with_parsed(
    "SELECT coalesce(e.station_id, a.station_id) AS station_id, coalesce(e.year, a.year) AS year,"
    " count(e.t) AS exported, count(a.t) AS archived, count(e.t + a.t) AS matched"
    " FROM (SELECT DISTINCT stationId AS station_id, year,"
    "       CASE WHEN temperature = 0 THEN 0::FLOAT ELSE temperature END AS t FROM record_exports) e"
    " FULL JOIN (SELECT DISTINCT station_id, year_text AS year, (temp_tenths / 10.0::DOUBLE)::FLOAT AS t"
    "       FROM parsed WHERE status = 'valid'"
    "       OR (status = 'missing' AND quality IN ('0', '1', '4', '5', '9'))) a"
    " ON e.station_id = a.station_id AND e.year = a.year AND e.t = a.t GROUP BY 1, 2"
)


def reconcile_record_exports(spark: SparkSession, tables_dir: str, lacking_path: str | None = None) -> DataFrame:
    """Per station and year, how many readings earlier exports and the archive share.

    Exported readings that the archive lacks are written, with the export
    that holds them, to a Parquet table at ``lacking_path``, or to a new folder
    ``readings_not_archived-...`` in the session's shared folder.
    """
    exported = tables.record_exports(spark, tables_dir)
    archived = exports.valid_as_records(valid_observations(spark, tables_dir, policies.QUALITY))
    compared = session.materialize(exports.compare_records(exported, archived), "compared_readings")
    exports.not_archived(exported, compared).write.parquet(
        lacking_path or session.fresh_path(spark, "readings_not_archived")
    )
    return exports.agreement_by_station_year(compared)


YEARLY_PEAK_EXPORT_SQL = _with_parsed(
    "SELECT year_text AS year, (max(temp_tenths) / 10.0::DOUBLE)::FLOAT AS temperature,"
    " arg_min(station_id, (-temp_tenths, station_id)) AS station_id"
    " FROM parsed WHERE status = 'valid' GROUP BY year_text"
)


def yearly_peak_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the hottest valid reading of each year and its station as Avro pairs."""
    hottest = aggregates.hottest_by(valid_observations(spark, tables_dir), "year")
    peaks = exports.valid_as_peak_candidates(hottest)
    return export_peaks(peaks, session.fresh_path(spark, "yearly_peaks"))


SPLIT_PEAK_EXPORT_SQL = _with_parsed(
    "SELECT year_text AS year, (t / 10.0::DOUBLE)::FLOAT AS temperature,"
    " min(station_id) AS station_id FROM ("
    " SELECT p.source, p.year_text, p.temp_tenths AS t, p.station_id FROM parsed p"
    " JOIN (SELECT source, year, max(temp_tenths) AS mx FROM parsed WHERE status = 'valid'"
    "       GROUP BY source, year) m"
    " ON p.source = m.source AND p.year = m.year AND p.temp_tenths = m.mx"
    " WHERE p.status = 'valid')"
    " GROUP BY year_text, t"
)


def split_peak_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-split peak export: each source file's yearly maxima, one station per peak."""
    per_batch = aggregates.peaks_per_batch(valid_observations(spark, tables_dir), "source")
    peaks = exports.valid_as_peak_candidates(per_batch)
    return export_peaks(peaks, session.fresh_path(spark, "split_peaks"))
