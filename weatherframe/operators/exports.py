"""Weather-record and yearly-peak exports, and merges with earlier exports.

Two export layouts are in use:

* weather records: ``stationId`` text, ``temperature`` 32-bit float and
  ``year`` text, one row per distinct reading;
* peak pairs: a key record ``(year text, temperature float)`` and the
  station as value.

Earlier exports let the missing sentinel through as 999.9 and may hold a
negative zero; both are handled here so merged results count each reading
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import aggregates

RECORD_COLUMNS = ("stationId", "temperature", "year")

# The missing sentinel as the exports store it: 999.9 as a 32-bit float.
SENTINEL_DEGREES = 999.9


def _float(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def normalize_zero(temperature: str | Column) -> Column:
    """Negative zero as 0.0, so both compare and print as one reading."""
    t = _float(temperature)
    return F.when(t == 0, F.lit(0.0).cast("float")).otherwise(t)


def not_sentinel(temperature: str | Column) -> Column:
    """True for temperatures that are not the 999.9 sentinel (as a float)."""
    return _float(temperature) != F.lit(SENTINEL_DEGREES).cast("float")


def valid_as_records(observations: DataFrame) -> DataFrame:
    """Valid observation rows in the weather-record layout, repeats kept."""
    return observations.select(
        F.col("station_id").alias("stationId"),
        fields.tenths_to_float("temp_tenths").alias("temperature"),
        fields.year_as_text("year").alias("year"),
    )


def dedupe_records(records: DataFrame) -> DataFrame:
    """Distinct weather records without the sentinel, with their copy count."""
    kept = records.where(not_sentinel("temperature")).select(
        "stationId", normalize_zero("temperature").alias("temperature"), "year"
    )
    return kept.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def merge_records(*sources: DataFrame) -> DataFrame:
    """One distinct set of weather records from any number of record tables."""
    parts = [
        s.where(not_sentinel("temperature")).select(
            "stationId", normalize_zero("temperature").alias("temperature"), "year"
        )
        for s in sources
    ]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.distinct()


def compare_records(exported: DataFrame, archived: DataFrame) -> DataFrame:
    """Distinct weather records of both tables, and whether each table has them.

    Both sides are tagged and grouped together, which takes one shuffle with
    a map-side step; the sentinel takes part like any other temperature.
    """
    def tagged(records: DataFrame, in_export: bool) -> DataFrame:
        return records.select(
            "stationId",
            normalize_zero("temperature").alias("temperature"),
            "year",
            F.lit(in_export).alias("exported"),
            F.lit(not in_export).alias("archived"),
        )

    both = tagged(exported, True).unionByName(tagged(archived, False))
    return both.groupBy(*RECORD_COLUMNS).agg(F.max("exported").alias("exported"), F.max("archived").alias("archived"))


def agreement_by_station_year(compared: DataFrame) -> DataFrame:
    """Per station and year: exported, archived and shared readings of ``compare_records``."""
    return compared.groupBy(F.col("stationId").alias("station_id"), "year").agg(
        F.count_if("exported").alias("exported"),
        F.count_if("archived").alias("archived"),
        F.count_if(F.col("exported") & F.col("archived")).alias("matched"),
    )


def not_archived(exported: DataFrame, compared: DataFrame) -> DataFrame:
    """The exported rows, as they are, whose reading the archive lacks."""
    absent = compared.where(~F.col("archived")).select(
        F.col("stationId").alias("_station"), F.col("temperature").alias("_t"), F.col("year").alias("_year")
    )
    same = (
        (F.col("stationId") == F.col("_station")) & (F.col("year") == F.col("_year")) & (F.col("temperature") == F.col("_t"))
    )
    return exported.join(absent, same, "left_semi")


def peak_candidates(peaks: DataFrame) -> DataFrame:
    """Usable rows of a peak export: both key fields present, not the sentinel.

    Returns ``year``, ``temperature`` and ``station_id``.
    """
    return peaks.where(
        F.col("key.year").isNotNull()
        & F.col("key.temperature").isNotNull()
        & not_sentinel("key.temperature")
    ).select(
        F.col("key.year").alias("year"),
        normalize_zero("key.temperature").alias("temperature"),
        F.col("value").alias("station_id"),
    )


def yearly_peaks(candidates: DataFrame) -> DataFrame:
    """The greatest temperature per year and the smallest station holding it."""
    return aggregates.extreme_with_label(candidates, "year", "temperature", "station_id", True)


def valid_as_peak_candidates(observations: DataFrame) -> DataFrame:
    """Valid observation rows as (year text, float temperature, station)."""
    return observations.select(
        fields.year_as_text("year").alias("year"),
        fields.tenths_to_float("temp_tenths").alias("temperature"),
        "station_id",
    )


def as_peak_pairs(peaks: DataFrame) -> DataFrame:
    """(year, temperature, station) rows as Avro key/value pairs."""
    return peaks.select(
        F.struct(
            F.col("year").cast("string").alias("year"),
            F.col("temperature").cast("float").alias("temperature"),
        ).alias("key"),
        F.col("station_id").alias("value"),
    )
