"""Aggregations over the typed observation table.

All of them are ``groupBy`` aggregations that Spark plans as a partial
(map-side) aggregate, one exchange on the grouping keys and a final
aggregate, so a station or year holding a large share of the rows is
collapsed on every mapper before anything is shuffled.

Temperatures are summed and compared as exact integer tenths and turned
into degrees only at the end: a mean is ``sum_tenths / (10 * n)`` computed
once from 64-bit totals, never an average of averages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.functions import fields


def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def mean_of_sums(sum_tenths: str | Column = "sum_tenths", n: str | Column = "n") -> Column:
    """Mean in degrees from a tenths total and a count; null when the count is 0."""
    s = F.col(sum_tenths) if isinstance(sum_tenths, str) else sum_tenths
    c = F.col(n) if isinstance(n, str) else n
    return F.when(c != 0, s / (c * F.lit(10)))


def sums_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Tenths total and reading count per group: the mergeable partial mean."""
    return observations.groupBy(*_keys(keys)).agg(
        F.sum(F.col("temp_tenths").cast("bigint")).alias("sum_tenths"),
        F.count(F.lit(1)).alias("n"),
    )


def mean_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Mean temperature per group, every reading weighted equally.

    Returns the keys, ``n`` and ``mean_temperature``.
    """
    k = _keys(keys)
    return sums_by(observations, k).select(
        *k, "n", mean_of_sums().alias("mean_temperature")
    )


def extreme_with_label(
    rows: DataFrame,
    keys: str | Sequence[str],
    value: str,
    label: str,
    highest: bool = True,
) -> DataFrame:
    """Greatest (or least) ``value`` per group and the smallest ``label`` holding it.

    The tie rule does not depend on file layout or arrival order. First a
    hash aggregate reduces the rows to one per (group, label); only that
    reduced table goes through the sort-based ``min`` over a struct, which
    picks the extreme value and then the smallest label in one pass.
    Returns the keys, ``value`` and ``label``.
    """
    k = _keys(keys)
    per_label = rows.groupBy(*k, label).agg(
        (F.max if highest else F.min)(value).alias("_v")
    )
    rank = -F.col("_v") if highest else F.col("_v")
    best = per_label.groupBy(*k).agg(
        F.min(F.struct(rank.alias("rank"), F.col(label).alias("label"))).alias("_best")
    )
    chosen = -F.col("_best.rank") if highest else F.col("_best.rank")
    return best.select(
        *k,
        chosen.cast(rows.schema[value].dataType).alias(value),
        F.col("_best.label").alias(label),
    )


def hottest_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Highest temperature per group with the smallest station recording it.

    Returns the keys, ``temp_tenths`` and ``station_id``.
    """
    return extreme_with_label(observations, keys, "temp_tenths", "station_id", True)


def coldest_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Lowest temperature per group with the smallest station recording it."""
    return extreme_with_label(observations, keys, "temp_tenths", "station_id", False)


def peak_count_by(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest temperature per group and how many rows hold it.

    Counting per (group, temperature) first keeps both aggregates hash
    based; ``max_by`` is deterministic because temperatures are unique per
    group after that step. Returns the keys, ``max_tenths`` and
    ``readings_at_max``.
    """
    k = _keys(keys)
    per_value = observations.groupBy(*k, "temp_tenths").agg(F.count(F.lit(1)).alias("_c"))
    return per_value.groupBy(*k).agg(
        F.max("temp_tenths").alias("max_tenths"),
        F.max_by("_c", "temp_tenths").alias("readings_at_max"),
    )


def yearly_stats(observations: DataFrame) -> DataFrame:
    """Count, stations, lowest, highest and mean temperature per year."""
    return observations.groupBy("year").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("station_id").alias("stations"),
        fields.tenths_to_degrees(F.min("temp_tenths")).alias("min_temperature"),
        fields.tenths_to_degrees(F.max("temp_tenths")).alias("max_temperature"),
        mean_of_sums(F.sum(F.col("temp_tenths").cast("bigint")), F.count(F.lit(1))).alias(
            "mean_temperature"
        ),
    )


def readings_per_station(readable: DataFrame) -> DataFrame:
    """Per station: readable readings, valid ones, and the first and last year.

    ``readable`` holds the rows of the ``unfiltered`` policy.
    """
    return (
        readable.where(F.col("station_id").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.count(F.when(F.col("status") == fields.VALID, 1)).alias("valid_readings"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def distinct_readings_count_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Exact distinct (station, temperature) readings and all rows per group."""
    return observations.groupBy(*_keys(keys)).agg(
        F.countDistinct("station_id", "temp_tenths").alias("distinct_readings"),
        F.count(F.lit(1)).alias("rows"),
    )


def mean_by_station_month(observations: DataFrame) -> DataFrame:
    """Mean per station and calendar month of the observation time."""
    timed = observations.where(F.col("observed_at").isNotNull()).select(
        "station_id",
        F.year("observed_at").alias("year"),
        F.month("observed_at").alias("month"),
        "temp_tenths",
    )
    return mean_by(timed, ["station_id", "year", "month"])


def station_year_coverage(observations: DataFrame) -> DataFrame:
    """Readings, distinct observation days and first/last time per station-year.

    Counted per (station, year, day) first and then per station-year: two
    hash aggregates, each with a map-side partial step. Rows without an
    observation time form a day-less group that adds readings but no day.
    """
    per_day = observations.groupBy(
        "station_id", "year", F.to_date("observed_at").alias("_day")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("observed_at").alias("_first"),
        F.max("observed_at").alias("_last"),
    )
    return per_day.groupBy("station_id", "year").agg(
        F.sum("_n").alias("readings"),
        F.count("_day").alias("days"),
        F.min("_first").alias("first_observed"),
        F.max("_last").alias("last_observed"),
    )


def frost_spells(observations: DataFrame) -> DataFrame:
    """Each station's unbroken runs of days with a temperature below zero.

    Readings are reduced to one row per frost day first, so the window that
    numbers a station's days is bounded by the calendar. Consecutive days
    minus their numbers give the same date, which identifies the run.
    Readings without an observation time belong to no day.
    """
    days = (
        observations.where(F.col("observed_at").isNotNull())
        .groupBy("station_id", F.to_date("observed_at").alias("_day"))
        .agg(F.min("temp_tenths").alias("_low"))
        .where(F.col("_low") < 0)
    )
    number = F.row_number().over(Window.partitionBy("station_id").orderBy("_day"))
    runs = days.withColumn("_run", F.date_sub("_day", number))
    return (
        runs.groupBy("station_id", "_run")
        .agg(
            F.min("_day").alias("first_day"),
            F.max("_day").alias("last_day"),
            F.count(F.lit(1)).alias("days"),
            (F.min("_low") / 10).alias("min_temperature"),
        )
        .drop("_run")
    )


def missing_rate_by_station(observations: DataFrame) -> DataFrame:
    """Share of each station's readable readings that carry the sentinel."""
    readable = observations.where(
        F.col("status").isin(fields.VALID, fields.MISSING, fields.BAD_QUALITY)
    )
    counts = readable.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readable"),
        F.count(F.when(F.col("status") == fields.MISSING, 1)).alias("missing"),
    )
    return counts.withColumn(
        "missing_share", F.col("missing").cast("double") / F.col("readable")
    )


def distinct_readings(observations: DataFrame) -> DataFrame:
    """One row per distinct (station, temperature, year) reading.

    Returned in the weather-record layout: ``stationId`` text,
    ``temperature`` 32-bit float (``-0000`` gives 0.0) and ``year`` text.
    """
    return (
        observations.select("station_id", "temp_tenths", "year")
        .distinct()
        .select(
            F.col("station_id").alias("stationId"),
            fields.tenths_to_float("temp_tenths").alias("temperature"),
            fields.year_as_text("year").alias("year"),
        )
    )


def years_by_station_temperature(readings: DataFrame) -> DataFrame:
    """The year of every reading per (station, temperature), ascending, repeats kept.

    Readings are first counted per (station, temperature, year) with a hash
    aggregate, so a group collects at most one entry per distinct year
    (a four-digit year has at most 10,000 values) before the repeats are
    expanded into the final array.
    """
    per_year = readings.groupBy("station_id", "temp_tenths", "year").agg(
        F.count(F.lit(1)).alias("_c")
    )
    grouped = per_year.groupBy("station_id", "temp_tenths").agg(
        F.sort_array(F.collect_list(F.struct("year", "_c"))).alias("_years")
    )
    return grouped.select(
        "station_id",
        fields.tenths_to_degrees("temp_tenths").alias("temperature"),
        F.flatten(
            F.transform("_years", lambda e: F.array_repeat(e["year"], e["_c"].cast("int")))
        ).alias("years"),
    )


def peaks_per_batch(observations: DataFrame, batch: str = "source") -> DataFrame:
    """Per-split yearly peaks: the hottest reading of each year within each batch.

    One row per distinct (year, peak) among the batch maxima, with the
    smallest station that holds that peak in some batch where it is the
    maximum. A year therefore has as many rows as its batches have distinct
    maxima. Returns ``year``, ``temp_tenths`` and ``station_id``.
    """
    per_batch = hottest_by(observations, [batch, "year"])
    return per_batch.groupBy("year", "temp_tenths").agg(F.min("station_id").alias("station_id"))
