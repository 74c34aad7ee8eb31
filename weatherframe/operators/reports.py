"""Ordered text reports: yearly means and the station temperature report.

Order is produced by Spark's global sort (a range exchange, then a sort in
each partition), so the part files of a written report, read in name
order, are in report order at any parallelism. Nothing is coalesced to a
single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.sources.text import decimal_tenths

# Years before this boundary fall in era 0, the rest in era 1.
ERA_BOUNDARY = 1930

# Separators of the station report: station, 8 spaces, temperature, 5 spaces, year.
STATION_GAP = " " * 8
TEMPERATURE_GAP = " " * 5

# Most report lines generated from one row at a time.
EXPANSION_CHUNK = 4096

# Sorts after every four-digit year: places a group's blank line last.
_AFTER_ALL_YEARS = 10000


def order_year_ascending(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("year").asc())


def order_year_descending(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("year").desc())


def order_station_temperature(df: DataFrame) -> DataFrame:
    """Station ascending, then temperature descending."""
    return df.orderBy(F.col("station_id").asc(), F.col("temperature").desc())


def era(year: str | Column = "year", boundaries: Sequence[int] = (ERA_BOUNDARY,)) -> Column:
    """Index of the year range a year falls in; a boundary year starts a new era."""
    y = F.col(year) if isinstance(year, str) else year
    index = F.lit(0)
    for b in boundaries:
        index = index + F.when(y >= b, 1).otherwise(0)
    return index


def bucket_by_era(df: DataFrame, boundaries: Sequence[int] = (ERA_BOUNDARY,)) -> DataFrame:
    """Add the ``era`` column."""
    return df.withColumn("era", era("year", boundaries))


def mean_lines(means: DataFrame) -> DataFrame:
    """``year<TAB>mean`` text of each row; the mean printed as Java prints a double."""
    return means.select(
        "*",
        F.concat(F.col("year").cast("string"), F.lit("\t"), F.col("mean_temperature").cast("string")).alias("value"),
    )


def report_counts(readings: DataFrame) -> DataFrame:
    """How many readings there are of each station, temperature and year."""
    return readings.groupBy("station_id", "temp_tenths", "year").agg(F.count(F.lit(1)).alias("_c"))


def station_report_lines(per_year: DataFrame) -> DataFrame:
    """The station report as sorted text lines.

    ``per_year`` comes from :func:`report_counts`. It is read three times (for
    the lines, the separators and the sort's ranges), so store it first if it is
    costly to compute. Each reading gives a line ``station, 8 spaces, temperature
    with one decimal, 5 spaces, year``; each (station, temperature) group is
    followed by one blank line. Groups go station ascending, temperature
    descending; years ascend inside a group.

    The lines are regenerated from the counts, after their map-side reduction.
    The blank separators are extra rows that sort after every year of their
    group, so one global sort orders the whole report and no group is ever
    collected into a single row or task.
    """
    line = F.concat(
        F.col("station_id"),
        F.lit(STATION_GAP),
        decimal_tenths("temp_tenths"),
        F.lit(TEMPERATURE_GAP),
        fields.year_as_text("year"),
    )
    # Expand each count in chunks of at most EXPANSION_CHUNK lines, so no row
    # ever holds more than that many copies, however many readings repeat.
    chunks = per_year.select(
        "station_id",
        "temp_tenths",
        "year",
        "_c",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("_c") - 1) / EXPANSION_CHUNK))).alias("_chunk"),
    )
    size = F.least(F.lit(EXPANSION_CHUNK), F.col("_c") - F.col("_chunk") * EXPANSION_CHUNK)
    reading_lines = chunks.select(
        "station_id",
        "temp_tenths",
        "year",
        F.explode(F.array_repeat(line, size.cast("int"))).alias("value"),
    )
    separators = per_year.select("station_id", "temp_tenths").distinct().select(
        "station_id", "temp_tenths", F.lit(_AFTER_ALL_YEARS).alias("year"), F.lit("").alias("value")
    )
    return reading_lines.unionByName(separators).orderBy(
        F.col("station_id").asc(), F.col("temp_tenths").desc(), F.col("year").asc()
    )
