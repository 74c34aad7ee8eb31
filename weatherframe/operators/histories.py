"""What changed when: stations that moved, and yearly means that were revised."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators.aggregates import mean_of_sums
from weatherframe.session import materialize


def station_history(lines: DataFrame) -> DataFrame:
    """Where each station stood, and the first and last line from there before it moved.

    Returns ``station_id, latitude, longitude, first_observed, last_observed``. Lines of any status
    count if their time and position can be read. A station may hold a large part of the archive, so
    its lines are ordered month by month, and only those after a move are ordered over all months.
    """
    place = ["latitude", "longitude"]
    seen = lines.select(
        fields.station_id().alias("station_id"),
        fields.observed_at().alias("at"),
        fields.latitude().alias("latitude"),
        fields.longitude().alias("longitude"),
    ).dropna()
    seen = seen.distinct().withColumn("month", F.year("at") * 12 + F.month("at"))
    seen = materialize(seen, "station-positions").withColumn("here", F.struct("at", *place))

    months = seen.groupBy("station_id", "month").agg(F.max("here").alias("last"))
    station = Window.partitionBy("station_id")
    months = months.select(
        "station_id",
        "month",
        F.lag("last").over(station.orderBy("month")).alias("earlier"),
        F.max("last.at").over(station).alias("final"),
    )
    inside = Window.partitionBy("station_id", "month").orderBy("here")
    met = seen.withColumn("before", F.lag("here").over(inside)).join(months, ["station_id", "month"])
    met = met.withColumn("before", F.coalesce("before", "earlier"))
    moved = F.col("before").isNull() | (F.struct("before.latitude", "before.longitude") != F.struct(*place))
    arrivals = met.where(moved)
    # A stay ends with the line before the next arrival.
    last = F.coalesce(F.lead("before.at").over(station.orderBy("here")), F.col("final"))
    return arrivals.select("station_id", *place, F.col("at").alias("first_observed"), last.alias("last_observed"))


def yearly_mean_revisions(observations: DataFrame) -> DataFrame:
    """How each year's mean changed with the lines that landed in a month.

    Returns ``release_month, year, n, mean_temperature, previous_mean``. Only the newest version of a
    line counts. A later version takes the earlier one back, so a month needs no more than the changes
    that its lines bring; the means follow from adding them up.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("file_modified") / 86_400_000_000).cast("int"))
    valid = F.col("status") == fields.VALID
    reading = [F.when(valid, F.col(c)).alias(c) for c in ("year", "temp_tenths")]
    versions = observations.groupBy("source", "byte_offset", F.trunc(day, "month").alias("release_month")).agg(
        F.max(F.struct("file_modified", *reading)).alias("new")
    )
    by_line = Window.partitionBy("source", "byte_offset").orderBy("release_month")
    versions = versions.withColumn("old", F.lag("new").over(by_line))

    def change(version: str, sign: int):
        return F.struct(F.col(f"{version}.year").alias("year"), F.lit(sign).alias("n"), (sign * F.col(f"{version}.temp_tenths")).alias("tenths"))

    changes = versions.select("release_month", F.inline(F.array(change("new", 1), change("old", -1)))).where("year is not null")
    changes = changes.groupBy("release_month", "year").agg(F.sum("n").alias("n"), F.sum("tenths").alias("tenths"))
    so_far = Window.partitionBy("year").orderBy("release_month")
    totals = changes.where("n <> 0 or tenths <> 0").select(
        "release_month", "year", F.sum("n").over(so_far).alias("n"), F.sum("tenths").over(so_far).alias("tenths")
    )
    means = totals.select("release_month", "year", "n", mean_of_sums("tenths", "n").alias("mean_temperature"))
    return means.withColumn("previous_mean", F.lag("mean_temperature").over(so_far))
