"""Estimates for missing readings from the station's readings around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.session import materialize

LINE = ("source", "byte_offset", "file_modified")


def fill_missing(observations: DataFrame) -> DataFrame:
    """Every missing reading with the station's known temperatures around it and an estimate.

    Returns ``source, byte_offset, file_modified, station_id, observed_at, before_at, after_at,
    temperature``. A known temperature is the mean of the distinct valid ones of a moment. The estimate
    lies on the straight line between the nearest known ones; it is null where a side has none.

    A station may hold a large part of the archive, so its readings are ordered month by month. What
    the months before and after know last and first comes from a small table of months.
    """
    gap = F.col("status") == fields.MISSING
    # Copies of a reading count once, and only missing ones keep their line. Stored, so that the archive is parsed once.
    timed = observations.where(F.col("observed_at").isNotNull() & F.col("status").isin(fields.VALID, fields.MISSING)).select(
        "station_id", "observed_at", F.when(~gap, F.col("temp_tenths")).alias("temp_tenths"), *[F.when(gap, F.col(c)).alias(c) for c in LINE]
    )
    timed = materialize(timed.distinct(), "timed-readings")
    known = (
        timed.where(F.col("temp_tenths").isNotNull())
        .groupBy("station_id", "observed_at")
        .agg((F.avg("temp_tenths") / 10).alias("t"))
        .select("station_id", "observed_at", F.struct(F.col("observed_at").alias("at"), "t").alias("known"))
    )
    missing = timed.where(F.col("temp_tenths").isNull()).drop("temp_tenths")
    rows = known.unionByName(missing, allowMissingColumns=True)
    rows = rows.withColumn("month", F.year("observed_at") * 12 + F.month("observed_at"))

    months = rows.groupBy("station_id", "month").agg(F.min("known").alias("first"), F.max("known").alias("last"))
    station = Window.partitionBy("station_id")
    earlier = F.max("last").over(station.orderBy("month").rowsBetween(Window.unboundedPreceding, -1))
    later = F.min("first").over(station.orderBy(F.desc("month")).rowsBetween(Window.unboundedPreceding, -1))
    months = months.select("station_id", "month", earlier.alias("earlier"), later.alias("later"))

    inside = Window.partitionBy("station_id", "month")
    so_far = (Window.unboundedPreceding, Window.currentRow)
    before = F.max("known").over(inside.orderBy("observed_at").rangeBetween(*so_far))
    after = F.min("known").over(inside.orderBy(F.desc("observed_at")).rangeBetween(*so_far))
    placed = rows.select("*", before.alias("before"), after.alias("after")).where(F.col("source").isNotNull())
    placed = placed.join(months, ["station_id", "month"]).select(
        *LINE, "station_id", "observed_at", F.coalesce("before", "earlier").alias("before"), F.coalesce("after", "later").alias("after")
    )
    low, high = F.col("before.t"), F.col("after.t")
    passed = F.timestamp_diff("MINUTE", F.col("before.at"), F.col("observed_at"))
    whole = F.timestamp_diff("MINUTE", F.col("before.at"), F.col("after.at"))
    line = low + (high - low) * passed / whole
    # Rounding must not carry an estimate beyond the two temperatures.
    between = F.least(F.greatest(line, F.least(low, high)), F.greatest(low, high))
    estimate = F.when(low.isNotNull() & high.isNotNull(), F.when(whole == 0, low).otherwise(between))
    return placed.select(
        *LINE,
        "station_id",
        "observed_at",
        F.col("before.at").alias("before_at"),
        F.col("after.at").alias("after_at"),
        estimate.alias("temperature"),
    )
