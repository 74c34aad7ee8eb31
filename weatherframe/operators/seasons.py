"""Readings judged by what is usual for their station and time of year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherframe.session import materialize

# Days before and after a calendar day that count as the same season.
SEASON_DAYS = 2
CALENDAR_DAYS = 366

# A series is cut where the two sides differ by more than chance would give once in a hundred series.
CUT_ABOVE = 12.3


def unusual_days(observations: DataFrame) -> DataFrame:
    """Days on which a station was warmer or colder than on nine of ten days of the season.

    Returns ``station_id, day, kind, temperature, threshold, season_days``. The calendar is a circle of
    366 days; a season holds the days of all years around one of them, so at most five values a year.
    """
    days = (
        observations.where(F.col("observed_at").isNotNull())
        .groupBy("station_id", F.to_date("observed_at").alias("day"))
        .agg(F.max("temp_tenths").alias("high"), F.min("temp_tenths").alias("low"))
    )
    in_leap_year = F.make_date(F.lit(2000), F.month("day"), F.dayofmonth("day"))
    days = materialize(days.withColumn("number", F.dayofyear(in_leap_year) - 1), "station-days")
    around = [F.pmod(F.col("number") + step, F.lit(CALENDAR_DAYS)) for step in range(-SEASON_DAYS, SEASON_DAYS + 1)]
    seasons = (
        days.select("station_id", "high", "low", F.explode(F.array(*around)).alias("number"))
        .groupBy("station_id", "number")
        .agg(
            F.count("*").alias("season_days"),
            F.sort_array(F.collect_list("high")).alias("highs"),
            F.sort_array(F.collect_list("low")).alias("lows"),
        )
        .select(
            "station_id",
            "number",
            "season_days",
            F.element_at("highs", F.ceil(F.col("season_days") * 9 / 10).cast("int")).alias("warm"),
            F.element_at("lows", F.ceil(F.col("season_days") / 10).cast("int")).alias("cold"),
        )
    )

    def judged(kind: str, value: str, beyond: str):
        return F.when(
            F.expr(beyond),
            F.struct(F.lit(kind).alias("kind"), (F.col(value) / 10).alias("temperature"), (F.col(kind) / 10).alias("threshold")),
        )

    found = F.array_compact(F.array(judged("warm", "high", "high > warm"), judged("cold", "low", "low < cold")))
    return (
        days.join(seasons, ["station_id", "number"])
        .select("station_id", "day", "season_days", F.explode(found).alias("found"))
        .select("station_id", "day", "found.*", "season_days")
    )


def station_temperature_trend(months: DataFrame) -> DataFrame:
    """The median change of a station's monthly means, in degrees per decade.

    ``months`` has ``station_id, year, month, mean_temperature``. Returns ``station_id, pairs, trend,
    first_year, last_year``. Only equal calendar months of different years are compared, so neither
    outliers nor seasons without data bend the trend. A calendar month has one value a year, which
    bounds its pairs.
    """
    year = F.struct("year", F.col("mean_temperature").alias("mean"))
    same = months.groupBy("station_id", "month").agg(F.sort_array(F.collect_list(year)).alias("years"))

    def slopes_from(a):
        later = F.filter("years", lambda b: b["year"] > a["year"])
        return F.transform(later, lambda b: (b["mean"] - a["mean"]) / (b["year"] - a["year"]))

    slopes = same.where(F.size("years") > 1).select(
        "station_id",
        F.flatten(F.transform("years", slopes_from)).alias("slopes"),
        F.col("years")[0]["year"].alias("first"),
        F.element_at("years", -1)["year"].alias("last"),
    )
    stations = slopes.groupBy("station_id").agg(
        F.sort_array(F.flatten(F.collect_list("slopes"))).alias("slopes"), F.min("first").alias("first_year"), F.max("last").alias("last_year")
    )
    middle = F.element_at("slopes", F.ceil(F.size("slopes") / 2).cast("int"))
    return stations.select(
        "station_id", F.size("slopes").cast("bigint").alias("pairs"), (middle * 10).alias("trend"), "first_year", "last_year"
    )


def segments(values: np.ndarray, least: float = CUT_ABOVE) -> list[tuple[int, int]]:
    """Parts of a series, as first and end position, that hold no further shift of its level.

    A cut's statistic compares the means of both sides in standard deviations of the part, from
    prefix sums. The part is cut where it is greatest, as long as that exceeds ``least``.
    """
    waiting, found = [(0, len(values))], []
    while waiting:
        low, high = waiting.pop()
        part = values[low:high]
        spread = part.std()
        if len(part) > 1 and spread >= 1e-9:
            scaled = (part - part.mean()) / spread
            before = np.arange(1, len(part))
            left, whole = np.cumsum(scaled)[:-1], scaled.sum()
            gain = left**2 / before + (whole - left) ** 2 / (len(part) - before)
            if gain.max() > least:
                cut = low + 1 + int(np.argmax(gain >= gain.max() * (1 - 1e-9)))
                waiting += [(cut, high), (low, cut)]
                continue
        found.append((low, high))
    return found


def station_level_shifts(months: DataFrame) -> DataFrame:
    """A station's series cut at the months at which its level shifts.

    ``months`` has ``station_id, year, month, mean_temperature``. Returns ``station_id, first_month,
    last_month, months, shift``; ``shift`` is the change of the mean anomaly from the part before. An
    anomaly is a month's difference from the station's mean for that calendar month. Cutting a part
    depends on the cuts before, so each station's months, twelve a year at most, go to one function.
    """

    def cut(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["year", "month"], ignore_index=True)
        usual = rows.groupby("month")["mean_temperature"].transform("mean")
        anomalies = (rows["mean_temperature"] - usual).to_numpy()
        parts = segments(anomalies)
        levels = np.array([anomalies[low:high].mean() for low, high in parts])
        number = (rows["year"] * 12 + rows["month"] - 1).to_numpy()
        return pd.DataFrame(
            {
                "station_id": rows["station_id"].iloc[0],
                "first": number[[low for low, _ in parts]],
                "last": number[[high - 1 for _, high in parts]],
                "months": [high - low for low, high in parts],
                "shift": [None, *np.diff(levels)],
            }
        )

    columns = "station_id string, first bigint, last bigint, months bigint, shift double"
    found = months.select("station_id", "year", "month", "mean_temperature").groupBy("station_id").applyInPandas(cut, columns)

    def month(number: str):
        year = F.floor(F.col(number) / 12).cast("int")
        return F.make_date(year, (F.col(number) % 12 + 1).cast("int"), F.lit(1))

    return found.select("station_id", month("first").alias("first_month"), month("last").alias("last_month"), "months", "shift")
