"""Years compared through the stations they share.

Stations come and go, so plain yearly means also change with the set of stations.
Here every reading is a year's effect plus its station's effect, fitted by least
squares, and two years can be compared when stations link them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherframe.operators.aggregates import sums_by
from weatherframe.session import materialize


def linked_groups(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest position that each position is linked to."""
    group = np.arange(len(linked))
    while True:
        least = np.where(linked, group, len(group)).min(axis=1, initial=len(group))
        lower = np.minimum(group, least)
        if (lower == group).all():
            return group
        group = lower


def adjusted_years(n: np.ndarray, sums: np.ndarray, rest: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Year effects and linked groups from the equations that remain without the station effects.

    ``n`` and ``sums`` are a year's readings and their total, ``rest`` its readings' total less their
    stations' means. ``shared`` holds the weight of each two years' common stations. In every group the
    effects have the readings' mean.
    """
    group, effects = linked_groups(shared > 0), np.zeros(len(n))
    for first in np.unique(group):
        own = np.flatnonzero(group == first)
        weights = n[own].astype(float)
        # The equations fix effects up to a constant; the last term makes their weighted sum zero.
        system = np.diag(weights) - shared[np.ix_(own, own)] + np.outer(weights, weights / weights.sum())
        effects[own] = np.linalg.solve(system, rest[own]) + sums[own].sum() / weights.sum()
    return effects, group


def adjusted_yearly_temperature(observations: DataFrame) -> DataFrame:
    """Per year its readings, their mean, and the mean adjusted for the stations that took part.

    Returns ``year, n, mean_temperature, adjusted_temperature, linked_from``. Only years with the
    same ``linked_from`` can be compared. Readings are reduced to one row per station and year, and
    these to one row per two years that share a station. Only that table, as large as the square of
    the number of years, reaches the driver, where a system with one unknown per year is solved.
    """
    spark = observations.sparkSession
    cells = materialize(sums_by(observations, ["station_id", "year"]), "station-years")
    stations = cells.groupBy("station_id").agg(
        F.collect_list(F.struct("year", "n", "sum_tenths")).alias("years"),
        F.sum("n").alias("readings"),
        (F.sum("sum_tenths") / F.sum("n")).alias("mean"),
    )
    years = stations.select("years", "readings", "mean", F.inline("years"))
    totals = years.groupBy("year").agg(
        F.sum("n").alias("n"), F.sum("sum_tenths").alias("sum"), F.sum(F.col("sum_tenths") - F.col("n") * F.col("mean")).alias("rest")
    )
    totals = totals.orderBy("year").toPandas()
    if not len(totals):
        return spark.createDataFrame([], "year int, n bigint, mean_temperature double, adjusted_temperature double, linked_from int")
    pairs = years.select("year", "n", "readings", F.explode("years").alias("other"))
    pairs = pairs.groupBy("year", F.col("other.year").alias("other")).agg(
        F.sum(F.col("n") * F.col("other.n") / F.col("readings")).alias("weight")
    )
    pairs = pairs.toPandas()
    names = totals["year"].to_numpy()
    shared = np.zeros((len(names), len(names)))
    shared[np.searchsorted(names, pairs["year"]), np.searchsorted(names, pairs["other"])] = pairs["weight"]
    n, sums = totals["n"].to_numpy(), totals["sum"].to_numpy()
    effects, group = adjusted_years(n, sums, totals["rest"].to_numpy(), shared)
    rows = zip(names.tolist(), n.tolist(), (sums / (10 * n)).tolist(), (effects / 10).tolist(), names[group].tolist())
    return spark.createDataFrame(list(rows), "year int, n bigint, mean_temperature double, adjusted_temperature double, linked_from int")


def station_turnover(observations: DataFrame) -> DataFrame:
    """For every two years, the stations of each and those that both share.

    Returns ``first_year, second_year, first_stations, second_stations, shared``. A station gives one
    row per two of its years, which are counted before they are shuffled.
    """
    reports = materialize(observations.select("station_id", "year").distinct(), "station-years")
    stations = reports.groupBy("year").agg(F.count("*").alias("stations"))
    years = reports.groupBy("station_id").agg(F.collect_list("year").alias("years"))
    later = F.filter("years", lambda year: year > F.col("first_year"))
    shared = (
        years.select("years", F.explode("years").alias("first_year"))
        .select("first_year", F.explode(later).alias("second_year"))
        .groupBy("first_year", "second_year")
        .agg(F.count("*").alias("shared"))
    )
    first = stations.select(F.col("year").alias("first_year"), F.col("stations").alias("first_stations"))
    second = stations.select(F.col("year").alias("second_year"), F.col("stations").alias("second_stations"))
    both = first.join(second, F.col("first_year") < F.col("second_year"))
    return both.join(shared, ["first_year", "second_year"], "left").select(
        "first_year", "second_year", "first_stations", "second_stations", F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")
    )
