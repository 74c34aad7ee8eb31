"""Stations compared with those nearby."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import ingest
from weatherframe.session import materialize

EARTH_KM = 6371
NEAR_KM = 500
SITE = ["station_id", "latitude", "longitude"]
CUBE = ["x", "y", "z"]


def site_days(lines: DataFrame) -> DataFrame:
    """Readings and their total per station, position and day; lines without one of these are left out."""
    placed = lines.select(
        *ingest.parsed_columns(), fields.latitude().alias("latitude"), fields.longitude().alias("longitude")
    )
    whole = (F.col("status") == fields.VALID) & F.col("observed_at").isNotNull()
    placed = placed.where(whole & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return placed.groupBy(*SITE, F.to_date("observed_at").alias("day")).agg(
        F.count("*").alias("n"), F.sum("temp_tenths").alias("sum_tenths")
    )


def near_sites(sites: DataFrame, within_km: float = NEAR_KM, same: tuple[str, ...] = (), how: str = "inner") -> DataFrame:
    """Each row with every row of another station within a distance, in ``other``.

    Only rows that agree in the columns ``same`` meet. With ``how="left"`` rows that meet none stay, too.

    Sites are points on a ball cut into cubes, straight through the ball, so the poles and the date line
    need no care. A row is compared within its own cube ``x, y, z``, to which rows of other cubes are
    copied if they lie within the distance of it. Cubes are eight times as wide as the distance, so that
    few rows are copied. All that a row meets is in one partition: grouping by ``same``, the cube and
    more needs no further shuffle.
    """
    reach = 2 * math.sin(within_km / (2 * EARTH_KM))
    lat, lon = (F.radians(F.col(name) / 1000) for name in ("latitude", "longitude"))
    point = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    own, others = sites, sites
    for name, at in zip(CUBE, point):
        first, last = (F.floor((at + step) / (8 * reach)) for step in (-reach, reach))
        own = own.withColumn(name, F.floor(at / (8 * reach)))
        others = others.withColumn(name, F.explode(F.sequence(first, last)))
    # Points follow from positions, so they are computed after the shuffle instead of going through it.
    keys = [*same, *CUBE]
    own, others = (rows.repartition(*keys).withColumn("point", F.array(*point)) for rows in (own, others))
    others = others.select(*[F.col(k).alias(f"other_{k}") for k in keys], F.col("point").alias("other_point"), F.struct(*sites.columns).alias("other"))
    apart = [F.col("point")[i] - F.col("other_point")[i] for i in range(3)]
    near = sum(a * a for a in apart) <= reach**2
    for key in keys:
        near = (F.col(key) == F.col(f"other_{key}")) & near
    met = own.join(others, near & (F.col("station_id") != F.col("other.station_id")), how)
    return met.select(*sites.columns, *CUBE, "other")


def compare_with_neighbours(lines: DataFrame, within_km: float = NEAR_KM) -> DataFrame:
    """How far each site's days depart from its station's usual month, and its neighbours' days too.

    Returns ``station_id, latitude, longitude, day, departure, neighbours, neighbour_departure``. A site
    is a station at one position. Readings are reduced to days first; the archive is read once. Sites
    meet day by day, and what they meet is summed up where it is found: the days are shuffled, not the
    pairs, whose number grows with the square of the stations.
    """
    month = Window.partitionBy("station_id", F.month("day"))
    usual = F.sum("sum_tenths").over(month) / F.sum("n").over(month)
    days = site_days(lines).select(*SITE, "day", "n", ((F.col("sum_tenths") - F.col("n") * usual) / 10).alias("departed"))
    met = near_sites(materialize(days, "site-days"), within_km, same=("day",), how="left")
    return met.groupBy(*SITE, "day", *CUBE, "n", "departed").agg(
        F.count("other.n").alias("neighbours"), (F.sum("other.departed") / F.sum("other.n")).alias("neighbour_departure")
    ).select(
        *SITE,
        "day",
        (F.col("departed") / F.col("n")).alias("departure"),
        "neighbours",
        "neighbour_departure",
    )
