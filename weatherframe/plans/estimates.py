"""Approximate counts and quantiles, robust means and anomaly flags.

Each public function taking ``(spark, tables_dir)`` works on the valid
readings of the archive (policy ``strict``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import estimates
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.plans.statistics import valid_observations

# A reading is flagged when it lies this many standard deviations from its
# station's mean for the calendar month.
ANOMALY_SIGMAS = 4.0


def approx_distinct_readings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheap estimate of distinct valid (station, temperature) readings per year."""
    return estimates.approx_distinct_by(
        valid_observations(spark, tables_dir),
        "year",
        ["station_id", "temp_tenths"],
        "estimate",
        count_rows="valid_rows",
    )


def approx_station_count_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate of how many stations report a valid reading in each year."""
    return estimates.approx_distinct_by(
        valid_observations(spark, tables_dir), "year", ["station_id"], "stations"
    )


def approx_temperature_quantiles_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of each year's valid temperatures."""
    return estimates.quartiles_by(valid_observations(spark, tables_dir), "year")


def clipped_mean_by_station_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station-year means after repeated three-sigma clipping of outliers."""
    return estimates.clipped_means(valid_observations(spark, tables_dir), ["station_id", "year"], 3.0)


STATION_MONTH_NORMALS_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT station_id, month(observed_at)::INTEGER AS month, count(*) AS readings,
       avg(temp_tenths) / 10 AS mean_temperature, stddev_pop(temp_tenths) / 10 AS spread
FROM parsed WHERE status = 'valid' AND observed_at IS NOT NULL
GROUP BY station_id, month(observed_at)"""


def station_month_normals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station and calendar month, over all years: valid readings, mean
    temperature and its population standard deviation (the anomaly model)."""
    model = estimates.station_month_model(valid_observations(spark, tables_dir))
    return model.select(
        "station_id",
        "month",
        F.col("model_n").alias("readings"),
        (F.col("model_mean") / 10).alias("mean_temperature"),
        (F.col("model_std") / 10).alias("spread"),
    )


def flag_anomalies(
    observations: DataFrame,
    sigmas: float = ANOMALY_SIGMAS,
) -> DataFrame:
    """Valid readings with a flag for those implausible for their station and month.

    The model is each station's mean and spread of temperatures per
    calendar month, over all its valid readings with a real observation
    time. A reading is ``anomalous`` when it lies more than ``sigmas``
    standard deviations from the model's mean; for a model of few readings
    the limit is as much wider as their mean and spread are less certain.
    Readings without a model (no valid observation time) are not flagged.
    """
    model = estimates.station_month_model(observations)
    readings = observations.select(
        "source",
        "byte_offset",
        "file_modified",
        "station_id",
        "year",
        "observed_at",
        "temp_tenths",
        F.month("observed_at").alias("month"),
    )
    joined = readings.join(model, ["station_id", "month"], "left")
    z = estimates.z_score(F.col("temp_tenths"), F.col("model_mean"), F.col("model_std"))
    return joined.select(
        "source",
        "byte_offset",
        "file_modified",
        "station_id",
        "year",
        "observed_at",
        fields.tenths_to_degrees("temp_tenths").alias("temperature"),
        (F.col("model_mean") / 10).alias("expected_temperature"),
        (F.col("model_std") / 10).alias("spread"),
        z.alias("z_score"),
        F.coalesce(
            F.abs(z) > sigmas * F.sqrt((F.col("model_n") + 1) / (F.col("model_n") - 1)), F.lit(False)
        ).alias("anomalous"),
    )


def flag_anomalous_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading with its station-month model and an anomaly flag."""
    return flag_anomalies(valid_observations(spark, tables_dir))
