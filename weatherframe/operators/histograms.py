"""Temperature histograms as stored summaries, from which exact quartiles follow.

A temperature has five characters, so it takes fewer than 20,000 values. Counts per
value therefore have a bounded size however many readings they cover, and they add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.sources import paths

SUMMARY = "batch string, year int, n bigint, counts array<struct<temp_tenths: int, n: bigint>>"


def batch_histograms(observations: DataFrame) -> DataFrame:
    """One summary per batch and year. A batch is the folder of ``source``."""
    batch = F.regexp_replace("source", r"/[^/]*\z", "").alias("batch")
    counts = observations.groupBy(batch, "year", "temp_tenths").agg(F.count("*").alias("n"))
    return counts.groupBy("batch", "year").agg(
        F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("temp_tenths", "n"))).alias("counts")
    )


def add_summaries(observations: DataFrame, path: str) -> DataFrame:
    """Add the summaries of new batches to those stored at ``path``, and return them all.

    Batches that have summaries are left out, so adding the same lines again changes nothing. Of the
    stored summaries only the batch names are read.
    """
    spark = observations.sparkSession
    new = batch_histograms(observations)
    if paths.path_exists(spark, path):
        known = spark.read.schema(SUMMARY).parquet(path).select("batch").distinct()
        new = new.join(known, "batch", "left_anti")
    new.write.mode("append").parquet(path)
    return spark.read.schema(SUMMARY).parquet(path)


def quartiles_by_decade(summaries: DataFrame) -> DataFrame:
    """Quartiles of each decade and, with a null ``decade``, of everything.

    Returns ``decade, n, p25, p50, p75``; each quartile is the reading at rank ``ceil(q * n)``.
    """
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    counts = summaries.select(decade.alias("decade"), F.inline("counts")).groupBy("decade", "temp_tenths").agg(F.sum("n").alias("n"))
    spans = counts.select(F.explode(F.array("decade", F.lit(None).cast("int"))).alias("decade"), "temp_tenths", "n")
    spans = spans.groupBy("decade", "temp_tenths").agg(F.sum("n").alias("n"))
    span = Window.partitionBy("decade")
    ranked = spans.select(
        "decade",
        "temp_tenths",
        F.sum("n").over(span.orderBy("temp_tenths")).alias("rank"),
        F.sum("n").over(span).alias("total"),
    )
    # In quarters of n, so that ranks need no fractions.
    quartiles = [
        (F.min(F.when(4 * F.col("rank") >= quarter * F.col("total"), F.col("temp_tenths"))) / 10).alias(name)
        for quarter, name in ((1, "p25"), (2, "p50"), (3, "p75"))
    ]
    return ranked.groupBy("decade").agg(F.first("total").alias("n"), *quartiles)
