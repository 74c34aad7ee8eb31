"""Stream jobs over landed line files.

Every job reads the files landed under ``landing_dir`` as a stream, keeps
its progress and state in ``<work_dir>/checkpoint`` and its results under
``<work_dir>``. Calling a job again with the same ``work_dir`` processes
only files that landed since, so stopping and restarting any number of
times gives the same final table as one uninterrupted run. Each call runs
until everything landed so far is processed (an ``availableNow`` trigger),
so a scheduler can start it as often as files land.

Results whose rows change as data arrives (means, peaks, counts) are
Structured Streaming aggregations in update mode; their state lives in the
checkpoint's state store, and each micro-batch appends the rows it changed
to an update log (see :mod:`weatherframe.streaming.landing`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import ingest, policies
from weatherframe.sources import paths
from weatherframe.sources.tables import LINES_SCHEMA
from weatherframe.streaming import landing

# Columns identifying one line of one file version.
LINE_KEY = ("source", "byte_offset", "file_modified")

INGESTED_COLUMNS = (
    "source",
    "byte_offset",
    "file_modified",
    "station_id",
    "year",
    "temp_tenths",
    "temperature",
    "quality",
    "observed_at",
    "status",
)


def _valid(stream: DataFrame) -> DataFrame:
    return policies.filter_valid(ingest.ingest_observations(stream), policies.STRICT)


def _update_log(aggregated: DataFrame, work_dir: str, keys: list[str]) -> DataFrame:
    """Run the aggregation over everything landed, log and compact its updates,
    and return the current rows."""
    spark = aggregated.sparkSession
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .foreachBatch(landing.batch_writer(f"{work_dir}/log"))
    )
    landing.run_available(writer)
    landing.compact(spark, work_dir, keys)
    return landing.read_current(spark, work_dir, keys)


def landing_date() -> Column:
    """The UTC calendar date of ``file_modified``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros("file_modified") / 86_400_000_000).cast("int"))


def _append_new_lines(table_path: str):
    """A ``foreachBatch`` writer that appends only lines the table lacks.

    Copies inside the micro-batch are removed once parsed, when they are
    smaller than their texts. Lines already stored
    are found by an anti-join with the stored keys, read only where they can
    be: the table is partitioned by landing date (the UTC date of
    ``file_modified``), so the lookup reads three columns of the partitions
    of the batch's dates. A micro-batch re-run after a failure finds its own
    rows and adds nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Copies of a line are identical rows, so a hash distinct removes them.
        typed = ingest.ingest_observations(batch).select(
            *INGESTED_COLUMNS, landing_date().alias("landed_date")
        ).distinct()
        if paths.path_exists(spark, table_path):
            landed = batch.select(landing_date().alias("d")).distinct()
            dates = [r.d for r in landed.collect()]
            # With its schema given, a table whose first write was interrupted reads as empty.
            stored = spark.read.schema(typed.schema).parquet(table_path)
            stored = stored.where(F.col("landed_date").isin(dates))
            typed = typed.join(stored.select(*LINE_KEY), list(LINE_KEY), "left_anti")
        # Group rows of one landing date into few tasks so each date gets few
        # files; adaptive execution still splits a date that is very large.
        balanced = typed.hint("rebalance", "landed_date").sortWithinPartitions(
            "landed_date", "source", "byte_offset"
        )
        balanced.write.mode("append").partitionBy("landed_date").parquet(table_path)

    return write


def incremental_ingest(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append the typed rows of newly landed files to ``<work_dir>/table``.

    A line is (source, byte_offset, file_modified): copies of a line from a
    file loaded twice are stored once, whenever they land; a later version
    of a file is new input; repeated lines at other offsets are kept. The
    checkpoint records which files were processed and the writer skips
    lines already stored, so restarts neither lose nor repeat lines.
    Returns the observation table.
    """
    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(
        _append_new_lines(f"{work_dir}/table")
    )
    landing.run_available(writer)
    typed = ingest.ingest_observations(spark.createDataFrame([], LINES_SCHEMA)).select(*INGESTED_COLUMNS)
    return spark.read.schema(typed.schema).parquet(f"{work_dir}/table").select(*INGESTED_COLUMNS)


def yearly_mean(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep yearly (n, sum, mean) of valid readings up to date as files land.

    Returns the current yearly table: ``year``, ``n``, ``sum_tenths``,
    ``mean_temperature``.
    """
    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    sums = _valid(stream).groupBy("year").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("temp_tenths").cast("bigint")).alias("sum_tenths")
    )
    current = _update_log(sums, work_dir, ["year"])
    return current.select(
        "year", "n", "sum_tenths", (F.col("sum_tenths") / (F.col("n") * 10)).alias("mean_temperature")
    )


def hottest_by_year(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the hottest valid reading of each year up to date as files land.

    The state per year holds the peak with its smallest station and the
    earliest file time among rows at the peak, so the result does not depend
    on arrival order. Returns ``year``, ``max_temperature``, ``station_id``,
    ``first_landed``.
    """
    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    peaks = _valid(stream).groupBy("year").agg(
        F.min(F.struct((-F.col("temp_tenths")).alias("rank"), F.col("station_id").alias("station_id"))).alias("by_station"),
        F.min(F.struct((-F.col("temp_tenths")).alias("rank"), F.col("file_modified").alias("landed"))).alias("by_time"),
    )
    current = _update_log(peaks, work_dir, ["year"])
    return current.select(
        "year",
        fields.tenths_to_degrees(-F.col("by_station.rank")).alias("max_temperature"),
        F.col("by_station.station_id").alias("station_id"),
        F.col("by_time.landed").alias("first_landed"),
    )


def file_status_counts(
    spark: SparkSession,
    landing_dir: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Log each landed file version's line and status counts when processed.

    Returns, per (source, file_modified), its current counts. A version
    whose lines all land in one file is logged once; if its lines arrive
    over several micro-batches, each logs the running totals and the latest
    one is current.

    Every version stays in the stream state, so counts are exact whatever
    the arrival order.
    """
    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    statuses = stream.select("source", "file_modified", fields.status().alias("status"))
    counts = statuses.groupBy("source", "file_modified").agg(
        F.count(F.lit(1)).alias("lines"),
        *[
            F.count(F.when(F.col("status") == s, 1)).alias(s)
            for s in (fields.VALID, fields.MISSING, fields.BAD_QUALITY, fields.MALFORMED, fields.SHORT)
        ],
    )
    return _update_log(counts, work_dir, ["source", "file_modified"])


def distinct_readings(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the distinct valid readings with when each was first seen.

    Returns ``station_id``, ``year``, ``temperature``, ``first_seen`` (the
    earliest file time of the reading) and ``copies`` (its valid rows).
    """
    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    readings = _valid(stream).groupBy("station_id", "year", "temp_tenths").agg(
        F.min("file_modified").alias("first_seen"), F.count(F.lit(1)).alias("copies")
    )
    current = _update_log(readings, work_dir, ["station_id", "year", "temp_tenths"])
    return current.select(
        "station_id",
        "year",
        fields.tenths_to_degrees("temp_tenths").alias("temperature"),
        "first_seen",
        "copies",
    )
