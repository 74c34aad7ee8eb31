"""Yearly figures that stay right while corrected files land.

A sum can't tell what a replaced line put into it, and a peak can't fall. So the
stream keeps two tables beside the results:

* ``lines``: each line that counted when it landed, with what it replaced. A later
  version of the line finds here what has to be taken back.
* ``counts``: how many readings of a temperature came and went per year and
  station. Counts add up, and the greatest temperature with a count above zero is
  the year's peak, also after a correction has lowered it.

What a batch costs follows its own size, not that of everything landed before. A
list of each batch's files (``lines_files``) tells where lines of a file that came
again are stored, and the counts are read only for years whose peak was taken back.

Every micro-batch writes a folder of its own in each table and reads only folders
of earlier ones, so a batch that is run again after a failure replaces its own
output and counts nothing twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.operators import ingest
from weatherframe.sources import paths
from weatherframe.streaming import landing

# The line table is cut by the landing folder of a file, so lines of a file are found in one part.
PARTS = 64

READING = ["year", "station_id", "temp_tenths"]
LINES = (
    "source string, byte_offset bigint, file_modified timestamp, year int, station_id string, temp_tenths int, "
    "old_year int, old_station_id string, old_temp_tenths int, batch_id bigint, part int"
)
FILES = "source string, part int, batch_id bigint"
COUNTS = "year int, station_id string, temp_tenths int, n bigint, batch_id bigint"
FIGURES = "year int, n bigint, sum_tenths bigint, max_tenths int, station_id string"


def part_of_source() -> Column:
    """The part of the line table that holds a file."""
    folder = F.regexp_replace("source", r"/[^/]*\z", "")
    return F.pmod(F.xxhash64(folder), F.lit(PARTS)).cast("int")


def newest_lines(batch: DataFrame) -> DataFrame:
    """One row per line with its newest version; what a line without a valid reading holds is null."""
    typed = ingest.ingest_observations(batch)
    reading = [F.when(F.col("status") == fields.VALID, F.col(c)).alias(c) for c in READING]
    newest = typed.groupBy("source", "byte_offset").agg(F.max(F.struct("file_modified", *reading)).alias("new"))
    return newest.withColumn("part", part_of_source())


def folders_with_files(batch: DataFrame, batch_id: int, path: str) -> list[str]:
    """List the files of a batch, and return the folders of earlier batches that hold lines of them."""
    spark, listed = batch.sparkSession, f"{path}_files"
    own = batch.select("source").distinct().withColumn("part", part_of_source())
    landing.write_batch(own, batch_id, listed)
    files = spark.read.schema(FILES).parquet(listed)
    own = files.where(F.col("batch_id") == batch_id)
    again = files.where(F.col("batch_id") < batch_id).join(own, "source", "left_semi")
    found = {(row.batch_id, row.part) for row in again.select("batch_id", "part").distinct().collect()}
    # Work folders from before files were listed hold batches without a list; any of their parts may matter.
    unlisted = set(paths.partition_values(spark, path, "batch_id")) - set(paths.partition_values(spark, listed, "batch_id"))
    found |= {(b, part) for b in unlisted for part in paths.partition_values(spark, f"{path}/batch_id={b}", "part")}
    folders = [f"{path}/batch_id={b}/part={part}" for b, part in sorted(found)]
    # A batch whose lines were all older than those stored has no folder.
    return [folder for folder in folders if paths.path_exists(spark, folder)]


def store_accepted(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store the lines of a batch that are new or newer than those stored, with what they replace."""
    new, key = newest_lines(batch), ["source", "byte_offset"]
    folders = folders_with_files(batch, batch_id, path)
    if folders:
        stored = batch.sparkSession.read.schema(LINES).parquet(*folders)
        stored = stored.groupBy(*key).agg(F.max(F.struct("file_modified", *READING)).alias("old"))
        new = new.join(stored, key, "left").where("old is null or new.file_modified > old.file_modified")
    else:
        new = new.withColumn("old", F.lit(None).cast(new.schema["new"].dataType))
    replaced = [F.col(f"old.{c}").alias(f"old_{c}") for c in READING]
    accepted = new.select(*key, "part", "new.*", *replaced).hint("rebalance", "part")
    accepted.write.mode("overwrite").partitionBy("part").parquet(f"{path}/batch_id={batch_id}")


def count_changes(accepted: DataFrame) -> DataFrame:
    """``year, station_id, temp_tenths, n``: by how many readings each count changes."""
    came = F.struct(*READING, F.lit(1).alias("n"))
    went = F.struct(*[F.col(f"old_{c}").alias(c) for c in READING], F.lit(-1).alias("n"))
    changes = accepted.select(F.inline(F.array(came, went))).where("year is not null")
    return changes.groupBy(*READING).agg(F.sum("n").alias("n")).where("n <> 0")


def read_counts(spark: SparkSession, work_dir: str, last: int) -> DataFrame:
    """Counts after batch ``last``: the newest compaction and the changes since."""
    changes = spark.read.schema(COUNTS).parquet(f"{work_dir}/counts").where(F.col("batch_id") <= last)
    done = paths.partition_values(spark, f"{work_dir}/compacted", "upto", complete=True)
    if done:
        base = spark.read.parquet(f"{work_dir}/compacted/upto={done[-1]}")
        changes = base.unionByName(changes.where(F.col("batch_id") > done[-1]).drop("batch_id"))
    return changes.groupBy(*READING).agg(F.sum("n").alias("n")).where("n <> 0")


def yearly_figures(counts: DataFrame) -> DataFrame:
    """``year, n, sum_tenths, max_tenths, station_id`` of counted readings."""
    return counts.groupBy("year").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("temp_tenths") * F.col("n")).alias("sum_tenths"),
        F.min(F.struct((-F.col("temp_tenths")).alias("rank"), "station_id")).alias("peak"),
    ).select("year", "n", "sum_tenths", (-F.col("peak.rank")).alias("max_tenths"), "peak.station_id")


def figures_before(spark: SparkSession, work_dir: str, batch_id: int) -> DataFrame:
    """Each year's figures as the batches before ``batch_id`` left them."""
    if not paths.path_exists(spark, f"{work_dir}/log"):
        return yearly_figures(read_counts(spark, work_dir, -1))  # of no batch
    log = spark.read.schema(f"{FIGURES}, batch_id bigint").parquet(f"{work_dir}/log")
    return landing.read_current(spark, work_dir, ["year"], log.where(F.col("batch_id") < batch_id))


def changed_figures(before: DataFrame, changes: DataFrame) -> DataFrame:
    """Figures of the years that ``changes`` touch, and whether their peak ``fell``.

    Readings that went were counted before, so none of them beats the earlier peak. If the greatest
    of them equals it, the peak may no longer hold, and only all counts can tell the next one.
    """
    reading = F.struct((-F.col("temp_tenths")).alias("rank"), F.col("station_id").alias("station_id"))
    by_year = changes.groupBy("year").agg(
        F.sum("n").alias("more"),
        F.sum(F.col("temp_tenths") * F.col("n")).alias("more_tenths"),
        F.min(F.when(F.col("n") > 0, reading)).alias("came"),
        F.min(F.when(F.col("n") < 0, reading)).alias("went"),
    )
    peak = F.struct((-F.col("max_tenths")).alias("rank"), F.col("station_id").alias("station_id"))
    earlier = before.where("n > 0").select("year", "n", "sum_tenths", peak.alias("peak"))
    best = F.least("peak", "came")
    return by_year.join(earlier, "year", "left").select(
        "year",
        (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n"),
        (F.coalesce("sum_tenths", F.lit(0)) + F.col("more_tenths")).alias("sum_tenths"),
        (-best["rank"]).alias("max_tenths"),
        best["station_id"].alias("station_id"),
        F.coalesce(F.col("went") == F.col("peak"), F.lit(False)).alias("fell"),
    )


def corrected_yearly_stats(
    spark: SparkSession, landing_dir: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep each year's count, mean and peak right for all lines landed so far.

    Only the newest version of a line counts, and once. Call again with the same ``work_dir`` to process
    what landed since. Returns ``year, n, mean_temperature, max_temperature, station_id``, the smallest
    station at the peak; a year whose last reading was taken back has no row.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        store_accepted(batch, batch_id, f"{work_dir}/lines")
        accepted = own.read.schema(LINES).parquet(f"{work_dir}/lines/batch_id={batch_id}")
        landing.write_batch(count_changes(accepted), batch_id, f"{work_dir}/counts")
        changes = own.read.schema(COUNTS).parquet(f"{work_dir}/counts/batch_id={batch_id}")
        # A row per year, kept for the two jobs below.
        changed = changed_figures(figures_before(own, work_dir, batch_id), changes).repartition(1).persist()
        fallen = changed.where("fell").select("year")
        figures = changed.where("not fell").drop("fell")
        years = [row.year for row in fallen.collect()]
        if years:
            counts = read_counts(own, work_dir, batch_id).where(F.col("year").isin(years))
            # A year without readings stays in the log, as its earlier figures no longer hold.
            figures = figures.unionByName(fallen.join(yearly_figures(counts), "year", "left"))
        landing.write_batch(figures, batch_id, f"{work_dir}/log")
        changed.unpersist()

    stream = landing.landed_lines(spark, landing_dir, max_files_per_trigger)
    landing.run_available(stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint").foreachBatch(update))
    landing.compact(spark, work_dir, ["year"])
    compact_counts(spark, work_dir)
    current = landing.read_current(spark, work_dir, ["year"]).where("n > 0")
    return current.select(
        "year",
        "n",
        (F.col("sum_tenths") / (F.col("n") * 10)).alias("mean_temperature"),
        fields.tenths_to_degrees("max_tenths").alias("max_temperature"),
        "station_id",
    )


def compact_counts(spark: SparkSession, work_dir: str) -> None:
    """Save the current counts once enough batches have come since they were last saved."""
    done = paths.partition_values(spark, f"{work_dir}/compacted", "upto", complete=True)
    newer = [b for b in paths.partition_values(spark, f"{work_dir}/counts", "batch_id") if not done or b > done[-1]]
    if len(newer) >= landing.COMPACT_EVERY:
        read_counts(spark, work_dir, newer[-1]).write.mode("overwrite").parquet(f"{work_dir}/compacted/upto={newer[-1]}")
