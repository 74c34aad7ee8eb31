"""Landed line files as a stream, and a per-batch log of stream results.

Landed files use the line-table layout (``source``, ``byte_offset``,
``value``, ``file_modified``) in Parquet. The file source takes new files
oldest first, records in its checkpoint which files each micro-batch read,
and never splits a file across micro-batches.

Stateful results are written with ``foreachBatch`` into an update log: each
micro-batch writes the rows it changed into its own ``batch_id=N`` folder,
overwriting that folder if the batch is re-run after a failure. The log is
therefore exactly-once per batch, and the current table is, per key, the
row of the latest batch.

Once ``COMPACT_EVERY`` batches have been logged since the last compaction,
the current rows are compacted into ``current/upto=N`` (N the last batch
they include). Readers take the newest complete compaction and
only the log batches after it, so reading the current table never scans
the whole history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.sources import paths
from weatherframe.sources.tables import LINES_SCHEMA

# Log batches collected before the current rows are compacted.
COMPACT_EVERY = 10


def landed_lines(
    spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the lines of files landing in ``landing_dir``."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def write_batch(batch: DataFrame, batch_id: int, log_path: str) -> None:
    """Write one micro-batch's changed rows into the log, replacing a re-run."""
    batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")


def batch_writer(log_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, log_path)

    return write


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Every row ever written to an update log, with its ``batch_id``."""
    return spark.read.parquet(log_path)


def current_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the latest batch (the current value)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_last"))
    return latest.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in values])


def read_current(
    spark: SparkSession, work_dir: str, keys: Sequence[str], log: DataFrame | None = None
) -> DataFrame:
    """The current table of an update log: newest compaction plus later batches.

    ``log`` may be a part of the log, to leave out its last batches.
    """
    log = read_log(spark, f"{work_dir}/log") if log is None else log
    done = paths.partition_values(spark, f"{work_dir}/current", "upto", complete=True)
    if done:
        base = spark.read.parquet(f"{work_dir}/current/upto={done[-1]}")
        base = base.withColumn("batch_id", F.lit(done[-1]).cast(log.schema["batch_id"].dataType))
        log = base.unionByName(log.where(F.col("batch_id") > done[-1]))
    return current_rows(log, keys)


def compact(
    spark: SparkSession, work_dir: str, keys: Sequence[str], every: int | None = None
) -> None:
    """Save the current rows as a compaction once ``every`` batches (default
    ``COMPACT_EVERY``) have been logged since the last one, so readers never
    combine more than that many."""
    every = COMPACT_EVERY if every is None else every
    done = paths.partition_values(spark, f"{work_dir}/current", "upto", complete=True)
    batches = paths.partition_values(spark, f"{work_dir}/log", "batch_id")
    newer = [b for b in batches if not done or b > done[-1]]
    if len(newer) < every:
        return
    last = batches[-1]
    target = f"{work_dir}/current/upto={last}"
    read_current(spark, work_dir, keys).write.mode("overwrite").parquet(target)


def run_available(stream_writer) -> None:
    """Process everything that has landed, then stop.

    ``stream_writer`` is a configured ``DataStreamWriter``; progress is kept
    in its checkpoint, so the next call starts where this one ended.
    """
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
