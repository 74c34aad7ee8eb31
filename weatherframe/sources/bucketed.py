"""Tables merged by key, rewriting only the buckets new rows touch.

A bucket is a hash of what decides where a key lives (for line tables, the
landing folder of the file). A merge reads the stored rows of the buckets its
new rows fall in, resolves old and new rows into the current ones, and writes
them to a folder of its own, ``merge=N/bucket=B``. The current table is, for
every bucket, its folder of the latest complete merge.

A merge never touches what earlier ones wrote. If the job dies on the way, even
with its driver, the table stays as it was, and the next merge starts from there.
Folders that a later merge has replaced can be deleted when no job reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.sources.paths import partition_values

BUCKET = "bucket"
MERGE = "merge"
DEFAULT_BUCKETS = 64


def bucket_of(columns: Sequence[str | Column], buckets: int) -> Column:
    """The bucket a row belongs to: a hash of ``columns`` modulo ``buckets``."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def current_folders(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The folder that holds each bucket's current rows."""
    folders = {}
    for merge in partition_values(spark, table_path, MERGE, complete=True):
        path = f"{table_path}/{MERGE}={merge}"
        folders |= {bucket: f"{path}/{BUCKET}={bucket}" for bucket in partition_values(spark, path, BUCKET)}
    return folders


def merge_into(
    new_rows: DataFrame,
    table_path: str,
    bucket_columns: Sequence[str | Column],
    resolve: Callable[[DataFrame], DataFrame],
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge ``new_rows`` into the table at ``table_path`` and return the table.

    ``resolve`` turns stored and new rows of the touched buckets (with a
    ``bucket`` column it must keep) into the current rows; it must give the
    same result when applied again to its own output, so re-running a merge
    changes nothing. A table must always be merged with the same
    ``bucket_columns`` and ``buckets``, by one job at a time.
    """
    spark = new_rows.sparkSession
    incoming = new_rows.withColumn(BUCKET, bucket_of(bucket_columns, buckets))
    folders = current_folders(spark, table_path)
    rows = incoming
    if folders:
        touched = {row[BUCKET] for row in incoming.select(BUCKET).distinct().collect()} & set(folders)
        if touched:
            stored = spark.read.schema(new_rows.schema).parquet(*[folders[bucket] for bucket in sorted(touched)])
            rows = incoming.unionByName(stored.withColumn(BUCKET, bucket_of(bucket_columns, buckets)))
    last = max(partition_values(spark, table_path, MERGE, complete=True), default=0)
    # Few files per bucket; adaptive execution still splits a bucket that
    # holds a very large source.
    resolve(rows).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(
        f"{table_path}/{MERGE}={last + 1}"
    )
    current = list(current_folders(spark, table_path).values())
    return spark.read.schema(new_rows.schema).parquet(*current) if current else new_rows.limit(0)
