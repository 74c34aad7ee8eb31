"""Data-quality profiles of the landed archive.

These jobs describe the archive rather than the weather: how lines fall
into statuses, which texts repeat, which lines arrived late inside their
file and which files were corrected by a re-delivery.

A file version is ``(source, file_modified)``. Rows equal in
``(source, byte_offset, file_modified)`` are copies of one line (a file
loaded twice), so that triple identifies a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.session import materialize

VERSION = ("source", "file_modified")
LINE = ("source", "byte_offset", "file_modified")

# Width of the byte ranges a file is cut into when a scan must follow the
# order of lines inside one file. A range holds at most this many lines, so
# no task ever has to hold a whole large file.
DEFAULT_BLOCK_BYTES = 64 * 1024 * 1024


def status_counts(observations: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Line count per status (and per ``keys`` if given)."""
    return observations.groupBy(*keys, "status").agg(F.count(F.lit(1)).alias("lines"))


def file_quality_report(observations: DataFrame) -> DataFrame:
    """Per file version: its lines and how many fall in each status."""
    per_status = [
        F.count(F.when(F.col("status") == s, 1)).alias(s)
        for s in (fields.VALID, fields.MISSING, fields.BAD_QUALITY, fields.MALFORMED, fields.SHORT)
    ]
    return observations.groupBy(*VERSION).agg(F.count(F.lit(1)).alias("lines"), *per_status)


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Line texts held by two or more rows, with how many copies, files and versions.

    Most texts occur once, so hashes are counted first and only texts whose
    hash recurs are shuffled. Those go through three hash aggregates, each
    with a map-side partial step: per version, then per file, then per text.
    A text repeated across a large part of the archive (an empty line, say)
    is spread over tasks by its file in the first two steps and collapsed on
    every mapper in the last.
    """
    hashed = lines.select("value", *VERSION, F.xxhash64("value").alias("_hash"))
    recurring = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_c")).where("_c >= 2").select("_hash")
    # Stored, so that Spark knows its size before it plans the join: a short list is sent to every task.
    lines = hashed.join(materialize(recurring, "recurring-lines"), "_hash", "left_semi")
    per_version = lines.groupBy("value", *VERSION).agg(F.count(F.lit(1)).alias("_c"))
    per_file = per_version.groupBy("value", "source").agg(
        F.sum("_c").alias("_c"), F.count(F.lit(1)).alias("_v")
    )
    per_value = per_file.groupBy("value").agg(
        F.sum("_c").alias("copies"),
        F.count(F.lit(1)).alias("files"),
        F.sum("_v").alias("versions"),
    )
    return per_value.where(F.col("copies") >= 2)


def prior_maximum(
    rows: DataFrame,
    group: tuple[str, ...],
    position: str,
    value: str,
    block_width: int,
) -> DataFrame:
    """Add ``prior_max``: the greatest ``value`` among rows of the same group
    at a smaller ``position``.

    A group may be as large as a third of the data, so it is never put into
    one window partition. Positions are cut into blocks of ``block_width``;
    each block's maximum is computed by a hash aggregate, a small window over
    the blocks of a group gives the maximum of all earlier blocks, and a
    window inside each block does the rest. ``rows`` must have one row per
    (group, position).
    """
    blocked = rows.withColumn("_block", F.floor(F.col(position) / F.lit(block_width)))
    keyed = blocked.repartition(*group, "_block")
    block_max = keyed.groupBy(*group, "_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = block_max.select(
        *group,
        "_block",
        F.max("_block_max")
        .over(
            Window.partitionBy(*group)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        .alias("_earlier_max"),
    )
    in_block = Window.partitionBy(*group, "_block").orderBy(position).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        keyed.join(earlier_blocks, [*group, "_block"])
        .withColumn(
            "prior_max",
            F.greatest(F.max(value).over(in_block), F.col("_earlier_max")),
        )
        .drop("_block", "_earlier_max")
    )


def out_of_order_lines(
    observations: DataFrame, block_width: int = DEFAULT_BLOCK_BYTES
) -> DataFrame:
    """Lines observed earlier than some line before them in the same file version.

    ``prior_latest`` is the latest observation time among earlier lines
    (smaller byte offset) of the version. Copies of a line count once.
    """
    timed = (
        observations.where(F.col("observed_at").isNotNull())
        .groupBy(*LINE)
        .agg(F.max("observed_at").alias("observed_at"))
    )
    # Stored, as blocks and lines both come from it: the archive is parsed once.
    timed = materialize(timed, "line-times")
    with_prior = prior_maximum(timed, VERSION, "byte_offset", "observed_at", block_width)
    return with_prior.where(F.col("observed_at") < F.col("prior_max")).select(
        "source",
        "file_modified",
        "byte_offset",
        "observed_at",
        F.col("prior_max").alias("prior_latest"),
    )


def backfilled_years(observations: DataFrame) -> DataFrame:
    """Station years that landed after a later year of the same station.

    ``first_landed`` is the earliest file time of the station-year's rows;
    it is backfilled when some later year of the station has a row that
    landed strictly earlier. One window per station over its years, whose
    size is bounded by the number of distinct years.
    """
    landed = observations.groupBy("station_id", "year").agg(
        F.min("file_modified").alias("first_landed")
    )
    later_years = (
        Window.partitionBy("station_id")
        .orderBy(F.col("year").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    earliest_later = F.min("first_landed").over(later_years)
    return landed.select(
        "station_id",
        "year",
        "first_landed",
        F.coalesce(earliest_later < F.col("first_landed"), F.lit(False)).alias("backfilled"),
    )


def file_corrections(lines: DataFrame) -> DataFrame:
    """Lines whose text changed between consecutive versions of their file.

    Only files with two versions or more are read further, so the texts of
    all others are never shuffled. Copies (identical rows) are removed by a
    hash aggregate with a map-side partial step, then each (source,
    byte_offset) orders its versions; the window groups are as small as the
    number of versions of one line.
    """
    landed = lines.groupBy("source").agg(F.min("file_modified").alias("first"), F.max("file_modified").alias("last"))
    delivered_again = materialize(landed.where("first < last").select("source"), "files-delivered-again")
    lines = lines.join(delivered_again, "source", "left_semi")
    versions = lines.select(*LINE, "value").distinct()
    by_time = Window.partitionBy("source", "byte_offset").orderBy("file_modified")
    paired = versions.select(
        "source",
        "byte_offset",
        F.lag("file_modified").over(by_time).alias("old_modified"),
        F.col("file_modified").alias("new_modified"),
        F.lag("value").over(by_time).alias("old_value"),
        F.col("value").alias("new_value"),
    )
    changed = paired.where(
        F.col("old_modified").isNotNull() & (F.col("old_value") != F.col("new_value"))
    )
    return changed.select(
        "*",
        fields.temp_tenths("old_value").alias("old_temp_tenths"),
        fields.temp_tenths("new_value").alias("new_temp_tenths"),
    )
