"""Plain-text sources and sinks.

Raw archives arrive as text files, one observation per line. Reports go
out as text: each DataFrame row becomes one line, and a globally sorted
DataFrame is written as part files whose name order is the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path`` with the file it came from.

    A line ends at a line feed, a carriage return or both. A byte order mark
    at its start is not part of it, so positions count from the character
    after (lines of a stored line table keep theirs). Returns ``source`` (the
    file path), ``value`` and ``file_modified`` (the file's modification time).
    """
    # A filter on parsed fields evaluates this anew wherever they refer to the line. So the
    # replacement runs only for lines it changes: those with a mark or with broken UTF-8.
    line = F.col("value")
    changes = line.startswith("\uFEFF") | ~F.is_valid_utf8(line)
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source"),
        F.when(changes, F.regexp_replace(line, "^\uFEFF", "")).otherwise(line).alias("value"),
        F.col("_metadata.file_modification_time").alias("file_modified"),
    )


def scan_lines(lines: DataFrame) -> DataFrame:
    """(source, value) of every stored line, repeats and empty lines kept."""
    return lines.select("source", "value")


def write_lines(text: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the single ``value`` column as text lines.

    ``overwrite`` replaces only ``path`` itself.
    """
    text.select("value").write.mode(mode).option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a written text output with the part file each came from."""
    return spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_name").alias("part")
    )


def decimal_tenths(tenths: str | Column) -> Column:
    """Tenths of a degree as text with exactly one decimal: -5 gives ``-0.5``."""
    t = F.col(tenths) if isinstance(tenths, str) else tenths
    magnitude = F.abs(t)
    return F.concat(
        F.when(t < 0, F.lit("-")).otherwise(F.lit("")),
        F.floor(magnitude / 10).cast("string"),
        F.lit("."),
        (magnitude % 10).cast("string"),
    )


def tenths_from_decimal(text: str | Column) -> Column:
    """Inverse of :func:`decimal_tenths`."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(t, r"\.", "").try_cast("int")
