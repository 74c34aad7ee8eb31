"""Repack an archive of many small station files into one text collection per year.

Yearly jobs over raw text spend most of their time on opening files when every
station and year has its own. A collection is a folder ``year=N`` of a few large
text files. Lines whose year can't be read have a folder of their own, so the
collections together hold the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.functions import fields
from weatherframe.session import fresh_path
from weatherframe.sources import tables

REPACK_BY_YEAR_SQL = """
WITH latest AS (
  SELECT source, byte_offset, arg_max(value, file_modified) AS value
  FROM observation_lines GROUP BY source, byte_offset
), dated AS (
  SELECT source, value,
         substr(CASE WHEN starts_with(value, chr(65279)) THEN substr(value, 2) ELSE value END, 16, 4) AS digits
  FROM latest
)
SELECT CASE WHEN regexp_full_match(digits, '[0-9]{4}') THEN digits::INT END AS year,
       count(DISTINCT source) AS files, count(*) AS lines, sum(strlen(value) + 1)::BIGINT AS bytes
FROM dated GROUP BY 1
"""


def _year() -> Column:
    """A line's year; a byte order mark at its start shifts no position."""
    return fields.year(F.regexp_replace("value", "^\uFEFF", "")).alias("year")


def write_by_year(lines: DataFrame, output_path: str) -> None:
    """Write the newest version of every line, unchanged, to the collection of its year.

    The number of files follows from the size of the years: small years share a task, and a
    large one is split over several. ``output_path`` is replaced, and nothing beside it.
    """
    newest = lines.groupBy("source", "byte_offset").agg(F.max(F.struct("file_modified", "value")).alias("line"))
    texts = newest.select("line.value").select(_year(), "value").hint("rebalance", "year")
    texts.write.mode("overwrite").partitionBy("year").option("lineSep", "\n").text(output_path)


def collection_sizes(lines: DataFrame) -> DataFrame:
    """``year, files, lines, bytes`` of each collection, without moving the texts.

    ``files`` counts the landed files that its lines come from; ``bytes`` include line feeds.
    """
    size = (F.octet_length("value") + 1).cast("long").alias("bytes")
    measured = lines.select("source", "byte_offset", F.struct("file_modified", _year(), size).alias("line"))
    newest = measured.groupBy("source", "byte_offset").agg(F.max("line").alias("line"))
    per_file = newest.groupBy("line.year", "source").agg(F.count("*").alias("lines"), F.sum("line.bytes").alias("bytes"))
    return per_file.groupBy("year").agg(
        F.count("*").alias("files"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")
    )


def repack_by_year(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Repack the archive's lines into text collections and return the size of each.

    Without ``output_path`` they go to a new folder under the shared checkpoint folder.
    """
    lines = tables.observation_lines(spark, tables_dir)
    write_by_year(lines, output_path or fresh_path(spark, "lines-by-year"))
    return collection_sizes(lines)
