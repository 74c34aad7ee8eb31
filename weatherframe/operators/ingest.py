"""Turn raw observation lines into the typed observation table.

Parsing is one projection of built-in column expressions
(:mod:`weatherframe.functions.fields`), so it is a narrow transformation:
no shuffle, no Python per row, and columns a caller never reads are pruned
away by Catalyst before anything is computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.functions import fields

# Columns of the typed observation table, in order.
OBSERVATION_COLUMNS = (
    "source",
    "byte_offset",
    "file_modified",
    "station_id",
    "year_text",
    "year",
    "temp_tenths",
    "temperature",
    "quality",
    "observed_at",
    "status",
)

UNREADABLE_STATUSES = (fields.SHORT, fields.MALFORMED)


def parsed_columns(value: str | Column = "value") -> list[Column]:
    """The parsed fields of a line, named as in the observation table."""
    tenths = fields.temp_tenths(value)
    return [
        fields.station_id(value).alias("station_id"),
        fields.year_text(value).alias("year_text"),
        fields.year(value).alias("year"),
        tenths.alias("temp_tenths"),
        fields.tenths_to_degrees(tenths).alias("temperature"),
        fields.quality(value).alias("quality"),
        fields.observed_at(value).alias("observed_at"),
        fields.status(value).alias("status"),
    ]


def parse_observations(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse every line into typed fields and a status, one row per line.

    ``lines`` needs a ``value`` column; ``keep`` names input columns carried
    over in front of the parsed ones. Nothing is dropped or trimmed: short
    and malformed lines keep their row with null fields.
    """
    return lines.select(*[F.col(c) for c in keep], *parsed_columns("value"))


def ingest_observations(lines: DataFrame) -> DataFrame:
    """The typed observation table of a landed-lines table.

    ``lines`` has ``source``, ``byte_offset``, ``value`` and ``file_modified``
    (the layout of landed line files); the file columns are carried over.
    """
    parsed = parse_observations(lines, keep=("source", "byte_offset", "file_modified"))
    return parsed.select(*OBSERVATION_COLUMNS)


def quarantine(lines: DataFrame) -> DataFrame:
    """Unreadable lines (short or malformed) with the raw text and reason."""
    return (
        lines.withColumn("status", fields.status("value"))
        .where(F.col("status").isin(*UNREADABLE_STATUSES))
        .select("source", "byte_offset", "file_modified", "value", "status")
    )


def split_for_quarantine(lines: DataFrame) -> DataFrame:
    """Every line once, marked for the table it belongs to.

    ``destination`` is ``observations`` for readable lines (valid, missing,
    bad quality) and ``quarantine`` for short and malformed ones. The raw
    line is kept only for quarantined rows (null otherwise, which Parquet
    stores almost for free), so one pass can write both tables.
    """
    parsed = parse_observations(lines, keep=("source", "byte_offset", "file_modified", "value"))
    unreadable = F.col("status").isin(*UNREADABLE_STATUSES)
    return parsed.select(
        *OBSERVATION_COLUMNS,
        F.when(unreadable, F.col("value")).alias("value"),
        F.when(unreadable, F.lit("quarantine")).otherwise(F.lit("observations")).alias("destination"),
    )


def readable_observations(lines: DataFrame) -> DataFrame:
    """The typed rows of every line that is not short or malformed."""
    return ingest_observations(lines).where(
        ~F.col("status").isin(*UNREADABLE_STATUSES)
    )


def fail_on_unreadable(observations: DataFrame) -> DataFrame:
    """Stop the job at the first line whose year or temperature is unreadable.

    The check is an expression evaluated by the executors while the rows
    stream through; it raises inside the task, so the job fails without any
    row being collected to the driver.
    """
    unreadable = F.col("year").isNull() | F.col("temp_tenths").isNull()
    reason = F.concat(
        F.lit("unreadable observation in "),
        F.coalesce(F.col("source"), F.lit("?")),
        F.lit(" at byte "),
        F.coalesce(F.col("byte_offset").cast("string"), F.lit("?")),
        F.lit(": status "),
        F.col("status"),
    )
    return observations.withColumn(
        "status", F.when(unreadable, F.raise_error(reason)).otherwise(F.col("status"))
    )


# Columns of the current-observation table kept by the upsert job.
CURRENT_COLUMNS = (
    "source",
    "byte_offset",
    "file_modified",
    "station_id",
    "year",
    "temp_tenths",
    "quality",
    "status",
)


def latest_line_versions(rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (source, byte_offset): the one from the latest file version.

    Rows of one line with the same ``file_modified`` are copies, so taking
    the greatest struct led by ``file_modified`` is deterministic. The
    aggregate has a map-side partial step: copies of a line, however many,
    collapse before the shuffle. ``carry`` names columns that are functions
    of the key (such as its storage bucket) to keep in the result.
    """
    payload = [c for c in CURRENT_COLUMNS if c not in ("source", "byte_offset")]
    key = ["source", "byte_offset", *carry]
    latest = rows.groupBy(*key).agg(F.max(F.struct(*payload)).alias("_l"))
    return latest.select(*key, *[F.col(f"_l.{c}").alias(c) for c in payload])
