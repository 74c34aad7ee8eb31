"""Validity policies and the filters that find problem readings.

Three policies decide which parsed rows count as readings:

``unfiltered``
    Every row with a readable year and temperature, whatever its status, so
    the ``+9999`` sentinel counts as 999.9 degrees and unsigned temperatures
    such as ``00022`` count. The yearly-mean and station reports use it.
``quality``
    Valid rows plus sentinel rows with an accepted quality code: what the
    Avro exports kept.
``strict``
    Status ``valid`` only: readable, not the sentinel, accepted code.

Every filter is a ``where`` on parsed columns; Catalyst places it right
after the parse and before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.functions import fields

UNFILTERED = "unfiltered"
QUALITY = "quality"
STRICT = "strict"
POLICIES = (UNFILTERED, QUALITY, STRICT)


def policy_condition(policy: str = STRICT) -> Column:
    """The row condition of a validity policy over parsed columns."""
    if policy == UNFILTERED:
        return F.col("year").isNotNull() & F.col("temp_tenths").isNotNull()
    if policy == QUALITY:
        # Valid lines always carry an accepted code, so this is "valid, or
        # missing with an accepted code", referring to the status only once.
        return F.col("status").isin(fields.VALID, fields.MISSING) & F.col("quality").isin(
            *fields.ACCEPTED_QUALITY_CODES
        )
    if policy == STRICT:
        return F.col("status") == fields.VALID
    raise ValueError(f"unknown validity policy {policy!r}; expected one of {POLICIES}")


def filter_valid(observations: DataFrame, policy: str = STRICT) -> DataFrame:
    """Keep the rows a validity policy accepts."""
    return observations.where(policy_condition(policy))


def filter_quality(
    observations: DataFrame, codes: tuple[str, ...] = fields.ACCEPTED_QUALITY_CODES
) -> DataFrame:
    """Keep rows whose quality code is exactly one of ``codes``."""
    return observations.where(F.col("quality").isin(*codes))


def find_malformed(observations: DataFrame) -> DataFrame:
    """Rows with a bad temperature sign, bad temperature digits or bad year."""
    return observations.where(F.col("status") == fields.MALFORMED)


def find_missing(observations: DataFrame) -> DataFrame:
    """Readable rows that carry the ``+9999`` missing sentinel."""
    return observations.where(F.col("status") == fields.MISSING)


def project_readings(observations: DataFrame, policy: str = UNFILTERED) -> DataFrame:
    """(station, temperature, year) of every reading a policy keeps.

    Identical readings stay separate rows; this is the input of the
    station report.
    """
    return filter_valid(observations, policy).select(
        "station_id", fields.tenths_to_degrees("temp_tenths").alias("temperature"), "year"
    )
