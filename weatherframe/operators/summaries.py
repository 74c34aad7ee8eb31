"""Mergeable yearly summaries: (sum of tenths, count) per batch and year.

Earlier runs left per-batch partial sums whose raw lines are gone. These
operators clean that table and merge it with summaries of new raw lines.
Means are always recomputed from the summed totals, never averaged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.operators import aggregates
from weatherframe.operators.policies import STRICT

PARTIAL_KEY = ("source", "policy", "year")


def clean_policy(policy: str | Column = "policy") -> Column:
    """A policy label without surrounding white space, in lower case."""
    p = F.col(policy) if isinstance(policy, str) else policy
    return F.lower(F.regexp_replace(p, r"^\s+|\s+$", ""))


def current_partials(partials: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One current row per (source, policy, year) of a partial-summary table.

    Rows from incomplete writes (null sum or count) are ignored, policy
    labels are normalized, and the row written last wins. Identical
    repeats are one row; the winner is chosen by the whole row, so the
    result does not depend on which copy a task saw first. ``carry`` names
    columns that are functions of the key (such as its storage bucket).
    """
    cleaned = partials.where(
        F.col("sum_tenths").isNotNull() & F.col("n").isNotNull()
    ).withColumn("policy", clean_policy())
    latest = cleaned.groupBy(*PARTIAL_KEY, *carry).agg(
        F.max(F.struct("written_at", "sum_tenths", "n")).alias("_last")
    )
    return latest.select(
        *PARTIAL_KEY,
        *carry,
        F.col("_last.sum_tenths").alias("sum_tenths"),
        F.col("_last.n").alias("n"),
        F.col("_last.written_at").alias("written_at"),
    )


def means_from_partials(current: DataFrame) -> DataFrame:
    """Yearly means per policy from current partial rows alone."""
    totals = current.groupBy("policy", "year").agg(
        F.sum("sum_tenths").alias("sum_tenths"), F.sum("n").alias("n")
    )
    return totals.withColumn("mean_temperature", aggregates.mean_of_sums())


def batch_summaries(observations: DataFrame, batch: str = "source") -> DataFrame:
    """Per (batch, year): sum of tenths and reading count of the given rows."""
    return aggregates.sums_by(observations, [batch, "year"])


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Yearly totals and means over any number of (source, year) summary tables."""
    parts = [s.select("source", "year", "sum_tenths", "n") for s in summaries]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    totals = union.groupBy("year").agg(
        F.sum("sum_tenths").alias("sum_tenths"), F.sum("n").alias("n")
    )
    return totals.withColumn("mean_temperature", aggregates.mean_of_sums())


def stored_summaries(current: DataFrame, policy: str = STRICT) -> DataFrame:
    """The current partial rows of one policy as a (source, year) summary."""
    return current.where(F.col("policy") == policy).select("source", "year", "sum_tenths", "n")
