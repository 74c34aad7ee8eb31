"""Results do not depend on partitioning or input order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset
from weatherframe.operators import aggregates, ingest, policies, profiling, reports


@pytest.fixture(scope="module")
def lines(spark, data_root):
    return spark.read.parquet(f"{data_root}/odd/observation_lines.parquet")


def layouts(lines):
    """The same rows as one partition, as seven, and in another order."""
    return [
        lines.coalesce(1),
        lines.repartition(7),
        lines.orderBy(F.xxhash64("value", "byte_offset").desc()).repartition(3, "source"),
    ]


OPERATORS = {
    "mean": lambda v: aggregates.mean_by(v, "year"),
    "hottest": lambda v: aggregates.hottest_by(v, "year"),
    "coldest": lambda v: aggregates.coldest_by(v, ["station_id", "year"]),
    "peaks_per_file": lambda v: aggregates.peaks_per_batch(v, "source"),
    "years_by_group": lambda v: aggregates.years_by_station_temperature(v),
    "distinct": lambda v: aggregates.distinct_readings(v),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_for_any_layout(lines, name):
    results = []
    for layout in layouts(lines):
        valid = policies.filter_valid(ingest.ingest_observations(layout), policies.STRICT)
        results.append(as_multiset(OPERATORS[name](valid).collect()))
    assert results[0] == results[1] == results[2]


def test_late_lines_same_for_any_layout(lines):
    results = []
    for layout in layouts(lines):
        timed = ingest.ingest_observations(layout)
        results.append(as_multiset(profiling.out_of_order_lines(timed, block_width=4096).collect()))
    assert results[0] == results[1] == results[2]


def test_distinct_readings_are_idempotent(lines):
    valid = policies.filter_valid(ingest.ingest_observations(lines), policies.STRICT)
    once = aggregates.distinct_readings(valid)
    twice = once.distinct()
    assert as_multiset(once.collect()) == as_multiset(twice.collect())


def test_eras_together_equal_the_whole(lines):
    readable = policies.filter_valid(ingest.ingest_observations(lines), policies.UNFILTERED)
    means = aggregates.mean_by(readable, "year").select("year", "mean_temperature")
    by_era = reports.bucket_by_era(means)
    early = by_era.where("era = 0").drop("era")
    late = by_era.where("era = 1").drop("era")
    assert as_multiset(early.union(late).collect()) == as_multiset(means.collect())
    assert early.where("year >= 1930").count() == 0 and late.where("year < 1930").count() == 0
