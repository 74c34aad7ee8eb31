"""Merges and upserts: idempotent, order independent, equal to one-shot results."""

from __future__ import annotations

import datetime as dt

from conftest import as_multiset, make_line
from weatherframe.operators import aggregates, ingest, policies, summaries
from weatherframe.plans import observations
from weatherframe.plans import summaries as summary_jobs

LINES = "source string, byte_offset bigint, value string, file_modified timestamp"
T1 = dt.datetime(2024, 1, 1)
T2 = dt.datetime(2024, 2, 1)


def versions(spark):
    old = [
        ("f", 0, make_line(temp="+0010"), T1),
        ("f", 106, make_line(temp="+0020"), T1),
        ("f", 212, make_line(temp="+0030"), T1),
    ]
    new = [("f", 0, make_line(temp="+0011"), T2), ("f", 106, make_line(temp="+0020"), T2)]
    return spark.createDataFrame(old, LINES), spark.createDataFrame(new, LINES)


def test_upsert_replaces_older_versions_and_is_idempotent(spark, scratch):
    old, new = versions(spark)
    table = f"{scratch}/current"
    observations.upsert_lines(old, table)
    first = observations.upsert_lines(new, table).collect()
    again = observations.upsert_lines(new, table).collect()
    assert as_multiset(first) == as_multiset(again)
    by_offset = {r.byte_offset: (r.file_modified, r.temp_tenths) for r in first}
    assert by_offset == {0: (T2, 11), 106: (T2, 20), 212: (T1, 30)}


def test_upsert_order_of_versions_does_not_matter(spark, scratch):
    old, new = versions(spark)
    observations.upsert_lines(new, f"{scratch}/a")
    a = observations.upsert_lines(old.union(old), f"{scratch}/a")
    assert a.count() == 3
    b = observations.upsert_lines(old.union(new), f"{scratch}/b")
    assert as_multiset(a.collect()) == as_multiset(b.collect())


def test_partial_upsert_keeps_last_written_and_cleans_labels(spark, scratch):
    schema = "source string, policy string, year int, sum_tenths bigint, n bigint, written_at timestamp"
    rows = [
        ("b1", " STRICT", 1950, 10, 2, T1),
        ("b1", "strict\t", 1950, 30, 3, T2),
        ("b1", "strict", 1950, 30, 3, T2),
        ("b1", "unfiltered", 1950, None, None, T2),
        ("b2", "quality", 1950, 0, 0, T1),
    ]
    table = f"{scratch}/partials"
    current = summary_jobs.upsert_partials(spark.createDataFrame(rows, schema), table).collect()
    again = summary_jobs.upsert_partials(spark.createDataFrame(rows, schema), table)
    got = sorted((r.source, r.policy, r.sum_tenths, r.n) for r in current)
    assert got == [("b1", "strict", 30, 3), ("b2", "quality", 0, 0)]
    assert as_multiset(current) == as_multiset(again.collect())
    means = {r.policy: r.mean_temperature for r in summaries.means_from_partials(again).collect()}
    assert means == {"strict": 1.0, "quality": None}


def test_merging_any_split_into_batches_equals_one_pass(spark, data_root):
    lines = spark.read.parquet(f"{data_root}/sf0.001/observation_lines.parquet")
    valid = policies.filter_valid(ingest.ingest_observations(lines), policies.STRICT)
    direct = aggregates.mean_by(valid, "year").select("year", "mean_temperature")
    for batches in (1, 3, 11):
        split = valid.withColumn("batch", (valid.byte_offset % batches).cast("string"))
        parts = summaries.batch_summaries(split, "batch").withColumnRenamed("batch", "source")
        merged = summaries.merge_summaries(parts).select("year", "mean_temperature")
        assert as_multiset(merged.collect()) == as_multiset(direct.collect())


def test_unequal_batches_are_weighted_by_count(spark):
    schema = "source string, year int, sum_tenths bigint, n bigint"
    a = spark.createDataFrame([("a", 1950, 10, 1)], schema)
    b = spark.createDataFrame([("b", 1950, 110, 3)], schema)
    assert summaries.merge_summaries(a, b).first().mean_temperature == 3.0


def test_quarantine_split_puts_every_line_in_one_table(spark, scratch, data_root):
    lines = spark.read.parquet(f"{data_root}/odd/observation_lines.parquet")
    typed_path, quarantine_path = observations.quarantine_archive(lines, f"{scratch}/split")
    typed = observations.read_typed_observations(spark, typed_path)
    quarantined = observations.read_quarantine(spark, quarantine_path)
    assert typed.count() + quarantined.count() == lines.count()
    assert {r.status for r in quarantined.select("status").distinct().collect()} == {"short", "malformed"}
    assert typed.where("status IN ('short', 'malformed')").count() == 0
    assert quarantined.where("value IS NULL").count() == 0
