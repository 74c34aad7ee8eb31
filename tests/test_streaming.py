"""Stream jobs on landed files: same result as batch, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import as_multiset, make_line
from weatherframe.operators import aggregates, ingest, policies, profiling
from weatherframe.streaming import corrections, jobs

LINES = "source string, byte_offset bigint, value string, file_modified timestamp"


def landed(spark, landing, wave, rows):
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{landing}/wave-{wave}")


def waves():
    t1, t2, t3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 1)
    first = [
        ("a", 0, make_line(station="000001", when="195001010000", temp="+0100"), t1),
        ("a", 106, make_line(station="000001", when="195001010100", temp="+0250"), t1),
        ("a", 212, make_line(station="000001", when="195001010100", temp="+0250"), t1),
        ("b", 0, make_line(station="000002", when="195101010000", temp="+9999", quality="9"), t2),
        ("b", 106, make_line(station="000002", when="195101010000", temp="X0123"), t2),
    ]
    second = [
        ("a", 0, make_line(station="000001", when="195001010000", temp="+0100"), t1),  # file a loaded twice
        ("a", 106, make_line(station="000001", when="195001010100", temp="+0250"), t1),
        ("a", 212, make_line(station="000001", when="195001010100", temp="+0250"), t1),
        ("a", 0, make_line(station="000001", when="195001010000", temp="+0260"), t3),  # corrected version
        ("c", 0, make_line(station="000003", when="195002010000", temp="+0250"), t3),
        ("c", 106, "too short", t3),
    ]
    return first, second


def run_twice(spark, scratch, job):
    first, second = waves()
    landing = f"{scratch}/landing"
    landed(spark, landing, 0, first)
    job(spark, f"{landing}/*", f"{scratch}/work", 1)
    landed(spark, landing, 1, second)
    result = job(spark, f"{landing}/*", f"{scratch}/work", 1)
    everything = spark.createDataFrame(first + second, LINES)
    return result, everything


def test_incremental_ingest_keeps_each_line_version_once(spark, scratch):
    result, everything = run_twice(spark, scratch, jobs.incremental_ingest)
    expected = ingest.ingest_observations(everything.dropDuplicates(["source", "byte_offset", "file_modified"]))
    assert as_multiset(result.collect()) == as_multiset(expected.select(*jobs.INGESTED_COLUMNS).collect())
    again = jobs.incremental_ingest(spark, f"{scratch}/landing/*", f"{scratch}/work", 1)
    assert again.count() == result.count() == 8


def test_restart_in_another_time_zone_adds_no_copies(spark, scratch):
    first, second = waves()
    landing = f"{scratch}/landing"
    landed(spark, landing, 0, first)
    jobs.incremental_ingest(spark, f"{landing}/*", f"{scratch}/work", 1)
    landed(spark, landing, 1, second)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        result = jobs.incremental_ingest(spark, f"{landing}/*", f"{scratch}/work", 1).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert result == 8


def test_yearly_mean_stream_equals_batch(spark, scratch):
    result, everything = run_twice(spark, scratch, jobs.yearly_mean)
    valid = policies.filter_valid(ingest.ingest_observations(everything), policies.STRICT)
    expected = aggregates.mean_by(valid, "year")
    got = as_multiset(result.select("year", "n", "mean_temperature").collect())
    assert got == as_multiset(expected.select("year", "n", "mean_temperature").collect())


def test_hottest_stream_ignores_arrival_order(spark, scratch):
    result, _ = run_twice(spark, scratch, jobs.hottest_by_year)
    got = {r.year: (r.max_temperature, r.station_id, r.first_landed) for r in result.collect()}
    assert got == {1950: (26.0, "000001-99999", dt.datetime(2024, 3, 1))}


def test_file_status_counts_stream_equals_batch(spark, scratch):
    result, everything = run_twice(spark, scratch, jobs.file_status_counts)
    from weatherframe.functions import fields

    expected = profiling.file_quality_report(everything.withColumn("status", fields.status()))
    assert as_multiset(result.select(*expected.columns).collect()) == as_multiset(expected.collect())


def test_distinct_readings_stream(spark, scratch):
    result, _ = run_twice(spark, scratch, jobs.distinct_readings)
    got = {(r.station_id, r.temperature): (r.first_seen, r.copies) for r in result.collect()}
    assert got == {
        ("000001-99999", 10.0): (dt.datetime(2024, 1, 1), 2),
        ("000001-99999", 25.0): (dt.datetime(2024, 1, 1), 4),
        ("000001-99999", 26.0): (dt.datetime(2024, 3, 1), 1),
        ("000003-99999", 25.0): (dt.datetime(2024, 3, 1), 1),
    }


def test_ingest_starts_after_an_interrupted_first_write(spark, scratch):
    os.makedirs(f"{scratch}/work/table/_temporary/0")
    result, everything = run_twice(spark, scratch, jobs.incremental_ingest)
    assert result.count() == everything.select("source", "byte_offset", "file_modified").distinct().count()


def test_compacted_logs_give_the_same_current_rows(spark, scratch, monkeypatch):
    from weatherframe.streaming import landing as stream_landing

    monkeypatch.setattr(stream_landing, "COMPACT_EVERY", 1)
    result, everything = run_twice(spark, scratch, jobs.yearly_mean)
    assert stream_landing.paths.partition_values(spark, f"{scratch}/work/current", "upto", complete=True)
    valid = policies.filter_valid(ingest.ingest_observations(everything), policies.STRICT)
    expected = aggregates.mean_by(valid, "year")
    got = as_multiset(result.select("year", "n", "mean_temperature").collect())
    assert got == as_multiset(expected.select("year", "n", "mean_temperature").collect())


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_are_taken_back_in_any_order(spark, scratch, monkeypatch, seed):
    from weatherframe.streaming import landing as stream_landing

    monkeypatch.setattr(stream_landing, "COMPACT_EVERY", 2)
    draw, rows = random.Random(seed), []
    for day in range(1, 5):
        for line in range(40):
            if draw.random() < 0.6:
                text = make_line(
                    station=f"00000{line % 3}",
                    when=f"19{50 + draw.randint(0, 1 + line % 4)}01010000",
                    temp=draw.choice(["+9999", "X0001", f"+0{draw.randint(100, 120)}"]),
                )
                rows.append((f"/in/b{line % 7}/f", line, text, dt.datetime(2024, 1, day)))
    draw.shuffle(rows)
    newest = {}
    for wave in range(4):
        part = rows[wave::4] + rows[:5]
        landed(spark, f"{scratch}/landing", wave, part)
        result = corrections.corrected_yearly_stats(spark, f"{scratch}/landing/*", f"{scratch}/work", 1)
        for row in part:
            newest[row[:2]] = max(newest.get(row[:2], row), row, key=lambda r: r[3])
        everything = spark.createDataFrame(list(newest.values()), LINES)
        valid = policies.filter_valid(ingest.ingest_observations(everything), policies.STRICT)
        peaks = aggregates.hottest_by(valid).select("year", F.col("temp_tenths") / 10, "station_id")
        expected = aggregates.mean_by(valid).join(peaks, "year")
        assert as_multiset(result.collect()) == as_multiset(expected.collect())


def test_a_batch_that_runs_again_counts_once(spark, scratch):
    first, second = waves()
    for batch_id, rows in enumerate((first, second, second)):
        batch_id = min(batch_id, 1)
        corrections.store_accepted(spark.createDataFrame(rows, LINES), batch_id, f"{scratch}/lines")
        stored = spark.read.schema(corrections.LINES).parquet(f"{scratch}/lines")
        changes = corrections.count_changes(stored.where(F.col("batch_id") == batch_id))
    assert as_multiset(changes.collect()) == as_multiset(
        [(1950, "000001-99999", 100, -1), (1950, "000001-99999", 260, 1), (1950, "000003-99999", 250, 1)]
    )


def test_only_files_that_came_again_have_earlier_lines_read(spark, scratch):
    def batch(*sources):
        line = make_line(when="195001010000", temp="+0100")
        return spark.createDataFrame([(s, 0, line, dt.datetime(2024, 1, 1)) for s in sources], LINES)

    path = f"{scratch}/lines"
    corrections.store_accepted(batch("/in/b1/f", "/in/b2/f"), 0, path)
    corrections.store_accepted(batch("/in/b3/f"), 1, path)
    assert corrections.folders_with_files(batch("/in/b1/new", "/in/b4/f"), 2, path) == []
    (folder,) = corrections.folders_with_files(batch("/in/b1/f", "/in/b4/f"), 2, path)
    stored = spark.read.schema(corrections.LINES).parquet(folder)
    assert folder.startswith(f"{path}/batch_id=0/") and "/in/b1/f" in {row.source for row in stored.collect()}
    # A copy of a stored file is not stored again, and so has no folder later.
    corrections.store_accepted(batch("/in/b3/f"), 2, path)
    (folder,) = corrections.folders_with_files(batch("/in/b3/f"), 3, path)
    assert folder.startswith(f"{path}/batch_id=1/")
    # Lines that were stored before files were listed are all looked through.
    os.rename(f"{path}_files", f"{path}_unused")
    assert len(corrections.folders_with_files(batch("/in/b9/f"), 3, path)) == 3


def test_a_year_is_counted_anew_only_when_its_peak_was_taken_back(spark):
    before = spark.createDataFrame([(1950, 2, 300, 200, "a"), (1951, 1, 150, 150, "a")], corrections.FIGURES)
    changes = [(1950, "b", 200, 1), (1950, "a", 100, -1), (1951, "a", 150, -1), (1951, "a", 90, 1), (1952, "c", -5, 2)]
    changes = spark.createDataFrame(changes, "year int, station_id string, temp_tenths int, n bigint")
    assert as_multiset(corrections.changed_figures(before, changes).collect()) == as_multiset(
        [(1950, 2, 400, 200, "a", False), (1951, 1, 90, 150, "a", True), (1952, 2, -10, -5, "c", False)]
    )
