"""Physical plans: map-side partial aggregation, pushdown, no Python on hot paths."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from conftest import make_line

from weatherframe.plans import comparisons, exports, observations, profiling, statistics
from weatherframe.sources import bucketed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.001"


def test_yearly_mean_has_partial_aggregate_and_narrow_scan(spark, tables):
    plan = plan_text(statistics.mean_by_year(spark, tables))
    assert "partial_sum" in plan and "partial_count" in plan
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "ReadSchema: struct<value:string>" in plan
    assert "Python" not in plan


def test_peak_with_station_reduces_with_hash_aggregate_first(spark, tables):
    plan = plan_text(statistics.coldest_by_year(spark, tables))
    first_sort = plan.rfind("SortAggregate")
    first_hash = plan.rfind("HashAggregate")
    assert first_hash > first_sort > 0, "the hash pre-aggregation must run before the struct minimum"


@pytest.mark.parametrize(
    "job",
    [
        statistics.hottest_by_station_year,
        statistics.yearly_stats,
        statistics.mean_by_year_distinct_lines,
        profiling.duplicate_lines,
        profiling.out_of_order_lines,
        profiling.file_quality_report,
        exports.dedupe_record_exports,
    ],
)
def test_batch_jobs_stay_in_the_jvm(spark, tables, job):
    plan = plan_text(job(spark, tables))
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_distinct_lines_are_told_apart_without_shuffling_texts(spark, tables):
    plan = plan_text(statistics.mean_by_year_distinct_lines(spark, tables))
    assert "hashpartitioning(year" in plan and "hashpartitioning(value" not in plan


@pytest.mark.parametrize("job", [profiling.duplicate_lines, profiling.file_corrections])
def test_only_texts_that_may_count_are_shuffled(spark, tables, job):
    plan = plan_text(job(spark, tables))
    # The innermost step comes last: texts meet the short list before their first exchange.
    assert plan.rindex("LeftSemi") > plan.rindex("hashpartitioning(")


def test_days_are_compared_with_neighbours_without_shuffling_pairs(spark, tables):
    plan = plan_text(comparisons.compare_with_neighbours(spark, tables))
    # The innermost step comes last: once days have met their neighbours, nothing is shuffled.
    assert "Exchange" not in plan[: plan.rindex("Join")]


def test_station_report_lines_never_collect_readings(spark, tables):
    from weatherframe.operators import reports as report_ops
    from weatherframe.plans.statistics import valid_observations

    readings = valid_observations(spark, tables, "unfiltered").select("station_id", "temp_tenths", "year")
    plan = plan_text(report_ops.station_report_lines(report_ops.report_counts(readings)))
    assert "collect_list" not in plan
    assert "rangepartitioning" in plan.lower()


def _all_jobs():
    from test_queries_match_sql import JOBS

    from weatherframe.plans import estimates

    without_sql = [
        estimates.approx_distinct_readings_by_year,
        estimates.approx_station_count_by_year,
        estimates.approx_temperature_quantiles_by_year,
        estimates.clipped_mean_by_station_year,
        estimates.flag_anomalous_readings,
    ]
    return [(name, job) for name, job, _ in JOBS] + [(f"estimates.{j.__name__}", j) for j in without_sql]


@pytest.mark.parametrize("name,job", _all_jobs(), ids=[n for n, _ in _all_jobs()])
def test_no_job_runs_python_on_executors(spark, tables, name, job):
    plan = plan_text(job(spark, tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan, f"{name} runs {node}"


def test_upsert_starts_after_an_interrupted_first_write(spark, scratch):
    os.makedirs(f"{scratch}/table/_temporary/0")
    lines = spark.createDataFrame(
        [("f", 0, make_line(), dt.datetime(2024, 1, 1))],
        "source string, byte_offset bigint, value string, file_modified timestamp",
    )
    for _ in range(2):
        assert observations.upsert_lines(lines, f"{scratch}/table").count() == 1


def test_merge_that_died_leaves_the_table_and_the_next_one_repairs_it(spark, scratch):
    columns = "source string, byte_offset bigint, value string, file_modified timestamp"
    old = spark.createDataFrame([(f"/b{i}/f", 0, make_line(temp="+0001"), dt.datetime(2024, 1, 1)) for i in range(9)], columns)
    new = spark.createDataFrame([("/b1/f", 0, make_line(temp="+0002"), dt.datetime(2024, 1, 2))], columns)
    table = f"{scratch}/table"
    observations.upsert_lines(old, table)
    # As a driver leaves it that dies while it writes: files, but no mark of success.
    new.write.parquet(f"{table}/merge=2/bucket=0")
    found = observations.upsert_lines(new, table)
    assert sorted(r.temp_tenths for r in found.collect()) == [1] * 8 + [2]
    assert len(bucketed.current_folders(spark, table)) > 1


def test_station_report_parses_the_archive_once(spark, tables, scratch, monkeypatch):
    from weatherframe import session
    from weatherframe.plans import reports
    from weatherframe.sources import text

    written = []
    monkeypatch.setattr(session, "materialize", lambda df, name, store=session.materialize: written.append(df) or store(df, name))
    monkeypatch.setattr(text, "write_lines", lambda df, path, store=text.write_lines: written.append(df) or store(df, path))
    reports.station_temperature_report(spark, tables)
    assert ["observation_lines" in str(df.inputFiles()) for df in written] == [True, False]
    assert plan_text(written[0]).count("FileScan") == 1
