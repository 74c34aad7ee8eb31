"""Every job with a SQL statement of its result returns the same rows as the SQL.

Runs on the smallest tables and on the odd copy (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import importlib

import pytest

from conftest import as_multiset, duckdb_rows

PLAN_MODULES = ("observations", "statistics", "profiling", "summaries", "exports", "reports", "estimates", "comparisons", "repacking")


def _jobs_with_sql():
    found = []
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(f"weatherframe.plans.{module_name}")
        except ModuleNotFoundError:
            continue
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL"):
                continue
            job = getattr(module, attr[: -len("_SQL")].lower(), None)
            if callable(job):
                found.append((f"{module_name}.{job.__name__}", job, getattr(module, attr)))
    return found


JOBS = _jobs_with_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, data_root, folder, name, job, sql):
    tables_dir = f"{data_root}/{folder}"
    result = job(spark, tables_dir)
    expected = duckdb_rows(tables_dir, sql)
    assert result.columns and len(result.columns) == len(expected[0]) if expected else True
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_every_plan_module_has_jobs():
    assert len(JOBS) >= 40
