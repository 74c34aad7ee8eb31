"""Shared fixtures: one local Spark session and the test tables folder."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLE_NAMES = ("observation_lines", "year_partials", "record_exports", "peak_exports")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("weatherframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="weatherframe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch():
    """A fresh folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="weatherframe-test-")


def duckdb_rows(tables_dir: str, sql: str) -> list[tuple]:
    """Rows of a SQL statement over the stored tables, registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{tables_dir}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    return con.execute(sql).fetchall()


def normalize(value):
    """A comparable form of a value: floats rounded, zones dropped, lists as tuples."""
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    return value


def as_multiset(rows) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in row) for row in rows), key=repr)


def make_line(
    station: str = "011990",
    wban: str = "99999",
    when: str = "195005150700",
    temp: str = "+0022",
    quality: str = "1",
    length: int = 105,
) -> str:
    """A fixed-width observation line built field by field, cut to ``length``."""
    line = "0067" + station + wban + when + "9" * 60 + temp + quality
    line = line + "+99999999999" * 4
    return line[:length]
