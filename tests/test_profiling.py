"""Archive profiles against brute-force versions on built rows."""

from __future__ import annotations

import datetime as dt
import random

from weatherframe.operators import profiling

TIMED = "source string, byte_offset bigint, file_modified timestamp, observed_at timestamp_ntz"


def brute_force_late_lines(rows):
    """Quadratic brute force: compare each line with every earlier line of its version."""
    lines = {(s, o, m): t for s, o, m, t in rows if t is not None}
    out = set()
    for (s, o, m), t in lines.items():
        earlier = [u for (s2, o2, m2), u in lines.items() if s2 == s and m2 == m and o2 < o]
        if earlier and t < max(earlier):
            out.add((s, m, o, t, max(earlier)))
    return out


def test_late_lines_match_brute_force_with_tiny_blocks(spark):
    rng = random.Random(7)
    base = dt.datetime(1950, 1, 1)
    versions = [("a", dt.datetime(2024, 1, 1)), ("a", dt.datetime(2024, 2, 1)), ("b", dt.datetime(2024, 1, 1))]
    rows = []
    for source, modified in versions:
        for i in range(60):
            hours = i if rng.random() > 0.2 else rng.randint(0, 60)
            observed = None if rng.random() < 0.05 else base + dt.timedelta(hours=hours)
            rows.append((source, i * 100, modified, observed))
    rows += rows[:15]  # copies of lines, as from a file loaded twice
    df = spark.createDataFrame(rows, TIMED)
    expected = brute_force_late_lines(rows)
    for width in (1, 250, 1000, 1 << 26):
        got = {tuple(r) for r in profiling.out_of_order_lines(df, block_width=width).collect()}
        assert got == expected
    assert expected


def test_duplicate_lines_count_copies_files_and_versions(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [
        ("a", 0, "same\r", t1),
        ("a", 0, "same\r", t1),
        ("a", 9, "same\r", t2),
        ("b", 0, "same\r", t1),
        ("b", 0, "same", t1),
        ("c", 0, "", t1),
        ("d", 0, "", t1),
        ("e", 0, "once", t1),
    ]
    df = spark.createDataFrame(rows, "source string, byte_offset bigint, value string, file_modified timestamp")
    got = {(r.value, r.copies, r.files, r.versions) for r in profiling.duplicate_lines(df).collect()}
    assert got == {("same\r", 4, 2, 3), ("", 2, 2, 2)}


def test_backfilled_years(spark):
    rows = [
        ("s", 1950, dt.datetime(2024, 3, 1)),
        ("s", 1951, dt.datetime(2024, 1, 1)),
        ("s", 1952, dt.datetime(2024, 2, 1)),
        ("t", 1950, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, "station_id string, year int, file_modified timestamp")
    got = {(r.station_id, r.year): r.backfilled for r in profiling.backfilled_years(df).collect()}
    assert got == {("s", 1950): True, ("s", 1951): False, ("s", 1952): False, ("t", 1950): False}
