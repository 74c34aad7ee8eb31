"""Approximate and robust statistics against exact, brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np

from weatherframe.operators import estimates
from weatherframe.plans import estimates as estimate_jobs
from weatherframe.plans import statistics


def test_approx_distinct_within_bounds_and_exact_when_small(spark):
    rng = random.Random(3)
    rows = []
    for year, distinct in ((1901, 5), (1902, 99), (1903, 3000)):
        for i in range(distinct):
            for _ in range(rng.randint(1, 3)):
                rows.append((year, f"s{i % 400:03d}", i // 400))
    df = spark.createDataFrame(rows, "year int, station_id string, temp_tenths int")
    got = {r.year: (r.estimate, r.rows) for r in estimates.approx_distinct_by(
        df, "year", ["station_id", "temp_tenths"], "estimate", count_rows="rows").collect()}
    counts = {}
    for y, s, t in rows:
        counts.setdefault(y, set()).add((s, t))
    for year, pairs in counts.items():
        estimate, total = got[year]
        assert total == sum(1 for r in rows if r[0] == year)
        if len(pairs) < 100:
            assert estimate == len(pairs)
        assert abs(estimate - len(pairs)) <= 0.05 * len(pairs)


def test_approx_station_counts_on_the_archive(spark, data_root):
    tables = f"{data_root}/sf0.01"
    approx = {r.year: r.stations for r in estimate_jobs.approx_station_count_by_year(spark, tables).collect()}
    exact = {r.year: r.stations for r in statistics.yearly_stats(spark, tables).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert approx[year] == n if n < 100 else abs(approx[year] - n) <= 0.05 * n


def test_quartile_ranks_are_within_one_percent(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = {r.year: r for r in estimate_jobs.approx_temperature_quantiles_by_year(spark, tables).collect()}
    valid = statistics.valid_observations(spark, tables).select("year", "temp_tenths").collect()
    by_year = {}
    for r in valid:
        by_year.setdefault(r.year, []).append(r.temp_tenths)
    for year, values in by_year.items():
        values.sort()
        n = len(values)
        row = got[year]
        assert row.n == n
        assert row.p25 <= row.p50 <= row.p75
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            tenths = round(value * 10)
            ranks = [i + 1 for i, v in enumerate(values) if v == tenths]
            target = math.ceil(q * n)
            assert ranks and min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1e-9


def clip_brute_force(values, sigmas=3.0):
    kept = list(values)
    rounds = 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((v - m) ** 2 for v in kept) / len(kept))
        remaining = [v for v in kept if abs(v - m) <= sigmas * s]
        if len(remaining) == len(kept):
            return m, len(kept), rounds
        kept = remaining
        rounds += 1


def test_clipped_means_match_brute_force(spark):
    rng = np.random.default_rng(11)
    rows, groups = [], {}
    for g in range(12):
        values = list(rng.normal(150, 40, size=int(rng.integers(1, 300))).round().astype(int))
        values += [int(v) for v in rng.choice([-900, 800, 2000], size=int(rng.integers(0, 6)))]
        groups[(f"s{g}", 1950 + g % 3)] = values
        rows += [(f"s{g}", 1950 + g % 3, int(v)) for v in values]
    rows.append(("same", 1950, 5))
    rows.append(("same", 1950, 5))
    groups[("same", 1950)] = [5, 5]
    df = spark.createDataFrame(rows, "station_id string, year int, temp_tenths int")
    got = {(r.station_id, r.year): r for r in estimates.clipped_means(df, ["station_id", "year"]).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        mean, kept, rounds = clip_brute_force(values)
        assert math.isclose(got[key].clipped_mean, mean / 10, rel_tol=1e-9, abs_tol=1e-9)
        assert got[key].kept == kept
        assert got[key].rounds == rounds


def test_values_on_the_clipping_limit_stay(spark):
    df = spark.createDataFrame([("s", 1950, -300)] * 9 + [("s", 1950, -298)], "station_id string, year int, temp_tenths int")
    row = estimates.clipped_means(df, ["station_id", "year"]).first()
    assert (row.kept, row.rounds) == (10, 0)


def test_anomaly_flags_catch_an_implausible_reading(spark):
    import datetime as dt

    from weatherframe.plans.estimates import flag_anomalies

    base = dt.datetime(1950, 7, 1)
    rows = [("f", i, dt.datetime(2024, 1, 1), "s", 1950, base + dt.timedelta(hours=i), 200 + (i % 7) - 3) for i in range(60)]
    rows.append(("f", 999, dt.datetime(2024, 1, 1), "s", 1950, base, -400))  # made-up outlier for the test
    df = spark.createDataFrame(
        rows, "source string, byte_offset bigint, file_modified timestamp, station_id string, year int, observed_at timestamp_ntz, temp_tenths int"
    )
    flagged = {r.byte_offset for r in flag_anomalies(df).where("anomalous").collect()}
    assert flagged == {999}
    assert flag_anomalies(df).count() == len(rows)
