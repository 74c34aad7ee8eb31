"""Comparisons across stations and years against brute force on small archives."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from conftest import as_multiset, make_line
from weatherframe.operators import adjustment, aggregates, gaps, histograms, histories, ingest, neighbours, seasons

LINES = "source string, byte_offset bigint, value string, file_modified timestamp"
LANDED = dt.datetime(2024, 1, 1)


def archive(spark, values, source="/in/b1/f"):
    return spark.createDataFrame([(source, i, v, LANDED) for i, v in enumerate(values)], LINES)


def tenths(value):
    return f"{value:+05d}"


def test_adjusted_years_equal_a_least_squares_fit(spark):
    draw = random.Random(1)
    # Two sets of years without a common station; station 9 reports in a single year.
    spans = {1: range(1901, 1906), 2: range(1903, 1909), 3: range(1908, 1911), 4: range(1950, 1953), 5: [1951, 1960], 9: [1901]}
    rows = [
        (year, station, 20 * station + (year - 1900) + draw.randint(-60, 60))
        for station, years in spans.items()
        for year in years
        for _ in range(draw.randint(1, 6))
    ]
    lines = [make_line(station=f"{s:06d}", when=f"{y}01010000", temp=tenths(t)) for y, s, t in rows]
    found = {r.year: r for r in adjustment.adjusted_yearly_temperature(ingest.ingest_observations(archive(spark, lines))).collect()}

    for group in ([y for y in range(1901, 1911)], [1950, 1951, 1952, 1960]):
        own = [(y, s, t / 10) for y, s, t in rows if y in group]
        stations = sorted({s for _, s, _ in own})
        design = np.zeros((len(own) + 1, len(group) + len(stations)))
        for i, (y, s, _) in enumerate(own):
            design[i, group.index(y)] = design[i, len(group) + stations.index(s)] = 1
            design[-1, len(group) + stations.index(s)] += 1
        fit = np.linalg.lstsq(design, np.array([t for _, _, t in own] + [0.0]), rcond=None)[0]
        for i, year in enumerate(group):
            readings = [t for y, _, t in own if y == year]
            assert (found[year].n, found[year].linked_from) == (len(readings), group[0])
            assert found[year].mean_temperature == pytest.approx(np.mean(readings))
            assert found[year].adjusted_temperature == pytest.approx(fit[i], abs=1e-7)
    assert len(found) == 14


def test_no_readings_give_no_years(spark):
    nothing = ingest.ingest_observations(archive(spark, ["short"]).limit(0))
    assert adjustment.adjusted_yearly_temperature(nothing).count() == 0
    assert adjustment.station_turnover(nothing).count() == 0
    assert seasons.station_level_shifts(aggregates.mean_by_station_month(nothing)).count() == 0


def cuts(values, low=0):
    """First positions of the parts, by trying every cut."""
    spread = np.std(values)
    if len(values) < 2 or spread < 1e-9:
        return [low]
    scaled = (np.array(values) - np.mean(values)) / spread
    gains = [k * np.mean(scaled[:k]) ** 2 + (len(values) - k) * np.mean(scaled[k:]) ** 2 for k in range(1, len(values))]
    if max(gains) <= 12.3:
        return [low]
    k = 1 + next(i for i, gain in enumerate(gains) if gain >= max(gains) * (1 - 1e-9))
    return cuts(values[:k], low) + cuts(values[k:], low + k)


@pytest.mark.parametrize("seed", range(5))
def test_parts_of_a_series_equal_trying_every_cut(seed):
    draw = np.random.default_rng(seed)
    values = np.concatenate([draw.normal(level, 1, draw.integers(1, 60)) for level in (0, 2, 2, -1, 5)])
    parts = seasons.segments(values)
    assert [low for low, _ in parts] == cuts(values.tolist())
    assert [high for _, high in parts] == [low for low, _ in parts[1:]] + [len(values)]
    assert seasons.segments(np.zeros(50)) == [(0, 50)]


def test_a_moved_station_is_cut_at_the_move(spark):
    rows = [("a", year, month, 10.0 + month + (2 if (year, month) >= (1995, 4) else 0)) for year in range(1990, 2000) for month in range(1, 13)]
    rows += [("b", 2000, 1, 5.0)]
    months = spark.createDataFrame(rows, "station_id string, year int, month int, mean_temperature double")
    found = sorted(map(tuple, seasons.station_level_shifts(months).collect()))
    assert [row[:4] for row in found] == [
        ("a", dt.date(1990, 1, 1), dt.date(1995, 3, 1), 63),
        ("a", dt.date(1995, 4, 1), dt.date(1999, 12, 1), 57),
        ("b", dt.date(2000, 1, 1), dt.date(2000, 1, 1), 1),
    ]
    assert found[0][4] is None and found[2][4] is None and found[1][4] == pytest.approx(2, abs=0.1)


def test_gaps_are_filled_across_months_and_files(spark):
    lines = [
        make_line(when="195001010000", temp="+0100"),
        make_line(when="195001010000", temp="+0200"),
        make_line(when="195001010000", temp="+0200"),
        make_line(when="195001310000", temp="+9999"),
        make_line(when="195003020000", temp="-0050"),
        make_line(when="195003020000", temp="+9999"),
        make_line(when="194901010000", temp="+9999"),
        make_line(when="195101010000", temp="+9999"),
        make_line(station="000002", when="195001010000", temp="+9999"),
    ]
    found = {r.byte_offset: r for r in gaps.fill_missing(ingest.ingest_observations(archive(spark, lines))).collect()}
    assert found[3].temperature == pytest.approx(15 - 20 * 30 / 60)
    assert (found[3].before_at, found[3].after_at) == (dt.datetime(1950, 1, 1), dt.datetime(1950, 3, 2))
    assert found[5].temperature == -5
    assert [found[i].temperature for i in (6, 7, 8)] == [None] * 3
    assert (found[6].before_at, found[6].after_at) == (None, dt.datetime(1950, 1, 1))


def test_neighbours_across_the_date_line_and_at_a_pole(spark):
    places = {1: (60_000, 179_900), 2: (60_000, -179_900), 3: (89_900, 0), 4: (89_900, -180_000), 5: (0, 0), 6: (0, 4_497), 7: (0, 8_994)}
    sites = [(str(i), lat, lon) for i, (lat, lon) in places.items()] + [("1", 60_000, -179_000)]
    found = neighbours.near_sites(spark.createDataFrame(sites, "station_id string, latitude int, longitude int"))
    pairs = sorted((r.station_id, r.other.station_id) for r in found.collect())
    # A degree on the equator is 111.195 km long.
    assert pairs == sorted([("1", "2"), ("2", "1"), ("2", "1"), ("1", "2"), ("3", "4"), ("4", "3")])
    wider = neighbours.near_sites(spark.createDataFrame(sites, "station_id string, latitude int, longitude int"), 501)
    assert {("5", "6"), ("6", "7")} <= {(r.station_id, r.other.station_id) for r in wider.collect()}


def test_neighbours_equal_comparing_all_sites_of_a_day(spark):
    draw = random.Random(7)
    centres = [(draw.randint(-86_000, 86_000), draw.randint(-175_000, 175_000)) for _ in range(60)]
    rows = [
        (str(i % 290), lat + draw.randint(-4_000, 4_000), lon + draw.randint(-5_000, 5_000), i % 2)
        for i, (lat, lon) in enumerate(centres * 5)
    ]

    def km(a, b):
        (lat, lon), (la, lo) = ([math.radians(x / 1000) for x in row[1:3]] for row in (a, b))
        part = math.sin((la - lat) / 2) ** 2 + math.cos(lat) * math.cos(la) * math.sin((lo - lon) / 2) ** 2
        return 2 * neighbours.EARTH_KM * math.asin(math.sqrt(part))

    days = spark.createDataFrame(rows, "station_id string, latitude int, longitude int, day int")
    found = neighbours.near_sites(days, same=("day",), how="left").collect()
    expected = []
    for row in rows:
        near = [other for other in rows if row[0] != other[0] and row[3] == other[3] and km(row, other) <= 500]
        expected += [(row, other) for other in near or [None]]
    assert sum(other is None for _, other in expected) > 5 and len(expected) > 400
    assert as_multiset((tuple(r)[:4], r.other) for r in found) == as_multiset(expected)


def test_summaries_of_later_batches_are_added_once(spark, scratch):
    first = archive(spark, [make_line(temp=tenths(t)) for t in range(100)], "/in/b1/f")
    later = archive(spark, [make_line(when="196001010000", temp=tenths(t)) for t in range(300, 500)], "/in/b2/f")
    path = f"{scratch}/histograms"
    histograms.add_summaries(ingest.ingest_observations(first), path)
    for lines in (later, first.union(later)):
        stored = histograms.add_summaries(ingest.ingest_observations(lines), path)
    assert stored.count() == 2
    expected = [(None, 300, 7.4, 34.9, 42.4), (1950, 100, 2.4, 4.9, 7.4), (1960, 200, 34.9, 39.9, 44.9)]
    assert as_multiset(histograms.quartiles_by_decade(stored).collect()) == as_multiset(expected)


def at_place(text, latitude, longitude):
    return text[:28] + latitude + longitude + text[41:]


def test_a_station_that_returns_has_a_new_stay(spark):
    stays = [("194912310000", "+10000"), ("195001010000", "+10000"), ("195003010000", "+20000"), ("195007010000", "+20000"), ("195101010000", "+10000"), ("195102010000", "+99999")]
    lines = [at_place(make_line(when=when, temp="X0001"), latitude, "-001000") for when, latitude in stays * 2]
    found = sorted((r.first_observed, r.last_observed, r.latitude) for r in histories.station_history(archive(spark, lines)).collect())
    assert found == [
        (dt.datetime(1949, 12, 31), dt.datetime(1950, 1, 1), 10_000),
        (dt.datetime(1950, 3, 1), dt.datetime(1950, 7, 1), 20_000),
        (dt.datetime(1951, 1, 1), dt.datetime(1951, 1, 1), 10_000),
    ]


def test_a_year_whose_only_reading_is_taken_back_is_revised_to_nothing(spark):
    rows = [
        ("f", 0, make_line(when="195001010000", temp="+0100"), dt.datetime(2024, 1, 31, 23)),
        ("f", 0, make_line(when="195101010000", temp="+0200"), dt.datetime(2024, 3, 1)),
        ("f", 0, make_line(when="195101010000", temp="+0200"), dt.datetime(2024, 4, 1)),
    ]
    found = histories.yearly_mean_revisions(ingest.ingest_observations(spark.createDataFrame(rows, LINES))).collect()
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert sorted(map(tuple, found)) == [(january, 1950, 1, 10.0, None), (march, 1950, 0, None, 10.0), (march, 1951, 1, 20.0, None)]


def test_a_trend_ignores_seasons_and_an_outlier(spark):
    rows = [("a", y, m, 10.0 * m + 0.1 * (y - 1950) + (50 if (y, m) == (1955, 3) else 0)) for y in range(1950, 1970) for m in (1, 3, 7) if y % 3 or m > 1]
    months = spark.createDataFrame(rows + [("b", 1950, 1, 1.0)], "station_id string, year int, month int, mean_temperature double")
    (row,) = seasons.station_temperature_trend(months).collect()
    assert row.trend == pytest.approx(1.0) and (row.first_year, row.last_year) == (1950, 1969)
