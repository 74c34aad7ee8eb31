"""Frost spells, reconciled exports and replaced peak exports on built rows."""

from __future__ import annotations

import datetime as dt

from weatherframe.operators import aggregates, exports
from weatherframe.plans.exports import update_peak_export

RECORDS = "stationId string, temperature float, year string"
PEAKS = "year string, temperature float, station_id string"


def test_frost_spells_end_at_gaps_and_thaws_but_not_at_new_year(spark):
    rows = [
        ("a", dt.datetime(1950, 12, 31, 6), -5),
        ("a", dt.datetime(1950, 12, 31, 6), -5),
        ("a", dt.datetime(1951, 1, 1, 6), 20),
        ("a", dt.datetime(1951, 1, 1, 9), -31),
        ("a", dt.datetime(1951, 1, 2, 6), 0),
        ("a", dt.datetime(1951, 1, 3, 6), -1),
        ("a", dt.datetime(1951, 1, 5, 6), -2),
        ("b", dt.datetime(1951, 1, 4, 6), -7),
        ("b", None, -99),
    ]
    observations = spark.createDataFrame(rows, "station_id string, observed_at timestamp_ntz, temp_tenths int")
    found = {tuple(row) for row in aggregates.frost_spells(observations).collect()}
    day = dt.date
    assert found == {
        ("a", day(1950, 12, 31), day(1951, 1, 1), 2, -3.1),
        ("a", day(1951, 1, 3), day(1951, 1, 3), 1, -0.1),
        ("a", day(1951, 1, 5), day(1951, 1, 5), 1, -0.2),
        ("b", day(1951, 1, 4), day(1951, 1, 4), 1, -0.7),
    }


def test_exports_are_reconciled_with_the_archive(spark):
    exported = spark.createDataFrame(
        [("a", -0.0, "1950"), ("a", 999.9, "1950"), ("a", 999.9, "1950"), ("c", 1.5, "1951")], RECORDS
    )
    archived = spark.createDataFrame([("a", 0.0, "1950"), ("a", 0.0, "1950"), ("b", 2.0, "1950")], RECORDS)
    compared = exports.compare_records(exported, archived)
    found = {tuple(row) for row in exports.agreement_by_station_year(compared).collect()}
    assert found == {("a", "1950", 2, 1, 1), ("b", "1950", 0, 1, 0), ("c", "1951", 1, 0, 0)}
    absent = exports.not_archived(exported, compared).select("stationId").collect()
    assert sorted(row.stationId for row in absent) == ["a", "a", "c"]


def test_a_peak_export_is_replaced_and_keeps_higher_old_peaks(spark, tmp_path):
    path = str(tmp_path / "peaks")
    update_peak_export(spark.createDataFrame([("1950", 30.5, "a"), ("1951", 10.0, "b")], PEAKS), path)
    new = spark.createDataFrame([("1950", 20.0, "c"), ("1951", 12.5, "c"), ("1952", 1.0, "c")], PEAKS)
    stored = {tuple(row) for row in update_peak_export(new, path).collect()}
    assert stored == {("1950", 30.5, "a"), ("1951", 12.5, "c"), ("1952", 1.0, "c")}
