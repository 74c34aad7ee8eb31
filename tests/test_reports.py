"""Written reports: bytes, separators and order across several part files."""

from __future__ import annotations

import glob
import os

from conftest import make_line
from weatherframe.operators import ingest, policies
from weatherframe.plans import reports

# Readings of a small sample: (station, wban, year, tenths), all quality 1.
SAMPLE = [
    ("011990", "99999", "1950", "+0000"),
    ("011990", "99999", "2018", "+0300"),
    ("011990", "99999", "2018", "+0022"),
    ("011990", "99999", "1950", "+0022"),
    ("011990", "99999", "1950", "-0011"),
    ("012650", "99999", "1949", "+0111"),
    ("012650", "99999", "1949", "+0078"),
    ("029070", "99999", "1901", "-0078"),
    ("029070", "99999", "1901", "-0072"),
    ("029070", "99999", "1901", "+9999"),
]


def sample_lines(spark, partitions):
    rows = [
        (make_line(station=s, wban=w, when=y + "05150700", temp=t),) for s, w, y, t in SAMPLE
    ]
    return spark.createDataFrame(rows, "value string").repartition(partitions)


def read_parts(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as handle:
            lines.extend(handle.read().split("\n")[:-1])
    return lines


def readings(df):
    return policies.filter_valid(ingest.parse_observations(df), policies.UNFILTERED)


def test_station_report_bytes_and_order(spark, scratch):
    for partitions in (1, 3, 7):
        out = f"{scratch}/report-{partitions}"
        reports.write_station_report(
            readings(sample_lines(spark, partitions)).select("station_id", "temp_tenths", "year"),
            out,
        )
        assert read_parts(out) == [
            "011990-99999        30.0     2018",
            "",
            "011990-99999        2.2     1950",
            "011990-99999        2.2     2018",
            "",
            "011990-99999        0.0     1950",
            "",
            "011990-99999        -1.1     1950",
            "",
            "012650-99999        11.1     1949",
            "",
            "012650-99999        7.8     1949",
            "",
            "029070-99999        999.9     1901",
            "",
            "029070-99999        -7.2     1901",
            "",
            "029070-99999        -7.8     1901",
            "",
        ]


def test_mean_reports_order_and_format(spark, scratch):
    means = reports.readable_means(sample_lines(spark, 4).selectExpr("value", "'f' AS source", "0L AS byte_offset", "timestamp'2024-01-01' AS file_modified"))
    reports.write_mean_report(means, f"{scratch}/asc")
    reports.write_mean_report(means, f"{scratch}/desc", descending=True)
    asc = read_parts(f"{scratch}/asc")
    assert [line.split("\t")[0] for line in asc] == ["1901", "1949", "1950", "2018"]
    assert asc[1] == "1949\t9.45"
    assert asc[3] == "2018\t16.1"
    assert float(asc[0].split("\t")[1]) == (-78 - 72 + 9999) / 30
    desc = read_parts(f"{scratch}/desc")
    assert desc == list(reversed(asc))


def test_era_outputs_are_split_and_descending(spark, scratch):
    means = reports.readable_means(sample_lines(spark, 4).selectExpr("value", "'f' AS source", "0L AS byte_offset", "timestamp'2024-01-01' AS file_modified"))
    reports.write_means_by_era(means, f"{scratch}/eras")
    early = read_parts(f"{scratch}/eras/era=0")
    late = read_parts(f"{scratch}/eras/era=1")
    assert [line.split("\t")[0] for line in early] == ["1901"]
    assert [line.split("\t")[0] for line in late] == ["2018", "1950", "1949"]
    together = sorted(early + late)
    assert together == sorted(read_parts_of(spark, means, scratch))


def read_parts_of(spark, means, scratch):
    reports.write_mean_report(means, f"{scratch}/all")
    return read_parts(f"{scratch}/all")


def test_era_boundary(spark):
    from weatherframe.operators.reports import bucket_by_era

    df = spark.createDataFrame([(1929,), (1930,), (1931,)], "year int")
    assert [r.era for r in bucket_by_era(df).orderBy("year").collect()] == [0, 1, 1]


def test_rerun_replaces_only_requested_output(spark, scratch):
    os.makedirs(f"{scratch}/output")
    with open(f"{scratch}/output/keep.txt", "w") as handle:
        handle.write("untouched")
    means = spark.createDataFrame([(1950, 1.0)], "year int, mean_temperature double")
    reports.write_mean_report(means, f"{scratch}/report")
    reports.write_mean_report(spark.createDataFrame([(1951, 2.0)], means.schema), f"{scratch}/report")
    assert read_parts(f"{scratch}/report") == ["1951\t2.0"]
    with open(f"{scratch}/output/keep.txt") as handle:
        assert handle.read() == "untouched"


def test_empty_input_gives_empty_report(spark, scratch):
    empty = spark.createDataFrame([], "value string, source string, byte_offset bigint, file_modified timestamp")
    means = reports.readable_means(empty)
    assert means.count() == 0
    assert means.columns == ["year", "mean_temperature"]


def test_repeated_readings_expand_in_bounded_chunks(spark, scratch, monkeypatch):
    from weatherframe.operators import reports as report_ops

    monkeypatch.setattr(report_ops, "EXPANSION_CHUNK", 3)
    rows = [("011990-99999", 22, 1950)] * 7 + [("011990-99999", 22, 1951)] * 3
    readings = spark.createDataFrame(rows, "station_id string, temp_tenths int, year int")
    reports.write_station_report(readings, f"{scratch}/chunks")
    lines = read_parts(f"{scratch}/chunks")
    assert lines == ["011990-99999        2.2     1950"] * 7 + ["011990-99999        2.2     1951"] * 3 + [""]
