"""The archive jobs end to end, from raw text files to written outputs."""

from __future__ import annotations

import glob
import os

import pytest

from conftest import make_line
from weatherframe.operators import summaries
from weatherframe.plans import raw_archive
from weatherframe.sources import avro

# A small sample of readings: year -> (station, wban, tenths, quality code).
SAMPLE = {
    "1901": ("029070", "99999", [-78, -72, -94, -61, -56], "1"),
    "1902": ("029810", "99999", [11, 22, 17, 6, 11, 6, -6, -6], "1"),
    "1949": ("012650", "99999", [111, 78], "1"),
    "1950": ("011990", "99999", [0, 22, -11], "1"),
    "2018": ("011990", "99999", [300, 22], "0"),
}


def signed(tenths: int) -> str:
    return ("-" if tenths < 0 else "+") + f"{abs(tenths):04d}"


@pytest.fixture
def archive(scratch):
    """Two text files: years before 1930 in one, the rest in the other."""
    folder = f"{scratch}/archive"
    os.makedirs(folder)
    for name, years in (("early.txt", ("1901", "1902")), ("late.txt", ("1949", "1950", "2018"))):
        lines = []
        for year in years:
            station, wban, values, code = SAMPLE[year]
            for i, t in enumerate(values):
                lines.append(make_line(station, wban, f"{year}0101{i:02d}00", signed(t), code))
        with open(f"{folder}/{name}", "w") as handle:
            handle.write("\n".join(lines) + "\n")
    return folder


def read_parts(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part) as handle:
            lines.extend(handle.read().split("\n")[:-1])
    return lines


def test_yearly_means_ascending_and_descending(spark, archive, scratch):
    raw_archive.yearly_mean_text(spark, archive, f"{scratch}/asc")
    raw_archive.yearly_mean_text(spark, archive, f"{scratch}/desc", descending=True)
    asc = [line.split("\t") for line in read_parts(f"{scratch}/asc")]
    assert [y for y, _ in asc] == ["1901", "1902", "1949", "1950", "2018"]
    expected = [-7.22, 0.7625, 9.45, 11 / 30, 16.1]
    assert all(abs(float(m) - e) < 1e-9 for (_, m), e in zip(asc, expected))
    assert read_parts(f"{scratch}/desc") == list(reversed(read_parts(f"{scratch}/asc")))


def test_yearly_means_by_era(spark, archive, scratch):
    raw_archive.yearly_mean_by_era_text(spark, archive, f"{scratch}/eras")
    assert [line[:4] for line in read_parts(f"{scratch}/eras/era=0")] == ["1902", "1901"]
    assert [line[:4] for line in read_parts(f"{scratch}/eras/era=1")] == ["2018", "1950", "1949"]


def test_station_report(spark, archive, scratch):
    raw_archive.station_report_text(spark, archive, f"{scratch}/report")
    lines = read_parts(f"{scratch}/report")
    assert len(lines) == 36
    assert lines.count("") == 16
    assert lines[:3] == ["011990-99999        30.0     2018", "", "011990-99999        2.2     1950"]
    assert lines[3:5] == ["011990-99999        2.2     2018", ""]


def test_distinct_readings_export(spark, archive, scratch):
    raw_archive.distinct_readings_avro(spark, archive, f"{scratch}/records")
    rows = avro.read_avro(spark, f"{scratch}/records").collect()
    assert len(rows) == 17
    keys = [(r.stationId, -r.temperature, r.year) for r in rows]
    assert keys == sorted(keys)


def test_yearly_peaks_export_whole_and_per_file(spark, archive, scratch):
    raw_archive.yearly_peaks_avro(spark, archive, f"{scratch}/peaks")
    got = [(r.year, round(r.temperature, 1), r.station_id) for r in raw_archive.read_peak_export(spark, f"{scratch}/peaks").collect()]
    assert got == [
        ("2018", 30.0, "011990-99999"),
        ("1950", 2.2, "011990-99999"),
        ("1949", 11.1, "012650-99999"),
        ("1902", 2.2, "029810-99999"),
        ("1901", -5.6, "029070-99999"),
    ]
    raw_archive.yearly_peaks_avro(spark, archive, f"{scratch}/split", per_file=True)
    assert raw_archive.read_peak_export(spark, f"{scratch}/split").count() == 5


def test_published_yearly_means_from_their_sums(spark):
    # Reading counts and tenths totals per year, with the means published for them.
    published = [
        (1901, 6565, 316528, 4.821447067783676),
        (1902, 6565, 142195, 2.1659558263518783),
        (1949, 2, 189, 9.45),
        (1950, 3, 11, 0.3666666666666667),
        (2018, 2, 52, 2.6),
    ]
    halves = []
    for year, n, total, _ in published:
        halves.append(("a", year, total // 2, n // 2))
        halves.append(("b", year, total - total // 2, n - n // 2))
    parts = spark.createDataFrame(halves, "source string, year int, sum_tenths bigint, n bigint")
    means = {r.year: r.mean_temperature for r in summaries.merge_summaries(parts).collect()}
    for year, _, _, mean in published:
        assert abs(means[year] - mean) < 1e-9


def test_command_line_runs_a_job(spark, archive, scratch):
    from weatherframe.__main__ import main

    assert main(["yearly-mean", archive, f"{scratch}/cli", "--descending"]) == 0
    assert [line[:4] for line in read_parts(f"{scratch}/cli")] == ["2018", "1950", "1949", "1902", "1901"]
    schema_file = f"{scratch}/weather.avsc"
    with open(schema_file, "w") as handle:
        handle.write(avro.WEATHER_RECORD_SCHEMA)
    assert main(["distinct-readings", archive, f"{scratch}/cli-records", "--schema", schema_file, "--policy", "strict"]) == 0
    assert avro.read_avro(spark, f"{scratch}/cli-records").count() == 17
