"""Avro exports: layout, schema in the file header and order of records."""

from __future__ import annotations

import glob
import json
import os

from weatherframe.operators import exports
from weatherframe.sources import avro


def header_schema(path):
    """The schema JSON stored in the header of the first Avro part file."""
    part = sorted(glob.glob(os.path.join(path, "part-*.avro")))[0]
    with open(part, "rb") as handle:
        head = handle.read(4096)
    start = head.index(b"avro.schema") + len(b"avro.schema")
    text = head[start:].decode("latin-1")
    begin = text.index("{")
    depth = 0
    for i, ch in enumerate(text[begin:], begin):
        depth += ch == "{"
        depth -= ch == "}"
        if depth == 0:
            return json.loads(text[begin : i + 1])
    raise AssertionError("no schema in header")


def test_weather_records_round_trip_in_schema_order(spark, scratch):
    rows = [
        ("029070-99999", 1901, -78),
        ("011990-99999", 1950, 22),
        ("011990-99999", 2018, 22),
        ("011990-99999", 2018, 300),
        ("011990-99999", 1950, 0),
    ]
    df = spark.createDataFrame(rows, "station_id string, year int, temp_tenths int").repartition(3)
    records = exports.valid_as_records(df)
    out = f"{scratch}/records"
    avro.write_weather_records(records, out)
    back = avro.read_avro(spark, out)
    assert back.columns == ["stationId", "temperature", "year"]
    assert [(r.stationId, round(r.temperature, 1), r.year) for r in back.collect()] == [
        ("011990-99999", 30.0, "2018"),
        ("011990-99999", 2.2, "1950"),
        ("011990-99999", 2.2, "2018"),
        ("011990-99999", 0.0, "1950"),
        ("029070-99999", -7.8, "1901"),
    ]
    schema = header_schema(out)
    assert schema["name"] == "WeatherRecord"
    assert [f["name"] for f in schema["fields"]] == ["stationId", "temperature", "year"]
    assert [f["type"] for f in schema["fields"]] == ["string", "float", "string"]


def test_peak_pairs_layout_and_order(spark, scratch):
    peaks = spark.createDataFrame(
        [("1949", 11.1, "012650-99999"), ("2018", 30.0, "011990-99999"), ("1901", -5.6, "029070-99999")],
        "year string, temperature double, station_id string",
    )
    out = f"{scratch}/peaks"
    avro.write_peak_pairs(exports.as_peak_pairs(peaks), out)
    back = avro.read_avro(spark, out)
    assert [r.key.year for r in back.collect()] == ["2018", "1949", "1901"]
    assert [r.value for r in back.collect()] == ["011990-99999", "012650-99999", "029070-99999"]
    schema = header_schema(out)
    assert schema["name"] == "KeyValuePair"
    key = schema["fields"][0]["type"]
    assert [f["type"] for f in key["fields"]] == [["string", "null"], ["float", "null"]]


def test_conform_casts_integer_year_to_schema_text(spark):
    df = spark.createDataFrame([("a", 1.5, 1950)], "stationId string, temperature double, year int")
    shaped = df.select(*avro.conform_to_schema(df, avro.WEATHER_RECORD_SCHEMA))
    row = shaped.collect()[0]
    assert row.year == "1950"
    assert dict(shaped.dtypes) == {"stationId": "string", "temperature": "float", "year": "string"}


def test_schema_order_ignores_ignored_fields():
    schema = {
        "type": "record",
        "name": "R",
        "fields": [
            {"name": "a", "type": "string", "order": "ignore"},
            {"name": "b", "type": "int", "order": "descending"},
            {"name": "c", "type": "int"},
        ],
    }
    order = [str(c) for c in avro.schema_sort_order(schema)]
    assert len(order) == 2 and "DESC" in order[0] and "ASC" in order[1]


def test_negative_zero_and_sentinel_in_earlier_exports(spark):
    records = spark.createDataFrame(
        [("s", -0.0, "1950"), ("s", 0.0, "1950"), ("s", 999.9, "1950"), ("s", 1.5, "1950")],
        "stationId string, temperature float, year string",
    )
    rows = sorted((r.temperature, r.copies) for r in exports.dedupe_records(records).collect())
    assert rows == [(0.0, 2), (1.5, 1)]
    assert str(exports.dedupe_records(records).where("temperature = 0").first().temperature) == "0.0"


def test_written_exports_feed_the_merges(spark, scratch):
    records = spark.createDataFrame(
        [("011990-99999", 2.2, "1950"), ("011990-99999", 999.9, "1950")],
        "stationId string, temperature double, year string",
    )
    avro.write_weather_records(records, f"{scratch}/records")
    stored = avro.read_exports(spark, f"{scratch}/records")
    assert set(stored.columns) == {"stationId", "temperature", "year", "export_path"}
    assert [(r.stationId, round(r.temperature, 1)) for r in exports.dedupe_records(stored).collect()] == [
        ("011990-99999", 2.2)
    ]
    peaks = spark.createDataFrame(
        [("1950", 2.2, "b"), ("1950", 2.2, "a"), ("1951", 999.9, "c")],
        "year string, temperature double, station_id string",
    )
    avro.write_peak_pairs(exports.as_peak_pairs(peaks), f"{scratch}/peaks")
    stored_peaks = avro.read_exports(spark, f"{scratch}/peaks")
    merged = exports.yearly_peaks(exports.peak_candidates(stored_peaks)).collect()
    assert [(r.year, r.station_id) for r in merged] == [("1950", "a")]


def test_ignored_fields_leave_the_grouping(spark):
    schema = json.loads(avro.WEATHER_RECORD_SCHEMA)
    next(field for field in schema["fields"] if field["name"] == "year")["order"] = "ignore"
    rows = [("a", 1.0, "1951"), ("a", 1.0, "1950"), ("b", 1.0, "1950")]
    df = spark.createDataFrame(rows, "stationId string, temperature float, year string")
    found = {(r.stationId, r.temperature, r.year) for r in avro.one_per_key(df, schema).collect()}
    assert found == {("a", 1.0, "1950"), ("b", 1.0, "1950")}
