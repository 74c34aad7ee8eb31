"""Field rules of the line parser on hand-built edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import make_line
from weatherframe.functions import fields
from weatherframe.operators import ingest, policies


def parse_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    return ingest.parse_observations(df).collect()[0]


def kept(spark, value, policy):
    df = spark.createDataFrame([(value,)], "value string")
    return policies.filter_valid(ingest.parse_observations(df), policy).count() == 1


EDGE_CASES = [
    # temperature, quality, length, status, tenths, unfiltered, quality policy, strict
    ("+0022", "1", 105, "valid", 22, True, True, True),
    ("-0011", "5", 93, "valid", -11, True, True, True),
    ("-0000", "4", 105, "valid", 0, True, True, True),
    ("+9999", "9", 105, "missing", 9999, True, True, False),
    ("+9999", "2", 105, "missing", 9999, True, False, False),
    ("+0022", "3", 105, "bad_quality", 22, True, False, False),
    ("+0022", "1", 92, "bad_quality", 22, True, False, False),
    ("00022", "1", 105, "malformed", 22, True, False, False),
    ("X0123", "1", 105, "malformed", None, False, False, False),
    ("+0A22", "1", 105, "malformed", None, False, False, False),
    ("+0122", "1", 90, "short", None, False, False, False),
    ("+0022", "1", 0, "short", None, False, False, False),
]


@pytest.mark.parametrize("temp,code,length,status,tenths,unf,qual,strict", EDGE_CASES)
def test_status_and_policies(spark, temp, code, length, status, tenths, unf, qual, strict):
    line = make_line(temp=temp, quality=code, length=length)
    row = parse_one(spark, line)
    assert row.status == status
    assert row.temp_tenths == tenths
    assert kept(spark, line, policies.UNFILTERED) is unf
    assert kept(spark, line, policies.QUALITY) is qual
    assert kept(spark, line, policies.STRICT) is strict


def test_station_year_and_time(spark):
    row = parse_one(spark, make_line(station="029070", wban="99999", when="190101010600"))
    assert row.station_id == "029070-99999"
    assert row.year_text == "1901" and row.year == 1901
    assert row.observed_at == dt.datetime(1901, 1, 1, 6, 0)
    assert row.quality == "1"
    assert row.temperature == 2.2


@pytest.mark.parametrize("when", ["190102300600", "190113010600", "190101012400", "190101010660"])
def test_impossible_dates_are_null_without_touching_status(spark, when):
    row = parse_one(spark, make_line(when=when))
    assert row.observed_at is None
    assert row.year == 1901
    assert row.status == "valid"


def test_letter_in_year_is_malformed(spark):
    row = parse_one(spark, make_line(when="19O50515070O"))
    assert row.year_text == "19O5" and row.year is None
    assert row.observed_at is None
    assert row.status == "malformed"


def test_carriage_return_and_byte_order_mark_count_as_characters(spark):
    # A line cut at 91 characters plus a carriage return: 92 characters in all.
    cut = make_line(temp="+0022", length=91) + "\r"
    row = parse_one(spark, cut)
    assert row.status == "malformed"  # digits field is "002\r"
    assert row.temp_tenths is None
    shifted = parse_one(spark, "﻿" + make_line())
    assert shifted.station_id == "701199-09999"
    assert shifted.quality == "2"


def test_short_prefixes_give_null_fields(spark):
    row = parse_one(spark, "0067011990")
    assert row.station_id is None and row.year_text is None and row.quality is None
    assert row.status == "short"


def test_temp_text_and_degrees(spark):
    df = spark.createDataFrame(
        [(make_line(temp=t),) for t in ["+0022", "-0011", "+9999", "-0000"]], "value string"
    )
    rows = df.select(fields.temp_text().alias("t"), fields.temperature().alias("d")).collect()
    assert [(r.t, r.d) for r in rows] == [("0022", 2.2), ("-0011", -1.1), ("9999", 999.9), ("-0000", 0.0)]


def test_float_temperatures_match_32_bit_division(spark):
    import numpy as np

    tenths = list(range(-9999, 10000, 7))
    df = spark.createDataFrame([(t,) for t in tenths], "t int")
    got = [r.f for r in df.select(fields.tenths_to_float("t").alias("f")).collect()]
    expected = [float(np.float32(t) / np.float32(10)) for t in tenths]
    assert got == expected


def test_fail_fast_raises_on_unreadable_and_passes_clean_input(spark, scratch):
    from weatherframe.plans.observations import ingest_fail_fast

    clean = spark.createDataFrame(
        [("f", 0, make_line(), dt.datetime(2024, 1, 1)), ("f", 106, make_line(temp="+9999"), dt.datetime(2024, 1, 1))],
        "source string, byte_offset bigint, value string, file_modified timestamp",
    )
    ingest_fail_fast(clean, f"{scratch}/clean")
    assert spark.read.parquet(f"{scratch}/clean").count() == 2
    dirty = clean.union(
        spark.createDataFrame(
            [("f", 212, make_line(temp="X0123"), dt.datetime(2024, 1, 1))], clean.schema
        )
    )
    with pytest.raises(Exception, match="unreadable observation"):
        ingest_fail_fast(dirty, f"{scratch}/dirty")


def test_parse_plan_has_no_python_and_stays_narrow(spark):
    df = spark.createDataFrame([(make_line(),)], "value string")
    plan = ingest.parse_observations(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "Exchange" not in plan


def test_year_zero_is_no_date(spark):
    row = parse_one(spark, make_line(when="000001010600"))
    assert row.year == 0 and row.observed_at is None
