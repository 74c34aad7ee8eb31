"""Parsing thousands of randomly mutated lines agrees with the SQL statement of the rules."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pandas as pd

from conftest import as_multiset, make_line
from weatherframe.operators import ingest
from weatherframe.plans.observations import PARSE_OBSERVATIONS_SQL

# Characters that stress the parser: digits, signs, blanks, a letter O,
# carriage return, byte order mark and non-ASCII letters.
ALPHABET = "0123456789+-X* O\r﻿ÄéßΩ"


def mutated_line(rng: random.Random) -> str:
    line = make_line(
        station=f"{rng.randrange(10**6):06d}",
        when=f"{rng.randrange(1890, 2030)}{rng.randrange(0, 14):02d}{rng.randrange(0, 33):02d}{rng.randrange(0, 26):02d}{rng.randrange(0, 62):02d}",
        temp=rng.choice(["+9999", "-0000", rng.choice("+-0X") + f"{rng.randrange(10**4):04d}"]),
        quality=rng.choice("0123456789ACIMPRU"),
        length=rng.choice([0, 15, 19, 27, 90, 91, 92, 93, 94, 105, 140]),
    )
    chars = list(line)
    for _ in range(rng.randrange(0, 4)):
        if chars:
            chars[rng.randrange(len(chars))] = rng.choice(ALPHABET)
    if rng.random() < 0.1:
        chars.insert(0, "﻿")
    if rng.random() < 0.1:
        chars.append("\r")
    return "".join(chars)


def test_random_lines_parse_like_the_sql(spark):
    rng = random.Random(20240101)
    values = [mutated_line(rng) for _ in range(3000)]
    rows = [("f", i, v, dt.datetime(2024, 1, 1)) for i, v in enumerate(values)]
    frame = pd.DataFrame(rows, columns=["source", "byte_offset", "value", "file_modified"])
    lines = spark.createDataFrame(frame, "source string, byte_offset bigint, value string, file_modified timestamp")
    got = ingest.parse_observations(lines, keep=("source", "byte_offset")).collect()
    con = duckdb.connect()
    con.register("observation_lines", frame)
    expected = con.execute(PARSE_OBSERVATIONS_SQL).fetchall()
    assert as_multiset(got) == as_multiset(expected)
    assert len({r.status for r in got}) == 5
