"""Raw text files are read line by line with their file path, exactly as stored."""

from __future__ import annotations

import os

from weatherframe.plans import raw_archive
from weatherframe.sources import text


def test_lines_keep_carriage_returns_and_empty_lines(spark, scratch):
    folder = f"{scratch}/landing"
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "wb") as handle:
        handle.write(b"first\r\n\r\nthird\n")
    with open(f"{folder}/b.txt", "wb") as handle:
        handle.write("﻿bom line\n\ufeffmarked\nlast without newline".encode("utf-8"))
    rows = text.scan_text_files(spark, folder).collect()
    got = sorted((os.path.basename(r.source), r.value) for r in rows)
    assert got == [
        ("a.txt", ""),
        ("a.txt", "first"),
        ("a.txt", "third"),
        ("b.txt", "bom line"),
        ("b.txt", "last without newline"),
        ("b.txt", "marked"),
    ]
    assert all(r.file_modified is not None for r in rows)


def test_bytes_that_are_not_utf8_count_as_one_character_each(spark, scratch):
    # Made up for this test: Latin-1 letters, half a surrogate pair, and a mark before such a letter.
    with open(f"{scratch}/a.txt", "wb") as handle:
        handle.write(b"\xe9bc\nd\xfcf\n\xed\xa0\x80g\n\xef\xbb\xbfh\xe9i\n\xef\xbb\xbf\n")
    got = sorted(row.value for row in text.scan_text_files(spark, f"{scratch}/a.txt").collect())
    assert got == sorted(["\ufffdbc", "d\ufffdf", "\ufffdg", "h\ufffdi", ""])


def test_plain_lines_are_parsed_without_replacing_anything(spark, scratch):
    with open(f"{scratch}/a.txt", "w") as handle:
        handle.write("a line\n")
    readings = raw_archive.read_observations(spark, f"{scratch}/a.txt", "strict")
    plan = readings._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == plan.count("THEN regexp_replace(") > 0
