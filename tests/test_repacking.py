"""Text collections by year hold every line once and byte for byte."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

from weatherframe.plans import repacking
from weatherframe.sources.tables import LINES_SCHEMA

EARLIER, LATER = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
HEAD = "0" * 15

# Made up for this test: a corrected line, a file loaded twice, and lines that are hard to keep as they are.
ROWS = [
    ("/a", 0, f"{HEAD}1950 old", EARLIER),
    ("/a", 0, f"{HEAD}1951 corrected", LATER),
    ("/a", 30, f"{HEAD}1950 \r", EARLIER),
    ("/a", 30, f"{HEAD}1950 \r", EARLIER),
    ("/b", 0, f"\uFEFF{HEAD}1950 é", EARLIER),
    ("/b", 40, "", EARLIER),
    ("/b", 41, f"{HEAD}19O0  ", EARLIER),
]


def written(folder: str) -> dict[str, Counter]:
    found: dict[str, Counter] = {}
    for file in Path(folder).glob("year=*/part-*"):
        lines = file.read_bytes().split(b"\n")
        assert lines.pop() == b""
        found.setdefault(file.parent.name, Counter()).update(lines)
    return found


def test_lines_are_written_once_and_unchanged(spark, scratch):
    lines = spark.createDataFrame(ROWS, LINES_SCHEMA)
    for _ in range(2):
        repacking.write_by_year(lines, f"{scratch}/out")
    assert written(f"{scratch}/out") == {
        "year=1950": Counter([f"{HEAD}1950 \r".encode(), f"\uFEFF{HEAD}1950 é".encode()]),
        "year=1951": Counter([f"{HEAD}1951 corrected".encode()]),
        "year=__HIVE_DEFAULT_PARTITION__": Counter([b"", f"{HEAD}19O0  ".encode()]),
    }


def test_sizes_are_those_of_the_files(spark, data_root, scratch):
    sizes = repacking.repack_by_year(spark, f"{data_root}/sf0.001", f"{scratch}/out").collect()
    texts = written(f"{scratch}/out")
    name = {row.year: "year=" + (str(row.year) if row.year is not None else "__HIVE_DEFAULT_PARTITION__") for row in sizes}
    assert set(texts) == set(name.values())
    for row in sizes:
        held = texts[name[row.year]]
        assert row.lines == held.total()
        assert row.bytes == sum((len(line) + 1) * n for line, n in held.items())
    assert len(list(Path(f"{scratch}/out").glob("year=*/part-*"))) <= 2 * len(sizes)


def test_an_empty_archive_has_no_collections(spark, scratch):
    lines = spark.createDataFrame([], LINES_SCHEMA)
    repacking.write_by_year(lines, f"{scratch}/out")
    assert repacking.collection_sizes(lines).collect() == [] and written(f"{scratch}/out") == {}
