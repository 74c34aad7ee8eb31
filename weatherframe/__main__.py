"""Run an archive job from the command line: ``<job> <input> <output>``.

Examples::

    spark-submit --py-files weatherframe.zip -m weatherframe yearly-mean /archive /out/means
    python -m weatherframe yearly-mean /archive /out/means --descending
    python -m weatherframe yearly-mean-by-era /archive /out/eras --boundary 1930
    python -m weatherframe station-report /archive /out/report
    python -m weatherframe distinct-readings /archive /out/records --schema weather.avsc
    python -m weatherframe yearly-peaks /archive /out/peaks --per-file

The input is a file or folder of fixed-width text files; the output path
is replaced. The Spark session comes from the submitting environment.
"""

from __future__ import annotations

import argparse
import sys

from weatherframe.operators import policies
from weatherframe.plans import raw_archive


def _read(path: str | None) -> str | None:
    if path is None:
        return None
    with open(path, encoding="utf-8") as handle:
        return handle.read()


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="weatherframe", description=__doc__.splitlines()[0])
    jobs = root.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str, policy: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=help_text)
        sub.add_argument("input", help="text file or folder of the archive")
        sub.add_argument("output", help="output folder, replaced if present")
        sub.add_argument("--policy", choices=policies.POLICIES, default=policy)
        return sub

    means = job("yearly-mean", "mean temperature per year as year<TAB>mean lines", policies.UNFILTERED)
    means.add_argument("--descending", action="store_true", help="write years in descending order")
    eras = job("yearly-mean-by-era", "yearly means, one output per year range", policies.UNFILTERED)
    eras.add_argument("--boundary", type=int, action="append", help="first year of a new era")
    job("station-report", "years of every reading per station and temperature", policies.UNFILTERED)
    records = job("distinct-readings", "distinct readings as Avro weather records", policies.QUALITY)
    records.add_argument("--schema", help="Avro schema file of the records")
    peaks = job("yearly-peaks", "hottest reading per year as Avro key/value pairs", policies.QUALITY)
    peaks.add_argument("--key-schema", help="Avro schema file of the key record")
    peaks.add_argument("--per-file", action="store_true", help="take peaks within each input file")
    return root


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"weatherframe {args.job}").getOrCreate()
    if args.job == "yearly-mean":
        raw_archive.yearly_mean_text(spark, args.input, args.output, args.descending, args.policy)
    elif args.job == "yearly-mean-by-era":
        boundaries = tuple(args.boundary) if args.boundary else (1930,)
        raw_archive.yearly_mean_by_era_text(spark, args.input, args.output, boundaries, args.policy)
    elif args.job == "station-report":
        raw_archive.station_report_text(spark, args.input, args.output, args.policy)
    elif args.job == "distinct-readings":
        schema = _read(args.schema)
        if schema:
            raw_archive.distinct_readings_avro(spark, args.input, args.output, schema, args.policy)
        else:
            raw_archive.distinct_readings_avro(spark, args.input, args.output, policy=args.policy)
    elif args.job == "yearly-peaks":
        key_schema = _read(args.key_schema)
        kwargs = {"policy": args.policy, "per_file": args.per_file}
        if key_schema:
            kwargs["key_schema"] = key_schema
        raw_archive.yearly_peaks_avro(spark, args.input, args.output, **kwargs)
    return 0


if __name__ == "__main__":
    sys.exit(main())
