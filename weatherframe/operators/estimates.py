"""Approximate and robust statistics over valid readings.

* Distinct counts use theta sketches, which merge map-side, shuffle a
  fixed-size state per group and are exact for small groups.
* Quartiles use ``percentile_approx`` (a mergeable quantile summary); every
  returned value is a value of the group.
* Sigma clipping works on per-group histograms of the integer tenths, whose
  size is bounded by the number of distinct temperatures, not by the number
  of readings, with a fold of built-in higher-order functions.
* Anomaly flags compare each reading with a per-station, per-month model.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherframe.functions import fields

# Base-2 logarithm of the entries a theta sketch keeps per group: exact up to so many distinct
# values, within about 1% beyond.
SKETCH_SIZE = 14

# Rank accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000

def _keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def approx_distinct_by(
    rows: DataFrame,
    keys: str | Sequence[str],
    items: Sequence[str],
    name: str,
    count_rows: str | None = None,
) -> DataFrame:
    """Estimated number of distinct ``items`` per group, exact for small groups.

    One pass: every group keeps a sketch of bounded size, and partial sketches merge.
    """
    sketch = F.theta_sketch_agg(F.xxhash64(*items), SKETCH_SIZE)
    counts = [F.theta_sketch_estimate(sketch).cast("bigint").alias(name)]
    if count_rows:
        counts.append(F.count(F.lit(1)).alias(count_rows))
    return rows.groupBy(*_keys(keys)).agg(*counts)


def quartiles_by(observations: DataFrame, keys: str | Sequence[str] = "year") -> DataFrame:
    """Count and approximate 25th, 50th and 75th percentiles of temperature."""
    k = _keys(keys)
    q = F.percentile_approx("temp_tenths", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    summary = observations.groupBy(*k).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return summary.select(
        *k,
        "n",
        *[fields.tenths_to_degrees(F.col("_q")[i]).alias(c) for i, c in enumerate(("p25", "p50", "p75"))],
    )


def tenths_histogram(observations: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count of rows per (group, temperature): the group's values as a histogram."""
    return observations.groupBy(*keys, "temp_tenths").agg(F.count(F.lit(1)).alias("count"))


def _state(**fields_: Column) -> Column:
    return F.struct(*[fields_[name].alias(name) for name in _CLIP_STATE])


# Fields of the clipping fold's state: the range of kept values, their count and sum, the passes
# that dropped something, and whether one dropped nothing.
_CLIP_STATE = ("lo", "hi", "n", "total", "rounds", "done")

# Holds the products below exactly: a temperature has four digits.
_EXACT = "decimal(19,0)"


def clipped_means(observations: DataFrame, keys: Sequence[str], sigmas: float = 3.0) -> DataFrame:
    """Mean per group after repeatedly dropping values beyond ``sigmas``
    (population) standard deviations, until a pass drops nothing.

    Readings are first reduced by a hash aggregate to a histogram per group,
    which holds at most one entry per distinct temperature (the field has
    five characters), however many readings the group has. Each histogram
    is then clipped by a fold of built-in higher-order functions, all inside
    the JVM: the values kept always form a range ``[lo, hi]``, and every
    pass narrows it. Returns the keys, ``clipped_mean``, ``kept`` and
    ``rounds`` (passes that dropped something).
    """
    k = list(keys)
    histogram = tenths_histogram(observations, k).select(
        *k,
        F.struct(
            F.col("temp_tenths").cast("bigint").alias("t"), F.col("count").cast("bigint").alias("c")
        ).alias("entry"),
    )
    grouped = histogram.groupBy(*k).agg(F.collect_list("entry").alias("h"))
    h = F.col("h")

    def kept(st: Column) -> Column:
        return F.filter(h, lambda x: (x["t"] >= st["lo"]) & (x["t"] <= st["hi"]))

    def same(st: Column, **changes: Column) -> Column:
        return _state(**{name: changes.get(name, st[name]) for name in _CLIP_STATE})

    def step(st: Column, _: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        sums = F.aggregate(
            kept(st),
            F.struct(zero.alias("n"), zero.alias("s"), zero.alias("q")),
            lambda acc, x: F.struct(
                (acc["n"] + x["c"]).alias("n"),
                (acc["s"] + x["t"] * x["c"]).alias("s"),
                (acc["q"] + x["t"] * x["t"] * x["c"]).alias("q"),
            ),
        )

        def clip(m: Column) -> Column:
            # |t - mean| <= sigmas * deviation, times n and squared: whole numbers only.
            n, s, q = (m[name].cast(_EXACT) for name in ("n", "s", "q"))
            limit = (n * q - s * s) * F.lit(Decimal(str(sigmas)) ** 2)

            def within(x: Column) -> Column:
                off = (m["n"] * x["t"] - m["s"]).cast(_EXACT)
                return off * off <= limit

            values = F.transform(F.filter(kept(st), within), lambda x: x["t"])
            dropped = F.size(values) < F.size(kept(st))
            return _state(
                lo=F.array_min(values),
                hi=F.array_max(values),
                n=m["n"],
                total=m["s"],
                rounds=st["rounds"] + dropped.cast("int"),
                done=~dropped,
            )

        # A one-element array names the sums, so they are computed once a pass.
        return F.when(st["done"], st).otherwise(F.transform(F.array(sums), clip)[0])

    start = _state(
        lo=F.array_min(F.transform(h, lambda x: x["t"])),
        hi=F.array_max(F.transform(h, lambda x: x["t"])),
        n=F.lit(0).cast("bigint"),
        total=F.lit(0).cast("bigint"),
        rounds=F.lit(0),
        done=F.lit(False),
    )
    # Each pass but the last drops at least one distinct value; finished passes cost nothing.
    final = F.aggregate(F.sequence(F.lit(0), F.size(h)), start, step)
    return grouped.select(
        *k,
        (final["total"] / final["n"] / 10).alias("clipped_mean"),
        final["n"].alias("kept"),
        final["rounds"].alias("rounds"),
    )


def station_month_model(observations: DataFrame) -> DataFrame:
    """Per station and calendar month: count, mean and spread of temperatures."""
    timed = observations.where(F.col("observed_at").isNotNull())
    return timed.groupBy("station_id", F.month("observed_at").alias("month")).agg(
        F.count(F.lit(1)).alias("model_n"),
        F.avg("temp_tenths").alias("model_mean"),
        F.stddev_pop("temp_tenths").alias("model_std"),
    )


def z_score(value: Column, mean: Column, std: Column) -> Column:
    return F.when(std > 0, (value - mean) / std)
