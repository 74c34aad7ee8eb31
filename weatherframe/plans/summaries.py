"""Jobs over stored yearly partial summaries.

Earlier summary runs left (sum of tenths, count) rows per batch, policy
and year, whose raw lines are gone. These jobs clean that table, derive
means from it and merge it with summaries of newly landed lines, always
by adding totals and dividing once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weatherframe import session
from weatherframe.operators import ingest, policies, summaries
from weatherframe.plans.observations import PARSED_LINES_SQL
from weatherframe.sources import bucketed, tables

PARTIALS_SCHEMA = "source string, policy string, year int, sum_tenths bigint, n bigint, written_at timestamp"

# The current partial rows: label noise removed, the last written row per key.
CURRENT_PARTIALS_SQL = """current_partials AS (
  SELECT source, policy, year, sum_tenths, n, written_at FROM (
    SELECT source, lower(regexp_replace(policy, '^\\s+|\\s+$', '', 'g')) AS policy, year,
           sum_tenths, n, written_at,
           row_number() OVER (
             PARTITION BY source, lower(regexp_replace(policy, '^\\s+|\\s+$', '', 'g')), year
             ORDER BY written_at DESC, sum_tenths DESC, n DESC) AS rn
    FROM year_partials WHERE sum_tenths IS NOT NULL AND n IS NOT NULL)
  WHERE rn = 1
)"""

UPSERT_YEAR_PARTIALS_SQL = f"WITH {CURRENT_PARTIALS_SQL}\nSELECT * FROM current_partials"


def upsert_partials(
    new_partials: DataFrame, table_path: str, buckets: int = bucketed.DEFAULT_BUCKETS
) -> DataFrame:
    """Merge partial-summary rows into the summary table at ``table_path``.

    A later written row replaces the earlier one for its (source, policy,
    year); merging the same rows again leaves the table as it was. The
    table is bucketed by batch, and a merge rewrites only the buckets of the
    batches it brings. Returns the current table.
    """
    incoming = new_partials.select(*[f.split()[0] for f in PARTIALS_SCHEMA.split(", ")])
    return bucketed.merge_into(
        incoming,
        table_path,
        ["source"],
        lambda rows: summaries.current_partials(rows, carry=(bucketed.BUCKET,)),
        buckets,
    )


def upsert_year_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per key: the summaries written first, with later ones merged into them."""
    table = session.fresh_path(spark, "year_partials")
    for wave in tables.earlier_and_later(tables.year_partials(spark, tables_dir), "written_at"):
        current = upsert_partials(wave, table)
    return current


MEANS_FROM_PARTIALS_SQL = (
    f"WITH {CURRENT_PARTIALS_SQL}\n"
    "SELECT policy, year, sum(sum_tenths)::BIGINT AS sum_tenths, sum(n)::BIGINT AS n,"
    " CASE WHEN sum(n) <> 0 THEN sum(sum_tenths)::DOUBLE / (10 * sum(n)) END AS mean_temperature"
    " FROM current_partials GROUP BY policy, year"
)


def means_from_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means per policy from the stored partial summaries alone."""
    current = summaries.current_partials(tables.year_partials(spark, tables_dir))
    return summaries.means_from_partials(current)


MERGE_YEAR_SUMMARIES_SQL = (
    f"WITH {CURRENT_PARTIALS_SQL}, {PARSED_LINES_SQL},\n"
    "combined AS ("
    " SELECT year, sum_tenths, n FROM current_partials WHERE policy = 'strict'"
    " UNION ALL"
    " SELECT year, sum(temp_tenths) AS sum_tenths, count(*) AS n FROM parsed"
    " WHERE status = 'valid' GROUP BY source, year)\n"
    "SELECT year, sum(sum_tenths)::BIGINT AS sum_tenths, sum(n)::BIGINT AS n,"
    " CASE WHEN sum(n) <> 0 THEN sum(sum_tenths)::DOUBLE / (10 * sum(n)) END AS mean_temperature"
    " FROM combined GROUP BY year"
)


def merge_new_lines(
    lines: DataFrame, partials: DataFrame, summaries_path: str, merged_path: str
) -> DataFrame:
    """Summarize newly landed lines and merge them with stored summaries.

    Writes the new per-batch summaries (source, year, sum, count) to
    ``summaries_path``, then the merged yearly table, built from the stored
    strict summaries and the summaries just written, to ``merged_path``.
    Old raw lines are never read. Returns the merged table as written.
    """
    observations = policies.filter_valid(ingest.ingest_observations(lines), policies.STRICT)
    summaries.batch_summaries(observations).write.mode("overwrite").parquet(summaries_path)
    spark = lines.sparkSession
    new = spark.read.parquet(summaries_path)
    old = summaries.stored_summaries(summaries.current_partials(partials), policies.STRICT)
    summaries.merge_summaries(old, new).write.mode("overwrite").parquet(merged_path)
    return spark.read.parquet(merged_path)


def merge_year_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly means from stored summaries plus summaries of the landed lines."""
    root = session.fresh_path(spark, "year_summaries")
    return merge_new_lines(
        tables.observation_lines(spark, tables_dir),
        tables.year_partials(spark, tables_dir),
        f"{root}/batches",
        f"{root}/yearly",
    )

