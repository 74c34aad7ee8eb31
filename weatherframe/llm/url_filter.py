"""URL filter: rules first, then trust and distrust that spread over links.

Rules allow or block a host with its subdomains below a path. A URL that no
rule fits is judged by its host. Trust starts at allowed hosts and follows the
links, as in a personalised PageRank; distrust starts at blocked hosts and goes
back to those that link to them. A host is blocked when links bring it more
distrust than trust.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.session import materialize
from weatherframe.sources.tables import read_table

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

DAMPING = 0.85
# Links are followed until no host's score grows by more than this in a turn. A seed gives 1 away.
TOLERANCE = 1e-6
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """``verdict, rule`` of the longest rule that fits, or null. Rules are few: each is a condition."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, below = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + below)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, share``: links between different hosts; a host's shares add up to 1."""
    links = pages.select(
        host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("href")
    )
    target = host_of(F.when(F.col("href").startswith("//"), F.concat(F.lit(":"), "href")).otherwise(F.col("href")))
    counts = (
        links.where("href like '%//%'")
        .select("source", target.alias("target"))
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("n"))
    )
    totals = counts.groupBy("source").agg(F.sum("n").alias("total"))
    return counts.join(totals, "source").select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def spread(seeds: DataFrame, links: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``kind, host, score``: what links bring to each host from the seeds of each kind.

    ``seeds`` has ``kind`` (trust or distrust) and ``host``. Distrust follows links backwards. Each turn
    passes on what the last one brought, until that is less than ``tolerance`` for every host, and is
    written to the shared folder. A score is the sum of all turns. Without links there are none.
    """
    forward = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "share")
    back = links.groupBy("target").agg(F.sum("share").alias("total")).join(links, "target")
    back = back.select(
        F.lit("distrust").alias("kind"),
        F.col("target").alias("host"),
        F.col("source").alias("next"),
        (F.col("share") / F.col("total")).alias("share"),
    )
    steps = materialize(forward.union(back), "link-steps")
    held = seeds.distinct().withColumn("score", F.lit(1.0))
    turns = [held.limit(0)]
    if steps.isEmpty():
        return turns[0]
    most = 1.0
    while most > tolerance:
        passed = steps.join(held, ["kind", "host"]).groupBy("kind", F.col("next").alias("host"))
        held = materialize(passed.agg((DAMPING * F.sum(F.col("score") * F.col("share"))).alias("score")), "link-scores")
        turns.append(held)
        most = held.agg(F.max("score")).first()[0] or 0.0
    return reduce(DataFrame.union, turns).groupBy("kind", "host").agg(F.sum("score").alias("score"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, most: float = 1.0) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page.

    A host without a rule is blocked when its distrust exceeds ``most`` times its trust. A null URL
    or one without ``://`` has an empty host and path and is allowed. Null pages have no links.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    placed = pages.select("page_id", host.alias("host"), path.alias("path"))
    ruled = placed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust")
    seeds = ruled.where("found is not null").select(kind.alias("kind"), "host")
    scores = spread(seeds, host_links(pages))
    def of(name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("score"))), F.lit(0.0))

    blocked = scores.groupBy("host").agg(of("distrust").alias("distrust"), of("trust").alias("trust"))
    blocked = blocked.where(F.col("distrust") > most * F.col("trust")).select("host", F.lit("block").alias("by_links"))
    return ruled.join(blocked, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the rules and the link graph allow each URL of the ``pages`` table."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
