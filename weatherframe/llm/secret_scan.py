"""Scan of documents for secrets, through an index of the trigrams that rules need.

A rule is a regular expression. Most can only match texts that hold certain runs
of three characters, which follow from the expression. An inverted index lists the
texts that hold each of these trigrams. Intersecting the lists leaves the texts in
which a rule may match, and only these are searched for it. A rule without such a
trigram is searched for in every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser as expressions  # Python's own reading of a pattern.

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.session import materialize
from weatherframe.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGNED, group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    # The same as runs of any length of which those of 32 and more count.
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of keys that services hand out.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"),
    Rule("github", r"(?<![A-Za-z0-9])gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"(?<![A-Za-z0-9])AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"(?<![A-Za-z0-9])[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"(?<![A-Za-z0-9])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("bearer", r"(?i:bearer)\x20+[A-Za-z0-9._~+/-]{20,}=*"),
    Rule("url_password", r"://[^\s/:@]{1,256}:[^\s/@]{3,256}@"),
)
RULES = BASE_RULES + MORE_RULES

# Distinct texts in a part of the index, on average; bounds the lists of a row.
BLOCK_TEXTS = 8192
# Forms of a pattern that are told apart; beyond that, a part of it counts as any text.
FORMS = 64
ANY = "\0"


def _forms(parsed: Sequence) -> set[str]:
    """The literal text that a pattern's matches hold, with ``ANY`` for the rest."""
    forms = {""}
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            part = {chr(value)}
        elif name == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
            part = {chr(code) for _, code in value}
        elif name == "SUBPATTERN":
            part = _forms(value[-1])
        elif name == "BRANCH":
            part = set().union(*map(_forms, value[1]))
        elif name.endswith("REPEAT"):
            least, most, once = value
            part = _forms(once) if least else {""}
            if most > 1 or not least:
                part = part | _forms(once) if most == 1 else {form + ANY for form in part}
        elif name in ("AT", "ASSERT", "ASSERT_NOT"):
            part = {""}
        else:
            part = {ANY}
        if len(forms) * len(part) > FORMS:
            part = {ANY}
        forms = {before + after for before in forms for after in part}
    return forms


def trigram_query(pattern: str) -> list[list[str]]:
    """Lists of trigrams in lower case; every text with a match holds all trigrams of one of them.

    No list at all means that nothing is known of such texts.
    """
    forms = {form.lower() for form in _forms(expressions.parse(pattern))}
    needed = {
        frozenset(form[at : at + 3] for at in range(len(form) - 2) if ANY not in form[at : at + 3]) for form in forms
    }
    if frozenset() in needed:
        return []
    return sorted(sorted(some) for some in needed if not any(other < some for other in needed))


def trigram_index(texts: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """``block, trigram, keys``: for each trigram the hashes of the texts that hold it, in blocks.

    ``texts`` has ``key`` and ``text``. Copies of a text have one entry.
    """
    blocks = 1 + texts.count() // BLOCK_TEXTS
    low = texts.select("key", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(F.col("low"), trigram))
    entries = low.select(F.pmod("key", F.lit(blocks)).alias("block"), F.explode(held).alias("trigram"), "key")
    return entries.groupBy("block", "trigram").agg(F.collect_set("key").alias("keys"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """``key, kinds``: the texts that some rule may match, and the kinds of these rules."""
    lists = index.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("lists"))

    def holders(trigram: str) -> Column:
        return F.coalesce(F.col("lists")[trigram], F.array().cast("array<long>"))

    def both(some: list[str]) -> Column:
        found = holders(some[0])
        for trigram in some[1:]:
            found = F.array_intersect(found, holders(trigram))
        return found

    found = [
        F.struct(F.lit(kind).alias("kind"), F.array_distinct(F.flatten(F.array(*map(both, query)))).alias("keys"))
        for kind, query in queries.items()
    ]
    each = lists.select(F.inline(F.array(*found))).select("kind", F.explode("keys").alias("key"))
    return each.groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def matches(text: Column, rule: Rule) -> Column:
    """``start, end`` of a rule's matches from left to right, in characters, the end excluded."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    # The text between two matches and the match behind it; behind the last match none follows.
    pieces = F.filter(F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("found"), judged.alias("judged")), lambda p: p["found"].isNotNull())

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["found"])
        counts = F.length(piece["judged"]) >= rule.least
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(counts, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    none = F.array().cast("array<struct<start: int, end: int>>")
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def scan(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``doc`` (the row as it was) and ``secrets``: ``start, place, end, kind`` of all matches, in order.

    ``place`` is the rule's among ``rules``. Positions are characters of ``text``, the end excluded. A
    null or empty text has no secrets. Every row is scanned by itself, so ids may recur or be null.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64("text").alias("key"), "text")
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    trigrams = sorted({trigram for query in queries.values() for some in query for trigram in some})
    if queries:
        index = materialize(trigram_index(rows.select("key", "text"), trigrams), "trigram-index")
        # Stored, so that Spark knows its size when it chooses the join.
        rows = rows.join(materialize(candidates(index, queries), "secret-candidates"), "key", "left")

    def found(place: int, rule: Rule) -> Column:
        none = F.array().cast("array<struct<start: int, end: int>>")
        spans = matches(F.col("text"), rule)
        if rule.kind in queries:
            spans = F.when(F.array_contains("kinds", rule.kind), spans)
        return F.transform(
            F.coalesce(spans, none),
            lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"), F.lit(rule.kind).alias("kind")),
        )

    return rows.select("doc", F.array_sort(F.concat(*[found(at, rule) for at, rule in enumerate(rules)])).alias("secrets"))


def joined(secrets: Column) -> Column:
    """``kind:start:end`` of each match, separated by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_of(kind: str) -> Column:
    """How many of a row's ``secrets`` are of a kind."""
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    found = scan(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("secrets", lambda s: s["place"] < len(BASE_RULES))
    return found.select(
        "doc.doc_id",
        *[count_of(rule.kind) for rule in BASE_RULES],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )
