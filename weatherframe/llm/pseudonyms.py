"""Pseudonyms for personal data that keep the format of what they replace.

Card numbers, phone numbers, IPv4 addresses, dates, e-mail names and access
keys are found by pattern, validated, and permuted within their format by a
Feistel network whose round function is keyed. Equal values get equal
pseudonyms in every document, and different values different ones, so records
stay linked. Everything is a column expression.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherframe.sources.tables import read_table

KEY_CONF = "spark.weatherframe.pseudonymKey"
ROUNDS = 4

EMAIL = r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ADDRESS = r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?![\d.]*\d)"
DATE = r"(?<!\d)(?:19|20)\d\d-\d\d-\d\d(?!\d)"
CARD = r"(?<!\d)(?:\d{4}[ -]\d{6}[ -]\d{5}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)"
PHONE = (
    r"(?<![\w.])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    # With a country code, groups may have other lengths.
    r"|(?<![\w.])\+\d{1,3}(?:[ .-]?\(?\d{1,5}\)?){2,5}(?!\d)"
)
# The name before a secret may have a prefix, as in client_secret or db-password.
NAMED = r"[\w-]{0,40}?(?i:password|passwd|token|secret|api_?key)[\"']?\s?[=:]\s?[\"']?"
SECRET = rf"(?<!\w)AKIA[0-9A-Z]{{16}}(?!\w)|(?<![\w-]){NAMED}[\w+/-]{{8,}}"
PERSONAL = "|".join([EMAIL, ADDRESS, DATE, CARD, PHONE, SECRET])


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)


def _shifted(text: Column, digest: Column) -> Column:
    """Each digit and each ASCII letter moved on within its kind, by the bytes of a digest."""

    def move(char: Column, at: Column) -> Column:
        by = F.conv(F.substr(digest, F.pmod(at, F.lit(32)) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        moved = char
        for first, size in (("0", 10), ("a", 26), ("A", 26)):
            last = chr(ord(first) + size - 1)
            code = F.pmod(F.ascii(char) - ord(first) + by, F.lit(size)) + ord(first)
            moved = F.when((char >= first) & (char <= last), F.char(code)).otherwise(moved)
        return moved

    return F.array_join(F.transform(F.split(text, ""), move), "")


def permuted_text(text: Column, key: str) -> Column:
    """A keyed permutation of all texts with the same kinds of characters at the same places."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(F.substr(text, F.lit(1), half).alias("a"), F.substr(text, half + 1).alias("b"))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, n: F.struct(s["b"].alias("a"), _shifted(s["a"], _digest(key, n, s["b"])).alias("b")),
    )
    return F.concat(end["a"], end["b"])


def permuted_number(value: Column, low: int | Column, high: int | Column, key: str) -> Column:
    """A keyed permutation of the numbers below ``low * high``."""
    low, high = F.lit(low).cast("long"), F.lit(high).cast("long")
    start = F.struct(
        F.floor(value / high).alias("a"), F.pmod(value, high).alias("b"), low.alias("of_a"), high.alias("of_b")
    )

    def turn(s: Column, n: Column) -> Column:
        by = F.conv(F.substr(_digest(key, n, s["b"]), F.lit(1), F.lit(12)), 16, 10).cast("long")
        return F.struct(
            s["b"].alias("a"), F.pmod(s["a"] + by, s["of_a"]).alias("b"), s["of_b"].alias("of_a"), s["of_a"].alias("of_b")
        )

    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)
    return end["a"] * high + end["b"]


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number: every second digit from the right counts twice."""

    def part(digit: Column, at: Column) -> Column:
        twice = digit.cast("int") * (1 + F.pmod(at, F.lit(2)))
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, b: a + b)


def _card(text: Column, key: str) -> Column:
    """All digits but the last permuted, and the last one set to make the number valid."""
    most = permuted_text(F.substr(text, F.lit(1), F.length(text) - 1), key)
    rest = luhn_sum(F.concat(F.regexp_replace(most, r"\D", ""), F.lit("0")))
    return F.concat(most, F.pmod(-rest, F.lit(10)).cast("string"))


def _address(text: Column, key: str) -> Column:
    parts = F.split(text, r"\.")
    number = F.aggregate(parts, F.lit(0).cast("long"), lambda a, b: a * 256 + b.cast("long"))
    new = permuted_number(number, 1 << 16, 1 << 16, key)
    return F.concat_ws(".", *[F.pmod(F.shiftright(new, by), F.lit(256)).cast("string") for by in (24, 16, 8, 0)])


def _date(text: Column, key: str) -> Column:
    """Another day of the same century: 36,524 days from 1900, 36,525 from 2000."""
    old = text.startswith("19")
    first = F.when(old, F.lit("1900-01-01")).otherwise(F.lit("2000-01-01")).cast("date")
    low, high = F.when(old, 92).otherwise(75), F.when(old, 397).otherwise(487)
    day = permuted_number(F.datediff(F.try_to_date(text, "yyyy-MM-dd"), first), low, high, key)
    return F.date_add(first, day.cast("int")).cast("string")


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of a match of ``PERSONAL``; what isn't valid stays as it is."""
    digits = F.regexp_replace(found, r"\D", "")
    octets = F.forall(F.split(found, r"\."), lambda part: part.cast("int") < 256)
    name = F.substring_index(found, "@", 1)
    label = F.regexp_extract(found, rf"^(AKIA|{NAMED}|\+\d{{1,3}}(?=\D))?", 0)
    return (
        F.when(found.contains("@"), F.concat(permuted_text(name, key), F.substr(found, F.length(name) + 1)))
        .when(found.rlike(rf"^(?:{ADDRESS})$"), F.when(octets, _address(found, key)).otherwise(found))
        .when(
            found.rlike(rf"^(?:{DATE})$"),
            F.when(F.try_to_date(found, "yyyy-MM-dd").isNotNull(), _date(found, key)).otherwise(found),
        )
        .when(
            found.rlike(rf"^(?:{CARD})$"), F.when(F.pmod(luhn_sum(digits), F.lit(10)) == 0, _card(found, key)).otherwise(found)
        )
        .otherwise(F.concat(label, permuted_text(F.substr(found, F.length(label) + 1), key)))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """The text with a pseudonym in the place of every piece of personal data; null stays null."""
    between = F.split(text, PERSONAL, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)), lambda found: pseudonym(found, key))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike("[0-9@=:]"), joined).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key that the session's settings hold; pseudonyms are only as secret as it is.

    A session without one gets a random key, which it keeps. Set your own to link documents of
    several sessions.
    """
    if not spark.conf.get(KEY_CONF, None):
        spark.conf.set(KEY_CONF, token_hex(32))
    return spark.conf.get(KEY_CONF)


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and whether it had any."""
    docs = read_table(spark, tables_dir, "documents")
    new = pseudonymise(F.col("text"), pseudonym_key(spark))
    return docs.select("doc_id", new.alias("text"), F.coalesce(new != F.col("text"), F.lit(False)).alias("changed"))
