"""Column expressions that read one fixed-width observation line.

Every function here takes the line column and returns a built-in Spark
expression, so parsing runs inside whole-stage code generation on the
executors and Catalyst prunes whatever a query does not use.

Positions are 1-based characters of the line exactly as stored: nothing is
trimmed, so a byte order mark or a trailing carriage return shifts or
lengthens the line like any other character.

Finding the n-th character of a UTF-8 string means walking it from the
start, and a line is sliced a dozen times. Almost every line is plain
ASCII, where characters and bytes coincide, so each line is checked once
(its character count equals its byte count) and ASCII lines are sliced by
byte position; other lines are sliced by character as usual.

Layout of the fields this module reads:

====================  ==========  ===============================================
field                 characters  form
====================  ==========  ===============================================
station, USAF part    5-10        six characters, leading zeros kept
station, WBAN part    11-15       five characters, leading zeros kept
observation time      16-27       ``yyyyMMddHHmm``; the year is characters 16-19
latitude              29-34       sign and five digits, thousandths of a degree
longitude             35-41       sign and six digits, thousandths of a degree
air temperature       88-92       sign and four digits, tenths of a degree
temperature quality   93          one character
====================  ==========  ===============================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quality codes that mark an air temperature as usable.
ACCEPTED_QUALITY_CODES = ("0", "1", "4", "5", "9")

# Temperature text that means "no reading".
MISSING_SENTINEL = "+9999"
MISSING_TENTHS = 9999

# Line statuses, in the order they are tested.
SHORT = "short"
MALFORMED = "malformed"
MISSING = "missing"
BAD_QUALITY = "bad_quality"
VALID = "valid"
STATUSES = (VALID, MISSING, BAD_QUALITY, MALFORMED, SHORT)

# A line needs this many characters to hold a whole temperature field.
TEMPERATURE_END = 92

_FOUR_DIGITS = r"\A[0-9]{4}\z"
_SIGNED_INTEGER = r"\A[+-]?[0-9]+\z"
_TWELVE_DIGITS = r"\A[0-9]{12}\z"


def _col(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _is_ascii(v: Column) -> Column:
    return F.length(v) == F.octet_length(v)


def _chars(v: Column) -> Column:
    """Number of characters of the line."""
    return F.when(_is_ascii(v), F.octet_length(v)).otherwise(F.length(v))


def _piece(v: Column, pos: int, length: int) -> Column:
    """Characters ``pos`` to ``pos + length - 1`` of the line (1-based)."""
    by_byte = F.substring(v.cast("binary"), pos, length).cast("string")
    return F.when(_is_ascii(v), by_byte).otherwise(F.substring(v, pos, length))


def line_length(value: str | Column = "value") -> Column:
    """Number of characters in the line."""
    return _chars(_col(value))


def station_id(value: str | Column = "value") -> Column:
    """USAF and WBAN codes joined by a hyphen; null under 15 characters."""
    v = _col(value)
    return F.when(_chars(v) >= 15, F.concat(_piece(v, 5, 6), F.lit("-"), _piece(v, 11, 5)))


def year_text(value: str | Column = "value") -> Column:
    """The four year characters as stored; null under 19 characters."""
    v = _col(value)
    return F.when(_chars(v) >= 19, _piece(v, 16, 4))


def year(value: str | Column = "value") -> Column:
    """The year as an integer when its four characters are ASCII digits."""
    text = year_text(value)
    return F.when(text.rlike(_FOUR_DIGITS), text.try_cast("int"))


def year_as_text(year_column: str | Column = "year") -> Column:
    """An integer year as its four-digit text (999 gives ``0999``)."""
    return F.lpad(_col(year_column).cast("string"), 4, "0")


def temperature_field(value: str | Column = "value") -> Column:
    """Characters 88-92, the raw temperature; null when the line is shorter."""
    v = _col(value)
    return F.when(_chars(v) >= TEMPERATURE_END, _piece(v, 88, 5))


def temp_tenths(value: str | Column = "value") -> Column:
    """Temperature in tenths of a degree.

    Readable when the field is an optional sign followed only by ASCII
    digits, so ``-0000`` is 0 and the unsigned ``00022`` is 22.
    """
    raw = temperature_field(value)
    return F.when(raw.rlike(_SIGNED_INTEGER), raw.try_cast("int"))


def tenths_to_degrees(tenths: str | Column) -> Column:
    """Tenths of a degree as a double in degrees."""
    return _col(tenths) / F.lit(10)


def tenths_to_float(tenths: str | Column) -> Column:
    """Tenths of a degree as a 32-bit float, the width of the Avro exports."""
    return (_col(tenths) / F.lit(10)).cast("float")


def temperature(value: str | Column = "value") -> Column:
    """Temperature in degrees as a double; the sentinel reads as 999.9."""
    return tenths_to_degrees(temp_tenths(value))


def temp_text(value: str | Column = "value") -> Column:
    """The raw temperature field with a leading ``+`` removed."""
    raw = temperature_field(value)
    return F.when(raw.startswith("+"), F.substring(raw, 2, 4)).otherwise(raw)


def quality(value: str | Column = "value") -> Column:
    """Character 93, the temperature quality code; null when absent."""
    v = _col(value)
    return F.when(_chars(v) >= 93, _piece(v, 93, 1))


def observed_at(value: str | Column = "value") -> Column:
    """Observation time as a zone-free timestamp.

    Null unless characters 16-27 are twelve ASCII digits that name a real
    calendar date with hour 0-23 and minute 0-59; nothing rolls over. Year
    0000 is not a calendar year (the era count starts at 1).
    """
    v = _col(value)
    field = _piece(v, 16, 12)

    def part(pos: int, length: int) -> Column:
        return F.substring(field, pos, length).cast("int")

    return F.when(
        (_chars(v) >= 27) & field.rlike(_TWELVE_DIGITS) & ~field.startswith("0000"),
        F.try_make_timestamp_ntz(
            part(1, 4), part(5, 2), part(7, 2), part(9, 2), part(11, 2), F.lit(0)
        ),
    )


def _thousandths(value: str | Column, pos: int, digits: int, most: int) -> Column:
    v = _col(value)
    raw = _piece(v, pos, digits + 1)
    angle = F.when((_chars(v) >= pos + digits) & raw.rlike(rf"\A[+-][0-9]{{{digits}}}\z"), raw.try_cast("int"))
    return F.when(F.abs(angle) <= most, angle)


def latitude(value: str | Column = "value") -> Column:
    """Latitude in thousandths of a degree; null when unreadable or beyond a pole."""
    return _thousandths(value, 29, 5, 90_000)


def longitude(value: str | Column = "value") -> Column:
    """Longitude in thousandths of a degree; null when unreadable or beyond 180 degrees."""
    return _thousandths(value, 35, 6, 180_000)


def status(value: str | Column = "value") -> Column:
    """The first status that applies to the line.

    ``short``: under 92 characters. ``malformed``: the sign is not ``+`` or
    ``-``, the four temperature digits are not all digits, or the year is
    unreadable. ``missing``: the temperature is ``+9999``. ``bad_quality``:
    the quality code is absent or not accepted. Otherwise ``valid``.
    """
    v = _col(value)
    field = _piece(v, 88, 5)
    sign = F.substring(field, 1, 1)
    digits = F.substring(field, 2, 4)
    code = quality(v)
    return (
        F.when(_chars(v) < TEMPERATURE_END, F.lit(SHORT))
        .when(
            ~sign.isin("+", "-") | ~digits.rlike(_FOUR_DIGITS) | year(v).isNull(),
            F.lit(MALFORMED),
        )
        .when(field == MISSING_SENTINEL, F.lit(MISSING))
        .when(
            code.isNull() | ~code.isin(*ACCEPTED_QUALITY_CODES), F.lit(BAD_QUALITY)
        )
        .otherwise(F.lit(VALID))
    )
