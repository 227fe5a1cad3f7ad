"""Column helpers for reading and writing delimited text.

Everything here builds native Spark expressions, so parsing and formatting
run inside whole-stage code generation rather than in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Field patterns of the text formats (ASCII digits only).
INT_PATTERN = r"^-?[0-9]+\z"
UINT_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def clean_line(line: Column) -> Column:
    """Drop one trailing carriage return and one leading byte-order mark."""
    no_cr = F.regexp_replace(line, "\r\\z", "")
    return F.regexp_replace(no_cr, "^" + BOM, "")


def split_fields(line: Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty trailing fields."""
    return F.split(line, _regex_quote(sep), -1)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def matches(value: Column, pattern: str) -> Column:
    """True when ``value`` is non-null and matches ``pattern`` (never NULL)."""
    return F.coalesce(value.rlike(pattern), F.lit(False))


def double_text(x: Column) -> Column:
    """Shortest decimal text of a double, always with a digit after the point.

    Spark prints doubles the way Java does ("70.0", "66.3"), switching to an
    exponent outside [1e-3, 1e7) ("1.0E7"). This rewrites the exponent form
    as plain digits ("10000000.0", "0.0001"), keeping the same significant
    digits, so the text reads back as the same double.
    """
    s = x.cast("string")
    parts = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, parts, 1)
    lead = F.regexp_extract(s, parts, 2)
    frac = F.regexp_extract(s, parts, 3)
    exp = F.regexp_extract(s, parts, 4).cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    ndig = F.length(digits)
    int_len = exp + F.lit(1)
    # Positive exponent: the decimal point moves right, padding with zeros.
    positive = F.when(
        ndig <= int_len, F.concat(sign, F.rpad(digits, int_len, "0"), F.lit(".0"))
    ).otherwise(
        F.concat(
            sign,
            digits.substr(F.lit(1), int_len),
            F.lit("."),
            digits.substr(int_len + F.lit(1), ndig - int_len),
        )
    )
    # Negative exponent: leading zeros after the point.
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - F.lit(1)), digits)
    return F.when(~s.contains("E"), s).when(exp >= 0, positive).otherwise(negative)


def text_or_empty(value: Column) -> Column:
    """Text of a value, with NULL written as the empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def double_or_empty(value: Column) -> Column:
    return F.coalesce(double_text(value), F.lit(""))


def join_fields(fields: list[Column], sep: str = ",") -> Column:
    """Join already-formatted text fields with a separator."""
    return F.concat_ws(sep, *fields)
