"""Column expressions for the text fields of loan applications.

All are native Spark expressions (regular expressions and casts), so cleaning runs
inside generated code with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java-style trimming: every code point up to and including the space character.
_EDGE = r"[\x00-\x20]"
# An optionally signed run of ASCII digits, optionally surrounded by white space.
STRICT_INTEGER = r"^\s*[+-]?[0-9]+\s*\z"
# An optionally signed run of ASCII digits and nothing else.
BARE_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare fraction),
# an optional exponent, optional surrounding white space.
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
# The float path's decimal: as above, with Java-style edge trimming and no exponent.
FLOAT_TEXT = rf"^{_EDGE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+){_EDGE}*\z"
INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


def strip_non_ascii(c: Column) -> Column:
    """Delete every non-ASCII character (``\\uXXXX`` escapes are ASCII and survive)."""
    return F.regexp_replace(c, r"[^\x00-\x7F]", "")


def flatten_payload(c: Column) -> Column:
    """Remove line feeds, then replace double spaces by one, twice (five spaces become two)."""
    return F.replace(F.replace(F.replace(c, F.lit("\n"), F.lit("")), F.lit("  "), F.lit(" ")), F.lit("  "), F.lit(" "))


def java_trim(c: Column) -> Column:
    """Text without leading and trailing characters up to the space (control characters included)."""
    return F.regexp_replace(c, rf"^{_EDGE}+|{_EDGE}+\z", "")


def is_strict_integer(c: Column) -> Column:
    """True for an optionally signed digit run with optional surrounding white space."""
    return F.coalesce(c.rlike(STRICT_INTEGER), F.lit(False))


def strict_integer(c: Column, type_name: str = "bigint") -> Column:
    """The integer value of strict integer text; null otherwise (or when it overflows)."""
    return F.when(is_strict_integer(c), F.regexp_replace(c, r"^\s+|\s+\z", "").try_cast(type_name))


def digits_or_zero(c: Column) -> Column:
    """All-ASCII-digit text becomes that integer; anything else ('', 'RENT', '4.5', '-5') 0."""
    return F.when(F.coalesce(c.rlike(r"^[0-9]+\z"), F.lit(False)), c.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def is_decimal(c: Column) -> Column:
    """True for a decimal number (sign, fraction, exponent, surrounding white space allowed)."""
    return F.coalesce(c.rlike(DECIMAL), F.lit(False))


def decimal_value(c: Column) -> Column:
    """The decimal number as a double; null when the text is not one."""
    return F.when(is_decimal(c), F.regexp_replace(c, r"^\s+|\s+\z", "").try_cast("double"))


def without(c: Column, token: str) -> Column:
    """``c`` with every occurrence of ``token`` removed."""
    return F.replace(c, F.lit(token), F.lit(""))


def parse_percent(c: Column) -> Column:
    """' 12.25%' -> 12.25 (every '%' removed, then a decimal number)."""
    return decimal_value(without(c, "%"))


def parse_term(c: Column) -> Column:
    """' 60 months' -> 60 (every ' months' removed, then a strict integer)."""
    return strict_integer(without(c, " months"), "int")


def zero_if_contains(c: Column, token: str) -> Column:
    """'0' when the text contains ``token`` (case-sensitive); the text otherwise."""
    return F.when(c.contains(token), F.lit("0")).otherwise(c)


def float_text_ok(c: Column) -> Column:
    """Float-path number text: null or '' (read as 0) or a decimal number."""
    return c.isNull() | (c == "") | F.coalesce(c.rlike(FLOAT_TEXT), F.lit(False))


def float_value(c: Column) -> Column:
    """Float-path number as a 32-bit float: null or '' give 0, decimals round to float.

    The cast itself leaves out characters up to the space at both ends.
    """
    return F.when(c.isNull() | (c == ""), F.lit(0.0).cast("float")).otherwise(c.try_cast("float"))


def term_text_ok(c: Column) -> Column:
    """Float-path term text: '' or an optionally signed digit run."""
    return (c == "") | F.coalesce(c.rlike(BARE_INTEGER), F.lit(False))


def term_value(c: Column) -> Column:
    """Float-path term as an integer: '' gives 0."""
    return F.when(c == "", F.lit(0)).otherwise(c.try_cast("int"))


def in_int32(c: Column) -> Column:
    """True when the integer fits a signed 32-bit integer."""
    return c.between(INT32_MIN, INT32_MAX)


def widen_float(c: Column) -> Column:
    """A 32-bit float as a double through its shortest decimal text (55.3 stays 55.3)."""
    return c.cast("string").cast("double")


def percent_to_fraction(c: Column) -> Column:
    """A percentage as a fraction (12.25 -> 0.1225)."""
    return c / F.lit(100.0)
