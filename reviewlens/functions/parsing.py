"""Typed readings of the all-string review columns.

The export delivers every column as text.  These expressions turn text into numbers,
booleans and instants with one set of rules, so every job reads a value the same way:

* surrounding white space is ignored;
* a decimal text read into an integer column is truncated toward zero ("19.7" is 19);
* non-numbers (including "NaN" and "Infinity") and values outside the type's range are null;
* booleans are "True" or "False" in any letter case, anything else is null.

All rules are built from ``try_cast`` so they never raise under ANSI mode and stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used when an integer column holds a decimal text: 20 integer digits cover the
# 64-bit range, the remaining 18 keep the fraction so truncation never rounds up.
_WIDE_DECIMAL = "decimal(38,18)"
# The first second of year 1 and the last of year 9999, the range of Spark's timestamps.
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_double(c: str | Column) -> Column:
    """Text as a finite double; non-numbers, NaN and infinities are null.

    A cast also takes the suffixes and hexadecimal forms of program code ("5d", "0x1p3"), so texts
    with any letter but an exponent's are ruled out first.
    """
    text = _col(c)
    d = text.try_cast("double")
    return F.when(~text.rlike("[A-DF-Za-df-z]") & ~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


# Texts that are plain integers: optional sign and surrounding white space.
_INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"


def parse_int(c: str | Column) -> Column:
    """Text as a 32-bit integer, decimals truncated toward zero, out of range null.

    Every 32-bit integer is exact in a double, so reading through a double gives the same
    values as an integer parse, and it avoids the costly failure path of an exact integer cast
    on texts such as "19.0".
    """
    return parse_double(c).try_cast("int")


def parse_long(c: str | Column) -> Column:
    """Text as a 64-bit integer.

    Integer texts are read exactly (ids above 2^53 keep every digit); decimal texts go
    through a wide decimal so truncation is exact too.
    """
    c = _col(c)
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("bigint")).otherwise(c.try_cast(_WIDE_DECIMAL).try_cast("bigint"))


def parse_bool(c: str | Column) -> Column:
    """'True' or 'False' in any letter case; anything else, null included, is null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def exact_true(c: str | Column) -> Column:
    """True only for the exact text 'True'; every other value, null included, is false."""
    return F.coalesce(_col(c) == "True", F.lit(False))


def parse_epoch(c: str | Column) -> Column:
    """Epoch seconds as a UTC instant (``timestamp``); outside the years 1 to 9999 null."""
    seconds = parse_long(c)
    return F.timestamp_seconds(F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds))
