"""Text expressions used by the cleaners and the profiler.

Both cleaning rules treat a character as punctuation unless it is an ASCII letter, digit,
underscore or ASCII white space (space, tab, newline, carriage return, form feed, vertical
tab).  Java's regular expressions read ``\\w`` and ``\\s`` as exactly those ASCII classes and
match a character outside the basic plane (an emoji) as one code point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anything that is not an ASCII word character or ASCII white space.
PUNCTUATION = r"[^\w\s]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column) -> Column:
    """Lower-case, trim spaces, then replace each punctuation character by one space.

    Runs are not collapsed, so the result may end in spaces.
    """
    return F.regexp_replace(F.trim(F.lower(_col(c))), PUNCTUATION, " ")


def strip_punctuation(c: str | Column) -> Column:
    """Delete each punctuation character, then trim spaces; case is kept."""
    return F.trim(F.regexp_replace(_col(c), PUNCTUATION, ""))


def review_length(c: str | Column) -> Column:
    """Length in code points; a null text has length 0."""
    return F.coalesce(F.length(_col(c)), F.lit(0))


def display_name(c: str | Column, width: int = 40) -> Column:
    """A title cut to ``width`` characters plus '...' when longer; null stays null."""
    c = _col(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit("..."))).otherwise(c)
