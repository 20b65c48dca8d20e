"""Column expressions shared by the operators: parsing text into typed values and text cleaning."""

from reviewlens.functions.parsing import (
    exact_true,
    parse_bool,
    parse_double,
    parse_epoch,
    parse_int,
    parse_long,
)
from reviewlens.functions.text import (
    display_name,
    normalize_text,
    review_length,
    strip_punctuation,
)

__all__ = [
    "display_name",
    "exact_true",
    "normalize_text",
    "parse_bool",
    "parse_double",
    "parse_epoch",
    "parse_int",
    "parse_long",
    "review_length",
    "strip_punctuation",
]
