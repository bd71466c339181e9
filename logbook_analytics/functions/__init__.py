"""Column-level building blocks: cleaning, number parsing and line splitting."""
from .numbers import is_decimal_text, is_int_text, parse_finite_double, parse_int
from .text import MISSING_MARKER, is_missing, known, normalize_place, place_key, strip_spaces

__all__ = [
    "MISSING_MARKER",
    "is_decimal_text",
    "is_int_text",
    "is_missing",
    "known",
    "normalize_place",
    "parse_finite_double",
    "parse_int",
    "place_key",
    "strip_spaces",
]
