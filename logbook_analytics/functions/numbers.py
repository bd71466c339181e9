"""Parsing numeric text without ever failing a job.

Years, months and days are integers only when the text (after removing
U+0020) is an optional sign followed by ASCII digits, so ``01`` is 1 while
``17?8``, ``7.5`` or ``1.78e3`` are missing.  Temperatures are finite decimal
numbers: an optional sign, digits with an optional fraction, an optional
exponent.  ``nan``, ``inf``, ``27,5`` or ``12.5C`` are missing.

Spark's casts accept more than these shapes (they trim white space and read
``Infinity``), so each parser checks the shape with a regular expression
first and then uses ``try_cast``, which yields NULL rather than raising under
ANSI mode.  Everything is a built-in expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import MISSING_MARKER, known

# Optional sign and ASCII digits; \z, unlike $, allows no line break at the end.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_int(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Cleaned text as an ``int``, or NULL when missing or malformed."""
    text = known(c, marker)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def parse_finite_double(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """Cleaned text as a finite ``double``, or NULL.

    NaN and infinities (including overflow such as ``1e400``) become NULL.
    """
    text = known(c, marker)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def is_int_text(c: Column) -> Column:
    """True where a cleaned, non-missing value is an integer in shape."""
    return c.rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column) -> Column:
    """True where a cleaned, non-missing value is a finite decimal number."""
    value = F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))
    return F.coalesce(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), F.lit(False))
