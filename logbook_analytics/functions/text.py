"""Column expressions for cleaning logbook text.

Logbook values arrive exactly as clerks transcribed them.  The cleaning rule
used throughout the library is deliberately narrow: only the ordinary space
U+0020 is removed (inside values too, so ``La Habana`` becomes ``LaHabana``),
while tabs, no-break spaces, case and accents are kept.  The text ``NA`` left
after that removal marks a missing value.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation.  The only Python helper is :func:`place_key`, which needs
Unicode normalisation that Spark does not offer; callers apply it to distinct
spellings only, never to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The text that marks a missing value once spaces are removed.
MISSING_MARKER = "NA"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Delete every U+0020 from a string; NULL stays NULL."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def known(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """The value with spaces removed, or NULL when it is NULL or the marker.

    The empty string stays a value: only NULL and the marker are missing.
    """
    return F.nullif(strip_spaces(c), F.lit(marker))


def is_missing(c: Column | str, marker: str = MISSING_MARKER) -> Column:
    """True where :func:`known` would give NULL."""
    return known(c, marker).isNull()


def normalize_place(text: str | None) -> str | None:
    """NFC form, case-folded, with every white-space character removed."""
    if text is None:
        return None
    folded = unicodedata.normalize("NFC", text).casefold()
    return "".join(ch for ch in folded if not ch.isspace())


def _make_place_key_udf():
    # Built inside a factory so that the function travels to Python workers by
    # value and needs only the standard library there.
    @F.pandas_udf(StringType())
    def place_key_udf(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        def normal(text):
            folded = ud.normalize("NFC", text).casefold()
            return "".join(ch for ch in folded if not ch.isspace())

        return values.map(normal, na_action="ignore")

    return place_key_udf


_place_key_udf = _make_place_key_udf()


def place_key(c: Column | str) -> Column:
    """Key under which spellings of one place meet.

    Two spellings share a key when they differ only in case, white space
    (spaces, tabs, no-break spaces) or Unicode composition; accents stay.
    Runs as an Arrow-batched pandas UDF, so apply it after reducing the data
    to distinct spellings.
    """
    return _place_key_udf(_col(c))
