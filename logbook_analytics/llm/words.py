"""Words of a text as bytes, the way lexical search and resampling count them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Lower-cases A-Z and turns every ASCII character but letters and digits into a space; other bytes stay.
TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of letters, digits and characters beyond ASCII.  None for a NULL."""
    return text.translate(TABLE).split() if text else []


def as_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The values of a string column in UTF-8, one at a time."""
    return (value.as_py() for value in column.cast(pa.large_string()).cast(pa.large_binary()))
