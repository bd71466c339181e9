"""Joining a large table against a small statistics table.

Per-month means, per-group corrections and similar tables have one row per
key, and their keys are few but hot: each month holds about a twelfth of all
readings.  A shuffle join on such keys would send a twelfth of the data to
one task, so the small side is broadcast instead, but only after its size is
known: it is stored with ``checkpoint()`` (it is an aggregate, computed
once), counted, and marked for broadcast when it is within the bound.
Beyond the bound the join shuffles and adaptive execution splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup table may hold and still be broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` stored, and marked for broadcast when it has at most ``max_rows`` rows."""
    stored = table.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
