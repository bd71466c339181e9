"""Sources: archive tables and export text lines."""
from .tables import (
    CORRECTED_FIELDS,
    FEED,
    FEED_COLUMNS,
    FEED_SCHEMA,
    LINES,
    LINES_SCHEMA,
    OBS_COLUMNS,
    OBS_SCHEMA,
    OBSERVATIONS,
    read_feed,
    read_lines,
    read_observations,
    read_table,
    table_path,
)

__all__ = [
    "CORRECTED_FIELDS",
    "FEED",
    "FEED_COLUMNS",
    "FEED_SCHEMA",
    "LINES",
    "LINES_SCHEMA",
    "OBSERVATIONS",
    "OBS_COLUMNS",
    "OBS_SCHEMA",
    "read_feed",
    "read_lines",
    "read_observations",
    "read_table",
    "table_path",
]
