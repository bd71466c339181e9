"""Building small logbook inputs inside tests."""

from __future__ import annotations

from logbook_analytics.sources.tables import FEED_SCHEMA, LINES_SCHEMA, OBS_COLUMNS, OBS_SCHEMA

SEVEN = ["RecID", "Nationality", "Year", "Month", "VoyageFrom", "VoyageTo", "ProbTair"]


def lines_df(spark, lines: list[str], file_name: str = "logbook-000000000.csv"):
    """A line table holding one file with the given lines."""
    rows = [(file_name, i + 1, value) for i, value in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def obs_df(spark, rows: list[tuple]):
    """An observation table; rows give the first columns, the rest are NULL."""
    full = [tuple(r) + (None,) * (len(OBS_COLUMNS) - len(r)) for r in rows]
    return spark.createDataFrame(full, OBS_SCHEMA)


def obs_from_seven(spark, rows: list[tuple]):
    """Observation rows given as the seven analysed columns (Day and Remarks NULL)."""
    full = [(r[0], r[1], r[2], r[3], None, r[4], r[5], r[6], None) for r in rows]
    return spark.createDataFrame(full, OBS_SCHEMA)


def feed_df(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, FEED_SCHEMA)
