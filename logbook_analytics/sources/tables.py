"""Reading the archive's tables.

An archive folder holds one Parquet dataset per table.  Reading goes through
``spark.read.parquet`` so that column pruning and filter pushdown reach the
scan; no schema is inferred from data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBSERVATIONS = "logbook_obs"
LINES = "logbook_lines"
FEED = "logbook_feed"
DELIVERIES = "logbook_deliveries"

# Columns of the observation table, in the order of the export header.
OBS_COLUMNS = [
    "RecID",
    "Nationality",
    "Year",
    "Month",
    "Day",
    "VoyageFrom",
    "VoyageTo",
    "ProbTair",
    "Remarks",
]
# Columns of the correction feed.
FEED_COLUMNS = [
    "RecID",
    "arrived_at",
    "source",
    "Nationality",
    "Year",
    "Month",
    "VoyageFrom",
    "VoyageTo",
    "ProbTair",
]
# Fields a feed row replaces in an observation.
CORRECTED_FIELDS = ["Nationality", "Year", "Month", "VoyageFrom", "VoyageTo", "ProbTair"]

OBS_SCHEMA = ", ".join(f"{c} string" for c in OBS_COLUMNS)
LINES_SCHEMA = "file_name string, line_no bigint, value string"
FEED_SCHEMA = (
    "RecID string, arrived_at timestamp, source string, "
    + ", ".join(f"{c} string" for c in CORRECTED_FIELDS)
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside an archive folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one table of an archive folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OBSERVATIONS)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LINES)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, FEED)
