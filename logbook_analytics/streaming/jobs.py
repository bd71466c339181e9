"""Streaming jobs over an archive folder: ``job(spark, data_dir) -> DataFrame``.

Each job streams one table of the folder into a fresh state folder under the
session's checkpoint folder, waits until everything present is processed
and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import DELIVERIES, FEED, LINES, read_observations, table_path
from . import archive_refresh, corrections_by_batch, feed_arrivals, feed_corrections, late_deliveries, lines_ingest
from .common import new_state_folder


def stream_feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "feed-corrections")
    feed_corrections.start_feed_corrections(spark, table_path(data_dir, FEED), state)
    return feed_corrections.corrected_table(spark, read_observations(spark, data_dir), state)


def stream_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "lines-ingest")
    lines_ingest.start_lines_ingest(spark, table_path(data_dir, LINES), state)
    return lines_ingest.ingested_table(spark, state)


def feed_arrivals_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "feed-arrivals")
    feed_arrivals.start_feed_arrivals(spark, table_path(data_dir, FEED), state)
    return feed_arrivals.feed_arrivals_per_day(spark, state)


def compact_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction log after folding it to one row per record."""
    state = new_state_folder(spark, "feed-log")
    feed_corrections.start_feed_corrections(spark, table_path(data_dir, FEED), state)
    feed_corrections.compact_log(spark, state)
    return feed_corrections.winner_log(spark, state)


def refresh_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "archive")
    archive_refresh.refresh_archive(
        spark, read_observations(spark, data_dir), table_path(data_dir, LINES), table_path(data_dir, FEED), state)
    return archive_refresh.archive_records(spark, state)


def stream_late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "late-deliveries")
    late_deliveries.start_deliveries(spark, table_path(data_dir, DELIVERIES), state)
    return late_deliveries.stored_late_deliveries(spark, state)


def stream_corrections_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_state_folder(spark, "corrections-by-batch")
    corrections_by_batch.start_matching(spark, table_path(data_dir, FEED), table_path(data_dir, DELIVERIES), state)
    return corrections_by_batch.corrections_by_batch(spark, read_observations(spark, data_dir), state)
