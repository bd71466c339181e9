"""Refreshing the archive from export files and the correction feed.

Each run takes in the files that arrived since the last one, merges them with
what is stored and publishes two tables: the clean records, and the rejected
ones with their reasons.  A run without new files publishes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.archive import accepted_records, checked_records
from ..operators.feed import feed_winners
from .feed_corrections import start_feed_corrections, winner_log
from .lines_ingest import ingested_table, start_lines_ingest


def refresh_archive(spark: SparkSession, obs: DataFrame, lines_path: str, feed_path: str, archive_dir: str) -> None:
    """Take in new export and feed files and publish ``records`` and ``quarantine`` under ``archive_dir``."""
    root = archive_dir.rstrip("/")
    start_lines_ingest(spark, lines_path, f"{root}/lines")
    start_feed_corrections(spark, feed_path, f"{root}/feed")
    checked = checked_records(
        obs, ingested_table(spark, f"{root}/lines"), feed_winners(winner_log(spark, f"{root}/feed"))
    ).checkpoint(eager=True)
    accepted_records(checked).write.mode("overwrite").parquet(f"{root}/records")
    checked.where("reasons IS NOT NULL").write.mode("overwrite").parquet(f"{root}/quarantine")


def archive_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The clean records as last published."""
    return spark.read.parquet(f"{archive_dir.rstrip('/')}/records")


def quarantined_records(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The rejected records and lines as last published, raw, with ``reasons``."""
    return spark.read.parquet(f"{archive_dir.rstrip('/')}/quarantine")
