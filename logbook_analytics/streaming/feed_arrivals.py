"""Daily feed deliveries per channel, counted as the feed streams in.

Redelivered copies are rows equal in all columns.  Each micro-batch stores its
distinct rows under its batch id, and copies that came in different batches
are dropped when the counts are read, so a row counts once however late it
arrives, and the stream keeps no state.  The day is the UTC calendar date of
the arrival, computed from epoch seconds so that it does not depend on the
session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_spaces
from ..sources.tables import FEED_COLUMNS, FEED_SCHEMA
from .common import batch_folder, read_sink, run_available, stream_path


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_partials(rows: DataFrame) -> DataFrame:
    """Deliveries per (UTC day, cleaned channel, RecID)."""
    return rows.groupBy(
        utc_day(F.col("arrived_at")).alias("day"), strip_spaces("source").alias("source"), "RecID"
    ).agg(F.count(F.lit(1)).alias("n"))


def daily_counts(partials: DataFrame) -> DataFrame:
    """``day, source, n_rows, n_records`` from partial counts."""
    return partials.groupBy("day", "source").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count_distinct("RecID").alias("n_records")
    )


def _rows_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/rows"


def start_feed_arrivals(spark: SparkSession, feed_path: str, state_dir: str, max_files_per_trigger: int | None = None):
    """Take in every feed file present under ``feed_path`` and stop."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(FEED_COLUMNS)
        rows.write.mode("overwrite").parquet(batch_folder(_rows_folder(state_dir), batch_id))

    stream = reader.parquet(stream_path(feed_path)).writeStream.foreachBatch(store)
    return run_available(stream, f"{state_dir.rstrip('/')}/progress")


def feed_arrivals_per_day(spark: SparkSession, state_dir: str) -> DataFrame:
    """Daily counts over everything the stream has processed."""
    rows = read_sink(spark, _rows_folder(state_dir), FEED_SCHEMA)
    return daily_counts(daily_partials(rows.dropDuplicates(FEED_COLUMNS)))
