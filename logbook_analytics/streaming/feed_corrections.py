"""Applying the correction feed continuously.

Each micro-batch of feed rows is reduced to its winning row per RecID (the
same order-independent rule as the batch merge) and upserted into a winner
log: one Parquet folder per batch id, overwritten on replay.  Because the
winner rule is a maximum, merging the log again gives the same winners
whatever the order of arrival and the batch sizes, and replaying a batch
after a restart cannot apply a row twice.

The corrected table is the observation table merged with the winners of the
log.  The log holds at most one row per record per batch;
:func:`compact_log` folds it down to one row per record when it grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import feed_winners, latest_feed_rows, merge_winners
from ..sources.tables import FEED_SCHEMA
from .common import batch_folder, read_sink, run_available, stream_path


def _log_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/winners"


def _part(state_dir: str, compacted: bool, batch_id: int) -> str:
    return batch_folder(f"{_log_folder(state_dir)}/compacted={str(compacted).lower()}", batch_id)


def start_feed_corrections(spark: SparkSession, feed_path: str, state_dir: str,
                           max_files_per_trigger: int | None = None):
    """Process every feed file present under ``feed_path`` and stop.

    ``state_dir`` keeps the winner log and the stream's progress; running
    again with the same ``state_dir`` applies only files not yet processed.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(stream_path(feed_path))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest_feed_rows(batch).write.mode("overwrite").parquet(_part(state_dir, False, batch_id))

    return run_available(feed.writeStream.foreachBatch(upsert), f"{state_dir.rstrip('/')}/progress")


def _current_log(spark: SparkSession, state_dir: str) -> tuple[DataFrame, int, int]:
    """The rows of the last compaction and of later batches, with the last batch of both."""
    rows = read_sink(spark, _log_folder(state_dir), f"{FEED_SCHEMA}, compacted boolean, batch_id bigint")
    folded, last = rows.agg(F.max(F.when(F.col("compacted"), F.col("batch_id"))), F.max("batch_id")).first()
    folded = -1 if folded is None else folded
    current = rows.where(F.when(F.col("compacted"), F.col("batch_id") == folded).otherwise(F.col("batch_id") > folded))
    return current.drop("compacted", "batch_id"), folded, -1 if last is None else last


def winner_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feed rows that count so far: at most one per record per micro-batch."""
    return _current_log(spark, state_dir)[0]


def corrected_table(spark: SparkSession, obs: DataFrame, state_dir: str) -> DataFrame:
    """The observation table with every processed feed row applied."""
    return merge_winners(obs, feed_winners(winner_log(spark, state_dir)))


def compact_log(spark: SparkSession, state_dir: str) -> None:
    """Fold the log to one winning row per record; later merges read the folded log.

    Run it while no stream writes to ``state_dir``.  The batches it replaces
    are no longer read and may be deleted.
    """
    rows, folded, last = _current_log(spark, state_dir)
    if last > folded:
        latest_feed_rows(rows).write.mode("overwrite").parquet(_part(state_dir, True, last))
