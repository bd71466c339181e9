"""Shared pieces of the streaming jobs.

Every job here is a Structured Streaming query whose sink is ``foreachBatch``
writing Parquet into a folder named after the micro-batch id, with
``overwrite``.  Spark replays an unfinished micro-batch with the same id
after a restart, so a replay rewrites the same folder: each input row
reaches the sink exactly once.  Progress (which files were read) lives in
the query's checkpoint folder, so a restarted query resumes where it
stopped.  Jobs run with ``availableNow``: they process everything present
and stop, which suits scheduled runs; ``processingTime`` triggers work the
same way for a long-running query.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def stream_path(path: str) -> str:
    """A glob matching exactly ``path``, which may be a single file.

    The file stream source only accepts folders or globs; bracketing the last
    character turns a file path into a glob without widening it.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def new_state_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for a run's sink and progress, under the session's checkpoint folder.

    The checkpoint folder (``spark.checkpoint.dir``) is the cluster's shared,
    reliable storage; without it a streaming run has nowhere safe to keep
    its progress, so this fails rather than falling back to a local folder.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder before running streaming jobs")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def run_available(query_writer, checkpoint: str):
    """Start a stream on everything available, wait for it, and return the query."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All rows written to a sink folder, without the batch column."""
    return spark.read.schema(schema).parquet(root)
