"""Ingesting logbook export files continuously as they land.

Export files land as line tables (``file_name, line_no, value``, one Parquet
file per export or several, which may land at different times).  Each
micro-batch is parsed with the quote-aware reading and written under its
batch id, so a replayed micro-batch rewrites exactly what it wrote before.
Reading keeps the latest row of each line, so an export that lands twice
replaces its own rows instead of adding them.  The stream's
progress folder remembers which files were read across restarts.

A stream needs its schema up front, so the column names are a parameter
(the logbook layout by default) rather than read from a header line; header
lines are recognised by their first field and skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lines import HEADER_MARKER, quoted_rows
from ..sources.tables import LINES_SCHEMA, OBS_COLUMNS
from .common import batch_folder, read_sink, run_available, stream_path


def parse_export_lines(lines: DataFrame, columns: Sequence[str] = OBS_COLUMNS,
                       marker: str = HEADER_MARKER) -> DataFrame:
    """Quote-aware parse of line rows into ``file_name, line_no`` and the columns.

    Blank lines and header lines (first field equal to the marker) yield no
    row; empty and absent fields are NULL; extra fields are dropped.
    """
    return quoted_rows(lines, list(columns), marker)


def _rows_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/rows"


def output_schema(columns: Sequence[str] = OBS_COLUMNS) -> str:
    return "file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in columns)


def start_lines_ingest(spark: SparkSession, landing_path: str, state_dir: str,
                       columns: Sequence[str] = OBS_COLUMNS, marker: str = HEADER_MARKER,
                       max_files_per_trigger: int | None = None):
    """Ingest every export present under ``landing_path`` and stop."""
    rows_dir = _rows_folder(state_dir)
    reader = spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(stream_path(landing_path))

    def append(batch: DataFrame, batch_id: int) -> None:
        parse_export_lines(batch, columns, marker).write.mode("overwrite").parquet(batch_folder(rows_dir, batch_id))

    return run_available(lines.writeStream.foreachBatch(append), f"{state_dir.rstrip('/')}/progress")


def ingested_table(spark: SparkSession, state_dir: str, columns: Sequence[str] = OBS_COLUMNS) -> DataFrame:
    """All rows ingested so far, one per (file_name, line_no)."""
    rows = read_sink(spark, _rows_folder(state_dir), f"{output_schema(columns)}, batch_id bigint")
    latest = rows.groupBy("file_name", "line_no").agg(F.max(F.struct("batch_id", *columns)).alias("row"))
    return latest.select("file_name", "line_no", *[f"row.`{c}`" for c in columns])
