"""Feed deliveries that come behind the watermark.

The feed is delivered in numbered batches.  The watermark of a batch is the
latest arrival time of all earlier ones, and a row behind it is late.  The
stream stores each micro-batch under its id; watermarks follow from one row
per delivery batch when the result is read, so they do not depend on how
Spark cuts the stream, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lookup import bounded_broadcast
from .common import batch_folder, read_sink, run_available, stream_path

DELIVERIES_SCHEMA = "delivery_no bigint, batch_no bigint, RecID string, arrived_at timestamp, source string"


def _rows_folder(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/rows"


def start_deliveries(spark: SparkSession, path: str, state_dir: str, max_files_per_trigger: int | None = None):
    """Take in every delivery file present under ``path`` and stop."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(_rows_folder(state_dir), batch_id))

    return run_available(reader.parquet(stream_path(path)).writeStream.foreachBatch(store), f"{state_dir.rstrip('/')}/progress")


def late_deliveries(deliveries: DataFrame) -> DataFrame:
    """The late rows with their ``watermark`` and ``late_by_seconds``, whole seconds."""
    earlier = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    latest = deliveries.groupBy("batch_no").agg(F.max("arrived_at").alias("latest"))
    watermarks = latest.select("batch_no", F.max("latest").over(earlier).alias("watermark"))
    late_by = F.floor((F.unix_micros("watermark") - F.unix_micros("arrived_at")) / 1_000_000)
    return deliveries.join(bounded_broadcast(watermarks), "batch_no").where("arrived_at < watermark").select(
        "delivery_no", "batch_no", "RecID", "arrived_at", "source", "watermark",
        late_by.cast("bigint").alias("late_by_seconds"))


def stored_late_deliveries(spark: SparkSession, state_dir: str) -> DataFrame:
    """The late rows among everything the stream has taken in."""
    return late_deliveries(read_sink(spark, _rows_folder(state_dir), DELIVERIES_SCHEMA))
