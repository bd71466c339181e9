"""Corrections per delivery batch, from two streams: the feed and its deliveries.

Both streams are joined on what identifies a delivery.  Whichever side comes
first waits in the stream's state, however long, so that every row counts;
on a cluster the state belongs in the RocksDB state store.  Matches are stored
per micro-batch, and the counts follow from them.

Most observations have no correction, yet all have to be brought together
with the feed by record number.  So they travel as a hash of their known
fields and a flag for each missing one, not with their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleaning_sql import FEED_COLUMNS_SQL, known_sql
from ..functions.text import known
from ..operators.feed import base_records
from ..sources.tables import CORRECTED_FIELDS, FEED_COLUMNS, FEED_SCHEMA
from .common import batch_folder, read_sink, run_available, stream_path
from .late_deliveries import DELIVERIES_SCHEMA

DELIVERY = ["RecID", "arrived_at", "source"]


def _matches(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/matches"


def start_matching(spark: SparkSession, feed_path: str, deliveries_path: str, state_dir: str,
                   max_files_per_trigger: int | None = None):
    """Match every feed row and delivery present with those seen so far, and stop.

    Running again with the same ``state_dir`` goes on with new files only.
    """

    def stream(schema: str, path: str) -> DataFrame:
        reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(stream_path(path))

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.groupBy(FEED_COLUMNS).agg(F.min("batch_no").alias("batch_no")).write.mode("overwrite").parquet(
            batch_folder(_matches(state_dir), batch_id))

    matched = stream(FEED_SCHEMA, feed_path).join(
        stream(DELIVERIES_SCHEMA, deliveries_path).select(*DELIVERY, "batch_no"), DELIVERY)
    return run_available(matched.writeStream.foreachBatch(store), f"{state_dir.rstrip('/')}/progress")


def _compared(*columns: str) -> list[Column]:
    """``columns`` and all that a comparison needs: ``known_fields``, a 64-bit hash, and ``missing``, for each field whether it is.

    The hash passes over missing values, so rows are only equal if they also lack the same fields.
    """
    fields = [known(c) for c in CORRECTED_FIELDS]
    return [*[F.col(c) for c in columns], F.xxhash64(*fields).alias("known_fields"), F.array(*[f.isNull() for f in fields]).alias("missing")]


def corrections_by_batch(spark: SparkSession, obs: DataFrame, state_dir: str) -> DataFrame:
    """``batch_no, n_corrections, n_changed, n_filled`` over everything matched so far.

    A feed row belongs to the first batch that delivered it and counts once,
    however often it was delivered.  Corrections are rows about records in
    ``obs``; ``n_changed`` of them differ from the observation in some field and
    ``n_filled`` have a value where it has none.
    """
    rows = read_sink(spark, _matches(state_dir), f"{FEED_SCHEMA}, batch_no bigint").groupBy(FEED_COLUMNS).agg(
        F.min("batch_no").alias("batch_no")).select(_compared("RecID", "batch_no")).alias("f")
    both = rows.join(base_records(obs.select(_compared("RecID"))).alias("o"), "RecID")
    changed = (F.col("f.known_fields") != F.col("o.known_fields")) | (F.col("f.missing") != F.col("o.missing"))
    filled = F.lit(False)
    for i in range(len(CORRECTED_FIELDS)):
        filled = filled | (F.col("o.missing")[i] & ~F.col("f.missing")[i])
    return both.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_corrections"), F.count_if(changed).alias("n_changed"), F.count_if(filled).alias("n_filled"))


# The same result as DuckDB SQL over the whole tables.
CORRECTIONS_BY_BATCH_SQL = f"""
WITH first AS (SELECT RecID, arrived_at, source, min(batch_no) AS batch_no FROM logbook_deliveries GROUP BY ALL),
  f AS (SELECT DISTINCT {FEED_COLUMNS_SQL} FROM logbook_feed),
  o AS (SELECT DISTINCT ON (RecID) * FROM logbook_obs)
SELECT batch_no, count(*) AS n_corrections,
       count(*) FILTER (WHERE {" OR ".join(f"{known_sql('f.' + c)} IS DISTINCT FROM {known_sql('o.' + c)}" for c in CORRECTED_FIELDS)}) AS n_changed,
       count(*) FILTER (WHERE {" OR ".join(f"({known_sql('f.' + c)} IS NOT NULL AND {known_sql('o.' + c)} IS NULL)" for c in CORRECTED_FIELDS)}) AS n_filled
FROM f JOIN first ON f.RecID = first.RecID AND f.arrived_at = first.arrived_at AND f.source = first.source
JOIN o ON o.RecID = f.RecID GROUP BY batch_no
"""
