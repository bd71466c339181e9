"""The archive's history: every version of every record, with the time it was valid.

A record's version changes whenever feed rows arrive for it.  Rows that
arrive at the same instant make one version, and the greatest of them gives
its fields, as in the corrected table.  Because a later arrival always wins,
each version follows from the rows of its own instant; no version has to be
replayed from the ones before.

The observations are brought together once, in one join with the versions.
A few records may have very many versions; they are found first and joined
apart.  The end of such a version's time is the next arrival, looked up within
its day and, for a day's last version, among the first arrivals of the
record's days, so no such record is ordered as a whole.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import CORRECTED_FIELDS, OBS_COLUMNS
from .feed import WINNER_ORDER, base_records

HISTORY_COLUMNS = ["RecID", "valid_from", "valid_to", *OBS_COLUMNS[1:]]
# Feed rows of one record that a single task may order and join.
MAX_TOGETHER = 100_000


def often_corrected(feed: DataFrame) -> list[str]:
    """Record numbers with more than ``MAX_TOGETHER`` feed rows, so at most one for each so many rows."""
    return [r["RecID"] for r in feed.groupBy("RecID").count().where((F.col("count") > MAX_TOGETHER) & F.col("RecID").isNotNull()).collect()]


def feed_versions(feed: DataFrame, by_day: bool = True) -> DataFrame:
    """``RecID, valid_from, valid_to`` and the corrected fields for each arrival of each record.

    Without ``by_day`` all versions of a record are ordered in one task.
    """
    rest = [c for c in WINNER_ORDER if c != "arrived_at"]
    dated = feed.dropna(subset=["RecID", "arrived_at"])
    versions = (dated if by_day else dated.repartition("RecID")).groupBy("RecID", F.col("arrived_at").alias("valid_from")).agg(
        F.max(F.struct(*rest)).alias("w")).select("RecID", "valid_from", *[f"w.{c}" for c in CORRECTED_FIELDS])
    following = F.lead("valid_from")
    if not by_day:
        return versions.withColumn("valid_to", following.over(Window.partitionBy("RecID").orderBy("valid_from")))
    versions = versions.withColumn("day", F.to_date("valid_from"))
    days = versions.groupBy("RecID", "day").agg(F.min("valid_from").alias("first")).select(
        "RecID", "day", F.lead("first").over(Window.partitionBy("RecID").orderBy("day")).alias("next_day"))
    same_day = following.over(Window.partitionBy("RecID", "day").orderBy("valid_from"))
    return versions.withColumn("later", same_day).join(days, ["RecID", "day"]).select(
        "RecID", "valid_from", F.coalesce("later", "next_day").alias("valid_to"), *CORRECTED_FIELDS)


def record_history(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per version: ``RecID, valid_from, valid_to`` and the observation columns, raw.

    An observation's own version has ``valid_from`` NULL, a record's last one
    ``valid_to`` NULL.  Day and Remarks never change; records that only the
    feed has lack them.
    """
    often = F.col("RecID").isin(often_corrected(feed))
    originals = feed.groupBy("RecID").agg(F.min("arrived_at").alias("valid_to"))
    versions = originals.unionByName(feed_versions(feed.where(~often), by_day=False), allowMissingColumns=True)
    both = base_records(obs).withColumn("observed", F.lit(True)).alias("o").join(versions.alias("v"), "RecID", "full_outer")
    original = F.col("valid_from").isNull()
    history = both.where("observed OR valid_from IS NOT NULL").select("RecID", "valid_from", "valid_to", *[
        F.when(original, F.col(f"o.{c}")).otherwise(F.col(f"v.{c}")).alias(c) if c in CORRECTED_FIELDS else c for c in OBS_COLUMNS[1:]])
    unchanged = base_records(obs.where(often)).select("RecID", "Day", "Remarks")
    return history.unionByName(feed_versions(feed.where(often)).join(unchanged, "RecID", "left").select(HISTORY_COLUMNS))


def write_history(history: DataFrame, path: str) -> None:
    """Store the history in the new folder ``path``, current versions apart from past ones."""
    history.withColumn("current", F.col("valid_to").isNull()).write.partitionBy("current").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(HISTORY_COLUMNS)


def as_of(history: DataFrame, instant: datetime.datetime) -> DataFrame:
    """The archive's records as the feed had left them at an instant, one row per RecID."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= F.lit(instant))
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(instant))
    return history.where(begun & lasts).select(OBS_COLUMNS)


# The same result as DuckDB SQL over views named after the tables.
RECORD_HISTORY_SQL = f"""
WITH versions AS (
  SELECT DISTINCT ON (RecID, arrived_at) * FROM logbook_feed
  ORDER BY RecID, arrived_at, {", ".join(f"{c} DESC NULLS LAST" for c in WINNER_ORDER[1:])}
), base AS (SELECT DISTINCT ON (RecID) * FROM logbook_obs)
SELECT RecID, NULL::TIMESTAMPTZ AS valid_from, (SELECT min(arrived_at) FROM versions v WHERE v.RecID = base.RecID) AS valid_to,
       {", ".join(OBS_COLUMNS[1:])} FROM base
UNION ALL
SELECT v.RecID, v.arrived_at, lead(v.arrived_at) OVER (PARTITION BY v.RecID ORDER BY v.arrived_at),
       {", ".join(f"{'v' if c in CORRECTED_FIELDS else 'o'}.{c}" for c in OBS_COLUMNS[1:])}
FROM versions v LEFT JOIN base o ON o.RecID = v.RecID
"""
