"""The correction feed: deduplication, winners and the corrected table.

Feed rows carry a full new version of six fields of a record.  The version
that counts for a record is the one with the latest ``arrived_at``; among
different rows at the same instant the greatest by source and then the six
fields in binary order (NULL lowest).  That rule is a ``max`` over a struct,
so the winner per record is a hash aggregate whose partial step runs in every
task: a record corrected many times is never gathered in one place, and the
result does not depend on the order in which rows arrive.

Observation rows of one RecID are identical copies, so a record's base row is
any one of them.  The corrected table is a full outer join of the base rows
and the winners on RecID; both sides hold one row per RecID, so the join is
free of skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning_sql import FEED_COLUMNS_SQL, OBS_COLUMNS_SQL, int_sql, known_sql, temp_sql
from ..functions.numbers import parse_finite_double, parse_int
from ..functions.text import known, strip_spaces
from ..sources.tables import CORRECTED_FIELDS, FEED_COLUMNS, OBS_COLUMNS
from .lookup import bounded_broadcast

# Order of precedence among feed rows of one record.
WINNER_ORDER = ["arrived_at", "source", *CORRECTED_FIELDS]


def _one():
    return F.lit(1)


def latest_feed_rows(feed: DataFrame) -> DataFrame:
    """The winning feed row of each RecID, with the feed's own columns."""
    best = F.max(F.struct(*[F.col(c) for c in WINNER_ORDER])).alias("w")
    return feed.groupBy("RecID").agg(best).select(
        "RecID", *[F.col(f"w.{c}").alias(c) for c in WINNER_ORDER]
    )


def feed_winners(feed: DataFrame) -> DataFrame:
    """One row per RecID of the feed: its winning fields and ``updated_at``."""
    return latest_feed_rows(feed).select(
        "RecID", *CORRECTED_FIELDS, F.col("arrived_at").alias("updated_at")
    )


def base_records(obs: DataFrame) -> DataFrame:
    """One row per RecID of the observation table."""
    return obs.dropDuplicates(["RecID"])


def apply_feed_corrections(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """The observation table with the feed applied: newest version wins.

    One row per distinct RecID of either table.  Winning feed fields replace
    the observation's; Day and Remarks come from the observation (NULL for
    new records); ``updated_at`` is the winner's arrival, NULL when the record
    was never in the feed.  Values stay raw.
    """
    return merge_winners(obs, feed_winners(feed))


def merge_winners(obs: DataFrame, winners: DataFrame) -> DataFrame:
    """Full outer join of base records and per-record winners on RecID."""
    base = base_records(obs).alias("o")
    w = winners.alias("w")
    in_feed = F.col("w.RecID").isNotNull()
    return base.join(w, on="RecID", how="full_outer").select(
        "RecID",
        *[
            F.when(in_feed, F.col(f"w.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
            if c in CORRECTED_FIELDS
            else F.col(f"o.{c}").alias(c)
            for c in OBS_COLUMNS
            if c != "RecID"
        ],
        F.col("w.updated_at").alias("updated_at"),
    )


def dedupe_rows(df: DataFrame, columns: list[str], count_col: str = "n_copies") -> DataFrame:
    """One row per distinct row over ``columns`` (NULL equal to NULL), with its copies.

    Most rows are distinct, so counting them before the shuffle would only hold whole input files in memory.
    """
    return df.repartition(*columns).groupBy(*columns).agg(F.count(_one()).alias(count_col))


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """Distinct feed deliveries with ``n_copies``."""
    return dedupe_rows(feed, FEED_COLUMNS)


def dedupe_observations(obs: DataFrame) -> DataFrame:
    """Distinct observation rows with ``n_copies``."""
    return dedupe_rows(obs, OBS_COLUMNS)


def duplicate_record_ids(obs: DataFrame) -> DataFrame:
    """RecIDs in two or more rows: ``n_rows`` and distinct full rows ``n_versions``.

    Rows are first reduced to distinct full rows with their copy counts, then
    summed per RecID.
    """
    return (
        dedupe_observations(obs)
        .groupBy("RecID")
        .agg(F.sum("n_copies").cast("bigint").alias("n_rows"), F.count(_one()).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def _obs_ids(obs: DataFrame) -> DataFrame:
    return obs.select("RecID").distinct().withColumn("in_obs", F.lit(True))


def feed_versions_per_record(feed: DataFrame, obs: DataFrame) -> DataFrame:
    """Per feed RecID: rows, distinct versions, first and last arrival, in_obs."""
    per_record = (
        dedupe_feed(feed)
        .groupBy("RecID")
        .agg(
            F.sum("n_copies").cast("bigint").alias("n_rows"),
            F.count(_one()).alias("n_versions"),
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )
    return per_record.join(_obs_ids(obs), "RecID", "left").select(
        "RecID", "n_rows", "n_versions", "first_arrival", "last_arrival",
        F.coalesce("in_obs", F.lit(False)).alias("in_obs"),
    )


def feed_source_summary(feed: DataFrame, obs: DataFrame) -> DataFrame:
    """Per cleaned channel: rows, distinct rows, redeliveries, corrections, new records.

    Distinct feed rows are summed per channel and RecID before they meet the
    observation ids, so a record with many versions reaches the join as one
    row per channel.
    """
    per_record = (
        dedupe_feed(feed)
        .groupBy(strip_spaces("source").alias("source"), "RecID")
        .agg(F.sum("n_copies").alias("n_rows"), F.count(_one()).alias("n_distinct"))
    )
    return (
        per_record.join(_obs_ids(obs), "RecID", "left")
        .groupBy("source")
        .agg(
            F.sum("n_rows").cast("bigint").alias("n_rows"),
            F.sum("n_distinct").cast("bigint").alias("n_distinct"),
            F.sum(F.when(F.col("in_obs"), F.col("n_distinct")).otherwise(F.lit(0)))
            .cast("bigint")
            .alias("n_corrections"),
        )
        .select(
            "source",
            "n_rows",
            "n_distinct",
            (F.col("n_rows") - F.col("n_distinct")).alias("n_redelivered"),
            "n_corrections",
            (F.col("n_distinct") - F.col("n_corrections")).alias("n_new"),
        )
    )


def correction_field_changes(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """Per corrected field: corrected records and how many the winner changed.

    Fields are compared cleaned (spaces removed, NULL and NA missing), with
    missing equal to missing.  All six counts come from one aggregate.
    """
    both = base_records(obs).alias("o").join(feed_winners(feed).alias("w"), "RecID")
    changed = [
        F.count(
            F.when(~known(F.col(f"o.{c}")).eqNullSafe(known(F.col(f"w.{c}"))), _one())
        ).alias(c)
        for c in CORRECTED_FIELDS
    ]
    totals = both.agg(F.count(_one()).alias("n_records"), *changed)
    stack = ", ".join(f"'{c}', `{c}`" for c in CORRECTED_FIELDS)
    return totals.selectExpr(
        f"stack({len(CORRECTED_FIELDS)}, {stack}) as (field, n_changed)", "n_records"
    ).select("field", "n_records", "n_changed")


def corrected_monthly_mean_temperature(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """Monthly mean temperature of the corrected table, one reading per record."""
    corrected = apply_feed_corrections(obs, feed)
    return (
        corrected.select(parse_int("Month").alias("month"), parse_finite_double("ProbTair").alias("temp"))
        .dropna()
        .groupBy("month")
        .agg(F.avg("temp").alias("mean_temp"))
    )


def corrected_observations_per_year(obs: DataFrame, feed: DataFrame) -> DataFrame:
    """Per year: corrected records and distinct records before correction.

    Both counts come from one aggregation over the two tables tagged and
    unioned, so no join of the per-year results is needed.
    """
    after = apply_feed_corrections(obs, feed).select(
        parse_int("Year").alias("year"), F.lit(1).alias("after"), F.lit(0).alias("before")
    )
    before = base_records(obs).select(
        parse_int("Year").alias("year"), F.lit(0).alias("after"), F.lit(1).alias("before")
    )
    return (
        after.unionByName(before)
        .where(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.sum("after").cast("bigint").alias("n_records"),
            F.sum("before").cast("bigint").alias("n_before"),
        )
    )


# Rows per block when ordering a feed file: the running maximum inside a block
# is a window over at most this many rows, so no file is ever gathered whole.
BLOCK_ROWS = 1 << 20


def late_feed_rows(feed: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Feed rows delivered after a row with a later arrival time.

    Delivery order is the order of the feed's files by path and of rows
    within each file.  A row is late when some row delivered before it
    arrived later; ``seen_until`` is the latest arrival delivered before it
    and ``late_by_seconds`` the gap.

    One file may hold most of the feed, so each file is cut into blocks of
    ``block_rows`` consecutive rows.  The latest arrival before a row is the
    greatest of three running maxima: over earlier rows of its block (a window
    of at most ``block_rows`` rows), over earlier blocks of its file (a window
    over one row per block) and over earlier files (one row per file).
    """
    rows = feed.select(
        *FEED_COLUMNS,
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    ).withColumn("block", F.floor(F.col("row_index") / F.lit(block_rows)))

    def before(order: str, *partition: str):
        spec = Window.partitionBy(*partition) if partition else Window
        return spec.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    in_block = before("row_index", "file_path", "block")
    blocks = rows.groupBy("file_path", "block").agg(F.max("arrived_at").alias("block_max"))
    earlier_blocks = blocks.select(
        "file_path",
        "block",
        F.max("block_max").over(before("block", "file_path")).alias("before_block"),
    )
    earlier_files = (
        blocks.groupBy("file_path")
        .agg(F.max("block_max").alias("file_max"))
        .select("file_path", F.max("file_max").over(before("file_path")).alias("before_file"))
    )
    seen = F.greatest(F.col("before_in_block"), F.col("before_block"), F.col("before_file"))
    return (
        rows.withColumn("before_in_block", F.max("arrived_at").over(in_block))
        .join(bounded_broadcast(earlier_blocks), ["file_path", "block"])
        .join(bounded_broadcast(earlier_files), "file_path")
        .withColumn("seen_until", seen)
        .where(F.col("arrived_at") < F.col("seen_until"))
        .select(
            *FEED_COLUMNS,
            F.element_at(F.split("file_path", "/"), -1).alias("file_name"),
            "row_index",
            "seen_until",
            (F.unix_micros("seen_until") - F.unix_micros("arrived_at")).cast("double").alias("late_by_us"),
        )
        .withColumn("late_by_seconds", F.col("late_by_us") / 1e6)
        .drop("late_by_us")
    )


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

DEDUPE_OBSERVATIONS_SQL = f"SELECT {OBS_COLUMNS_SQL}, count(*) AS n_copies FROM logbook_obs GROUP BY ALL"

DEDUPE_FEED_SQL = f"SELECT {FEED_COLUMNS_SQL}, count(*) AS n_copies FROM logbook_feed GROUP BY ALL"

DUPLICATE_RECORD_IDS_SQL = f"""
SELECT RecID, sum(c) AS n_rows, count(*) AS n_versions FROM (
  SELECT {OBS_COLUMNS_SQL}, count(*) AS c FROM logbook_obs GROUP BY ALL
) GROUP BY RecID HAVING sum(c) >= 2
"""

# Winning feed row per RecID: latest arrival, then the greatest row in binary order, NULL lowest.
_FEED_WINNERS_CTE = f"""
WITH ranked AS (
  SELECT {FEED_COLUMNS_SQL}, row_number() OVER (
    PARTITION BY RecID ORDER BY arrived_at DESC NULLS LAST, source DESC NULLS LAST,
      Nationality DESC NULLS LAST, Year DESC NULLS LAST, Month DESC NULLS LAST,
      VoyageFrom DESC NULLS LAST, VoyageTo DESC NULLS LAST, ProbTair DESC NULLS LAST) AS r
  FROM logbook_feed
), winners AS (SELECT * EXCLUDE (r) FROM ranked WHERE r = 1),
base AS (SELECT DISTINCT ON (RecID) {OBS_COLUMNS_SQL} FROM logbook_obs),
corrected AS (
  SELECT coalesce(w.RecID, o.RecID) AS RecID,
         CASE WHEN w.RecID IS NOT NULL THEN w.Nationality ELSE o.Nationality END AS Nationality,
         CASE WHEN w.RecID IS NOT NULL THEN w.Year ELSE o.Year END AS Year,
         CASE WHEN w.RecID IS NOT NULL THEN w.Month ELSE o.Month END AS Month,
         o.Day AS Day,
         CASE WHEN w.RecID IS NOT NULL THEN w.VoyageFrom ELSE o.VoyageFrom END AS VoyageFrom,
         CASE WHEN w.RecID IS NOT NULL THEN w.VoyageTo ELSE o.VoyageTo END AS VoyageTo,
         CASE WHEN w.RecID IS NOT NULL THEN w.ProbTair ELSE o.ProbTair END AS ProbTair,
         o.Remarks AS Remarks, w.arrived_at AS updated_at
  FROM base o FULL OUTER JOIN winners w ON o.RecID = w.RecID
)
"""

APPLY_FEED_CORRECTIONS_SQL = _FEED_WINNERS_CTE + "SELECT * FROM corrected"

CORRECTED_MONTHLY_MEAN_TEMPERATURE_SQL = _FEED_WINNERS_CTE + f"""
SELECT month, avg(temp) AS mean_temp FROM (
  SELECT {int_sql('Month')} AS month, {temp_sql('ProbTair')} AS temp FROM corrected
) WHERE month IS NOT NULL AND temp IS NOT NULL GROUP BY month
"""

CORRECTED_OBSERVATIONS_PER_YEAR_SQL = _FEED_WINNERS_CTE + f"""
, after AS (SELECT {int_sql('Year')} AS year, count(*) AS n FROM corrected GROUP BY 1),
  before AS (SELECT {int_sql('Year')} AS year, count(*) AS n FROM base GROUP BY 1)
SELECT coalesce(a.year, b.year) AS year, CAST(coalesce(a.n, 0) AS BIGINT) AS n_records,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n_before
FROM after a FULL OUTER JOIN before b ON a.year = b.year
WHERE coalesce(a.year, b.year) IS NOT NULL
"""

CORRECTION_FIELD_CHANGES_SQL = _FEED_WINNERS_CTE + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, count(*) AS n_records, "
    f"count(*) FILTER (WHERE {known_sql('o.' + c)} IS DISTINCT FROM {known_sql('w.' + c)}) AS n_changed "
    f"FROM base o JOIN winners w ON o.RecID = w.RecID"
    for c in ["Nationality", "Year", "Month", "VoyageFrom", "VoyageTo", "ProbTair"]
)

FEED_VERSIONS_PER_RECORD_SQL = f"""
SELECT RecID, sum(c) AS n_rows, count(*) AS n_versions, min(arrived_at) AS first_arrival,
       max(arrived_at) AS last_arrival,
       RecID IN (SELECT RecID FROM logbook_obs) AS in_obs
FROM (SELECT {FEED_COLUMNS_SQL}, count(*) AS c FROM logbook_feed GROUP BY ALL) GROUP BY RecID
"""

FEED_SOURCE_SUMMARY_SQL = f"""
WITH d AS (SELECT {FEED_COLUMNS_SQL}, count(*) AS c FROM logbook_feed GROUP BY ALL)
SELECT replace(source, ' ', '') AS source, sum(c) AS n_rows, count(*) AS n_distinct,
       sum(c) - count(*) AS n_redelivered,
       count(*) FILTER (WHERE RecID IN (SELECT RecID FROM logbook_obs)) AS n_corrections,
       count(*) FILTER (WHERE RecID NOT IN (SELECT RecID FROM logbook_obs)) AS n_new
FROM d GROUP BY 1
"""
