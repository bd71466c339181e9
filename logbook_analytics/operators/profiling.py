"""Counts, distinct values and the years an archive covers.

Every grouped count is a hash aggregate with a map-side partial step, so a
heavily repeated key (one departure place may hold a tenth of all rows) is
combined inside each task before the shuffle.  Results over years are small
(one row per distinct year) and are the only inputs to the ordered steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning_sql import CLEAN_OBS_CTE
from ..functions.numbers import parse_int
from ..functions.text import known
from .topk import first_n


def count_observations(obs: DataFrame) -> DataFrame:
    """``n_obs``: every row, incomplete and repeated ones included."""
    return obs.agg(F.count(F.lit(1)).cast("bigint").alias("n_obs"))


def distinct_known(obs: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Distinct values of a column after space removal, missing ones excluded."""
    return obs.select(known(column).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def distinct_raw(obs: DataFrame, column: str, alias: str = "value") -> DataFrame:
    """Distinct values exactly as written, NULL included as one row."""
    return obs.select(F.col(column).alias(alias)).distinct()


def known_years(obs: DataFrame) -> DataFrame:
    """``year`` of each row whose Year parses as an integer."""
    return obs.select(parse_int("Year").alias("year")).where(F.col("year").isNotNull())


def distinct_years(obs: DataFrame) -> DataFrame:
    return known_years(obs).distinct()


def year_bounds(obs: DataFrame) -> DataFrame:
    """``first_year``, ``last_year``: NULL when no year is known."""
    year = parse_int("Year")
    return obs.agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))


def year_span(obs: DataFrame) -> DataFrame:
    """``year_span``: last year minus first year (no plus one)."""
    year = parse_int("Year")
    return obs.agg((F.max(year) - F.min(year)).cast("int").alias("year_span"))


def observations_per_year(obs: DataFrame) -> DataFrame:
    """``year, n_obs`` for every known year."""
    return known_years(obs).groupBy("year").agg(F.count(F.lit(1)).alias("n_obs"))


def observations_per_decade(obs: DataFrame) -> DataFrame:
    """``decade, n_obs``: the year rounded down to a multiple of ten."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return known_years(obs).groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("n_obs"))


def observations_per_year_month(obs: DataFrame) -> DataFrame:
    """``year, month, n_obs`` for rows where both parse as integers."""
    return (
        obs.select(parse_int("Year").alias("year"), parse_int("Month").alias("month"))
        .dropna()
        .groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )


def year_over_year_change(obs: DataFrame) -> DataFrame:
    """Per observed year: its count, the previous observed year and the change.

    The window runs over the per-year counts (one row per distinct year), not
    over observations.
    """
    per_year = observations_per_year(obs)
    order = Window.orderBy("year")
    return per_year.select(
        "year",
        "n_obs",
        F.lag("year").over(order).alias("prev_year"),
        (F.col("n_obs") - F.lag("n_obs").over(order)).alias("change"),
    )


def first_nationalities(obs: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest cleaned nationalities, ``pos, value``."""
    return first_n(distinct_known(obs, "Nationality"), "value", n)


def first_raw_nationalities(obs: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest nationalities as written, NULL last, ``pos, value``."""
    return first_n(distinct_raw(obs, "Nationality"), "value", n, nulls_last=True)


def count_distinct_departures(obs: DataFrame) -> DataFrame:
    """``n_places``: exact number of distinct known departures."""
    return obs.agg(F.count_distinct(known("VoyageFrom")).alias("n_places"))


def count_groups(counts: DataFrame, alias: str = "n_places") -> DataFrame:
    """Number of rows of a frequency table."""
    return counts.agg(F.count(F.lit(1)).alias(alias))


def nationality_share_per_year(obs: DataFrame) -> DataFrame:
    """``year, nationality, n_obs, share`` of a year's rows with known nationality.

    Counts are aggregated first; the per-year total is a window over that
    aggregate (one row per nationality in the year), not over observations.
    """
    counts = (
        obs.select(parse_int("Year").alias("year"), known("Nationality").alias("nationality"))
        .dropna()
        .groupBy("year", "nationality")
        .agg(F.count(F.lit(1)).alias("n_obs"))
    )
    total = F.sum("n_obs").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("n_obs") / total)


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

COUNT_OBSERVATIONS_SQL = "SELECT count(*) AS n_obs FROM logbook_obs"

DISTINCT_NATIONALITIES_SQL = CLEAN_OBS_CTE + (
    "SELECT DISTINCT nationality AS value FROM clean WHERE nationality IS NOT NULL"
)

DISTINCT_RAW_NATIONALITIES_SQL = "SELECT DISTINCT Nationality AS value FROM logbook_obs"

DISTINCT_YEARS_SQL = CLEAN_OBS_CTE + "SELECT DISTINCT year FROM clean WHERE year IS NOT NULL"

DISTINCT_DEPARTURES_SQL = CLEAN_OBS_CTE + "SELECT DISTINCT origin FROM clean WHERE origin IS NOT NULL"

YEAR_BOUNDS_SQL = CLEAN_OBS_CTE + "SELECT min(year) AS first_year, max(year) AS last_year FROM clean"

YEAR_SPAN_SQL = CLEAN_OBS_CTE + "SELECT max(year) - min(year) AS year_span FROM clean"

OBSERVATIONS_PER_YEAR_SQL = CLEAN_OBS_CTE + "SELECT year, n_obs FROM per_year"

COUNT_DISTINCT_DEPARTURES_SQL = CLEAN_OBS_CTE + "SELECT count(DISTINCT origin) AS n_places FROM clean"

COUNT_DEPARTURE_GROUPS_SQL = CLEAN_OBS_CTE + (
    "SELECT count(*) AS n_places FROM (SELECT origin FROM clean WHERE origin IS NOT NULL GROUP BY origin)"
)

FIRST_NATIONALITIES_SQL = CLEAN_OBS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS pos, value
FROM (SELECT DISTINCT nationality AS value FROM clean WHERE nationality IS NOT NULL)
ORDER BY value LIMIT 5
"""

FIRST_RAW_NATIONALITIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY value NULLS LAST) AS INTEGER) AS pos, value
FROM (SELECT DISTINCT Nationality AS value FROM logbook_obs)
ORDER BY value NULLS LAST LIMIT 5
"""

OBSERVATIONS_PER_YEAR_MONTH_SQL = CLEAN_OBS_CTE + """
SELECT year, month, count(*) AS n_obs FROM clean
WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY year, month
"""

OBSERVATIONS_PER_DECADE_SQL = CLEAN_OBS_CTE + """
SELECT CAST(floor(year / 10.0) * 10 AS INTEGER) AS decade, count(*) AS n_obs
FROM clean WHERE year IS NOT NULL GROUP BY 1
"""

NATIONALITY_SHARE_PER_YEAR_SQL = CLEAN_OBS_CTE + """
SELECT year, nationality, n_obs, n_obs / sum(n_obs) OVER (PARTITION BY year) AS share
FROM (SELECT year, nationality, count(*) AS n_obs FROM clean
      WHERE year IS NOT NULL AND nationality IS NOT NULL GROUP BY year, nationality)
"""

YEAR_OVER_YEAR_CHANGE_SQL = CLEAN_OBS_CTE + """
SELECT year, n_obs, lag(year) OVER (ORDER BY year) AS prev_year,
       n_obs - lag(n_obs) OVER (ORDER BY year) AS change
FROM per_year
"""
