"""The years with the fewest and the most observations, ties kept.

The bounds are one aggregate row, unpivoted to two rows (``min`` and
``max``); the per-year counts are matched to them with an equi-join on the
count.  The bound side has exactly two rows by construction, so it is
broadcast: no observation data moves for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning_sql import CLEAN_OBS_CTE
from .profiling import observations_per_year


def yearly_count_bounds(per_year: DataFrame) -> DataFrame:
    """``min_obs, max_obs`` over the per-year counts; NULL when empty."""
    return per_year.agg(F.min("n_obs").alias("min_obs"), F.max("n_obs").alias("max_obs"))


def extreme_years(per_year: DataFrame) -> DataFrame:
    """``extreme, year, n_obs``: every year at the least or greatest count."""
    bounds = yearly_count_bounds(per_year).selectExpr(
        "stack(2, 'min', min_obs, 'max', max_obs) as (extreme, n_obs)"
    ).where(F.col("n_obs").isNotNull())
    return per_year.join(F.broadcast(bounds), on="n_obs").select("extreme", "year", "n_obs")


def extreme_year_lists(extremes: DataFrame) -> DataFrame:
    """``extreme, n_obs, years``: the tied years ascending, joined by ", ".

    Each group holds only the years tied at one bound.
    """
    years = F.array_join(F.sort_array(F.collect_list("year")).cast("array<string>"), ", ")
    return extremes.groupBy("extreme", "n_obs").agg(years.alias("years"))


def extreme_years_of(obs: DataFrame) -> DataFrame:
    return extreme_years(observations_per_year(obs))


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

YEARLY_COUNT_BOUNDS_SQL = CLEAN_OBS_CTE + "SELECT min(n_obs) AS min_obs, max(n_obs) AS max_obs FROM per_year"

EXTREME_YEARS_SQL = CLEAN_OBS_CTE + """
SELECT 'min' AS extreme, year, n_obs FROM per_year WHERE n_obs = (SELECT min(n_obs) FROM per_year)
UNION ALL
SELECT 'max' AS extreme, year, n_obs FROM per_year WHERE n_obs = (SELECT max(n_obs) FROM per_year)
"""

EXTREME_YEAR_LISTS_SQL = CLEAN_OBS_CTE + """
, ext AS (
  SELECT 'min' AS extreme, year, n_obs FROM per_year WHERE n_obs = (SELECT min(n_obs) FROM per_year)
  UNION ALL
  SELECT 'max' AS extreme, year, n_obs FROM per_year WHERE n_obs = (SELECT max(n_obs) FROM per_year)
)
SELECT extreme, n_obs, string_agg(CAST(year AS VARCHAR), ', ' ORDER BY year) AS years
FROM ext GROUP BY extreme, n_obs
"""
