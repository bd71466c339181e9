"""The cleaning rules of the library written as DuckDB SQL text.

Queries that have an equivalent DuckDB statement build it from these pieces,
over views named after the tables (``logbook_obs``, ``logbook_lines``,
``logbook_feed``): every U+0020 deleted, ``NA`` missing, integers as an
optional sign and digits, temperatures as finite decimal numbers.  The
statements are written independently of the Spark code, so the test suite can
run them in DuckDB and compare their rows with the Spark queries.
"""

from __future__ import annotations


def known_sql(c: str) -> str:
    return f"nullif(replace({c}, ' ', ''), 'NA')"


def int_sql(c: str) -> str:
    t = f"replace({c}, ' ', '')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def temp_sql(c: str) -> str:
    t = f"replace({c}, ' ', '')"
    v = (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


# The observation table with cleaned, typed columns; every row kept.
CLEAN_OBS_CTE = f"""
WITH clean AS (
  SELECT RecID,
         {known_sql('Nationality')} AS nationality,
         {int_sql('Year')} AS year,
         {int_sql('Month')} AS month,
         {int_sql('Day')} AS day,
         {known_sql('VoyageFrom')} AS origin,
         {known_sql('VoyageTo')} AS destination,
         {temp_sql('ProbTair')} AS temp,
         Remarks
  FROM logbook_obs
), routes AS (
  SELECT origin, destination FROM clean WHERE origin IS NOT NULL AND destination IS NOT NULL
), directed AS (
  SELECT origin, destination, count(*) AS n_obs FROM routes GROUP BY origin, destination
), per_year AS (
  SELECT year, count(*) AS n_obs FROM clean WHERE year IS NOT NULL GROUP BY year
)
"""

OBS_COLUMNS_SQL = "RecID, Nationality, Year, Month, Day, VoyageFrom, VoyageTo, ProbTair, Remarks"

FEED_COLUMNS_SQL = "RecID, arrived_at, source, Nationality, Year, Month, VoyageFrom, VoyageTo, ProbTair"

INT_SHAPE_SQL = "regexp_full_match({t}, '[+-]?[0-9]+')"

DECIMAL_SHAPE_SQL = "isfinite(TRY_CAST(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN {t} END AS DOUBLE))"
