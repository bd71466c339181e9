"""The logbook report: every standard answer as one table.

``section, pos, label, value`` rows: the first nationalities, the number of
observations, the years covered, the years with the fewest and the most
observations, the number of departure places, the ten most frequent
departures, directed and undirected routes, and the hottest month.

The plan reads the data once.  A single grouping-sets aggregation counts the
cleaned rows per nationality, per year, per (departure, destination) and per
month in one scan: Spark expands each row into its four grouping keys and
combines them map-side before one shuffle, so the shuffle carries only
distinct keys.  That aggregated table (one row per distinct key, tiny next
to the data) is checkpointed to the session's checkpoint folder, and every
section is derived from the checkpoint: without it, Catalyst would push each
section's filter below the aggregation and scan the data once per section.
The checkpoint also cuts the lineage, so a lost executor never forces a
re-scan of the input for a section.  Departure counts come from the route
grouping (summing over destinations, unknown ones included) and undirected
routes from the directed counts, so neither needs its own pass.

Building the report therefore runs the one scanning job immediately; the
returned DataFrame only reads the small checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.cleaning_sql import int_sql, known_sql, temp_sql
from ..functions.numbers import parse_finite_double, parse_int
from ..functions.text import known
from ..operators.extremes import extreme_year_lists, extreme_years
from ..operators.topk import first_n, top_k
from ..sources.lines import LITERAL_LINES_CTE

REPORT_COLUMNS = ["section", "pos", "label", "value"]
SECTIONS = [
    "nationality",
    "observations",
    "year_span",
    "first_year",
    "last_year",
    "min_years",
    "max_years",
    "distinct_departures",
    "top_departure",
    "top_directed_route",
    "top_undirected_route",
    "hottest_month",
]


def prepare(raw: DataFrame) -> DataFrame:
    """The cleaned columns the report needs, one row per raw row."""
    return raw.select(
        known("Nationality").alias("nationality"),
        parse_int("Year").alias("year"),
        parse_int("Month").alias("month"),
        known("VoyageFrom").alias("origin"),
        known("VoyageTo").alias("destination"),
        parse_finite_double("ProbTair").alias("temp"),
    )


def key_counts(prepared: DataFrame) -> DataFrame:
    """Counts per nationality, year, route and month from one grouping-sets pass.

    ``dim`` names the grouping a row belongs to.
    """
    keys = ["nationality", "year", "origin", "destination", "month"]
    sets = [["nationality"], ["year"], ["origin", "destination"], ["month"]]
    grouped = prepared.groupingSets(sets, *keys).agg(
        F.grouping("nationality").alias("g_nat"),
        F.grouping("year").alias("g_year"),
        F.grouping("origin").alias("g_route"),
        F.count(F.lit(1)).alias("n_obs"),
        F.sum("temp").alias("temp_sum"),
        F.count("temp").alias("n_readings"),
    )
    dim = (
        F.when(F.col("g_nat") == 0, F.lit("nationality"))
        .when(F.col("g_year") == 0, F.lit("year"))
        .when(F.col("g_route") == 0, F.lit("route"))
        .otherwise(F.lit("month"))
    )
    return grouped.select(dim.alias("dim"), *keys, "n_obs", "temp_sum", "n_readings")


def _rows(df: DataFrame, section: str, pos, label, value) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        (pos if not isinstance(pos, int) else F.lit(pos)).cast("int").alias("pos"),
        (label if label is not None else F.lit(None)).cast("string").alias("label"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
    )


def report_from_counts(counts: DataFrame, k: int = 10, n_nationalities: int = 5) -> DataFrame:
    """Assemble the report sections from :func:`key_counts`."""
    dim = F.col("dim")
    nationalities = counts.where((dim == "nationality") & F.col("nationality").isNotNull())
    years = counts.where(dim == "year")
    per_year = years.where(F.col("year").isNotNull()).select("year", "n_obs")
    routes = counts.where(dim == "route")
    departures = (
        routes.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(F.sum("n_obs").cast("bigint").alias("n_obs"))
    )
    directed = routes.where(F.col("origin").isNotNull() & F.col("destination").isNotNull()).select(
        "origin", "destination", "n_obs"
    )
    undirected = directed.groupBy(
        F.least("origin", "destination").alias("place_a"),
        F.greatest("origin", "destination").alias("place_b"),
    ).agg(F.sum("n_obs").cast("bigint").alias("n_obs"))
    months = counts.where((dim == "month") & F.col("month").isNotNull() & (F.col("n_readings") > 0)).select(
        "month", (F.col("temp_sum") / F.col("n_readings")).alias("mean_temp")
    )

    first = first_n(nationalities.select(F.col("nationality").alias("value")), "value", n_nationalities)
    year_stats = years.agg(
        F.sum("n_obs").alias("total"), F.min("year").alias("first"), F.max("year").alias("last")
    )
    lists = extreme_year_lists(extreme_years(per_year))
    top_dep = top_k(departures, ["origin"], k)
    top_dir = top_k(directed, ["origin", "destination"], k)
    top_und = top_k(undirected, ["place_a", "place_b"], k)
    hottest = top_k(months, ["month"], k=1, count_col="mean_temp", rank_col=None)

    parts = [
        _rows(first, "nationality", F.col("pos"), F.col("value"), None),
        _rows(year_stats, "observations", 1, None, F.coalesce("total", F.lit(0))),
        _rows(year_stats, "year_span", 1, None, F.col("last") - F.col("first")),
        _rows(year_stats, "first_year", 1, None, F.col("first")),
        _rows(year_stats, "last_year", 1, None, F.col("last")),
        _rows(lists.where(F.col("extreme") == "min"), "min_years", 1, F.col("years"), F.col("n_obs")),
        _rows(lists.where(F.col("extreme") == "max"), "max_years", 1, F.col("years"), F.col("n_obs")),
        _rows(departures.agg(F.count(F.lit(1)).alias("n")), "distinct_departures", 1, None, F.col("n")),
        _rows(top_dep, "top_departure", F.col("rank"), F.col("origin"), F.col("n_obs")),
        _rows(
            top_dir,
            "top_directed_route",
            F.col("rank"),
            F.concat_ws(" -> ", "origin", "destination"),
            F.col("n_obs"),
        ),
        _rows(
            top_und,
            "top_undirected_route",
            F.col("rank"),
            F.concat_ws(" <-> ", "place_a", "place_b"),
            F.col("n_obs"),
        ),
        _rows(hottest, "hottest_month", 1, F.col("month"), F.round("mean_temp", 2)),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def logbook_report(raw: DataFrame, k: int = 10) -> DataFrame:
    """The report over a raw (uncleaned, all-string) observation table."""
    counts = key_counts(prepare(raw)).checkpoint(eager=True)
    return report_from_counts(counts, k)


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

def _report_sql(prefix: str, source: str) -> str:
    """The report sections over a raw relation ``source`` defined in ``prefix``."""
    return prefix + f"""
, r AS (
  SELECT {known_sql('Nationality')} AS nationality, {int_sql('Year')} AS year, {int_sql('Month')} AS month,
         {known_sql('VoyageFrom')} AS origin, {known_sql('VoyageTo')} AS destination,
         {temp_sql('ProbTair')} AS temp
  FROM {source}
), py AS (SELECT year, count(*) AS n FROM r WHERE year IS NOT NULL GROUP BY year),
dep AS (SELECT origin, count(*) AS n FROM r WHERE origin IS NOT NULL GROUP BY origin),
dir AS (SELECT origin, destination, count(*) AS n FROM r
        WHERE origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2),
und AS (SELECT least(origin, destination) AS a, greatest(origin, destination) AS b, sum(n) AS n
        FROM dir GROUP BY 1, 2),
mm AS (SELECT month, avg(temp) AS m FROM r WHERE month IS NOT NULL AND temp IS NOT NULL GROUP BY month)
SELECT * FROM (
  SELECT 'nationality' AS section, CAST(row_number() OVER (ORDER BY v) AS INTEGER) AS pos,
         v AS label, CAST(NULL AS DOUBLE) AS value
  FROM (SELECT DISTINCT nationality AS v FROM r WHERE nationality IS NOT NULL) ORDER BY v LIMIT 5)
UNION ALL SELECT 'observations', 1, NULL, CAST(count(*) AS DOUBLE) FROM r
UNION ALL SELECT 'year_span', 1, NULL, CAST(max(year) - min(year) AS DOUBLE) FROM r
UNION ALL SELECT 'first_year', 1, NULL, CAST(min(year) AS DOUBLE) FROM r
UNION ALL SELECT 'last_year', 1, NULL, CAST(max(year) AS DOUBLE) FROM r
UNION ALL SELECT 'min_years', 1, string_agg(CAST(year AS VARCHAR), ', ' ORDER BY year), CAST(min(n) AS DOUBLE)
  FROM py WHERE n = (SELECT min(n) FROM py) HAVING count(*) > 0
UNION ALL SELECT 'max_years', 1, string_agg(CAST(year AS VARCHAR), ', ' ORDER BY year), CAST(max(n) AS DOUBLE)
  FROM py WHERE n = (SELECT max(n) FROM py) HAVING count(*) > 0
UNION ALL SELECT 'distinct_departures', 1, NULL, CAST(count(*) AS DOUBLE) FROM dep
UNION ALL SELECT * FROM (
  SELECT 'top_departure', CAST(row_number() OVER (ORDER BY n DESC, origin) AS INTEGER), origin,
         CAST(n AS DOUBLE) FROM dep ORDER BY n DESC, origin LIMIT 10)
UNION ALL SELECT * FROM (
  SELECT 'top_directed_route', CAST(row_number() OVER (ORDER BY n DESC, origin, destination) AS INTEGER),
         origin || ' -> ' || destination, CAST(n AS DOUBLE) FROM dir
  ORDER BY n DESC, origin, destination LIMIT 10)
UNION ALL SELECT * FROM (
  SELECT 'top_undirected_route', CAST(row_number() OVER (ORDER BY n DESC, a, b) AS INTEGER),
         a || ' <-> ' || b, CAST(n AS DOUBLE) FROM und ORDER BY n DESC, a, b LIMIT 10)
UNION ALL SELECT * FROM (
  SELECT 'hottest_month', 1, CAST(month AS VARCHAR), round(m, 2) FROM mm ORDER BY m DESC, month LIMIT 1)
"""

LOGBOOK_REPORT_SQL = _report_sql(LITERAL_LINES_CTE, "lines_raw")

LOGBOOK_REPORT_FROM_OBS_SQL = _report_sql("WITH obs_raw AS (SELECT * FROM logbook_obs)", "obs_raw")
