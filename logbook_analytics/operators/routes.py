"""Departures, destinations and routes between places.

A route is an observation whose two ends are both known after cleaning;
observations are counted, not voyages, and self-loops stay.  Every operator
aggregates first (with map-side partial aggregation, so a busy place is
combined inside each task) and only then reshapes the much smaller table of
distinct places or routes.  Questions that look like self-joins (routes seen
both ways, in- and out-degree) are answered with one aggregation over a
direction-neutral key instead of a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning_sql import CLEAN_OBS_CTE
from ..functions.numbers import parse_int
from ..functions.text import known, place_key
from .topk import best_per_group, top_k, top_k_per_group


def _one():
    return F.lit(1)


def known_departures(obs: DataFrame) -> DataFrame:
    return obs.select(known("VoyageFrom").alias("origin")).where(F.col("origin").isNotNull())


def observations_per_departure(obs: DataFrame) -> DataFrame:
    """``origin, n_obs`` per known departure, whatever the destination."""
    return known_departures(obs).groupBy("origin").agg(F.count(_one()).alias("n_obs"))


def observations_per_destination(obs: DataFrame) -> DataFrame:
    """``destination, n_obs`` per known destination, whatever the departure."""
    dest = known("VoyageTo").alias("destination")
    return (
        obs.select(dest)
        .where(F.col("destination").isNotNull())
        .groupBy("destination")
        .agg(F.count(_one()).alias("n_obs"))
    )


def complete_routes(obs: DataFrame) -> DataFrame:
    """``origin, destination`` of every row with both ends known."""
    return obs.select(
        known("VoyageFrom").alias("origin"), known("VoyageTo").alias("destination")
    ).dropna()


def canonical_routes(routes: DataFrame) -> DataFrame:
    """``place_a, place_b``: the lesser and the greater end in binary order.

    Takes complete routes: ``least`` skips NULLs, so incomplete rows must be
    removed before pairing.
    """
    return routes.select(
        F.least("origin", "destination").alias("place_a"),
        F.greatest("origin", "destination").alias("place_b"),
    )


def directed_route_counts(routes: DataFrame) -> DataFrame:
    """``origin, destination, n_obs`` per ordered pair."""
    return routes.groupBy("origin", "destination").agg(F.count(_one()).alias("n_obs"))


def undirected_route_counts(routes: DataFrame) -> DataFrame:
    """``place_a, place_b, n_obs`` per unordered pair; a self-loop counts once."""
    return canonical_routes(routes).groupBy("place_a", "place_b").agg(F.count(_one()).alias("n_obs"))


def top_departures(obs: DataFrame, k: int = 10) -> DataFrame:
    return top_k(observations_per_departure(obs), ["origin"], k)


def top_destinations(obs: DataFrame, k: int = 10) -> DataFrame:
    return top_k(observations_per_destination(obs), ["destination"], k)


def top_directed_routes(obs: DataFrame, k: int = 10) -> DataFrame:
    return top_k(directed_route_counts(complete_routes(obs)), ["origin", "destination"], k)


def top_undirected_routes(obs: DataFrame, k: int = 10) -> DataFrame:
    return top_k(undirected_route_counts(complete_routes(obs)), ["place_a", "place_b"], k)


def reciprocal_routes(routes: DataFrame) -> DataFrame:
    """Pairs of distinct places seen in both directions, with each count.

    One aggregation over the unordered pair, summing each direction apart;
    no self-join of the route table.
    """
    a, b = F.least("origin", "destination"), F.greatest("origin", "destination")
    forward = F.col("origin") < F.col("destination")
    return (
        routes.where(F.col("origin") != F.col("destination"))
        .groupBy(a.alias("place_a"), b.alias("place_b"))
        .agg(
            F.count(F.when(forward, _one())).alias("n_ab"),
            F.count(F.when(~forward, _one())).alias("n_ba"),
        )
        .where((F.col("n_ab") > 0) & (F.col("n_ba") > 0))
    )


def self_loop_counts(routes: DataFrame) -> DataFrame:
    """``place, n_obs`` for routes whose ends are identical text."""
    return (
        routes.where(F.col("origin") == F.col("destination"))
        .groupBy(F.col("origin").alias("place"))
        .agg(F.count(_one()).alias("n_obs"))
    )


def place_degrees(routes: DataFrame) -> DataFrame:
    """Per place: routes leaving and arriving, distinct places linked each way.

    Each distinct route is emitted once per end (``out`` at its origin, ``in``
    at its destination) and all four measures come from one aggregation.
    """
    counts = directed_route_counts(routes)
    ends = counts.select(
        F.explode(
            F.array(
                F.struct(F.col("origin").alias("place"), F.lit(True).alias("out"), "n_obs"),
                F.struct(F.col("destination").alias("place"), F.lit(False).alias("out"), "n_obs"),
            )
        ).alias("e")
    ).select("e.*")
    return ends.groupBy("place").agg(
        F.coalesce(F.sum(F.when(F.col("out"), F.col("n_obs"))), F.lit(0)).cast("bigint").alias("n_out"),
        F.coalesce(F.sum(F.when(~F.col("out"), F.col("n_obs"))), F.lit(0)).cast("bigint").alias("n_in"),
        F.count(F.when(F.col("out"), _one())).alias("out_degree"),
        F.count(F.when(~F.col("out"), _one())).alias("in_degree"),
    )


def dated_routes(obs: DataFrame) -> DataFrame:
    """``year, origin, destination`` for rows with a known year and both ends."""
    return obs.select(
        parse_int("Year").alias("year"),
        known("VoyageFrom").alias("origin"),
        known("VoyageTo").alias("destination"),
    ).dropna()


def _route_year_counts(obs: DataFrame) -> DataFrame:
    return dated_routes(obs).groupBy("year", "origin", "destination").agg(F.count(_one()).alias("n_obs"))


def distinct_routes_per_year(obs: DataFrame) -> DataFrame:
    """``year, n_routes, n_obs``: distinct ordered pairs and rows per year."""
    return _route_year_counts(obs).groupBy("year").agg(
        F.count(_one()).alias("n_routes"), F.sum("n_obs").cast("bigint").alias("n_obs")
    )


def route_active_years(obs: DataFrame) -> DataFrame:
    """Per route: first and last year, distinct years, rows."""
    return _route_year_counts(obs).groupBy("origin", "destination").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(_one()).alias("n_years"),
        F.sum("n_obs").cast("bigint").alias("n_obs"),
    )


def top_route_per_year(obs: DataFrame) -> DataFrame:
    """Per year, the route with the most rows; ties to the least origin, destination."""
    return best_per_group(_route_year_counts(obs), ["year"], ["origin", "destination"])


def departures_per_nationality(obs: DataFrame) -> DataFrame:
    """``nationality, origin, n_obs`` for rows with both known."""
    return (
        obs.select(known("Nationality").alias("nationality"), known("VoyageFrom").alias("origin"))
        .dropna()
        .groupBy("nationality", "origin")
        .agg(F.count(_one()).alias("n_obs"))
    )


def top_routes_per_nationality(obs: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent routes of each nationality, ranked 1..k."""
    counts = (
        obs.select(
            known("Nationality").alias("nationality"),
            known("VoyageFrom").alias("origin"),
            known("VoyageTo").alias("destination"),
        )
        .dropna()
        .groupBy("nationality", "origin", "destination")
        .agg(F.count(_one()).alias("n_obs"))
    )
    return top_k_per_group(counts, ["nationality"], ["origin", "destination"], k)


def place_year_span(obs: DataFrame) -> DataFrame:
    """Per departure: first and last known year and the number of dated rows."""
    return (
        obs.select(known("VoyageFrom").alias("origin"), parse_int("Year").alias("year"))
        .dropna()
        .groupBy("origin")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.count(_one()).alias("n_dated"),
        )
    )


def place_spelling_groups(obs: DataFrame) -> DataFrame:
    """Each distinct spelling of a place with its normal form and usage.

    Spellings are counted first; the Unicode normal form is computed once per
    distinct spelling (the only Python step), and spellings sharing a key are
    counted over that small table.
    """
    spellings = (
        obs.select(F.explode(F.array("VoyageFrom", "VoyageTo")).alias("spelling"))
        .where(known("spelling").isNotNull())
        .groupBy("spelling")
        .agg(F.count(_one()).alias("n_uses"))
        .withColumn("place_key", place_key(F.col("spelling")))
    )
    per_key = Window.partitionBy("place_key")
    return spellings.select(
        "spelling", "place_key", "n_uses", F.count(_one()).over(per_key).alias("n_spellings")
    )


def similar_place_names(obs: DataFrame) -> DataFrame:
    """``place_a, place_b, uses_a, uses_b``: pairs of place keys that differ by one character.

    Keys within one insertion, deletion or replacement share a form with at
    most one character left out, so the keys are joined on those forms and
    the edit distance of joined pairs is checked.
    """
    n = F.char_length("place")
    shorter = F.transform(F.sequence(F.lit(1), n), lambda i: F.concat(
        F.substr("place", F.lit(1), i - 1), F.substr("place", i + 1)))
    forms = F.array_distinct(F.array_append(F.when(n > 0, shorter).otherwise(F.array().cast("array<string>")), F.col("place")))
    places = place_spelling_groups(obs).groupBy(F.col("place_key").alias("place")).agg(
        F.sum("n_uses").alias("uses")).checkpoint(eager=True)
    keyed = places.withColumn("form", F.explode(forms))
    a, b = keyed.alias("a"), keyed.alias("b")
    close = F.levenshtein(F.col("a.place"), F.col("b.place"), 1) == 1
    return a.join(b, (F.col("a.form") == F.col("b.form")) & (F.col("a.place") < F.col("b.place")) & close).select(
        F.col("a.place").alias("place_a"), F.col("b.place").alias("place_b"),
        F.col("a.uses").alias("uses_a"), F.col("b.uses").alias("uses_b")).distinct()


def normalized_route_counts(obs: DataFrame) -> DataFrame:
    """Directed counts after merging spellings that differ in case, space or form.

    Rows are first counted per pair of spellings as written; the normal form
    is then computed on those distinct pairs and the counts re-aggregated.
    """
    spelled = (
        obs.where(known("VoyageFrom").isNotNull() & known("VoyageTo").isNotNull())
        .groupBy("VoyageFrom", "VoyageTo")
        .agg(F.count(_one()).alias("n"))
    )
    return (
        spelled.select(
            place_key(F.col("VoyageFrom")).alias("origin_key"),
            place_key(F.col("VoyageTo")).alias("destination_key"),
            "n",
        )
        .groupBy("origin_key", "destination_key")
        .agg(F.sum("n").cast("bigint").alias("n_obs"))
    )


# DuckDB statements ------------------------------------------------------------
# The same results as DuckDB SQL over views named after the tables; the test
# suite runs each statement and compares its rows with the query above.

OBSERVATIONS_PER_DEPARTURE_SQL = CLEAN_OBS_CTE + (
    "SELECT origin, count(*) AS n_obs FROM clean WHERE origin IS NOT NULL GROUP BY origin"
)

COMPLETE_ROUTES_SQL = CLEAN_OBS_CTE + "SELECT origin, destination FROM routes"

CANONICAL_ROUTES_SQL = CLEAN_OBS_CTE + (
    "SELECT least(origin, destination) AS place_a, greatest(origin, destination) AS place_b FROM routes"
)

DIRECTED_ROUTE_COUNTS_SQL = CLEAN_OBS_CTE + "SELECT origin, destination, n_obs FROM directed"

UNDIRECTED_ROUTE_COUNTS_SQL = CLEAN_OBS_CTE + """
SELECT least(origin, destination) AS place_a, greatest(origin, destination) AS place_b, count(*) AS n_obs
FROM routes GROUP BY 1, 2
"""

TOP_DEPARTURES_SQL = CLEAN_OBS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, origin) AS INTEGER) AS rank, origin, n_obs
FROM (SELECT origin, count(*) AS n_obs FROM clean WHERE origin IS NOT NULL GROUP BY origin)
ORDER BY n_obs DESC, origin LIMIT 10
"""

TOP_DESTINATIONS_SQL = CLEAN_OBS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, destination) AS INTEGER) AS rank, destination, n_obs
FROM (SELECT destination, count(*) AS n_obs FROM clean WHERE destination IS NOT NULL GROUP BY destination)
ORDER BY n_obs DESC, destination LIMIT 10
"""

TOP_DIRECTED_ROUTES_SQL = CLEAN_OBS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, origin, destination) AS INTEGER) AS rank,
       origin, destination, n_obs
FROM directed ORDER BY n_obs DESC, origin, destination LIMIT 10
"""

TOP_UNDIRECTED_ROUTES_SQL = CLEAN_OBS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n_obs DESC, place_a, place_b) AS INTEGER) AS rank,
       place_a, place_b, n_obs
FROM (SELECT least(origin, destination) AS place_a, greatest(origin, destination) AS place_b,
             count(*) AS n_obs FROM routes GROUP BY 1, 2)
ORDER BY n_obs DESC, place_a, place_b LIMIT 10
"""

DEPARTURES_PER_NATIONALITY_SQL = CLEAN_OBS_CTE + """
SELECT nationality, origin, count(*) AS n_obs FROM clean
WHERE nationality IS NOT NULL AND origin IS NOT NULL GROUP BY nationality, origin
"""

TOP_ROUTES_PER_NATIONALITY_SQL = CLEAN_OBS_CTE + """
SELECT nationality, rank, origin, destination, n_obs FROM (
  SELECT nationality, origin, destination, n_obs,
         CAST(row_number() OVER (PARTITION BY nationality
                                 ORDER BY n_obs DESC, origin, destination) AS INTEGER) AS rank
  FROM (SELECT nationality, origin, destination, count(*) AS n_obs FROM clean
        WHERE nationality IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL
        GROUP BY 1, 2, 3)
) WHERE rank <= 3
"""

TOP_ROUTE_PER_YEAR_SQL = CLEAN_OBS_CTE + """
SELECT year, origin, destination, n_obs FROM (
  SELECT year, origin, destination, n_obs,
         row_number() OVER (PARTITION BY year ORDER BY n_obs DESC, origin, destination) AS r
  FROM (SELECT year, origin, destination, count(*) AS n_obs FROM clean
        WHERE year IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY 1, 2, 3)
) WHERE r = 1
"""

RECIPROCAL_ROUTES_SQL = CLEAN_OBS_CTE + """
SELECT a.origin AS place_a, a.destination AS place_b, a.n_obs AS n_ab, b.n_obs AS n_ba
FROM directed a JOIN directed b ON a.origin = b.destination AND a.destination = b.origin
WHERE a.origin < a.destination
"""

SELF_LOOP_COUNTS_SQL = CLEAN_OBS_CTE + """
SELECT origin AS place, count(*) AS n_obs FROM routes WHERE origin = destination GROUP BY origin
"""

PLACE_DEGREES_SQL = CLEAN_OBS_CTE + """
, outs AS (SELECT origin AS place, sum(n_obs) AS n_out, count(*) AS out_degree FROM directed GROUP BY 1),
  ins AS (SELECT destination AS place, sum(n_obs) AS n_in, count(*) AS in_degree FROM directed GROUP BY 1)
SELECT coalesce(outs.place, ins.place) AS place,
       CAST(coalesce(n_out, 0) AS BIGINT) AS n_out, CAST(coalesce(n_in, 0) AS BIGINT) AS n_in,
       coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree
FROM outs FULL OUTER JOIN ins ON outs.place = ins.place
"""

DISTINCT_ROUTES_PER_YEAR_SQL = CLEAN_OBS_CTE + """
SELECT year, count(DISTINCT (origin, destination)) AS n_routes, count(*) AS n_obs FROM clean
WHERE year IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY year
"""

ROUTE_ACTIVE_YEARS_SQL = CLEAN_OBS_CTE + """
SELECT origin, destination, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year) AS n_years, count(*) AS n_obs FROM clean
WHERE year IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL GROUP BY origin, destination
"""

PLACE_YEAR_SPAN_SQL = CLEAN_OBS_CTE + """
SELECT origin, min(year) AS first_year, max(year) AS last_year, count(*) AS n_dated FROM clean
WHERE origin IS NOT NULL AND year IS NOT NULL GROUP BY origin
"""
