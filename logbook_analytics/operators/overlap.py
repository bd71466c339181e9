"""How many routes any two years have in common, from a small summary of each year.

A year's summary holds the least hashes of its routes, at most ``size`` of
them (Cohen and Kaplan, "Summarizing Data Using Bottom-k Sketches", 2007).
The least hashes of two summaries together are a random sample of the routes
of either year, and the share of them that both years have estimates the
share of common routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .routes import dated_routes

SUMMARY_SIZE = 16384


def route_summaries(obs: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``year, n_routes, least``: up to ``size`` least hashes of the year's distinct routes, ascending.

    ``n_routes`` counts the hashes kept: below ``size`` these are all routes.
    """
    hashes = dated_routes(obs).select("year", F.xxhash64("origin", "destination").alias("h")).distinct()
    ranked = hashes.withColumn("r", F.row_number().over(Window.partitionBy("year").orderBy("h"))).where(F.col("r") <= size)
    return ranked.groupBy("year").agg(F.count(F.lit(1)).alias("n_routes"), F.sort_array(F.collect_list("h")).alias("least"))


def shared_routes(summaries: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``year_a, year_b, n_shared_est`` for every two years, from their summaries alone.

    The count is exact where both years together have fewer than ``size``
    routes.  Otherwise its standard error is at most ``1 / sqrt(size)`` of the
    routes of either year (0.8 % at 16384).
    """
    a, b = summaries.alias("a"), summaries.alias("b")
    both = a.join(b, F.col("a.year") < F.col("b.year")).select(
        F.col("a.year").alias("year_a"), F.col("b.year").alias("year_b"),
        F.slice(F.array_sort(F.array_union("a.least", "b.least")), 1, size).alias("sample"),
        F.array_intersect("a.least", "b.least").alias("common"))
    last = F.element_at("sample", -1)
    n_common = F.size(F.filter("common", lambda h: h <= last))
    # The sample's greatest hash says how densely the hashes of all routes lie.
    share = (last.cast("double") + 2.0**63) / 2.0**64
    n_either = F.when(F.size("sample") < size, F.size("sample")).otherwise((size - 1) / share)
    return both.select("year_a", "year_b", F.round(n_common / F.size("sample") * n_either).cast("bigint").alias("n_shared_est"))


def route_overlap_between_years(obs: DataFrame, size: int = SUMMARY_SIZE) -> DataFrame:
    """``shared_routes`` over summaries made from the observations and stored."""
    return shared_routes(route_summaries(obs, size).checkpoint(eager=True), size)
