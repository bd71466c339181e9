"""Approximate answers with bounded memory per task.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``): a
  fixed-size register array per group, merged between tasks.
* Quantiles use ``percentile_approx``, a mergeable quantile summary whose
  rank error is ``1 / accuracy``.
* Heavy hitters use mergeable Misra-Gries summaries (Agarwal et al.,
  "Mergeable Summaries", 2012).  Each task keeps at most ``capacity``
  counters; a counter under-estimates its key by at most ``n / (capacity+1)``
  of the task's n rows, and summing the counters of all tasks keeps the total
  error under ``N / (capacity+1)``.  The summaries are merged with an ordinary
  distributed aggregation, never in a single place.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import parse_finite_double, parse_int
from .routes import complete_routes, dated_routes, known_departures


def _one():
    return F.lit(1)


def approx_distinct_departures(obs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """``n_places_est``: HyperLogLog++ estimate of distinct known departures."""
    return known_departures(obs).agg(
        F.approx_count_distinct("origin", rsd).cast("bigint").alias("n_places_est")
    )


def approx_distinct_routes_per_year(obs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``year, n_routes_est``: per year, estimated distinct ordered routes."""
    route = F.struct("origin", "destination")
    return dated_routes(obs).groupBy("year").agg(
        F.approx_count_distinct(route, rsd).cast("bigint").alias("n_routes_est")
    )


def approx_monthly_temperature_quantiles(obs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``month, n_readings, p50, p90`` from a mergeable quantile summary."""
    readings = obs.select(
        parse_int("Month").alias("month"), parse_finite_double("ProbTair").alias("temp")
    ).dropna()
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return readings.groupBy("month").agg(F.count(_one()).alias("n_readings"), q.alias("q")).select(
        "month", "n_readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def _misra_gries(capacity: int):
    """Per-task Misra-Gries summary over (origin, destination) batches."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = None
        rows = 0
        for batch in batches:
            rows += len(batch)
            counts = batch.groupby(["origin", "destination"], sort=False).size()
            counters = counts if counters is None else counters.add(counts, fill_value=0)
            if len(counters) > capacity:
                # Subtracting the (capacity+1)-th largest counter from all of them
                # and keeping the positive ones is the mergeable reduction step.
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if counters is not None and len(counters):
            yield pd.DataFrame(
                {
                    "origin": counters.index.get_level_values(0).to_numpy(),
                    "destination": counters.index.get_level_values(1).to_numpy(),
                    "n": counters.to_numpy().astype("int64"),
                    "rows": 0,
                }
            )
        yield pd.DataFrame({"origin": [None], "destination": [None], "n": [0], "rows": [rows]})

    return summarize


def route_summaries(obs: DataFrame, capacity: int = 2000) -> DataFrame:
    """Merged Misra-Gries counters per route, plus one total-rows row (NULL ends)."""
    routes = complete_routes(obs)
    summaries = routes.mapInPandas(
        _misra_gries(capacity), "origin string, destination string, n long, rows long"
    )
    return summaries.groupBy("origin", "destination").agg(
        F.sum("n").alias("n_obs_est"), F.sum("rows").alias("rows")
    )


def approx_route_heavy_hitters(obs: DataFrame, capacity: int = 2000,
                               support: float = 0.0075) -> DataFrame:
    """Routes whose estimated share of complete routes is at least ``support``.

    With ``capacity`` counters per task the estimate is at most ``N/(capacity+1)``
    below the true count and never above it.  The default reports every route
    holding 1% of the rows, none under 0.5%, within 0.05% of N.  The merged
    summaries are checkpointed, and only the total row count (one number)
    reaches the driver to set the cut.
    """
    merged = route_summaries(obs, capacity).checkpoint()
    total = merged.where(F.col("origin").isNull()).agg(F.sum("rows")).first()[0] or 0
    return merged.where(
        F.col("origin").isNotNull() & (F.col("n_obs_est") >= F.lit(support * total))
    ).select("origin", "destination", F.col("n_obs_est").cast("bigint"))
