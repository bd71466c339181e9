"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logbook_analytics.operators import approx, profiling, routes
from logbook_analytics.operators.temperature import monthly_readings
from logbook_analytics.sources.tables import read_observations


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def obs(spark, data_root, request):
    return read_observations(spark, os.path.join(data_root, request.param))


def test_distinct_departures_within_two_percent(obs):
    exact = profiling.count_distinct_departures(obs).first().n_places
    est = approx.approx_distinct_departures(obs).first().n_places_est
    assert abs(est - exact) <= 0.02 * exact


def test_distinct_routes_per_year_within_five_percent(obs):
    exact = {r.year: r.n_routes for r in routes.distinct_routes_per_year(obs).collect()}
    est = {r.year: r.n_routes_est for r in approx.approx_distinct_routes_per_year(obs).collect()}
    assert est.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


def test_heavy_hitters_bounds(obs):
    counts = {(r.origin, r.destination): r.n_obs
              for r in routes.directed_route_counts(routes.complete_routes(obs)).collect()}
    total = sum(counts.values())
    got = {(r.origin, r.destination): r.n_obs_est for r in approx.approx_route_heavy_hitters(obs).collect()}
    for route, c in counts.items():
        if c >= 0.01 * total:
            assert route in got
        if c < 0.005 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.001 * total


def test_heavy_hitters_with_tiny_summaries(obs):
    # With two counters per task the summary must still never over-count.
    counts = {(r.origin, r.destination): r.n_obs
              for r in routes.directed_route_counts(routes.complete_routes(obs)).collect()}
    merged = approx.route_summaries(obs.repartition(4), capacity=2).where(F.col("origin").isNotNull())
    for r in merged.collect():
        assert r.n_obs_est <= counts[(r.origin, r.destination)]


def test_quantiles_within_rank_error(obs):
    readings = {}
    for r in monthly_readings(obs).collect():
        readings.setdefault(r.month, []).append(r.temp)
    for r in approx.approx_monthly_temperature_quantiles(obs).collect():
        values = sorted(readings[r.month])
        n = len(values)
        assert r.n_readings == n
        for q, got in [(0.5, r.p50), (0.9, r.p90)]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "quantile must be one of the readings"
            lo, hi = q * n - 0.01 * n - 1, q * n + 0.01 * n + 1
            assert any(lo <= k <= hi for k in ranks)
