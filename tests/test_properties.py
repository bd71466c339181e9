"""Relations that must hold between queries on any input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from logbook_analytics.operators import profiling, routes, temperature
from logbook_analytics.sources.tables import read_observations


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def obs(spark, data_root, request):
    return read_observations(spark, os.path.join(data_root, request.param))


def test_distinct_count_equals_group_count(obs):
    a = profiling.count_distinct_departures(obs).first().n_places
    b = profiling.count_groups(routes.observations_per_departure(obs)).first().n_places
    assert a == b


def test_route_counts_sum_to_complete_routes(obs):
    complete = routes.complete_routes(obs)
    n = complete.count()
    assert routes.directed_route_counts(complete).agg(F.sum("n_obs")).first()[0] == n
    assert routes.undirected_route_counts(complete).agg(F.sum("n_obs")).first()[0] == n


def test_swapping_ends_keeps_undirected_counts(obs):
    swapped = obs.withColumnRenamed("VoyageFrom", "tmp").withColumnRenamed("VoyageTo", "VoyageFrom") \
        .withColumnRenamed("tmp", "VoyageTo")
    a = routes.undirected_route_counts(routes.complete_routes(obs))
    b = routes.undirected_route_counts(routes.complete_routes(swapped))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_mean_is_sum_over_count(obs):
    totals = {r.month: (r.temp_sum, r.n_readings) for r in temperature.monthly_temperature_totals(obs).collect()}
    for r in temperature.monthly_mean_temperature(obs).collect():
        s, n = totals[r.month]
        assert r.mean_temp == pytest.approx(s / n, rel=1e-12)


def test_repartitioning_changes_nothing(obs):
    a = routes.directed_route_counts(routes.complete_routes(obs))
    b = routes.directed_route_counts(routes.complete_routes(obs.repartition(13)))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reciprocal_routes_match_directed_counts(obs):
    directed = {(r.origin, r.destination): r.n_obs
                for r in routes.directed_route_counts(routes.complete_routes(obs)).collect()}
    got = {(r.place_a, r.place_b): (r.n_ab, r.n_ba)
           for r in routes.reciprocal_routes(routes.complete_routes(obs)).collect()}
    want = {(a, b): (n, directed[(b, a)]) for (a, b), n in directed.items() if a < b and (b, a) in directed}
    assert got == want
