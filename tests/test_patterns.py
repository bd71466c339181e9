"""Searches, winds, temperature shifts, shared routes, groups of places and record linkage, against plain versions."""

from __future__ import annotations

import math
import os
import random
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from helpers import obs_df
from logbook_analytics.operators import cohesion, dependencies, overlap, remark_index, routes, wind
from logbook_analytics.sources.tables import OBS_COLUMNS, read_observations


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def obs(spark, data_root, request):
    return read_observations(spark, os.path.join(data_root, request.param))


def with_remarks(spark, remarks):
    return obs_df(spark, [(str(i), *[None] * 7, text) for i, text in enumerate(remarks)])


def test_search_equals_scoring_every_remark(spark, obs, scratch):
    found = {}
    for r in obs.select("RecID", "Remarks").distinct().collect():
        words = regex.findall(r"[\p{L}\p{M}]+", unicodedata.normalize("NFC", r.Remarks or "").lower())
        if words:
            found.setdefault(r.Remarks, [Counter(words), 0])[1] += 1
    mean = sum(c.total() for c, _ in found.values()) / len(found)
    searches = ["fog", "heavy gale", "Gale, gale", "sail sighted to leeward", "no such", ""]
    want = []
    for search in searches:
        terms, scores = set(regex.findall(r"\p{L}+", search.lower())), []
        for text, (counts, n) in found.items():
            score = 0.0
            for term in terms & counts.keys():
                holding = sum(term in c for c, _ in found.values())
                score += math.log(1 + (len(found) - holding + 0.5) / (holding + 0.5)) * 2.2 * counts[term] / (
                    counts[term] + 1.2 * (0.25 + 0.75 * counts.total() / mean))
            if score:
                scores.append((-round(score, 9), text.encode(), n))
        want += [(search, i, text.decode(), n) for i, (_, text, n) in enumerate(sorted(scores)[:10], 1)]
    remark_index.write_index(obs, f"{scratch}/index")
    got = remark_index.search(spark, f"{scratch}/index", searches).collect()
    assert sorted((r.search, r.rank, r.remark, r.n_records) for r in got) == sorted(want)


def test_index_without_remarks(spark, scratch):
    remark_index.write_index(with_remarks(spark, [None, "", "12 --"]), f"{scratch}/index")
    assert remark_index.search(spark, f"{scratch}/index", ["fog"]).count() == 0


def test_winds(spark):
    remarks = {
        "Strong  gale, then Light airs": (2, 1, 9), "gale GALES near gale": (3, 7, 8), "a stormy day, galed": None,
        "violent\nstorm": (1, 11, 11), "violent, storm": (1, 10, 10), "galé calm": (1, 0, 0), "light air-breeze": (1, 1, 1),
        "strong violent storms hurricane": (2, 11, 12), "light": None, None: None, "": None, "galess": None, "fresh\tbreezes": (1, 5, 5),
    }
    got = {r.RecID: tuple(r)[1:] for r in wind.wind_forces(with_remarks(spark, remarks)).collect()}
    assert got == {str(i): found for i, found in enumerate(remarks.values()) if found}


def test_shared_routes(obs):
    years = {}
    for r in routes.dated_routes(obs).distinct().collect():
        years.setdefault(r.year, set()).add((r.origin, r.destination))
    pairs = {(a, b): len(years[a] & years[b]) for a in years for b in years if a < b}
    assert {(r.year_a, r.year_b): r.n_shared_est for r in overlap.route_overlap_between_years(obs).collect()} == pairs


def test_shared_routes_are_estimated_from_small_summaries(spark):
    rows = [(str(i), None, str(1800 + year), None, None, f"p{i}", "q", None) for year in range(3) for i in range(3000 * year, 3000 * year + 9000)]
    summaries = overlap.route_summaries(obs_df(spark, rows), size=1024)
    assert all(len(r.least) == 1024 for r in summaries.collect())
    for r in overlap.shared_routes(summaries, size=1024).collect():
        shared = 9000 - 3000 * (r.year_b - r.year_a)
        assert abs(r.n_shared_est - shared) < 5 / 1024**0.5 * (18000 - shared)


def reached(start, links):
    seen, waiting = {start}, [start]
    while waiting:
        for other in links.get(waiting.pop(), ()):
            if other not in seen:
                seen.add(other)
                waiting.append(other)
    return seen


def check_groups_and_cores(table):
    edges = {tuple(r) for r in routes.complete_routes(table).distinct().collect()}
    ahead, back, near = {}, {}, {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
        near.setdefault(a, set()), near.setdefault(b, set())
        if a != b:
            near[a].add(b), near[b].add(a)
    want, done = {}, set()
    for place in near:
        if place not in done:
            group = reached(place, ahead) & reached(place, back)
            done |= group
            want |= {p: (min(group), len(group)) for p in group}
    assert {r.place: (r.component, r.component_size) for r in cohesion.strongly_connected_places(table).collect()} == want
    cores, k = {}, 0
    while near:
        low = [p for p, others in near.items() if len(others) <= k]
        if not low:
            k += 1
        for p in low:
            cores[p] = k
            for other in near.pop(p):
                near[other].discard(p) if other in near else None
    assert {r.place: r.core for r in cohesion.place_cores(table).collect()} == cores


def test_groups_and_cores_of_the_route_network(obs):
    check_groups_and_cores(obs)


def test_groups_and_cores_of_small_networks(spark):
    pick = random.Random(8)
    rows = [(pick.randrange(25), pick.randrange(25)) for _ in range(32)] + [(30, 31), (31, 32), (32, 30), (32, 33), (33, 34), (34, 33), (40, 40)]
    check_groups_and_cores(obs_df(spark, [("1", None, None, None, None, f"p{a}", f"p{b}") for a, b in rows]))
    check_groups_and_cores(obs_df(spark, []))


def test_cores_of_places_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(cohesion, "LINKS_PER_TASK", 10)
    pick = random.Random(3)
    rows = [(pick.randrange(30), int(pick.random() ** 2 * 30)) for _ in range(150)] + [(i, i + 1) for i in range(40, 60)]
    check_groups_and_cores(obs_df(spark, [("1", None, None, None, None, f"p{a}", f"p{b}") for a, b in rows]))


@pytest.mark.parametrize("share", [0, 0.15, 1])
def test_dependencies_with_frequent_and_rare_values(spark, monkeypatch, share):
    monkeypatch.setattr(dependencies, "FREQUENT_SHARE", share)
    pick = random.Random(4)
    records = [(str(i), pick.choice(["a", "a", "b", None]), str(1800 + i % 7), pick.choice("123"), str(i % 5), pick.choice("pqrst"),
                pick.choice(["x", "x", "x", "y"]), str(i % 7), pick.choice([None, None, f"seen {i % 9}"])) for i in range(120)]
    got = {(r.determinant, r.dependent): r for r in dependencies.field_dependencies(obs_df(spark, records + records[:9])).collect()}
    fields = OBS_COLUMNS[1:]
    assert len(got) == 224
    for x in [c for n in (1, 2) for c in combinations(range(8), n)]:
        for y in set(range(8)) - set(x):
            groups = {}
            for r in records:
                groups.setdefault(tuple(r[1 + f] for f in x), Counter())[r[1 + y]] += 1
            want = sum(c.total() - max(c.values()) for c in groups.values())
            found = got[",".join(fields[f] for f in x), fields[y]]
            assert (found.n_exceptions, found.error) == (want, want / len(records))


def test_rare_dependent_values_are_not_counted_in_parts():
    """With frequent determining values, only frequent dependent values leave the tasks as counts; the others would be a row for each record."""
    fields = dependencies.FIELDS
    frequent = {f: [] if f == "Remarks" else [1, 2] for f in fields}
    rows = pa.RecordBatch.from_pydict({f: [1000 + i if f == "Remarks" else 1 + i % 2 for i in range(500)] for f in fields})
    counted = [r for batch in dependencies._counted(frequent)(iter([rows])) for r in batch.to_pylist()]
    assert 0 < len(counted) < 500 and {r["n"] for r in counted} == {250}
    assert not {r["rule"] for r in counted} & {i for (x, y), i in dependencies.NUMBER.items() if "Remarks" in (*x, y)}
