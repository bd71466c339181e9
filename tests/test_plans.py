"""Physical plans: pruned scans, no Python in the hot path, one scan for the report."""

from __future__ import annotations

import contextlib
import io
import re
import os

import pytest

from helpers import obs_df
from logbook_analytics.operators import feed
from logbook_analytics.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("name", [
    "count_observations", "directed_route_counts", "undirected_route_counts", "top_departures",
    "top_directed_routes", "monthly_mean_temperature", "hottest_month", "extreme_year_lists",
    "apply_feed_corrections", "logbook_report_from_obs", "clean_logbook", "quarantine_bad_rows",
])
def test_no_python_evaluation(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert not any(node in text for node in PYTHON_NODES), text


@pytest.mark.parametrize("name", ["top_departures", "top_destinations", "top_directed_routes",
                                  "top_undirected_routes", "hottest_month", "first_nationalities"])
def test_top_k_without_global_sort(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir))
    assert "TakeOrderedAndProject" in text


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = plan_text(jobs.top_departures(spark, data_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("VoyageFrom" in line and "VoyageTo" not in line for line in read_schema)


def test_report_scans_once(spark, data_dir, scratch):
    from logbook_analytics.plans import report
    from logbook_analytics.sources.tables import read_observations

    counts = report.key_counts(report.prepare(read_observations(spark, data_dir)))
    text = plan_text(counts)
    assert len(re.findall(r"Scan parquet\s+\(\d+\)", text)) == 1 and "Expand" in text, text
    final = plan_text(jobs.logbook_report_from_obs(spark, data_dir))
    assert "Scan parquet" not in final, final


def test_bounds_join_is_broadcast(spark, data_dir):
    text = plan_text(jobs.extreme_years(spark, data_dir))
    assert "BroadcastHashJoin" in text


def test_rows_are_counted_after_they_are_brought_together(spark):
    """Counting mostly distinct rows before the shuffle would hold a whole input file in memory."""
    text = plan_text(feed.dedupe_observations(obs_df(spark, [("1", "a"), ("1", "a"), ("2", None)])))
    tree = text[:text.index("(1) ")]  # the last step comes first
    assert "Aggregate" in tree and "Aggregate" not in tree[tree.index("Exchange"):], tree
