"""Streaming jobs give the batch result whatever the file order, batch size or restarts."""

from __future__ import annotations

import os
import random

import pytest

from logbook_analytics.operators import feed as feed_ops
from logbook_analytics.sources.tables import read_feed, read_observations
from logbook_analytics.streaming import feed_arrivals, feed_corrections


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _land_in_parts(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write a table as several Parquet folders, in a shuffled order."""
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    paths = []
    for i in order:
        path = os.path.join(folder, f"part-{i:03d}")
        pieces[i].coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_feed_corrections_with_restart(spark, data_dir, scratch):
    feed = read_feed(spark, data_dir)
    obs = read_observations(spark, data_dir)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    os.makedirs(landing)
    parts = _land_in_parts(feed, os.path.join(scratch, "parts"), 6, seed=7)
    # First run sees half of the files, one per micro-batch; the second run resumes.
    for path in parts[:3]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    feed_corrections.start_feed_corrections(spark, landing, state, max_files_per_trigger=1)
    for path in parts[3:]:
        os.rename(path, os.path.join(landing, os.path.basename(path)))
    feed_corrections.start_feed_corrections(spark, landing, state, max_files_per_trigger=2)
    # A third run with nothing new applies nothing twice.
    feed_corrections.start_feed_corrections(spark, landing, state)
    got = feed_corrections.corrected_table(spark, obs, state)
    assert same(got, feed_ops.apply_feed_corrections(obs, feed))


def test_daily_arrivals_count_rows_however_late(spark, data_dir, scratch):
    # The newer half of the feed lands first, with copies of some rows in both halves.
    feed = read_feed(spark, data_dir)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    middle = feed.selectExpr("timestamp_seconds(median(unix_seconds(arrived_at)))").first()[0]
    for i, half in enumerate((feed.where(feed.arrived_at >= middle), feed.where(feed.arrived_at < middle).union(feed.limit(20)))):
        half.coalesce(1).write.parquet(os.path.join(landing, f"half-{i}"))
        feed_arrivals.start_feed_arrivals(spark, landing, state)
    got = feed_arrivals.feed_arrivals_per_day(spark, state)
    distinct_rows = feed.distinct()
    assert got.selectExpr("sum(n_rows)").first()[0] == distinct_rows.count()
    assert same(got, feed_arrivals.daily_counts(feed_arrivals.daily_partials(distinct_rows)))
