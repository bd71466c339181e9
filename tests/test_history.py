"""The archive's history read as of a date, and corrections counted per delivery batch."""

from __future__ import annotations

import datetime
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from compare import duckdb_result, same_rows, spark_result
from logbook_analytics.operators import history
from logbook_analytics.operators.feed import apply_feed_corrections
from logbook_analytics.sources.tables import DELIVERIES, OBS_COLUMNS, read_feed, read_observations, read_table
from logbook_analytics.streaming import corrections_by_batch
from helpers import feed_df, obs_df
from test_plans import plan_text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_any_date_equals_replaying_the_feed(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    obs, feed = read_observations(spark, data_dir), read_feed(spark, data_dir)
    path = os.path.join(scratch, "history")
    history.write_history(history.record_history(obs, feed), path)
    stored = history.read_history(spark, path)
    exact = feed.orderBy("arrived_at").first().arrived_at
    for instant in (datetime.datetime(2020, 1, 1), exact, datetime.datetime(2026, 2, 20, 12), datetime.datetime(2030, 1, 1)):
        want = apply_feed_corrections(obs, feed.where(F.col("arrived_at") <= F.lit(instant))).select(OBS_COLUMNS)
        assert same_rows(spark_result(history.as_of(stored, instant))[1], spark_result(want)[1]) is None


def test_versions_of_one_record(spark):
    at = lambda day, hour: datetime.datetime(2026, 1, day, hour)
    row = lambda when, source, nation: ("1", when, source, nation, None, None, None, None, None)
    feed = feed_df(spark, [row(at(2, 9), "a", "X"), row(at(2, 9), "b", None), row(at(2, 9), "b", None), row(at(2, 11), "a", "Y"),
                           row(at(5, 1), "a", "Z")])
    got = history.record_history(obs_df(spark, [("1", "N"), ("1", "N"), ("2", "M")]), feed).collect()
    assert {(r.RecID, r.valid_from, r.valid_to, r.Nationality) for r in got} == {
        ("1", None, at(2, 9), "N"), ("1", at(2, 9), at(2, 11), None), ("1", at(2, 11), at(5, 1), "Y"), ("1", at(5, 1), None, "Z"),
        ("2", None, None, "M")} and len(got) == 5
    assert history.record_history(obs_df(spark, []), feed.limit(0)).count() == 0


@pytest.mark.parametrize("most", [0, 1, 3])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_records_with_many_versions(spark, data_root, monkeypatch, folder, most):
    monkeypatch.setattr(history, "MAX_TOGETHER", most)
    data_dir = os.path.join(data_root, folder)
    _, want = duckdb_result(data_dir, history.RECORD_HISTORY_SQL)
    got = history.record_history(read_observations(spark, data_dir), read_feed(spark, data_dir))
    assert same_rows(spark_result(got)[1], want) is None


@pytest.mark.parametrize("most", [0, 100])
def test_history_of_rows_without_number_or_time(spark, monkeypatch, most):
    monkeypatch.setattr(history, "MAX_TOGETHER", most)
    at = datetime.datetime(2026, 1, 2)
    feed = feed_df(spark, [(number, when, "a", "X", *[None] * 5) for number, when in [("1", at), ("1", None), (None, at), ("2", None), ("3", at)]])
    got = history.record_history(obs_df(spark, [("1", "N"), (None, "M"), (None, "M"), ("2", None)]), feed).collect()
    assert Counter((r.RecID, r.valid_from, r.valid_to, r.Nationality) for r in got) == Counter([
        ("1", None, at, "N"), ("1", at, None, "X"), (None, None, None, "M"), ("2", None, None, None), ("3", at, None, "X")])


def test_history_brings_observations_together_once(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    text = plan_text(history.record_history(read_observations(spark, data_dir), read_feed(spark, data_dir)))
    assert len(re.findall(r"Location: .*logbook_obs", text)) == 1, text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_corrections_by_batch_with_restart(spark, data_root, scratch, folder):
    data_dir = os.path.join(data_root, folder)
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    feeds = read_feed(spark, data_dir).randomSplit([1.0, 1.0], seed=1)
    deliveries = read_table(spark, data_dir, DELIVERIES).randomSplit([1.0, 1.0], seed=2)
    # The second half of the deliveries comes with the first half of the feed, and the other way round.
    for run, (feed, delivered) in enumerate(zip(feeds, reversed(deliveries))):
        feed.repartition(2).write.parquet(f"{landing}/feed/{run}")
        delivered.repartition(2).write.parquet(f"{landing}/deliveries/{run}")
        corrections_by_batch.start_matching(spark, f"{landing}/feed", f"{landing}/deliveries", state, max_files_per_trigger=1)
    corrections_by_batch.start_matching(spark, f"{landing}/feed", f"{landing}/deliveries", state)
    columns, want = duckdb_result(data_dir, corrections_by_batch.CORRECTIONS_BY_BATCH_SQL)
    got_columns, got = spark_result(corrections_by_batch.corrections_by_batch(spark, read_observations(spark, data_dir), state))
    assert got_columns == columns and same_rows(got, want) is None and len(got) > 3


def matched(spark, scratch, feed, deliveries):
    """A state folder in which all of ``feed`` and ``deliveries`` is matched."""
    feed.write.parquet(f"{scratch}/feed")
    deliveries.write.parquet(f"{scratch}/deliveries")
    corrections_by_batch.start_matching(spark, f"{scratch}/feed", f"{scratch}/deliveries", f"{scratch}/state")
    return f"{scratch}/state"


def test_corrections_of_missing_and_spaced_values(spark, scratch):
    at = datetime.datetime(2026, 1, 2)
    # Per record: nationality, year, month, places from and to, temperature, as observed and as corrected.
    cases = {"moved to the other place": ("A", "1795", "1", "x", None, "5", "A", "1795", "1", None, "x", "5"),
             "missing either way": ("NA", "1795", "1", "x", "y", "5", None, "1795", "1", "x", "y", "5"),
             "emptied": ("A", "", "1", "x", "y", "5", "A", None, "1", "x", "y", "5"),
             "spaced": ("A", " 17 95", "1", "x", "y", "5", "A", "1795", "1", "x", "y", "5 "),
             "filled with an empty text": ("A", None, "1", "x", "y", "5", "A", "", "1", "x", "y", "5"),
             "nothing known": (None,) * 12}
    obs = obs_df(spark, 2 * [(number, *c[:3], None, *c[3:6]) for number, c in cases.items()])
    feed = feed_df(spark, 2 * [(number, at, "a", *c[6:]) for number, c in cases.items()] + [("not observed", at, "a", *["1"] * 6)])
    deliveries = feed.selectExpr("monotonically_increasing_id() AS delivery_no", "7L AS batch_no", "RecID", "arrived_at", "source")
    got = corrections_by_batch.corrections_by_batch(spark, obs, matched(spark, scratch, feed, deliveries)).collect()
    assert [tuple(r) for r in got] == [(7, 6, 3, 2)]


def test_observed_texts_are_not_brought_together_with_corrections(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "sf0.001")
    state = matched(spark, scratch, read_feed(spark, data_dir), read_table(spark, data_dir, DELIVERIES))
    text = plan_text(corrections_by_batch.corrections_by_batch(spark, read_observations(spark, data_dir), state))
    assert "first(missing" in text and "first(VoyageFrom" not in text, text
