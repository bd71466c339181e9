"""Small inputs with results worked out by hand.  All values are made up for the tests."""

from __future__ import annotations

import csv
import datetime as dt
import random

from helpers import feed_df, obs_from_seven
from logbook_analytics.functions.numbers import parse_finite_double, parse_int
from logbook_analytics.operators import cleaning, feed


def test_numbers_before_a_line_break_are_malformed(spark):
    rows = spark.createDataFrame([("1790",), ("1790\n",), ("1790\r",), ("17.5\n",), ("17.5",)], "t string")
    got = rows.select(parse_int("t"), parse_finite_double("t")).collect()
    assert [tuple(r) for r in got] == [(1790, 1790.0), (None, None), (None, None), (None, None), (None, 17.5)]


def test_profile_of_an_empty_table_has_zeros(spark):
    rows = cleaning.missing_value_profile(obs_from_seven(spark, [])).drop("column_name").collect()
    assert rows and all(v == 0 for r in rows for v in r)


def test_feed_versions_merge_by_arrival_then_greatest_row(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    obs = obs_from_seven(spark, [("1", "Borean", "1790", "1", "Aro", "Bel", "10"), ("2", "Borean", "1790", "1", "Aro", "Bel", "11")])
    rows = [
        ("1", at(1), "volunteer", "Dravic", "1791", "2", "Cor", "Dun", "12"),
        ("1", at(3), "archive-scan", "Eskari", None, "3", "Cor", "Dun", "13"),  # same time as the next
        ("1", at(3), "ship-return", "Borean", "1792", None, "Cor", "Dun", "14"),  # the greater channel name wins
        ("1", at(3), "ship-return", "Borean", "1792", None, "Cor", "Dun", "14"),  # delivered twice
        ("3", at(2), "volunteer", "Eskari", "1800", "5", "Fen", "Gar", "NA"),  # a new record
    ]
    merged = feed.apply_feed_corrections(obs, feed_df(spark, rows))
    got = sorted(map(tuple, merged.select("RecID", "Nationality", "Year", "Month", "VoyageFrom", "ProbTair").collect()))
    assert got == [("1", "Borean", "1792", None, "Cor", "14"), ("2", "Borean", "1790", "1", "Aro", "11"),
                   ("3", "Eskari", "1800", "5", "Fen", "NA")]
