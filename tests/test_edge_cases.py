"""One small input per cleaning and parsing rule."""

from __future__ import annotations

import pytest

from logbook_analytics.functions.numbers import parse_finite_double, parse_int
from logbook_analytics.operators import cleaning, profiling, routes, temperature
from logbook_analytics.operators.cleaning import UnknownColumnError
from logbook_analytics.operators.extremes import extreme_years

from helpers import obs_from_seven

HEADER = "RecID,Nationality,Year,Month,VoyageFrom,VoyageTo,ProbTair"


def test_unknown_column_fails(spark):
    obs = obs_from_seven(spark, [("1", "British", "1750", "1", "Cadiz", "Texel", "1.0")])
    with pytest.raises(UnknownColumnError, match="Latitude"):
        cleaning.select_columns(obs, ["Latitude"])
    picked = cleaning.select_columns(obs, ["voyageto", "YEAR"])
    assert picked.columns == ["VoyageTo", "Year"]


def test_tabs_and_no_break_spaces_are_kept(spark):
    # Made-up place names with a tab and a no-break space.
    obs = obs_from_seven(spark, [("1", "A", "1750", "1", "La\tHabana", "La Habana", "1.0"),
                                 ("2", "A", "1750", "1", "La Habana", "", "1.0")])
    origins = sorted(r.origin for r in profiling.distinct_known(obs, "VoyageFrom", "origin").collect())
    assert origins == ["La\tHabana", "LaHabana"]
    assert routes.complete_routes(obs).count() == 2


def test_bad_numbers_are_null(spark):
    df = spark.createDataFrame(
        [(v,) for v in ["abc", "27,5", "12.5C", "nan", "inf", "-inf", "--", "", "1e400", " 2 6.5", "+3", "1.5e1", ".5", "NA"]],
        "t string",
    )
    got = [r.v for r in df.select(parse_finite_double("t").alias("v")).collect()]
    assert got == [None, None, None, None, None, None, None, None, None, 26.5, 3.0, 15.0, 0.5, None]
    ints = spark.createDataFrame([(v,) for v in ["01", "1", "+7", "-3", "17?8", "179O", "7.5", "Jul", "1.78e3", " 1 7 9 0"]], "t string")
    assert [r.v for r in ints.select(parse_int("t").alias("v")).collect()] == [1, 1, 7, -3, None, None, None, None, None, 1790]


def test_year_order_is_numeric(spark):
    obs = obs_from_seven(spark, [("1", "A", "999", "1", "X", "Y", "1"), ("2", "A", "1750", "1", "X", "Y", "1")])
    b = profiling.year_bounds(obs).first()
    assert (b.first_year, b.last_year) == (999, 1750)
    assert profiling.year_span(obs).first().year_span == 751


def test_single_year_is_both_extremes(spark):
    obs = obs_from_seven(spark, [("1", "A", "1800", "1", "X", "Y", "1"), ("2", "A", "1800", "1", "X", "Y", "1")])
    assert profiling.year_span(obs).first().year_span == 0
    ext = sorted((r.extreme, r.year, r.n_obs) for r in extreme_years(profiling.observations_per_year(obs)).collect())
    assert ext == [("max", 1800, 2), ("min", 1800, 2)]


def test_ties_at_the_cut_break_by_name(spark):
    names = [f"P{i:02d}" for i in range(11)]
    obs = obs_from_seven(spark, [(str(i), "A", "1800", "1", n, "Z", "1") for i, n in enumerate(reversed(names))])
    top = [r.origin for r in routes.top_departures(obs).orderBy("rank").collect()]
    assert top == names[:10]


def test_month_one_and_zero_one_are_one_group(spark):
    obs = obs_from_seven(spark, [("1", "A", "1800", "1", "X", "Y", "10"), ("2", "A", "1800", "01", "X", "Y", "20")])
    assert [(r.month, r.mean_temp) for r in temperature.monthly_mean_temperature(obs).collect()] == [(1, 15.0)]


def test_strip_spaces_is_idempotent(spark):
    obs = obs_from_seven(spark, [("1", " N A ", "17 50", "1", "Isla Brae", "x", " 2.5")])
    once = cleaning.strip_spaces_columns(obs)
    twice = cleaning.strip_spaces_columns(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.Nationality, r.Year, r.VoyageFrom, r.ProbTair) == ("NA", "1750", "IslaBrae", "2.5")
