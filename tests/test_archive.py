"""Refreshing and exporting the archive, late deliveries, remark terms, similar places, adjusted temperature."""

from __future__ import annotations

import datetime as dt
import glob
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest

from logbook_analytics.operators.adjusted import adjusted_yearly_temperature, route_readings
from logbook_analytics.operators.archive import export_lines
from logbook_analytics.operators.feed import apply_feed_corrections, latest_feed_rows
from logbook_analytics.operators.remarks import remark_terms_per_decade
from logbook_analytics.operators.routes import place_spelling_groups, similar_place_names
from logbook_analytics.sources.tables import FEED_COLUMNS, OBS_COLUMNS, read_observations
from logbook_analytics.streaming import archive_refresh, feed_corrections, late_deliveries

from helpers import feed_df, lines_df, obs_df

NOON = dt.datetime(1970, 1, 2, 12)
HEADER = ",".join(OBS_COLUMNS)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def feed_row(rec, minute, year="1800", source="s"):
    return (rec, NOON + dt.timedelta(minutes=minute), source, None, year, "1", "A", "B", "10")


def test_refresh_takes_in_new_files_only_once(spark, scratch):
    obs = obs_df(spark, [("1", "Borean", "1790", "1", "1", "A B", "C", "9.5"), ("2", "X", "17?8", "1", "1", "A", "B", "1"),
                         ("3", "X", "17?8", "1", "1", "A", "B", "1")])
    lines, feed, archive = f"{scratch}/lines", f"{scratch}/feed", f"{scratch}/archive"
    lines_df(spark, [HEADER, "1,late,1700,1,1,A,B,1,", "7,old,1750,1,1,A,B,1,", "7,new,1751,1,1,A,B,1,", ",none,1750"],
             ).write.parquet(lines)
    feed_df(spark, [feed_row("3", 1)]).write.parquet(feed)
    archive_refresh.refresh_archive(spark, obs, lines, feed, archive)
    found = {r.RecID: r for r in archive_refresh.archive_records(spark, archive).collect()}
    assert set(found) == {"1", "3", "7"}
    assert (found["1"].VoyageFrom, found["1"].Year, found["7"].Nationality) == ("AB", 1790, "new")
    assert found["3"].updated_at is not None and found["7"].updated_at is None
    rejected = {(r.RecID, r.reasons) for r in archive_refresh.quarantined_records(spark, archive).collect()}
    assert rejected == {("2", "bad_year"), (None, "no_record_number")}

    before = rows(archive_refresh.archive_records(spark, archive))
    archive_refresh.refresh_archive(spark, obs, lines, feed, archive)
    assert rows(archive_refresh.archive_records(spark, archive)) == before
    feed_df(spark, [feed_row("2", 0, "1801"), feed_row("3", 0, "1700")]).write.mode("append").parquet(feed)
    archive_refresh.refresh_archive(spark, obs, lines, feed, archive)
    years = {r.RecID: r.Year for r in archive_refresh.archive_records(spark, archive).collect()}
    assert years == {"1": 1790, "2": 1801, "3": 1800, "7": 1751}


def test_folded_log_merges_like_the_whole_feed(spark, scratch):
    first = [feed_row("1", 5), feed_row("1", 5), feed_row("1", 5, source="t"), feed_row("2", 1)]
    later = [feed_row("1", 4, "1700"), feed_row("2", 2, "1802"), feed_row("3", 0)]
    feed, state = f"{scratch}/feed", f"{scratch}/state"
    feed_df(spark, first).write.parquet(feed)
    feed_corrections.start_feed_corrections(spark, feed, state)
    feed_corrections.compact_log(spark, state)
    assert rows(feed_corrections.winner_log(spark, state)) == rows(latest_feed_rows(feed_df(spark, first)))
    feed_df(spark, later).write.mode("append").parquet(feed)
    feed_corrections.start_feed_corrections(spark, feed, state)
    for _ in range(2):
        feed_corrections.compact_log(spark, state)
        log = feed_corrections.winner_log(spark, state)
        assert log.columns == FEED_COLUMNS
        assert rows(log) == rows(latest_feed_rows(feed_df(spark, first + later)))


def test_late_deliveries(spark, scratch):
    def row(n, batch, second):
        return n, batch, str(n), NOON + dt.timedelta(seconds=second), "s"

    parts = [[row(1, 1, 10), row(2, 1, 5)], [row(9, 7, 29.5), row(8, 7, 30)], [row(4, 3, 10), row(5, 3, 8.5), row(6, 3, 30)]]
    for part in parts:
        spark.createDataFrame(part, late_deliveries.DELIVERIES_SCHEMA).write.mode("append").parquet(f"{scratch}/in")
        late_deliveries.start_deliveries(spark, f"{scratch}/in", f"{scratch}/state", max_files_per_trigger=1)
    late = late_deliveries.stored_late_deliveries(spark, f"{scratch}/state").collect()
    assert sorted((r.delivery_no, r.late_by_seconds) for r in late) == [(5, 1), (9, 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_remark_terms_match_a_count_in_python(spark, data_root, folder):
    obs = read_observations(spark, f"{data_root}/{folder}")
    extra = obs_df(spark, [("new-1", None, "1815") + (None,) * 5 + ("Café CAFÉ 2gales gales≠x",),
                           ("new-2", None, "1815") + (None,) * 5 + ("...",)])
    obs = obs.select(OBS_COLUMNS).union(extra)
    seen, totals = Counter(), Counter()
    for r in {r.RecID: r for r in obs.collect()}.values():
        year = (r.Year or "").replace(" ", "")
        if re.fullmatch("[+-]?[0-9]+", year) and r.Remarks is not None:
            decade = int(year) // 10 * 10
            text = unicodedata.normalize("NFC", r.Remarks).lower()
            letters = "".join(c if unicodedata.category(c)[0] in "LM" else " " for c in text)
            totals[decade] += 1
            seen.update((decade, t) for t in set(letters.split(" ")) - {""})
    got = {(r.decade, r.term): (r.n_records, r.share) for r in remark_terms_per_decade(obs).collect()}
    assert got == {k: (n, n / totals[k[0]]) for k, n in seen.items()}


def test_similar_places_match_all_pairs(spark, data_root):
    names = ["", "a", "b", "ab", "ba", "abc", "acb", "xabc", "Ab C", "𝒳bc", "aabc", "NA", None]
    obs = read_observations(spark, f"{data_root}/sf0.001").select(OBS_COLUMNS).union(
        obs_df(spark, [(str(i), None, None, None, None, n, "port") for i, n in enumerate(names)]))
    uses = Counter()
    for r in place_spelling_groups(obs).collect():
        uses[r.place_key] += r.n_uses

    def one_edit(a, b):
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return len(b) - len(a) <= 1 and a[i + (len(a) == len(b)):] == b[i + 1:]

    want = {(a, b, uses[a], uses[b]) for a in uses for b in uses if a < b and one_edit(a, b)}
    found = similar_place_names(obs).collect()
    assert {tuple(r) for r in found} == want and len(found) == len(want) > 5


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adjusted_temperature_solves_the_least_squares(spark, data_root, folder):
    obs = read_observations(spark, f"{data_root}/{folder}")
    readings = route_readings(obs).collect()
    number = defaultdict(lambda: len(number))
    index = [[number[k, r[k]] for k in ("year", "month", "origin", "destination")] for r in readings]
    a = np.zeros((len(readings), len(number)))
    for i, columns in enumerate(index):
        a[i, columns] = 1
    temps = np.array([r.temp for r in readings])
    penalty = np.diag([float(k[0] != "year") for k in number])
    x = np.linalg.solve(a.T @ a + penalty, a.T @ temps)
    shift = temps.mean() - np.mean([x[i[0]] for i in index])
    got = {r.year: r.adjusted_temp for r in adjusted_yearly_temperature(obs).collect()}
    want = {k[1]: x[i] + shift for k, i in number.items() if k[0] == "year"}
    assert got == pytest.approx(want, abs=1e-7)


def test_empty_tables(spark):
    obs = obs_df(spark, [])
    for query in (adjusted_yearly_temperature, remark_terms_per_decade, similar_place_names, export_lines):
        assert query(obs).collect() == []
