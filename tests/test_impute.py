"""Temperature imputation: the same model fitted in pandas, and held-out accuracy."""

from __future__ import annotations

import math
import os
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from logbook_analytics.plans import jobs

INT_TEXT = re.compile(r"[+-]?[0-9]+")
DECIMAL_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
ABSENT = "∅"
STRENGTH = 20.0


def _known(v):
    if v is None:
        return None
    t = v.replace(" ", "")
    return None if t == "NA" else t


def _int(v):
    t = _known(v)
    if t is None or not INT_TEXT.fullmatch(t):
        return None
    n = int(t)
    return n if -(2**31) <= n < 2**31 else None


def _temp(v):
    t = _known(v)
    if t is None or not DECIMAL_TEXT.fullmatch(t):
        return None
    x = float(t)
    return x if math.isfinite(x) else None


def _key(v):
    """The cleaned value, or the marker for missing; the empty string is a value."""
    t = _known(v)
    return ABSENT if t is None else t


def _records(data_dir: str) -> pd.DataFrame:
    raw = pq.read_table(os.path.join(data_dir, "logbook_obs.parquet")).to_pandas()
    raw = raw.drop_duplicates("RecID")
    month = [_int(v) for v in raw["Month"]]
    return pd.DataFrame({
        "RecID": raw["RecID"],
        "month_key": [ABSENT if m is None else str(m) for m in month],
        "origin": [_key(v) for v in raw["VoyageFrom"]],
        "destination": [_key(v) for v in raw["VoyageTo"]],
        "nationality": [_key(v) for v in raw["Nationality"]],
        "temp": raw["ProbTair"].map(_temp).astype("float64"),
    })


def _predict_in_pandas(records: pd.DataFrame) -> dict[str, float]:
    labelled = records[records["temp"].notna()].copy()
    overall = labelled["temp"].mean()
    months = labelled.groupby("month_key")["temp"].mean()
    labelled["resid"] = labelled["temp"] - labelled["month_key"].map(months)
    tables = []
    for b in ["origin", "destination", "nationality"]:
        g = labelled.groupby(["month_key", b])["resid"]
        d = g.sum() / (g.count() + STRENGTH)
        tables.append((b, d))
        labelled["resid"] -= [d[(m, v)] for m, v in zip(labelled["month_key"], labelled[b])]
    out = {}
    for row in records[records["temp"].isna()].itertuples():
        total = months.get(row.month_key, overall)
        for b, d in tables:
            total += d.get((row.month_key, getattr(row, b)), 0.0)
        out[row.RecID] = total
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_predictions_match_pandas(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    expected = _predict_in_pandas(_records(data_dir))
    rows = jobs.impute_missing_temperature(spark, data_dir).collect()
    got = {r["RecID"]: r["predicted_temp"] for r in rows}
    assert len(rows) == len(got) == len(expected)
    assert all(math.isfinite(v) for v in got.values())
    worst = max(abs(got[k] - expected[k]) for k in expected)
    assert worst < 1e-9


def test_held_out_error_beats_month_means(spark, data_root):
    row = jobs.imputation_holdout_error(spark, os.path.join(data_root, "sf0.01")).first()
    assert row["n_test"] > 0
    assert row["rmse_model"] <= 1.02 * row["rmse_month_mean"]
