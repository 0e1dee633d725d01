import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from tickloom.operators import drift
from tickloom.plans import drift as drift_plan
from tickloom.plans.drift_sql import FEATURE_DRIFT_BY_PERIOD

from compare import assert_frames_match, spark_pdf

KEY = ["symbol", "interval", "feature", "year"]


def _rows():
    """Three series over three years: ties, a tiny training set and a shifted late year."""
    rng = np.random.default_rng(11)
    out = []
    start = dt.datetime(2020, 1, 1)
    for sym, n_train in (("AAA", 400), ("BBB", 6), ("CCC", 120)):
        for i in range(n_train + 300):
            t = start + dt.timedelta(days=i)
            split = "train" if i < n_train else ("val" if i < n_train + 150 else "test")
            shift = 2.0 if t.year == 2021 else 0.0
            out.append((sym, "1d", t, split, float(rng.normal() + shift), float(rng.integers(0, 4))))
    return pd.DataFrame(out, columns=["symbol", "interval", "bar_time", "split", "x", "tie"])


def _brute(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for (sym, itv), g in pdf.groupby(["symbol", "interval"]):
        for f in ("x", "tie"):
            train = np.sort(g[g["split"] == "train"][f].to_numpy())
            n = len(train)
            edges = [train[math.ceil(d * n / 10) - 1] for d in range(1, 10)]
            bins = np.array([sum(v > e for e in edges) for v in g[f]])
            base = np.array([np.sum(bins[(g["split"] == "train").to_numpy()] == b) for b in range(10)]) / n
            years = g["bar_time"].dt.year.to_numpy()
            for y in sorted(set(years)):
                sel = bins[years == y]
                s = np.array([np.sum(sel == b) for b in range(10)]) / len(sel)
                s, b = np.maximum(s, 1e-4), np.maximum(base, 1e-4)
                out.append((sym, itv, f, int(y), len(sel), float(np.sum((s - b) * np.log(s / b)))))
    return pd.DataFrame(out, columns=[*KEY, "n", "psi"])


@pytest.mark.parametrize("margin", [0.0, 0.005, 0.3, 1.0])
def test_drift_matches_brute_force_for_any_cuts(spark, margin):
    pdf = _rows()
    df = spark.createDataFrame(pdf, "symbol string, interval string, bar_time timestamp_ntz, split string, x double, tie double")
    got = spark_pdf(drift.drift_by_year(df, ["x", "tie"], margin=margin))
    assert_frames_match(got, _brute(pdf), KEY, rtol=1e-9, atol=1e-12)


def test_edges_are_the_values_at_nearest_ranks(spark):
    pdf = pd.DataFrame({"k": ["a"] * 50 + ["b"] * 7 + ["c"], "value": [float(v * 7 % 23) for v in range(58)]})
    edges = drift.decile_edges(spark.createDataFrame(pdf), ["k"], ["value"]).collect()
    for k, g in pdf.groupby("k"):
        ordered = sorted(g["value"])
        assert [r.edges for r in edges if r.k == k] == [[ordered[math.ceil(d * len(g) / 10) - 1] for d in range(1, 10)]]


def test_drift_matches_reference_sql(spark, sf001, duck001):
    got = spark_pdf(drift_plan.feature_drift_by_period(spark, sf001))
    want = duck001.execute(FEATURE_DRIFT_BY_PERIOD).df()
    assert len(got) > 0
    assert_frames_match(got, want, KEY, rtol=1e-9, atol=1e-12)


def test_drift_matches_reference_sql_on_odd_rows(spark, odd_dir):
    from compare import duck_for

    got = spark_pdf(drift_plan.feature_drift_by_period(spark, odd_dir))
    want = duck_for(odd_dir).execute(FEATURE_DRIFT_BY_PERIOD).df()
    assert_frames_match(got, want, KEY, rtol=1e-9, atol=1e-12)
