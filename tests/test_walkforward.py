import datetime as dt

import pytest

from tickloom.operators import walkforward as wf
from tickloom.operators.features import FEATURES
from tickloom.plans import backtests_sql as sql
from tickloom.plans import walkforward as pw
from tickloom.plans.features import build_features

from compare import assert_frames_match, spark_pdf

SERIES = ["symbol", "interval"]
TOL = {c: (1e-6, 1e-9) for c in ("cagr_strategy", "cagr_buyhold", "sharpe", "calmar", "mean_cagr", "mean_sharpe")}
CASES = [
    ("walk_forward_baseline", SERIES + ["fold"]),
    ("walk_forward_baseline_ledger", SERIES + ["fold", "bar_time"]),
    ("fold_summary", SERIES),
    ("majority_baseline", SERIES + ["bar_time"]),
]


@pytest.mark.parametrize("name,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, name, key):
    got = spark_pdf(getattr(pw, name)(spark, sf001))
    want = duck001.execute(getattr(sql, name.upper())).df()
    assert_frames_match(got, want, key, tol=TOL)


def test_pandas_learner_path_reproduces_the_baseline(spark, sf001):
    base = spark_pdf(pw.walk_forward_baseline(spark, sf001))
    custom = spark_pdf(pw.walk_forward_custom_learner(spark, sf001))
    assert_frames_match(custom, base, SERIES + ["fold"], tol=TOL)


def test_failing_fold_is_skipped_not_fatal(spark, sf001):
    calls = {"n": 0}

    def flaky(X, y):
        if len(X) % 2 == 0:
            raise ValueError("made-up failure for the test")
        return wf.MajorityClass(X, y)

    report, errors = pw.walk_forward_with(spark, sf001, flaky)
    good = {(r["symbol"], r["fold"]) for r in report.collect()}
    bad = {(r["symbol"], r["fold"]) for r in errors.collect()}
    assert bad and not (good & bad)
    assert calls["n"] == 0


def test_each_fold_is_fitted_once(spark, sf001, tmp_path):
    log = str(tmp_path / "fits")

    def counted(X, y):
        with open(log, "a") as out:
            out.write("x")
        return wf.MajorityClass(X, y)

    report, errors = pw.walk_forward_with(spark, sf001, counted)
    folds = report.count()
    assert folds and not errors.count()
    with open(log) as seen:
        assert len(seen.read()) == folds


def test_empty_result_keeps_schema(spark, sf0001):
    features = build_features(spark, sf0001)
    _, report = wf.walk_forward_majority(features, min_train=10**9)
    assert report.count() == 0 and "profit_factor" in report.columns


def test_majority_folds_carry_no_features(spark, sf0001, monkeypatch):
    """The learner reads targets alone; the other features would be shuffled and stored for nothing."""
    stored = []
    monkeypatch.setattr(wf, "materialize", lambda df: stored.append(df.columns) or df)
    wf.walk_forward_majority(build_features(spark, sf0001))
    assert len(stored) == 2 and not any(set(FEATURES) & set(columns) for columns in stored)


def test_fold_ledgers_start_anew_in_every_fold(spark):
    """23 rows in five folds: three rows in each test block, eight before the first."""
    day = dt.datetime(2023, 1, 1)
    bars = [("A", "1d", day + dt.timedelta(days=n), 100.0 + n, 1) for n in range(23)]
    features = spark.createDataFrame(bars, "symbol string, interval string, bar_time timestamp_ntz, close double, target int")
    rows, _ = wf.walk_forward_majority(features, min_train=1)
    got = [(r.fold, r._idx, r.close, r.position) for r in rows.orderBy("bar_time").collect()]
    assert got == [(f, n, 108.0 + 3 * (f - 1) + n, min(n, 1)) for f in range(1, 6) for n in range(3)]
