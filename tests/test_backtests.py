import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from tickloom.plans import backtests as pb
from tickloom.plans import backtests_sql as sql
from tickloom.plans import splits as ps

from compare import assert_frames_match, spark_pdf

SERIES = ["symbol", "interval"]
KEY = SERIES + ["bar_time"]
METRICS_TOL = {c: (1e-6, 1e-9) for c in ("cagr_strategy", "cagr_buyhold", "sharpe", "calmar", "cagr")}

CASES = [
    (pb, "latest_scores", KEY + ["model_tag"]),
    (pb, "signal_from_scores", ["score_id"]),
    (pb, "backtest_scored_bars", KEY),
    (pb, "strategy_metrics", SERIES),
    (pb, "drawdown_curve", KEY),
    (pb, "position_distribution", SERIES + ["label"]),
    (pb, "recent_signals_report", SERIES + ["day"]),
    (pb, "buy_and_hold_risk", SERIES),
    (pb, "param_grid_backtest", ["param_id"] + SERIES),
    (pb, "threshold_tuning_validation", SERIES),
    (pb, "model_tag_comparison", SERIES + ["model_tag"]),
    (pb, "vol_target_backtest", KEY),
    (pb, "score_alignment_gaps", SERIES),
    (ps, "split_train_val_test", KEY),
    (ps, "split_train_test", KEY),
    (ps, "split_profile", SERIES + ["split"]),
    (ps, "feature_table_by_split", KEY),
    (ps, "expanding_folds", SERIES + ["fold"]),
]


@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, sf001, duck001, module, name, key):
    got = spark_pdf(getattr(module, name)(spark, sf001))
    want = duck001.execute(getattr(sql, name.upper())).df()
    assert_frames_match(got, want, key, rtol=1e-7, atol=1e-9, tol={**METRICS_TOL, "bb_pct_b": (1e-5, 1e-4), "volume_zscore": (1e-5, 1e-4), "obv_zscore": (1e-5, 1e-4)})


def test_bars_times_settings_are_shuffled_once(spark):
    bars = spark.createDataFrame([("A", "1d", dt.datetime(2023, 1, n), 100.0 + n) for n in range(1, 9)], "symbol string, interval string, bar_time timestamp_ntz, close double")
    settings = spark.createDataFrame([(n, 0.5, 0.4, 0.0, 252.0) for n in range(3)], "param_id int, _long double, _short double, _cost double, _periods double")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        grid = pb.grid_metrics(bars, bars.select(*KEY, F.lit(0.6).alias("proba")), settings)
        plan = grid._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("REPARTITION_BY_NUM") - len(re.findall(r"ReusedExchange .*REPARTITION_BY_NUM", plan)) == 1
    assert grid.count() == 3


def test_setting_without_an_id_has_trades_but_no_equity(spark):
    bars = spark.createDataFrame([("A", "1d", dt.datetime(2023, 1, n), 100.0 + n) for n in range(1, 9)], "symbol string, interval string, bar_time timestamp_ntz, close double")
    settings = spark.createDataFrame([(n, 0.5, 0.4, 0.0, 252.0) for n in (None, 7)], "param_id int, _long double, _short double, _cost double, _periods double")
    grid = pb.grid_metrics(bars, bars.select(*KEY, F.lit(0.6).alias("proba")), settings)
    unnamed, named = sorted(grid.collect(), key=lambda r: r.param_id or 0)
    assert dict(grid.dtypes)["param_id"] == "int" and (unnamed.param_id, named.param_id) == (None, 7)
    assert [unnamed[c] for c in ("cagr_strategy", "cagr_buyhold", "sharpe", "max_drawdown", "calmar")] == [None] * 5
    assert unnamed.win_rate == named.win_rate == 1.0 and named.cagr_strategy > 0
