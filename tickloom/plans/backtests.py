"""Scored backtests: ledgers, metrics and reports over external direction scores.

The default backtest trades each series' last year (the test window) on the
current ``lgb`` score of every bar: long above 0.55, short below 0.45, flat
otherwise or when unscored, 5 bps per position change.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import PERIODS_PER_YEAR, money_text, percent_text, position_label, signal
from tickloom.operators import ledger as led
from tickloom.operators import scores as sc
from tickloom.operators import splits
from tickloom.operators.series import IDX, SERIES_KEYS, index_series
from tickloom.plans.bars import load_bars
from tickloom.plans.features import build_features
from tickloom.sources import store
from tickloom.sources.tables import SIGNAL_SCORES, STRATEGY_PARAMS, read_table

KEY = (*SERIES_KEYS, "bar_time")
LEDGER_COLUMNS = ("close", "proba", "ret", "position", "cost", "strat_cum", "bh_cum")

#: Annual volatility target and leverage cap of the sized backtest.
VOL_TARGET = 0.2
MAX_LEVERAGE = 2.0

#: Stands for a missing setting id while a grid is computed; ids are 32-bit integers.
NO_ID = -(2**63)


def scores_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SIGNAL_SCORES)


def scored_slice(features: DataFrame, scores: DataFrame, model_tag: str = sc.DEFAULT_TAG) -> DataFrame:
    """The test window of every series with its current score (NULL when unscored)."""
    window = splits.test_slice(features.select(*KEY, "close", "vol_20"))
    return window.join(sc.tag_scores(scores, model_tag), list(KEY), "left")


def scored_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_features(spark, data_dir)
    return led.ledger(scored_slice(features, scores_table(spark, data_dir)))


def backtest_scored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger of the default long/flat/short strategy over each series' last year."""
    return scored_ledger(spark, data_dir).select(*KEY, *LEDGER_COLUMNS)


def write_backtest(ledger_rows: DataFrame, path: str, ledgers: store.KeyedStore = store.LEDGERS) -> None:
    """Store the ledgers of the series in ``ledger_rows`` and a metrics row for each; other stored series stay."""
    ledgers.write(ledger_rows, f"{path}/ledgers")
    store.METRICS.write(led.metrics(ledger_rows), f"{path}/metrics")


def strategy_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, risk and trade-quality metrics of each series' scored backtest."""
    return led.metrics(scored_ledger(spark, data_dir))


def drawdown_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running drawdown of strategy and buy-and-hold equity along the ledger."""
    return scored_ledger(spark, data_dir).select(*KEY, "dd_strategy", "dd_buyhold")


def position_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars each series spent long, flat and short in its backtest."""
    return led.position_counts(scored_ledger(spark, data_dir))


def recent_signals_report(spark: SparkSession, data_dir: str, rows: int = 30) -> DataFrame:
    """The last ledger rows of each series, formatted for reading."""
    last = led.last_rows(scored_ledger(spark, data_dir), rows)
    return last.select(
        *SERIES_KEYS,
        F.to_date("bar_time").alias("day"),
        money_text("close").alias("close_text"),
        percent_text("ret").alias("return_text"),
        position_label("position").alias("position_label"),
    )


def buy_and_hold_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth and risk of holding each series over its whole trusted history.

    A ledger that is always long at no cost; a zero close anywhere but the
    last bar makes the series' metrics NULL.
    """
    bars = load_bars(spark, data_dir).select(*KEY, "close", F.lit(None).cast("double").alias("proba"))
    rows = led.ledger(bars, size=F.lit(1.0), cost=0.0)
    metrics = led.metrics(rows)
    broken = rows.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"),
        F.count_if(F.col("ret").isNull()).alias("_bad"),
        F.avg(F.when(F.col(IDX) > 0, F.col("ret"))).alias("_mean"),
        F.stddev_samp(F.when(F.col(IDX) > 0, F.col("ret"))).alias("_sd"),
        F.count(F.when(F.col(IDX) > 0, F.col("ret"))).alias("_nc"),
    )
    out = metrics.join(broken, list(SERIES_KEYS), "inner")
    ok = F.col("_bad") == 0
    sharpe = (
        F.when(F.col("_nc") < 2, F.lit(None).cast("double"))
        .when(F.col("_sd") < 1e-12, F.lit(0.0))
        .otherwise(F.lit(math.sqrt(PERIODS_PER_YEAR)) * F.col("_mean") / F.col("_sd"))
    )
    return out.select(
        *SERIES_KEYS,
        F.col("n_bars").cast("long").alias("n_bars"),
        F.when(ok, F.col("cagr_strategy")).alias("cagr"),
        F.when(ok, sharpe).alias("sharpe"),
        F.when(ok, F.col("max_drawdown")).alias("max_drawdown"),
        F.when(ok, F.col("calmar")).alias("calmar"),
    )


def _params(spark: SparkSession, data_dir: str) -> DataFrame:
    params = read_table(spark, data_dir, STRATEGY_PARAMS)
    return params.select(
        "param_id",
        F.col("threshold_long").alias("_long"),
        F.col("threshold_short").alias("_short"),
        (F.coalesce(F.col("tx_cost_bps"), F.lit(0.0)) / 10_000.0).alias("_cost"),
        F.coalesce(F.col("periods_per_year"), F.lit(PERIODS_PER_YEAR)).cast("double").alias("_periods"),
    )


def grid_metrics(window: DataFrame, scores: DataFrame, params: DataFrame) -> DataFrame:
    """Metrics per (setting, series) of the ledger under each stored setting.

    ``scores`` has at most one row per bar. The bars of ``window`` are numbered first, then
    take their scores, and then every bar meets every setting; Spark broadcasts the
    settings if their measured size allows it.

    The ledger reads the multiplied rows twice. Spark shuffles them once for both readings if these
    need the same rows and columns. So periods per year come in with the metrics, and a missing id
    is a number until then, as a join would filter NULLs from one reading only. Equity of a setting
    without an id is unknown.
    """
    keys = ["param_id", *SERIES_KEYS]
    params = params.withColumn("param_id", F.coalesce(F.col("param_id").cast("long"), F.lit(NO_ID)))
    periods = params.groupBy("param_id").agg(F.first("_periods").alias("periods"))
    grid = index_series(window).join(scores, list(KEY), "left").join(params.drop("_periods"), how="cross")
    rows = led.ledger(grid, keys=keys, long=F.col("_long"), short=F.col("_short"), cost=F.col("_cost"), numbered=True)
    named = F.col("param_id") != NO_ID
    of_equity = ("cagr_strategy", "cagr_buyhold", "sharpe", "max_drawdown", "calmar")
    return led.metrics(rows, keys=keys, periods=periods).withColumns(
        {"param_id": F.when(named, F.col("param_id").cast("int")), **{c: F.when(named, F.col(c)) for c in of_equity}}
    )


def param_grid_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored backtest under every stored threshold and cost setting."""
    window = splits.test_slice(build_features(spark, data_dir).select(*KEY, "close"))
    return grid_metrics(window, sc.tag_scores(scores_table(spark, data_dir)), _params(spark, data_dir))


def threshold_tuning_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick per series the setting with the best validation-year Sharpe, report it on the test year."""
    features = build_features(spark, data_dir).select(*KEY, "close")
    scores = sc.tag_scores(scores_table(spark, data_dir))
    params = _params(spark, data_dir)
    ranked = grid_metrics(splits.validation_slice(features), scores, params).select("param_id", *SERIES_KEYS, F.col("sharpe").alias("val_sharpe"))
    best = ranked.groupBy(*SERIES_KEYS).agg(
        F.min_by(F.struct("param_id", "val_sharpe"), F.struct(F.col("val_sharpe").isNull(), -F.col("val_sharpe"), F.col("param_id"))).alias("_b")
    ).select(*SERIES_KEYS, "_b.param_id", "_b.val_sharpe")
    test = splits.test_slice(features).join(scores, list(KEY), "left")
    chosen = test.join(best, list(SERIES_KEYS), "inner").join(params, "param_id", "inner")
    keys = ["param_id", *SERIES_KEYS]
    rows = led.ledger(chosen, keys=keys, long=F.col("_long"), short=F.col("_short"), cost=F.col("_cost"))
    m = led.metrics(rows, keys=keys, periods=F.col("_periods"))
    out = m.join(best, ["param_id", *SERIES_KEYS], "inner")
    return out.select(*SERIES_KEYS, F.col("param_id").cast("int"), "val_sharpe", *led.METRIC_COLUMNS)


def vol_target_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored backtest with positions sized to a 20% annual volatility target."""
    window = scored_slice(build_features(spark, data_dir), scores_table(spark, data_dir))
    vol = F.col("vol_20")
    scale = F.least(F.lit(MAX_LEVERAGE), F.lit(VOL_TARGET) / (vol * F.lit(math.sqrt(PERIODS_PER_YEAR))))
    size = F.when(vol.isNull() | (vol == 0), F.lit(0.0)).otherwise(signal("proba").cast("double") * scale)
    rows = led.ledger(window, size=size, proportional_cost=True)
    return rows.select(*KEY, "position", "strat_cum")


def model_tag_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scored backtest run separately for every model tag, side by side."""
    scores = scores_table(spark, data_dir)
    tags = scores.select("model_tag").distinct()
    window = splits.test_slice(build_features(spark, data_dir).select(*KEY, "close"))
    current = sc.latest_scores(scores).select(*KEY, "model_tag", "proba")
    per_tag = index_series(window).join(tags, how="cross").join(current, [*KEY, "model_tag"], "left")
    keys = [*SERIES_KEYS, "model_tag"]
    return led.metrics(led.ledger(per_tag, keys=keys, numbered=True), keys=keys).select(*keys, *led.METRIC_COLUMNS)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one current score per bar and model, with how many versions it had."""
    return sc.latest_scores(scores_table(spark, data_dir))


def signal_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row as a long/flat/short signal and a predicted class."""
    return sc.signals(scores_table(spark, data_dir))


def score_alignment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores without bars and test bars without scores, per series."""
    scores = sc.tag_scores(scores_table(spark, data_dir))
    bars = load_bars(spark, data_dir).select(*KEY, F.lit(True).alias("_bar"))
    per_score = scores.join(bars, list(KEY), "left").groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_scores"), F.count_if(F.col("_bar").isNull()).alias("n_orphan_scores")
    )
    window = splits.test_slice(build_features(spark, data_dir).select(*KEY)).join(scores, list(KEY), "left")
    per_test = window.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_test_bars"), F.count_if(F.col("proba").isNull()).alias("n_unscored_test")
    )
    series = bars.select(*SERIES_KEYS).union(scores.select(*SERIES_KEYS)).distinct()
    out = series.join(per_score, list(SERIES_KEYS), "left").join(per_test, list(SERIES_KEYS), "left")
    return out.select(
        *SERIES_KEYS,
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("n_scores", "n_orphan_scores", "n_test_bars", "n_unscored_test")],
    )

