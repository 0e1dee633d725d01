"""Walk-forward jobs: refit a learner on each expanding fold and backtest its test rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import splits
from tickloom.operators import walkforward as wf
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.features import build_features
from tickloom.sources.tables import write_table

LEDGER_COLUMNS = ("symbol", "interval", "fold", "bar_time", "close", "proba", "ret", "position", "strat_cum", "bh_cum")


def walk_forward_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold results of a majority-class learner refitted on five expanding folds."""
    _, report = wf.walk_forward_majority(build_features(spark, data_dir))
    return report


def walk_forward_baseline_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-fold ledgers of the majority-class walk-forward."""
    ledger_rows, _ = wf.walk_forward_majority(build_features(spark, data_dir))
    return ledger_rows.select(*LEDGER_COLUMNS)


def write_fold_ledgers(ledger_rows: DataFrame, path: str) -> None:
    """Store fold ledgers partitioned by interval and fold."""
    write_table(ledger_rows.select(*LEDGER_COLUMNS), path, partition_by=("interval", "fold"), sort_within=("symbol", "bar_time"))


def summarise_folds(report: DataFrame) -> DataFrame:
    """Unweighted means over folds and the number of profitable folds per series."""
    return report.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_folds"),
        F.avg(F.nanvl("sharpe", F.lit(None))).alias("mean_sharpe"),
        F.avg(F.nanvl("cagr_strategy", F.lit(None))).alias("mean_cagr"),
        F.avg(F.nanvl("max_drawdown", F.lit(None))).alias("mean_max_drawdown"),
        F.avg(F.nanvl("win_rate", F.lit(None))).alias("mean_win_rate"),
        F.count_if(F.col("cagr_strategy") > 0).alias("n_profitable"),
    )


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold averages of the majority-class walk-forward per series."""
    return summarise_folds(walk_forward_baseline(spark, data_dir))


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority class of each series' training years as a constant score on every feature row."""
    rows = splits.train_val_test(build_features(spark, data_dir).select(*SERIES_KEYS, "bar_time", "target"))
    rate = rows.filter(F.col("split") == "train").groupBy(*SERIES_KEYS).agg(F.avg("target").alias("_rate"))
    out = rows.join(rate, list(SERIES_KEYS), "left")
    proba = F.when(F.col("_rate") > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))
    return out.select(*SERIES_KEYS, "bar_time", "split", proba.alias("proba"))


def walk_forward_with(spark: SparkSession, data_dir: str, fit: Callable):
    """Walk-forward with any pandas learner ``fit(X, y)``: fold report and failed folds."""
    _, report, errors = wf.walk_forward_learner(build_features(spark, data_dir), fit)
    return report, errors


def walk_forward_custom_learner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward with a user-supplied learner (here the majority class), failing folds skipped."""
    report, _ = walk_forward_with(spark, data_dir, wf.fit_majority)
    return report
