"""Backtests closer to an account: sized positions, and only scores that had arrived in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import LONG_THRESHOLD, SHORT_THRESHOLD
from tickloom.operators import ledger as led
from tickloom.operators import scores as sc
from tickloom.operators import splits
from tickloom.operators.asof import with_known_scores
from tickloom.plans.backtests import KEY, scored_slice, write_backtest
from tickloom.plans.features import build_features
from tickloom.session import materialize
from tickloom.sources import store
from tickloom.sources.tables import INTRADAY_SCORES, SIGNAL_SCORES, read_table
from tickloom.streaming.common import scratch_location

#: Largest share of the account in one position.
KELLY_CAP = 0.25


def scores_of_all_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of daily bars from the daily table, those of all other bars from the intraday one."""
    daily = read_table(spark, data_dir, SIGNAL_SCORES).where("interval = '1d'")
    return daily.unionByName(read_table(spark, data_dir, INTRADAY_SCORES).where("interval <> '1d'"))


def kelly_fraction(proba: str, cap: float = KELLY_CAP):
    """Kelly share of an even-money bet on the score, within ``cap``; 0 between the thresholds and without a score."""
    p = F.col(proba)
    share = F.greatest(F.lit(-cap), F.least(F.lit(cap), 2 * p - 1))
    return F.when((p < SHORT_THRESHOLD) | (p > LONG_THRESHOLD), share).otherwise(F.lit(0.0))


def kelly_sizing_backtest(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The scored backtest with positions sized by how sure the score is; costs grow with the traded size.

    Ledgers and metrics are stored under ``path``, by default a fresh folder.
    """
    window = scored_slice(build_features(spark, data_dir), scores_of_all_intervals(spark, data_dir))
    rows = materialize(led.void_after_zero_close(led.ledger(window, size=kelly_fraction("proba"), proportional_cost=True)))
    write_backtest(rows, path or scratch_location(spark, "kelly"), store.SIZED_LEDGERS)
    return rows.select(*store.SIZED_LEDGERS.schema.names)


def paper_trading_replay(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The strategy as a live account would have traded it, on the newest score known before each bar.

    A score that arrives after a bar began never changes that bar's row. Ledgers and
    metrics are stored under ``path``, by default a fresh folder.
    """
    window = splits.test_slice(build_features(spark, data_dir).select(*KEY, "close"))
    scores = scores_of_all_intervals(spark, data_dir).where(F.col("model_tag") == sc.DEFAULT_TAG)
    rows = materialize(led.void_after_zero_close(led.ledger(with_known_scores(window, scores), live=True)))
    write_backtest(rows, path or scratch_location(spark, "paper-trading"), store.PAPER_LEDGERS)
    return rows.select(*store.PAPER_LEDGERS.schema.names)
