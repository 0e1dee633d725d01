"""One requested series from bars to backtest, reading nothing but its own rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import COST_BPS, LONG_THRESHOLD, SHORT_THRESHOLD
from tickloom.operators import features as feat
from tickloom.operators import ledger as led
from tickloom.operators import scores as sc
from tickloom.operators import splits
from tickloom.operators.bars import DEFAULT_START, clean_bars, feature_input, start_dates
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.backtests import write_backtest
from tickloom.plans.features import write_features
from tickloom.session import materialize
from tickloom.sources.tables import ASSETS, BAR_FEED, INTRADAY_SCORES, SIGNAL_SCORES, read_table
from tickloom.streaming.common import scratch_location


def series_rows(spark: SparkSession, data_dir: str, table: str, symbol: str, interval: str, start: dt.date | None = None) -> DataFrame:
    """A table's rows of one series, from midnight of ``start`` on; the filters reach the scan."""
    rows = read_table(spark, data_dir, table).where((F.col("symbol") == symbol) & (F.col("interval") == interval))
    return rows.where(F.col("bar_time") >= F.to_timestamp_ntz(F.lit(start))) if start else rows


def _start_of(spark: SparkSession, data_dir: str, symbol: str) -> dt.date:
    known = start_dates(read_table(spark, data_dir, ASSETS)).where(F.col("symbol") == symbol).first()
    return (known and known["_asset_start"]) or DEFAULT_START


def run_series(
    spark: SparkSession,
    data_dir: str,
    symbol: str,
    interval: str = "1d",
    start: dt.date | None = None,
    threshold_long: float = LONG_THRESHOLD,
    threshold_short: float = SHORT_THRESHOLD,
    tx_cost_bps: float = COST_BPS,
    path: str | None = None,
) -> DataFrame:
    """Backtest one series on its current scores and report it in one row.

    Features start from the bars of ``start``, by default the asset's own start date.
    The series' features and backtest are stored under ``path`` (default a fresh folder), where
    other series stay as they are. A series without bars raises ``ValueError``.
    """
    bars = materialize(clean_bars(series_rows(spark, data_dir, BAR_FEED, symbol, interval, start or _start_of(spark, data_dir, symbol))))
    n_bars = bars.count()
    if not n_bars:
        raise ValueError(f"series {symbol} {interval} has no bars")
    path = path or scratch_location(spark, "series")
    features = materialize(feat.feature_table(feature_input(bars).drop("seq")))
    write_features(features, f"{path}/features")

    scores = sc.tag_scores(series_rows(spark, data_dir, SIGNAL_SCORES if interval == "1d" else INTRADAY_SCORES, symbol, interval))
    window = splits.test_slice(features.select(*SERIES_KEYS, "bar_time", "close")).join(scores, [*SERIES_KEYS, "bar_time"], "left")
    ledger = materialize(led.ledger(window, long=threshold_long, short=threshold_short, cost=tx_cost_bps / 10_000.0))
    write_backtest(ledger, path)

    counts = splits.train_val_test(features.select(*SERIES_KEYS, "bar_time")).agg(*[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")])
    named = counts.select(F.lit(symbol).alias("symbol"), F.lit(interval).alias("interval"), F.lit(n_bars).cast("long").alias("n_bars"), "n_train", "n_val", "n_test")
    return named.join(led.metrics(ledger), list(SERIES_KEYS), "left")


def run_one_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute-traded benchmark pair since 2018, with wide thresholds and a cost of 10 bps."""
    return run_series(spark, data_dir, "ZORBX-USD", "1m", dt.date(2018, 1, 1), 0.6, 0.4, 10)
