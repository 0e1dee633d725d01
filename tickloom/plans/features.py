"""Feature jobs: the feature table, its parts, and derived labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import features as feat
from tickloom.operators.bars import feature_input
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.bars import load_bars
from tickloom.session import materialize
from tickloom.sources import store

KEY = (*SERIES_KEYS, "bar_time")


def feature_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted bars with high and low present: the input of every indicator."""
    return feature_input(load_bars(spark, data_dir)).drop("seq")


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable bar with all indicators, warm-up rows included."""
    return feat.indicator_frame(feature_bars(spark, data_dir))


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``build_features``, not yet computed: for jobs that store them before they read them."""
    return feat.feature_table(feature_bars(spark, data_dir))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 features and the next-bar label per bar, warm-up and non-finite rows dropped.

    The table is materialized once (see ``tickloom.session.materialize``):
    every downstream job reads it several times.
    """
    return materialize(feature_rows(spark, data_dir))


def write_features(features: DataFrame, path: str) -> None:
    """Store the feature rows of the series in ``features``; other stored series stay."""
    store.FEATURES.write(features, path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """The stored feature table, empty if none was stored."""
    return store.FEATURES.read(spark, path)


def _part(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return indicators(spark, data_dir).select(*KEY, *cols)


def returns_and_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1/5/10-bar returns and 10/20-bar return volatility."""
    return _part(spark, data_dir, "ret_1", "ret_5", "ret_10", "vol_10", "vol_20")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """10- and 20-bar simple averages of close and the ratios built on them."""
    return _part(spark, data_dir, "sma_10", "sma_20", "sma_ratio_10_20", "price_vs_sma20", "roc_10")


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact exponential averages of close, spans 12 and 26."""
    return _part(spark, data_dir, "ema_12", "ema_26")


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar relative strength index from simple means of gains and losses."""
    return _part(spark, data_dir, "rsi_14")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """MACD line, its 9-span signal and the histogram."""
    return _part(spark, data_dir, "macd", "macd_sig", "macd_hist")


def bollinger_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width of the 20-bar two-deviation bands and the close's position in them."""
    return _part(spark, data_dir, "bb_width", "bb_pct_b")


def average_true_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-span average true range over the close, and the one-bar range ratio."""
    return _part(spark, data_dir, "atr_14", "true_range")


def volume_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bar z-scores of volume and of on-balance volume."""
    return _part(spark, data_dir, "volume_zscore", "obv_zscore")


def direction_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the next close is higher, else 0 (last bar 0)."""
    return _part(spark, data_dir, "target")


def calendar_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday and month as points on the unit circle; each bar on its own, without any window."""
    return feature_bars(spark, data_dir).select(*KEY, *[c.alias(name) for name, c in feat.calendar_columns("bar_time").items()])


def range_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the close sits in the bar's high-low range; each bar on its own, without any window."""
    return feature_bars(spark, data_dir).select(*KEY, feat.place_in_range().alias("daily_range_pct"))


def compact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with doubles narrowed to single precision."""
    return feat.compact(build_features(spark, data_dir))


def multi_horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direction labels 5 and 10 feature rows ahead, NULL past the series end."""
    return feat.horizon_labels(build_features(spark, data_dir))
