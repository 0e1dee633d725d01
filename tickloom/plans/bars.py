"""Jobs over the landed bar feed: trusted bars, rejects, quality and coverage.

Each job takes a Spark session and the folder holding the landed tables and
returns a lazy DataFrame; the ``write_*`` helpers persist the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars as ops
from tickloom.session import session_time_zone
from tickloom.sources import store
from tickloom.sources.tables import ASSETS, BAR_FEED, read_table, write_table

BAR_OUTPUT = ("symbol", "interval", "bar_time", "open", "high", "low", "close", "adj_close", "volume")


def load_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted bars, one per series and bar time, with the winning ``seq``."""
    return ops.clean_bars(read_table(spark, data_dir, BAR_FEED))


def clean_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the landed feed to one trusted bar per series and time (latest valid restatement)."""
    return load_bars(spark, data_dir).select(*BAR_OUTPUT, "seq")


def write_bars(bars: DataFrame, path: str) -> None:
    """Store the bars of the series in ``bars``; other stored series stay."""
    store.BARS.write(bars, path)


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every landing the cleaning step discards, with the reason and copy count."""
    return ops.ingest_rejects(read_table(spark, data_dir, BAR_FEED))


def write_rejects(rejects: DataFrame, bars_path: str) -> str:
    """Store the quarantine table next to the bars table; returns its path."""
    path = bars_path.rstrip("/") + "_rejects"
    write_table(rejects, path, partition_by=("interval",), sort_within=("symbol", "bar_time"))
    return path


def bar_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series validation counts of the landed feed."""
    return ops.feed_quality(read_table(spark, data_dir, BAR_FEED), session_time_zone(spark))


def latest_bar_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freshest trusted bar of every series and when it landed."""
    feed = read_table(spark, data_dir, BAR_FEED)
    return ops.latest_bar(ops.clean_bars(feed, carry=("landed_at",)))


def bars_from_asset_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trusted bars from each asset's start date (2017-01-01 when unknown)."""
    bars = load_bars(spark, data_dir).select(*BAR_OUTPUT)
    return ops.bars_from_start(bars, read_table(spark, data_dir, ASSETS))


def asset_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets without bars, series without assets, and each series' span."""
    feed = read_table(spark, data_dir, BAR_FEED)
    return ops.asset_coverage(feed, ops.clean_bars(feed), read_table(spark, data_dir, ASSETS))
