"""Benchmark job: rolling correlation and relative strength of daily series against a benchmark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import benchmark as ops
from tickloom.plans.bars import load_bars

#: The benchmark: the pair traded by the minute, measured on its daily bars.
BENCHMARK_SYMBOL = "ZORBX-USD"
DAILY = "1d"


def rolling_correlation_to_benchmark(
    spark: SparkSession, data_dir: str, benchmark_symbol: str = BENCHMARK_SYMBOL, interval: str = DAILY
) -> DataFrame:
    """60-bar correlation and 20-bar relative strength of every other daily series to the benchmark."""
    daily = load_bars(spark, data_dir).filter(F.col("interval") == interval).select(
        "symbol", "interval", "bar_time", "close"
    )
    bench = daily.filter(F.col("symbol") == benchmark_symbol).select("bar_time", "close")
    others = daily.filter(F.col("symbol") != benchmark_symbol)
    return ops.relative_to_benchmark(others, bench)
