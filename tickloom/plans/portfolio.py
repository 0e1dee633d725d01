"""All scored daily series traded together as one equally weighted portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.ledger import with_equity
from tickloom.operators.series import CHUNK_ROWS, SERIES_KEYS, index_series, with_halo
from tickloom.operators.splits import TEST_DAYS
from tickloom.plans.backtests import backtest_scored_bars
from tickloom.session import materialize


def portfolio(ledger: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Equity of holding ``ledger``'s positions in equal parts, per bar time.

    ``ledger`` has ``bar_time, proba, ret, position`` and ``cost`` per series. A series
    counts at the times it has a row with a return; one that was never scored is left out. The
    running products are built from ranges of times, so any number of them will do.
    """
    scored = F.max(F.col("proba").isNotNull()).over(Window.partitionBy(*SERIES_KEYS))
    held = ledger.withColumn("scored", scored).where("scored and ret is not null")
    by_time = held.groupBy("bar_time").agg(
        F.count("*").alias("n_series"),
        F.count_if(F.col("position") == 1).alias("n_long"),
        F.count_if(F.col("position") == -1).alias("n_short"),
        F.avg(F.col("position") * F.col("ret") - F.col("cost")).alias("ret_portfolio"),
        F.avg("ret").alias("ret_hold"),
    )
    whole = by_time.withColumns({"portfolio": F.lit(0), "_fs": 1 + F.col("ret_portfolio"), "_fb": 1 + F.col("ret_hold")})
    curve = with_equity(with_halo(index_series(whole, ["portfolio"]), back=1, chunk_rows=chunk_rows), ["portfolio"])
    return curve.select(
        "bar_time", "n_series", "n_long", "n_short", "ret_portfolio", "ret_hold",
        F.col("strat_cum").alias("equity"), F.col("bh_cum").alias("equity_hold"), F.col("dd_strategy").alias("drawdown"),
    )


def portfolio_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily series' scored backtests as one portfolio over the last year of all of them."""
    daily = materialize(backtest_scored_bars(spark, data_dir).where("interval = '1d'"))
    last = daily.agg(F.max("bar_time").alias("last"))  # one row
    recent = daily.crossJoin(last).where(F.col("bar_time") >= F.col("last") - F.make_dt_interval(F.lit(TEST_DAYS)))
    return portfolio(recent.drop("last"))
