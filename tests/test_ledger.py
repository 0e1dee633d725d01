"""Ledgers, metrics, splits and folds against cases worked by hand."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickloom.operators import ledger as led
from tickloom.operators import splits
from tickloom.operators.series import index_series


def day(n):
    return dt.datetime(2023, 1, 1) + dt.timedelta(days=n)


@pytest.fixture(scope="module")
def scored(spark):
    """Rise, fall, fall, rise; exactly 0.55 and 0.45 are no signal, nor is a missing score."""
    rows = [(100.0, 0.9), (110.0, 0.55), (99.0, 0.1), (49.5, None), (99.0, 0.45)]
    return spark.createDataFrame([("A", "1d", day(k), c, p) for k, (c, p) in enumerate(rows)], "symbol string, interval string, bar_time timestamp_ntz, close double, proba double")


@pytest.mark.parametrize("chunk_rows", [100, 2])
def test_ledger_by_hand(scored, chunk_rows):
    got = led.ledger(scored, cost=0.01, chunk_rows=chunk_rows).orderBy("bar_time").collect()
    assert [r.position for r in got] == [0, 1, 0, -1, 0]
    assert [r.ret for r in got] == pytest.approx([0, 0.1, -0.1, -0.5, 1.0])
    assert [r.cost for r in got] == pytest.approx([0, 0.01, 0.01, 0.01, 0.01])
    equity = [1, 1.09, 1.09 * 0.99, 1.09 * 0.99 * 1.49, 1.09 * 0.99 * 1.49 * 0.99]
    assert [r.strat_cum for r in got] == pytest.approx(equity)
    assert [r.bh_cum for r in got] == pytest.approx([1, 1.1, 0.99, 0.495, 0.99])
    assert [r.dd_strategy for r in got] == pytest.approx([0, 0, -0.01, 0, -0.01])
    assert [r.dd_buyhold for r in got] == pytest.approx([0, 0, -0.1, -0.55, -0.1])


def test_metrics_by_hand(scored):
    m = led.metrics(led.ledger(scored, cost=0.01), periods=5).first()
    changes = [0.09, -0.01, 0.49, -0.01]
    mean = sum(changes) / 4
    spread = math.sqrt(sum((c - mean) ** 2 for c in changes) / 3)
    growth = 1.09 * 0.99 * 1.49 * 0.99 - 1  # five rows are one year here
    assert (m.cagr_strategy, m.cagr_buyhold) == pytest.approx((growth, -0.01))
    assert m.sharpe == pytest.approx(math.sqrt(5) * mean / spread)
    assert (m.max_drawdown, m.calmar) == pytest.approx((-0.01, growth / 0.01))
    assert m.win_rate == 1.0 and m.profit_factor == math.inf


def test_losing_trades_count_against_the_profit_factor(spark, scored):
    long = scored.withColumn("proba", F.lit(0.9))
    m = led.metrics(led.ledger(long, cost=0.0)).first()
    assert m.win_rate == 0.5 and m.profit_factor == pytest.approx(1.1 / 0.6)
    flat = led.metrics(led.ledger(scored.withColumn("proba", F.lit(0.5)))).first()
    assert (flat.sharpe, flat.calmar, flat.win_rate, flat.profit_factor) == (0.0, 0.0, 0.0, math.inf)
    assert led.metrics(led.ledger(scored.limit(1))).first().sharpe is None


def test_settings_on_the_same_bars_are_spread_over_tasks(spark, scored):
    """Their rows compress so well that, merged by compressed size, one task would sort them all."""
    grid = index_series(scored).join(spark.range(40).withColumnRenamed("id", "setting"), how="cross")
    rows = led.ledger(grid, keys=["setting", "symbol", "interval"], numbered=True).withColumn("task", F.spark_partition_id()).collect()
    assert len(rows) == 200 and len({r.task for r in rows}) > 4
    alone = {(r._idx, r.strat_cum) for r in led.ledger(scored).collect()}
    assert {(r._idx, r.strat_cum) for r in rows} == alone


def test_split_edges(spark):
    times = spark.createDataFrame([("A", "1d", day(k)) for k in (0, 69, 70, 434, 435, 800)], "symbol string, interval string, bar_time timestamp_ntz")
    got = {r.bar_time: r.split for r in splits.train_val_test(times).collect()}
    assert [got[day(k)] for k in (0, 69, 70, 434, 435, 800)] == ["train", "train", "val", "val", "test", "test"]
    two = {r.bar_time: r.split for r in splits.train_test(times).collect()}
    assert [two[day(k)] for k in (434, 435, 800)] == ["train", "train", "test"]


def test_fold_sizes(spark):
    rows = spark.range(20).select(F.lit("A").alias("symbol"), F.lit("1d").alias("interval"), F.expr("timestamp_ntz '2023-01-01' + make_dt_interval(int(id))").alias("bar_time"))
    got = [(r.fold, r.n_train, r.n_test, r.train_end, r.test_start, r.test_end) for r in splits.fold_bounds(rows).orderBy("fold").collect()]
    assert got == [(f, 5 + 3 * (f - 1), 3, day(4 + 3 * (f - 1)), day(5 + 3 * (f - 1)), day(7 + 3 * (f - 1))) for f in range(1, 6)]


def test_periods_by_setting_are_those_of_the_rows(spark, scored):
    """A setting's periods may come from a table beside the ledger; one that has none gives no Sharpe ratio."""
    periods = spark.createDataFrame([(0, 5.0), (1, 252.0), (2, None)], "setting int, periods double")
    keys = ["setting", "symbol", "interval"]
    rows = led.ledger(scored.join(periods, how="cross"), keys=keys, cost=0.01)
    beside = led.metrics(rows.drop("periods"), keys=keys, periods=periods).orderBy("setting").collect()
    assert beside == led.metrics(rows, keys=keys, periods=F.col("periods")).orderBy("setting").collect()
    assert beside[0].sharpe and beside[2].sharpe is None
