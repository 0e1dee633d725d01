"""The portfolio of several series against a case worked by hand, and single-series runs."""

import datetime as dt

import pytest

from compare import assert_frames_match, spark_pdf
from tickloom.plans import portfolio, portfolio_sql, single, single_sql


def day(n):
    return dt.datetime(2024, 1, n)


@pytest.mark.parametrize("chunk_rows", [1_000, 2])
def test_three_series_with_gaps(spark, chunk_rows):
    rows = [
        # symbol, day, proba, ret, position, cost
        ("A", 1, 0.9, 0.0, 0, 0.0), ("A", 2, 0.9, 0.10, 1, 0.01), ("A", 4, None, -0.50, 1, 0.0),
        ("B", 1, 0.1, 0.0, 0, 0.0), ("B", 2, None, 0.20, -1, 0.01), ("B", 3, 0.5, 0.10, -1, 0.0), ("B", 5, 0.5, None, 0, 0.01),
        ("never scored", 1, None, 0.0, 0, 0.0), ("never scored", 3, None, 9.0, 0, 0.0),
        ("C", 5, 0.5, 0.0, 0, 0.0),
    ]
    ledger = spark.createDataFrame([(s, "1d", day(d), *r) for s, d, *r in rows], "symbol string, interval string, bar_time timestamp_ntz, proba double, ret double, position int, cost double")
    got = sorted(portfolio.portfolio(ledger, chunk_rows).collect())
    assert [(r.bar_time.day, r.n_series, r.n_long, r.n_short) for r in got] == [(1, 2, 0, 0), (2, 2, 1, 1), (3, 1, 0, 1), (4, 1, 1, 0), (5, 1, 0, 0)]
    assert [r.ret_portfolio for r in got] == pytest.approx([0, (0.09 - 0.21) / 2, -0.10, -0.50, 0])
    assert [r.equity for r in got] == pytest.approx([1, 0.94, 0.846, 0.423, 0.423])
    assert [r.equity_hold for r in got] == pytest.approx([1, 1.15, 1.265, 0.6325, 0.6325])
    assert [r.drawdown for r in got] == pytest.approx([0, -0.06, -0.154, -0.577, -0.577])


def test_portfolio_matches_reference_sql(spark, sf001, duck001):
    assert_frames_match(spark_pdf(portfolio.portfolio_backtest(spark, sf001)), duck001.execute(portfolio_sql.PORTFOLIO_BACKTEST).df(), ["bar_time"])


def test_one_series_matches_reference_sql(spark, sf001, duck001):
    assert_frames_match(spark_pdf(single.run_one_series(spark, sf001)), duck001.execute(single_sql.RUN_ONE_SERIES).df(), ["symbol", "interval"])


def test_series_filter_reaches_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2_000)
    try:
        pushed = single.series_rows(spark, sf001, "bar_feed", "ZORBX-USD", "1m", dt.date(2018, 1, 1))._jdf.queryExecution().executedPlan().toString().split("PushedFilters")[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert all(f in pushed for f in ("EqualTo(symbol,ZORBX-USD)", "EqualTo(interval,1m)", "GreaterThanOrEqual(bar_time"))
