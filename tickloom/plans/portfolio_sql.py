"""Reference SQL (DuckDB dialect) for the portfolio job."""

from tickloom.plans.backtests_sql import SLICES_CTE, _ledger

PORTFOLIO_BACKTEST = "WITH " + SLICES_CTE + _ledger("scored") + """,
d AS (SELECT * FROM l4 WHERE interval = '1d' AND bar_time >= (SELECT max(bar_time) FROM l4 WHERE interval = '1d') - INTERVAL 365 DAY),
h AS (SELECT * FROM d WHERE ret IS NOT NULL AND symbol IN (SELECT symbol FROM d WHERE proba IS NOT NULL)),
t AS (
  SELECT bar_time, count(*) AS n_series, count(*) FILTER (WHERE position = 1) AS n_long, count(*) FILTER (WHERE position = -1) AS n_short,
         avg(position * ret - cost) AS ret_portfolio, avg(ret) AS ret_hold
  FROM h GROUP BY bar_time
),
e AS (SELECT *, product(1 + ret_portfolio) OVER w AS equity, product(1 + ret_hold) OVER w AS equity_hold FROM t WINDOW w AS (ORDER BY bar_time))
SELECT *, equity / max(equity) OVER (ORDER BY bar_time) - 1 AS drawdown FROM e"""
