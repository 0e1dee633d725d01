"""Reference SQL (DuckDB dialect) for the job over one requested series."""

from tickloom.plans.backtests_sql import METRICS, SLICES_CTE, _ledger, _metrics

RUN_ONE_SERIES = """WITH
bar_feed AS (SELECT * FROM main.bar_feed WHERE symbol = 'ZORBX-USD' AND interval = '1m' AND bar_time >= TIMESTAMP '2018-01-01'),
signal_scores AS (SELECT * FROM main.intraday_scores WHERE symbol = 'ZORBX-USD' AND interval = '1m'),""" + SLICES_CTE + _ledger("scored", long="0.6", short="0.4", cost="0.001") + _metrics("l4") + f""",
n AS (
  SELECT symbol, interval, count(*) FILTER (WHERE bar_time < last_t - INTERVAL 730 DAY) AS n_train,
         count(*) FILTER (WHERE bar_time >= last_t - INTERVAL 730 DAY AND bar_time < last_t - INTERVAL 365 DAY) AS n_val,
         count(*) FILTER (WHERE bar_time >= last_t - INTERVAL 365 DAY) AS n_test
  FROM fl GROUP BY symbol, interval
)
SELECT symbol, interval, (SELECT count(*) FROM bars) AS n_bars, n_train, n_val, n_test, {METRICS} FROM n JOIN m2 USING (symbol, interval)"""
