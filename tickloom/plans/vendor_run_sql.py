"""Reference SQL (DuckDB dialect) for the run over all landed vendor files."""

from tickloom.plans.backtests_sql import _ledger, _metrics
from tickloom.plans.features_sql import FEATURES_CTE
from tickloom.plans.ingest_sql import PARSED_CTE

TRAIN_ALL_FROM_FILES = "WITH " + PARSED_CTE + """,
started AS (
  SELECT v.* FROM valid v LEFT JOIN assets a ON a.symbol = v.symbol
  WHERE file_id IN (SELECT file_id FROM winner) AND bar_time >= coalesce(a.start_date, DATE '2017-01-01')
  QUALIFY row_number() OVER (PARTITION BY v.symbol, v.interval, bar_time ORDER BY row_no DESC) = 1
),
bar_feed AS (
  SELECT s.symbol, s.interval, bar_time, CASE WHEN open_pos IS NULL THEN 0 ELSE open END AS open, high, low, close,
         CASE WHEN adj_close_pos IS NULL THEN 0 ELSE adj_close END AS adj_close, volume, row_no AS seq, NULL AS landed_at, NULL AS vendor
  FROM started s JOIN pos USING (file_id)
),""" + FEATURES_CTE + """,
fl AS (SELECT *, max(bar_time) OVER (PARTITION BY symbol, interval) AS last_t FROM features),
lab AS (
  SELECT *, bar_time >= last_t - INTERVAL 365 DAY AS is_test, bar_time < last_t - INTERVAL 730 DAY AS is_train,
         CASE WHEN avg(target) FILTER (WHERE bar_time < last_t - INTERVAL 730 DAY) OVER (PARTITION BY symbol, interval) > 0.5 THEN 1.0 ELSE 0.0 END AS proba
  FROM fl
),
scored AS (SELECT * FROM lab WHERE is_test)""" + _ledger("scored") + _metrics("l4") + """,
n AS (
  SELECT symbol, interval, count(*) AS n_features, count(*) FILTER (WHERE is_train) AS n_train, count(*) FILTER (WHERE is_test) AS n_test,
         avg((target = proba)::INT) FILTER (WHERE is_test) AS acc
  FROM lab GROUP BY ALL
),
r AS (
  SELECT s.symbol, s.interval, coalesce(b.n, 0) AS n_bars, coalesce(n_features, 0) AS n_features, coalesce(n_train, 0) AS n_train, coalesce(n_test, 0) AS n_test,
         acc, m2.* EXCLUDE (symbol, interval),
         CASE WHEN coalesce(b.n, 0) = 0 THEN 'no_bars' WHEN coalesce(n_features, 0) = 0 THEN 'no_features' WHEN coalesce(n_train, 0) = 0 THEN 'no_train' ELSE 'ok' END AS status
  FROM (SELECT DISTINCT symbol, interval FROM vendor_files) s
  LEFT JOIN (SELECT symbol, interval, count(*) AS n FROM started GROUP BY ALL) b USING (symbol, interval)
  LEFT JOIN n USING (symbol, interval) LEFT JOIN m2 USING (symbol, interval)
)
SELECT symbol, interval, status, n_bars, n_features, n_train, n_test, CASE WHEN status = 'ok' THEN acc END AS acc_test,
       CASE WHEN status = 'ok' THEN cagr_strategy END AS cagr_strategy, cagr_buyhold, CASE WHEN status = 'ok' THEN sharpe END AS sharpe,
       CASE WHEN status = 'ok' THEN max_drawdown END AS max_drawdown, CASE WHEN status = 'ok' THEN calmar END AS calmar,
       CASE WHEN status = 'ok' THEN win_rate END AS win_rate, CASE WHEN status = 'ok' THEN profit_factor END AS profit_factor
FROM r"""
