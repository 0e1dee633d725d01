"""Reference SQL (DuckDB dialect) for the benchmark job."""

from tickloom.plans.bars_sql import BARS_CTE

ROLLING_CORRELATION_TO_BENCHMARK = "WITH " + BARS_CTE + """,
bench AS (SELECT bar_time, close AS bclose FROM bars WHERE symbol = 'ZORBX-USD' AND interval = '1d'),
j AS (
  SELECT b.symbol, b.interval, b.bar_time, b.close, x.bclose
  FROM bars b JOIN bench x USING (bar_time)
  WHERE b.interval = '1d' AND b.symbol <> 'ZORBX-USD'
),
r AS (
  SELECT symbol, interval, bar_time,
         close / nullif(lag(close) OVER w, 0) - 1 AS r,
         bclose / nullif(lag(bclose) OVER w, 0) - 1 AS rb
  FROM j WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
)
SELECT symbol, interval, bar_time,
  CASE WHEN count(CASE WHEN r IS NOT NULL AND rb IS NOT NULL THEN 1 END) OVER w60 = 60
        AND max(r) OVER w60 > min(r) OVER w60 AND max(rb) OVER w60 > min(rb) OVER w60
       THEN corr(r, rb) OVER w60 END AS corr_60,
  CASE WHEN count(r) OVER w20 = 20 AND count(rb) OVER w20 = 20
       THEN product(1 + r) OVER w20 - product(1 + rb) OVER w20 END AS rel_strength_20
FROM r
WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time),
       w60 AS (w ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
       w20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)"""
