"""Reference SQL (DuckDB dialect) stating what the bar jobs return.

Each constant is a whole query over the landed tables registered as views
under their own names. Tests run them next to the Spark jobs and compare.
Shared pieces are CTE bodies joined into each query.
"""

# Landings with NaN turned into NULL (any NaN bit pattern: neither finite nor infinite).
FEED_CTE = """
feed AS (
  SELECT symbol, interval, bar_time,
         CASE WHEN isfinite(open) OR isinf(open) THEN open END AS open,
         CASE WHEN isfinite(high) OR isinf(high) THEN high END AS high,
         CASE WHEN isfinite(low) OR isinf(low) THEN low END AS low,
         CASE WHEN isfinite(close) OR isinf(close) THEN close END AS close,
         CASE WHEN isfinite(adj_close) OR isinf(adj_close) THEN adj_close END AS adj_close,
         CASE WHEN isfinite(volume) OR isinf(volume) THEN volume END AS volume,
         seq, landed_at, vendor
  FROM bar_feed
)"""

# One trusted bar per series and time: the valid landing with the largest seq.
BARS_CTE = FEED_CTE + """,
bars AS (
  SELECT symbol, interval, bar_time, open, high, low, close, adj_close, volume, seq, landed_at
  FROM feed
  WHERE close IS NOT NULL AND volume IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time ORDER BY seq DESC) = 1
)"""

CLEAN_BAR_FEED = "WITH " + BARS_CTE + """
SELECT symbol, interval, bar_time, open, high, low, close, adj_close, volume, seq FROM bars"""

INGEST_REJECTS = "WITH " + FEED_CTE + """,
landings AS (
  SELECT symbol, interval, bar_time, seq, any_value(close) AS close, any_value(volume) AS volume,
         count(*) AS copies
  FROM feed GROUP BY symbol, interval, bar_time, seq
),
ranked AS (
  SELECT *, max(CASE WHEN close IS NOT NULL AND volume IS NOT NULL THEN seq END)
              OVER (PARTITION BY symbol, interval, bar_time) AS best
  FROM landings
),
labelled AS (
  SELECT symbol, interval, bar_time, seq,
         CASE WHEN close IS NULL THEN 'missing_close'
              WHEN volume IS NULL THEN 'missing_volume'
              WHEN seq < best THEN 'superseded'
              ELSE 'repeat' END AS reason,
         copies
  FROM ranked
)
SELECT symbol, interval, bar_time, seq, reason,
       CAST(CASE WHEN reason = 'repeat' THEN copies - 1 ELSE copies END AS BIGINT) AS copies
FROM labelled
WHERE CASE WHEN reason = 'repeat' THEN copies - 1 ELSE copies END > 0"""

BAR_FEED_QUALITY = "WITH " + FEED_CTE + """,
landings AS (
  SELECT symbol, interval, bar_time, seq, count(*) AS copies,
         any_value(close) IS NULL AS mc, any_value(volume) IS NULL AS mv, any_value(open) IS NULL AS mo,
         coalesce(any_value(high) < any_value(low), false) AS hl,
         any_value(landed_at) > (any_value(bar_time) AT TIME ZONE 'UTC') + INTERVAL 7 DAY AS late
  FROM feed GROUP BY symbol, interval, bar_time, seq
),
per_bar AS (
  SELECT symbol, interval, bar_time, sum(copies) AS n, count(*) AS nd,
         sum(CASE WHEN mc THEN copies ELSE 0 END) AS mc, sum(CASE WHEN mv THEN copies ELSE 0 END) AS mv,
         sum(CASE WHEN mo THEN copies ELSE 0 END) AS mo, sum(CASE WHEN hl THEN copies ELSE 0 END) AS hl,
         sum(CASE WHEN late THEN copies ELSE 0 END) AS late
  FROM landings GROUP BY symbol, interval, bar_time
)
SELECT symbol, interval, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(n) - sum(nd) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE nd > 1) AS BIGINT) AS n_restated,
       CAST(sum(mc) AS BIGINT) AS n_missing_close, CAST(sum(mv) AS BIGINT) AS n_missing_volume,
       CAST(sum(mo) AS BIGINT) AS n_missing_open, CAST(sum(hl) AS BIGINT) AS n_high_below_low,
       CAST(sum(late) AS BIGINT) AS n_late, min(bar_time) AS first_bar, max(bar_time) AS last_bar
FROM per_bar GROUP BY symbol, interval"""

LATEST_BAR_PER_SERIES = "WITH " + BARS_CTE + """
SELECT symbol, interval, bar_time, close, volume, landed_at FROM bars
QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time DESC) = 1"""

BARS_FROM_ASSET_START = "WITH " + BARS_CTE + """
SELECT b.symbol, b.interval, b.bar_time, b.open, b.high, b.low, b.close, b.adj_close, b.volume
FROM bars b LEFT JOIN assets a ON a.symbol = b.symbol
WHERE b.bar_time >= CAST(coalesce(a.start_date, DATE '2017-01-01') AS TIMESTAMP)"""

ASSET_COVERAGE = "WITH " + BARS_CTE + """,
series AS (SELECT DISTINCT symbol, interval FROM bar_feed),
spans AS (
  SELECT symbol, interval, count(*) AS n_bars, min(bar_time) AS first_bar, max(bar_time) AS last_bar
  FROM bars GROUP BY symbol, interval
),
with_span AS (
  SELECT s.symbol, s.interval, sp.n_bars, sp.first_bar, sp.last_bar
  FROM series s LEFT JOIN spans sp ON sp.symbol = s.symbol AND sp.interval = s.interval
)
SELECT coalesce(w.symbol, a.symbol) AS symbol, w.interval, a.symbol IS NOT NULL AS has_asset,
       CAST(coalesce(w.n_bars, 0) AS BIGINT) AS n_bars, w.first_bar, w.last_bar,
       coalesce(a.start_date, DATE '2017-01-01') AS start_used
FROM with_span w FULL OUTER JOIN assets a ON a.symbol = w.symbol"""
