"""Reference SQL (DuckDB dialect) for the feature jobs.

Exponential averages are written as their exact recurrence folded over the
whole history of each row (``list_reduce``), which is quadratic but states the
definition directly.
"""

from tickloom.plans.bars_sql import BARS_CTE

# Every usable bar with all indicators, warm-up rows included.
INDICATORS_CTE = BARS_CTE + """,
b AS (SELECT * FROM bars WHERE high IS NOT NULL AND low IS NOT NULL),
x0 AS (
  SELECT *, lag(close) OVER w AS prev, lead(close) OVER w AS nxt,
         lag(close, 5) OVER w AS c5, lag(close, 10) OVER w AS c10
  FROM b WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
),
x1 AS (
  SELECT *, close / nullif(prev, 0) - 1 AS ret_1, close / nullif(c5, 0) - 1 AS ret_5,
         close / nullif(c10, 0) - 1 AS ret_10, close - prev AS d,
         greatest(high - low, coalesce(abs(high - prev), high - low), coalesce(abs(low - prev), high - low)) AS tr,
         coalesce(sign(close - prev), 0) * volume AS obv_step
  FROM x0
),
x2 AS (
  SELECT *,
    CASE WHEN count(ret_1) OVER w10 = 10 THEN stddev_samp(ret_1) OVER w10 END AS vol_10,
    CASE WHEN count(ret_1) OVER w20 = 20 THEN stddev_samp(ret_1) OVER w20 END AS vol_20,
    CASE WHEN count(close) OVER w10 = 10 THEN avg(close) OVER w10 END AS sma_10,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS sma_20,
    CASE WHEN count(close) OVER w20 = 20 THEN stddev_samp(close) OVER w20 END AS sd_20,
    CASE WHEN count(d) OVER w14 = 14 THEN avg(greatest(d, 0)) OVER w14 END AS up,
    CASE WHEN count(d) OVER w14 = 14 THEN avg(greatest(-d, 0)) OVER w14 END AS down,
    CASE WHEN count(volume) OVER w20 = 20 THEN avg(volume) OVER w20 END AS v_mean,
    CASE WHEN count(volume) OVER w20 = 20 THEN stddev_samp(volume) OVER w20 END AS v_sd,
    sum(obv_step) OVER wc AS obv,
    list_reduce(list(close) OVER wc, lambda e, v: (1 - 2.0 / 13) * e + 2.0 / 13 * v) AS ema_12,
    list_reduce(list(close) OVER wc, lambda e, v: (1 - 2.0 / 27) * e + 2.0 / 27 * v) AS ema_26,
    list_reduce(list(tr) OVER wc, lambda e, v: (1 - 2.0 / 15) * e + 2.0 / 15 * v) AS atr_raw
  FROM x1
  WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time),
         w10 AS (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w14 AS (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         wc AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
x3 AS (
  SELECT *, ema_12 - ema_26 AS macd,
    CASE WHEN count(obv) OVER w20 = 20 THEN avg(obv) OVER w20 END AS o_mean,
    CASE WHEN count(obv) OVER w20 = 20 THEN stddev_samp(obv) OVER w20 END AS o_sd
  FROM x2
  WINDOW w20 AS (PARTITION BY symbol, interval ORDER BY bar_time ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
x4 AS (
  SELECT *, list_reduce(list(macd) OVER (PARTITION BY symbol, interval ORDER BY bar_time
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), lambda e, v: (1 - 2.0 / 10) * e + 2.0 / 10 * v) AS macd_sig
  FROM x3
),
ind AS (
  SELECT symbol, interval, bar_time, open, high, low, close, adj_close, volume,
    ret_1, ret_5, ret_10, vol_10, vol_20, sma_10, sma_20, ema_12, ema_26,
    sma_10 / nullif(sma_20 + 1e-10, 0) AS sma_ratio_10_20,
    ret_10 AS roc_10,
    (close - sma_20) / nullif(sma_20 + 1e-10, 0) AS price_vs_sma20,
    100 - 100 / (1 + up / nullif(down + 1e-10, 0)) AS rsi_14,
    macd, macd_sig, macd - macd_sig AS macd_hist,
    (4 * sd_20) / nullif(sma_20 + 1e-10, 0) AS bb_width,
    (close - (sma_20 - 2 * sd_20)) / nullif(4 * sd_20 + 1e-10, 0) AS bb_pct_b,
    atr_raw / nullif(close + 1e-10, 0) AS atr_14,
    (high - low) / nullif(prev + 1e-10, 0) AS true_range,
    (close - low) / nullif(high - low + 1e-10, 0) AS daily_range_pct,
    (volume - v_mean) / nullif(v_sd + 1e-10, 0) AS volume_zscore,
    (obv - o_mean) / nullif(o_sd + 1e-10, 0) AS obv_zscore,
    sin(2 * pi() * (isodow(bar_time) - 1) / 7) AS dow_sin,
    cos(2 * pi() * (isodow(bar_time) - 1) / 7) AS dow_cos,
    sin(2 * pi() * month(bar_time) / 12) AS mth_sin,
    cos(2 * pi() * month(bar_time) / 12) AS mth_cos,
    CAST(CASE WHEN nxt IS NULL THEN 0 WHEN close = 0 THEN nxt > 0 ELSE nxt / close - 1 > 0 END AS INTEGER) AS target
  FROM x4
)"""

FEATURE_COLUMNS = """open, high, low, close, adj_close, volume, ret_1, ret_5, ret_10, vol_10, vol_20,
sma_10, sma_20, ema_12, ema_26, sma_ratio_10_20, roc_10, price_vs_sma20, rsi_14, macd, macd_sig,
macd_hist, bb_width, bb_pct_b, atr_14, true_range, daily_range_pct, volume_zscore, obv_zscore,
dow_sin, dow_cos, mth_sin, mth_cos"""

_FINITE = " AND ".join(
    f"isfinite({c.strip()})" for c in FEATURE_COLUMNS.replace("\n", " ").split(",")
)

# The feature table: indicator rows with every value present and finite.
FEATURES_CTE = INDICATORS_CTE + f""",
features AS (SELECT * FROM ind WHERE {_FINITE})"""

BUILD_FEATURES = "WITH " + FEATURES_CTE + f"""
SELECT symbol, interval, bar_time, {FEATURE_COLUMNS}, target FROM features"""


def _part(cols: str) -> str:
    return "WITH " + INDICATORS_CTE + f"\nSELECT symbol, interval, bar_time, {cols} FROM ind"


RETURNS_AND_VOLATILITY = _part("ret_1, ret_5, ret_10, vol_10, vol_20")
MOVING_AVERAGES = _part("sma_10, sma_20, sma_ratio_10_20, price_vs_sma20, roc_10")
EXPONENTIAL_AVERAGES = _part("ema_12, ema_26")
RSI_14 = _part("rsi_14")
MACD = _part("macd, macd_sig, macd_hist")
BOLLINGER_BANDS = _part("bb_width, bb_pct_b")
AVERAGE_TRUE_RANGE = _part("atr_14, true_range")
VOLUME_ZSCORES = _part("volume_zscore, obv_zscore")
DIRECTION_LABEL = _part("target")
CALENDAR_ENCODING = _part("dow_sin, dow_cos, mth_sin, mth_cos")
RANGE_POSITION = _part("daily_range_pct")

COMPACT_FEATURE_TABLE = "WITH " + FEATURES_CTE + "\nSELECT symbol, interval, bar_time, " + ", ".join(
    f"CAST({c.strip()} AS FLOAT) AS {c.strip()}" for c in FEATURE_COLUMNS.replace("\n", " ").split(",")
) + ", target FROM features"

MULTI_HORIZON_LABELS = "WITH " + FEATURES_CTE + """
SELECT symbol, interval, bar_time,
  CAST(CASE WHEN lead(close, 5) OVER w IS NULL THEN NULL WHEN close = 0 THEN lead(close, 5) OVER w > 0
            ELSE lead(close, 5) OVER w / close - 1 > 0 END AS INTEGER) AS target_5,
  CAST(CASE WHEN lead(close, 10) OVER w IS NULL THEN NULL WHEN close = 0 THEN lead(close, 10) OVER w > 0
            ELSE lead(close, 10) OVER w / close - 1 > 0 END AS INTEGER) AS target_10
FROM features WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)"""
