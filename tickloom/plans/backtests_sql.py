"""Reference SQL (DuckDB dialect) for score, backtest and split jobs.

The ledger is written directly from its definition with whole-series
windows; ``_ledger`` and ``_metrics`` produce the CTEs for a given input
and key, so that the grid and per-tag variants share one statement of the
rules.
"""

from tickloom.plans.features_sql import FEATURES_CTE

# Current score per bar and model: latest scored_at, then larger score_id; NaN as NULL.
SCORES_CTE = """
scores_cur AS (
  SELECT symbol, interval, bar_time, model_tag, score_id,
         CASE WHEN isfinite(proba) OR isinf(proba) THEN proba END AS proba,
         count(*) OVER (PARTITION BY symbol, interval, bar_time, model_tag) AS n_versions
  FROM signal_scores
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time, model_tag
                             ORDER BY scored_at DESC, score_id DESC) = 1
),
lgb AS (SELECT symbol, interval, bar_time, proba FROM scores_cur WHERE model_tag = 'lgb')"""

# Feature rows with the series' last bar time, and the test and validation windows.
SLICES_CTE = FEATURES_CTE + "," + SCORES_CTE + """,
fl AS (SELECT *, max(bar_time) OVER (PARTITION BY symbol, interval) AS last_t FROM features),
test_rows AS (SELECT symbol, interval, bar_time, close, vol_20 FROM fl WHERE bar_time >= last_t - INTERVAL 365 DAY),
val_rows AS (SELECT symbol, interval, bar_time, close, vol_20 FROM fl
             WHERE bar_time >= last_t - INTERVAL 730 DAY AND bar_time < last_t - INTERVAL 365 DAY),
scored AS (SELECT t.*, s.proba FROM test_rows t LEFT JOIN lgb s USING (symbol, interval, bar_time))"""


def _ledger(src: str, keys: str = "symbol, interval", long: str = "0.55", short: str = "0.45",
            cost: str = "0.0005", prefix: str = "l") -> str:
    """CTEs ``{prefix}4``: the ledger of ``src`` per ``keys``."""
    w = f"(PARTITION BY {keys} ORDER BY bar_time)"
    wc = f"(PARTITION BY {keys} ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f""",
{prefix}1 AS (
  SELECT *, CASE WHEN proba < {short} THEN -1 WHEN proba > {long} THEN 1 ELSE 0 END AS sig,
         row_number() OVER {w} - 1 AS i, lag(close) OVER {w} AS pc, CAST({cost} AS DOUBLE) AS c
  FROM {src}
),
{prefix}2 AS (
  SELECT *, CASE WHEN i = 0 THEN 0 ELSE coalesce(lag(sig) OVER {w}, 0) END AS position,
         CASE WHEN i = 0 THEN 0.0 ELSE close / nullif(pc, 0) - 1 END AS ret
  FROM {prefix}1
),
{prefix}3 AS (
  SELECT *, CASE WHEN position != coalesce(lag(position) OVER {w}, 0) THEN c ELSE 0.0 END AS cost
  FROM {prefix}2
),
{prefix}4 AS (
  SELECT *, product(1 + position * ret - cost) OVER {wc} AS strat_cum,
         product(1 + ret) OVER {wc} AS bh_cum
  FROM {prefix}3
)"""


def _metrics(src: str, keys: str = "symbol, interval", periods: str = "252.0", prefix: str = "m") -> str:
    """CTE ``{prefix}2``: strategy metrics of ledger ``src`` per ``keys``."""
    w = f"(PARTITION BY {keys} ORDER BY bar_time)"
    wc = f"(PARTITION BY {keys} ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    return f""",
{prefix}0 AS (
  SELECT *, strat_cum / nullif(lag(strat_cum) OVER {w}, 0) - 1 AS chg,
         strat_cum / max(strat_cum) OVER {wc} - 1 AS dd, position * ret AS g, {periods} AS per
  FROM {src}
),
{prefix}1 AS (
  SELECT {keys}, count(*) AS n, arg_max(strat_cum, i) AS last_s, arg_max(bh_cum, i) AS last_b,
         avg(chg) AS mean_c, stddev_samp(chg) AS sd_c, count(chg) AS n_c, min(dd) AS max_drawdown,
         count(*) FILTER (WHERE position != 0) AS n_in,
         count(*) FILTER (WHERE position != 0 AND g > 0) AS wins,
         coalesce(sum(g) FILTER (WHERE g > 0), 0) AS gain, coalesce(sum(g) FILTER (WHERE g < 0), 0) AS loss,
         any_value(per) AS per
  FROM {prefix}0 GROUP BY {keys}
),
{prefix}2 AS (
  SELECT {keys},
    CASE WHEN last_s >= 0 THEN pow(last_s, 1 / greatest(n / per, 1e-6)) - 1 END AS cagr_strategy,
    CASE WHEN last_b >= 0 THEN pow(last_b, 1 / greatest(n / per, 1e-6)) - 1 END AS cagr_buyhold,
    CASE WHEN n_c < 2 THEN NULL WHEN sd_c < 1e-12 THEN 0.0 ELSE sqrt(per) * mean_c / sd_c END AS sharpe,
    max_drawdown,
    CASE WHEN abs(max_drawdown) < 1e-6 THEN 0.0
         ELSE (CASE WHEN last_s >= 0 THEN pow(last_s, 1 / greatest(n / per, 1e-6)) - 1 END) / abs(max_drawdown) END AS calmar,
    CASE WHEN n_in = 0 THEN 0.0 ELSE wins / n_in END AS win_rate,
    CASE WHEN abs(loss) < 1e-12 THEN 'inf'::DOUBLE ELSE gain / abs(loss) END AS profit_factor
  FROM {prefix}1
)"""


METRICS = "cagr_strategy, cagr_buyhold, sharpe, max_drawdown, calmar, win_rate, profit_factor"

LATEST_SCORES = "WITH " + SCORES_CTE + """
SELECT symbol, interval, bar_time, model_tag, score_id, proba, CAST(n_versions AS BIGINT) AS n_versions
FROM scores_cur"""

SIGNAL_FROM_SCORES = """
WITH s AS (SELECT *, CASE WHEN isfinite(proba) OR isinf(proba) THEN proba END AS p FROM signal_scores)
SELECT score_id, symbol, bar_time, model_tag,
       CAST(CASE WHEN p < 0.45 THEN -1 WHEN p > 0.55 THEN 1 ELSE 0 END AS INTEGER) AS signal,
       CAST(CASE WHEN p >= 0.5 THEN 1 WHEN p IS NOT NULL THEN 0 END AS INTEGER) AS decision
FROM s"""

BACKTEST_SCORED_BARS = "WITH " + SLICES_CTE + _ledger("scored") + """
SELECT symbol, interval, bar_time, close, proba, ret, CAST(position AS INTEGER) AS position, cost, strat_cum, bh_cum
FROM l4"""

STRATEGY_METRICS = "WITH " + SLICES_CTE + _ledger("scored") + _metrics("l4") + f"""
SELECT symbol, interval, {METRICS} FROM m2"""

DRAWDOWN_CURVE = "WITH " + SLICES_CTE + _ledger("scored") + """
SELECT symbol, interval, bar_time,
  strat_cum / max(strat_cum) OVER w - 1 AS dd_strategy, bh_cum / max(bh_cum) OVER w - 1 AS dd_buyhold
FROM l4 WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

POSITION_DISTRIBUTION = "WITH " + SLICES_CTE + _ledger("scored") + """,
labels AS (SELECT * FROM (VALUES ('Long', 1), ('Flat', 0), ('Short', -1)) t(label, pos)),
series AS (SELECT DISTINCT symbol, interval FROM l4)
SELECT s.symbol, s.interval, lb.label, CAST(count(l.position) AS BIGINT) AS bars
FROM series s CROSS JOIN labels lb
LEFT JOIN l4 l ON l.symbol = s.symbol AND l.interval = s.interval AND l.position = lb.pos
GROUP BY s.symbol, s.interval, lb.label"""

RECENT_SIGNALS_REPORT = "WITH " + SLICES_CTE + _ledger("scored") + """
SELECT symbol, interval, CAST(bar_time AS DATE) AS day,
  CASE WHEN close < 0 THEN '-$' || format('{:,.2f}', -close) ELSE '$' || format('{:,.2f}', close) END AS close_text,
  CASE WHEN ret * 100 >= 0 THEN '+' ELSE '-' END || format('{:.2f}', abs(ret * 100)) || '%' AS return_text,
  CASE position WHEN 1 THEN 'Long' WHEN 0 THEN 'Flat' WHEN -1 THEN 'Short' END AS position_label
FROM l4
QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time DESC) <= 30"""

BUY_AND_HOLD_RISK = "WITH " + FEATURES_CTE.split(",\nb AS")[0] + """,
h0 AS (
  SELECT *, row_number() OVER w - 1 AS i, lag(close) OVER w AS pc
  FROM bars WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
),
h1 AS (SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE close / nullif(pc, 0) - 1 END AS ret FROM h0),
h2 AS (
  SELECT *, product(1 + ret) OVER wc AS eq
  FROM h1 WINDOW wc AS (PARTITION BY symbol, interval ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
h3 AS (
  SELECT *, eq / max(eq) OVER wc - 1 AS dd
  FROM h2 WINDOW wc AS (PARTITION BY symbol, interval ORDER BY bar_time ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
h4 AS (
  SELECT symbol, interval, count(*) AS n, arg_max(eq, i) AS last_e, count(*) FILTER (WHERE ret IS NULL) AS bad,
         avg(ret) FILTER (WHERE i > 0) AS mean_r, stddev_samp(ret) FILTER (WHERE i > 0) AS sd_r,
         count(ret) FILTER (WHERE i > 0) AS n_r, min(dd) AS mdd
  FROM h3 GROUP BY symbol, interval
),
h5 AS (SELECT *, CASE WHEN last_e >= 0 THEN pow(last_e, 1 / greatest(n / 252.0, 1e-6)) - 1 END AS cagr FROM h4)
SELECT symbol, interval, CAST(n AS BIGINT) AS n_bars,
  CASE WHEN bad = 0 THEN cagr END AS cagr,
  CASE WHEN bad > 0 THEN NULL WHEN n_r < 2 THEN NULL WHEN sd_r < 1e-12 THEN 0.0 ELSE sqrt(252) * mean_r / sd_r END AS sharpe,
  CASE WHEN bad = 0 THEN mdd END AS max_drawdown,
  CASE WHEN bad > 0 THEN NULL WHEN abs(mdd) < 1e-6 THEN 0.0 ELSE cagr / abs(mdd) END AS calmar
FROM h5"""

PARAMS_CTE = """
params AS (
  SELECT param_id, threshold_long AS tl, threshold_short AS ts, coalesce(tx_cost_bps, 0) / 10000.0 AS tc,
         CAST(coalesce(periods_per_year, 252) AS DOUBLE) AS pp
  FROM strategy_params
)"""

PARAM_GRID_BACKTEST = "WITH " + SLICES_CTE + "," + PARAMS_CTE + """,
grid AS (SELECT s.*, p.* FROM scored s CROSS JOIN params p)""" + _ledger(
    "grid", "param_id, symbol, interval", "tl", "ts", "tc") + _metrics(
    "l4", "param_id, symbol, interval", "pp") + f"""
SELECT CAST(param_id AS INTEGER) AS param_id, symbol, interval, {METRICS} FROM m2"""

THRESHOLD_TUNING_VALIDATION = "WITH " + SLICES_CTE + "," + PARAMS_CTE + """,
vgrid AS (SELECT v.*, s.proba, p.* FROM val_rows v LEFT JOIN lgb s USING (symbol, interval, bar_time) CROSS JOIN params p)""" + _ledger(
    "vgrid", "param_id, symbol, interval", "tl", "ts", "tc", "v") + _metrics(
    "v4", "param_id, symbol, interval", "pp", "vm") + """,
best AS (
  SELECT symbol, interval, param_id, sharpe AS val_sharpe FROM vm2
  QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY sharpe DESC NULLS LAST, param_id) = 1
),
tgrid AS (SELECT s.*, p.* FROM scored s JOIN best b USING (symbol, interval) JOIN params p ON p.param_id = b.param_id)""" + _ledger(
    "tgrid", "param_id, symbol, interval", "tl", "ts", "tc", "t") + _metrics(
    "t4", "param_id, symbol, interval", "pp", "tm") + f"""
SELECT b.symbol, b.interval, CAST(b.param_id AS INTEGER) AS param_id, b.val_sharpe, {", ".join("m." + c.strip() for c in METRICS.split(","))}
FROM tm2 m JOIN best b USING (symbol, interval, param_id)"""

MODEL_TAG_COMPARISON = "WITH " + SLICES_CTE + """,
tags AS (SELECT DISTINCT model_tag FROM signal_scores),
tagged AS (
  SELECT t.symbol, t.interval, t.bar_time, t.close, g.model_tag, s.proba
  FROM test_rows t CROSS JOIN tags g
  LEFT JOIN scores_cur s ON s.symbol = t.symbol AND s.interval = t.interval AND s.bar_time = t.bar_time AND s.model_tag = g.model_tag
)""" + _ledger("tagged", "symbol, interval, model_tag") + _metrics("l4", "symbol, interval, model_tag") + f"""
SELECT symbol, interval, model_tag, {METRICS} FROM m2"""

VOL_TARGET_BACKTEST = "WITH " + SLICES_CTE + """,
v1 AS (
  SELECT *, CASE WHEN vol_20 IS NULL OR vol_20 = 0 THEN 0.0
                 ELSE (CASE WHEN proba < 0.45 THEN -1 WHEN proba > 0.55 THEN 1 ELSE 0 END)
                      * least(2.0, 0.2 / (vol_20 * sqrt(252))) END AS size,
         row_number() OVER w - 1 AS i, lag(close) OVER w AS pc
  FROM scored WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
),
v2 AS (
  SELECT *, CASE WHEN i = 0 THEN 0.0 ELSE coalesce(lag(size) OVER w, 0.0) END AS position,
         CASE WHEN i = 0 THEN 0.0 ELSE close / nullif(pc, 0) - 1 END AS ret
  FROM v1 WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
),
v3 AS (
  SELECT *, 0.0005 * abs(position - CASE WHEN i = 0 THEN 0.0 ELSE coalesce(lag(position) OVER w, 0.0) END) AS cost
  FROM v2 WINDOW w AS (PARTITION BY symbol, interval ORDER BY bar_time)
)
SELECT symbol, interval, bar_time, position,
       product(1 + position * ret - cost) OVER (PARTITION BY symbol, interval ORDER BY bar_time
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS strat_cum
FROM v3"""

SCORE_ALIGNMENT_GAPS = "WITH " + SLICES_CTE + """,
per_score AS (
  SELECT s.symbol, s.interval, count(*) AS n_scores, count(*) FILTER (WHERE b.bar_time IS NULL) AS n_orphan
  FROM lgb s LEFT JOIN bars b USING (symbol, interval, bar_time) GROUP BY s.symbol, s.interval
),
per_test AS (
  SELECT symbol, interval, count(*) AS n_test, count(*) FILTER (WHERE proba IS NULL) AS n_unscored
  FROM scored GROUP BY symbol, interval
),
series AS (SELECT symbol, interval FROM bars UNION SELECT symbol, interval FROM lgb)
SELECT s.symbol, s.interval, CAST(coalesce(a.n_scores, 0) AS BIGINT) AS n_scores,
       CAST(coalesce(a.n_orphan, 0) AS BIGINT) AS n_orphan_scores,
       CAST(coalesce(t.n_test, 0) AS BIGINT) AS n_test_bars, CAST(coalesce(t.n_unscored, 0) AS BIGINT) AS n_unscored_test
FROM series s LEFT JOIN per_score a USING (symbol, interval) LEFT JOIN per_test t USING (symbol, interval)"""

# Splits of the feature rows.
SPLIT_CTE = FEATURES_CTE + """,
split_rows AS (
  SELECT symbol, interval, bar_time,
    CASE WHEN bar_time < max(bar_time) OVER s - INTERVAL 730 DAY THEN 'train'
         WHEN bar_time < max(bar_time) OVER s - INTERVAL 365 DAY THEN 'val' ELSE 'test' END AS split
  FROM features WINDOW s AS (PARTITION BY symbol, interval)
)"""

SPLIT_TRAIN_VAL_TEST = "WITH " + SPLIT_CTE + "\nSELECT symbol, interval, bar_time, split FROM split_rows"

SPLIT_TRAIN_TEST = "WITH " + FEATURES_CTE + """
SELECT symbol, interval, bar_time,
  CASE WHEN bar_time <= max(bar_time) OVER (PARTITION BY symbol, interval) - INTERVAL 365 DAY THEN 'train' ELSE 'test' END AS split
FROM features"""

SPLIT_PROFILE = "WITH " + SPLIT_CTE + """
SELECT symbol, interval, split, CAST(count(*) AS BIGINT) AS n, min(bar_time) AS first_bar, max(bar_time) AS last_bar
FROM split_rows GROUP BY symbol, interval, split"""

FEATURE_TABLE_BY_SPLIT = "WITH " + SPLIT_CTE + """
SELECT f.*, s.split FROM features f JOIN split_rows s USING (symbol, interval, bar_time) WHERE s.split = 'test'"""

EXPANDING_FOLDS = "WITH " + FEATURES_CTE + """,
ix AS (
  SELECT symbol, interval, bar_time, row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, interval) AS n
  FROM features
),
folds AS (SELECT * FROM range(1, 6) t(fold)),
fx AS (SELECT ix.*, f.fold, n // 6 AS m, n - (6 - f.fold) * (n // 6) AS s FROM ix CROSS JOIN folds f WHERE n > 5 AND n // 6 > 0)
SELECT symbol, interval, CAST(fold AS INTEGER) AS fold,
  min(bar_time) AS train_start,
  max(bar_time) FILTER (WHERE i = s - 1) AS train_end,
  max(bar_time) FILTER (WHERE i = s) AS test_start,
  max(bar_time) FILTER (WHERE i = s + m - 1) AS test_end,
  CAST(any_value(s) AS BIGINT) AS n_train, CAST(any_value(m) AS BIGINT) AS n_test
FROM fx GROUP BY symbol, interval, fold"""

# Majority-class walk-forward over five expanding folds of the feature rows.
WALK_FORWARD_CTE = FEATURES_CTE + """,
ix AS (
  SELECT symbol, interval, bar_time, close, target,
         row_number() OVER (PARTITION BY symbol, interval ORDER BY bar_time) - 1 AS i,
         count(*) OVER (PARTITION BY symbol, interval) AS n
  FROM features
),
fx AS (
  SELECT ix.*, n // 6 AS m, f.fold, n - (6 - f.fold) * (n // 6) AS s
  FROM ix CROSS JOIN (SELECT * FROM range(1, 6) t(fold)) f WHERE n > 5 AND n // 6 > 0
),
learn AS (
  SELECT symbol, interval, fold, any_value(s) AS s, any_value(m) AS m,
         CASE WHEN avg(target) FILTER (WHERE i < s) > 0.5 THEN 1.0 ELSE 0.0 END AS p,
         min(bar_time) AS train_start, max(bar_time) FILTER (WHERE i = s - 1) AS train_end
  FROM fx GROUP BY symbol, interval, fold HAVING any_value(s) >= 200
),
wf_rows AS (
  SELECT fx.symbol, fx.interval, fx.fold, fx.bar_time, fx.close, l.p AS proba
  FROM fx JOIN learn l USING (symbol, interval, fold) WHERE fx.i >= fx.s AND fx.i < fx.s + fx.m
)""" + _ledger("wf_rows", "symbol, interval, fold") + _metrics("l4", "symbol, interval, fold") + """,
wf_report AS (
  SELECT m.symbol, m.interval, CAST(m.fold AS INTEGER) AS fold, CAST(l.train_start AS DATE) AS train_start,
         CAST(l.train_end AS DATE) AS train_end, CAST(t.ts AS DATE) AS test_start, CAST(t.te AS DATE) AS test_end,
         CAST(l.s AS BIGINT) AS n_train, CAST(l.m AS BIGINT) AS n_test,
         m.cagr_strategy, m.cagr_buyhold, m.sharpe, m.max_drawdown, m.calmar, m.win_rate, m.profit_factor
  FROM m2 m JOIN learn l USING (symbol, interval, fold)
  JOIN (SELECT symbol, interval, fold, min(bar_time) AS ts, max(bar_time) AS te FROM l4 GROUP BY ALL) t USING (symbol, interval, fold)
)"""

WALK_FORWARD_BASELINE = "WITH " + WALK_FORWARD_CTE + "\nSELECT * FROM wf_report"

WALK_FORWARD_BASELINE_LEDGER = "WITH " + WALK_FORWARD_CTE + """
SELECT symbol, interval, CAST(fold AS INTEGER) AS fold, bar_time, close, proba, ret, CAST(position AS INTEGER) AS position,
       strat_cum, bh_cum FROM l4"""

FOLD_SUMMARY = "WITH " + WALK_FORWARD_CTE + """
SELECT symbol, interval, CAST(count(*) AS BIGINT) AS n_folds, avg(sharpe) AS mean_sharpe, avg(cagr_strategy) AS mean_cagr,
       avg(max_drawdown) AS mean_max_drawdown, avg(win_rate) AS mean_win_rate,
       CAST(count(*) FILTER (WHERE cagr_strategy > 0) AS BIGINT) AS n_profitable
FROM wf_report GROUP BY symbol, interval"""

MAJORITY_BASELINE = "WITH " + SPLIT_CTE + """,
rate AS (
  SELECT s.symbol, s.interval, avg(f.target) AS r FROM split_rows s JOIN features f USING (symbol, interval, bar_time)
  WHERE s.split = 'train' GROUP BY ALL
)
SELECT s.symbol, s.interval, s.bar_time, s.split, CASE WHEN r.r > 0.5 THEN 1.0 ELSE 0.0 END AS proba
FROM split_rows s LEFT JOIN rate r USING (symbol, interval)"""
