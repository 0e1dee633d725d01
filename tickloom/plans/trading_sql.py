"""Reference SQL (DuckDB dialect) for sized and live backtests."""

from tickloom.plans.backtests_sql import SLICES_CTE

ALL_SCORES_CTE = """,
every_score AS (
  SELECT symbol, interval, bar_time, score_id, scored_at, CASE WHEN NOT isnan(proba) THEN proba END AS proba
  FROM (SELECT * FROM signal_scores WHERE interval = '1d' UNION ALL BY NAME SELECT * FROM intraday_scores WHERE interval <> '1d')
  WHERE model_tag = 'lgb'
)"""


def _account(held: str, cost: str) -> str:
    """CTE ``account``: the ledger of ``sized``, which holds ``held`` over each row after the first."""
    w = "(PARTITION BY symbol, interval ORDER BY bar_time)"
    return f""",
a1 AS (SELECT *, row_number() OVER {w} AS i, lag(close) OVER {w} AS last_close, lag(size) OVER {w} AS last_size FROM sized),
a2 AS (SELECT *, CASE WHEN i = 1 THEN 0 ELSE {held} END AS position,
              CASE WHEN i = 1 THEN 0.0 ELSE close / nullif(last_close, 0) - 1 END AS ret FROM a1),
a3 AS (SELECT *, position - coalesce(lag(position) OVER {w}, 0) AS traded FROM a2),
a4 AS (SELECT *, CAST({cost} AS DOUBLE) AS cost FROM a3),
account AS (
  SELECT *, CASE WHEN bool_and(ret IS NOT NULL) OVER {w} THEN product(1 + position * ret - cost) OVER {w} END AS strat_cum,
         CASE WHEN bool_and(ret IS NOT NULL) OVER {w} THEN product(1 + ret) OVER {w} END AS bh_cum
  FROM a4
)"""


KELLY_SIZING_BACKTEST = "WITH " + SLICES_CTE + ALL_SCORES_CTE + """,
newest AS (
  SELECT * FROM every_score
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time ORDER BY scored_at DESC, score_id DESC) = 1
),
sized AS (
  SELECT t.symbol, t.interval, t.bar_time, t.close, n.proba,
         CASE WHEN n.proba < 0.45 OR n.proba > 0.55 THEN greatest(-0.25, least(0.25, 2 * n.proba - 1)) ELSE 0.0 END AS size
  FROM test_rows t LEFT JOIN newest n USING (symbol, interval, bar_time)
)""" + _account("last_size", "0.0005 * abs(traded)") + """
SELECT symbol, interval, bar_time, close, proba, ret, CAST(position AS DOUBLE) AS position, cost, strat_cum, bh_cum FROM account"""

PAPER_TRADING_REPLAY = "WITH " + SLICES_CTE + ALL_SCORES_CTE + """,
known AS (
  SELECT t.symbol, t.interval, t.bar_time, s.bar_time AS score_time, s.proba
  FROM test_rows t JOIN every_score s
    ON s.symbol = t.symbol AND s.interval = t.interval AND s.bar_time < t.bar_time AND s.scored_at AT TIME ZONE 'UTC' <= t.bar_time
  QUALIFY row_number() OVER (PARTITION BY t.symbol, t.interval, t.bar_time ORDER BY s.bar_time DESC, s.scored_at DESC, s.score_id DESC) = 1
),
sized AS (
  SELECT t.symbol, t.interval, t.bar_time, t.close, k.score_time, k.proba,
         CASE WHEN k.proba < 0.45 THEN -1 WHEN k.proba > 0.55 THEN 1 ELSE 0 END AS size
  FROM test_rows t LEFT JOIN known k USING (symbol, interval, bar_time)
)""" + _account("size", "CASE WHEN traded <> 0 THEN 0.0005 ELSE 0 END") + """
SELECT symbol, interval, bar_time, close, score_time, proba, ret, CAST(position AS INTEGER) AS position, cost, strat_cum, bh_cum FROM account"""
