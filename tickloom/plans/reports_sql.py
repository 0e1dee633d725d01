"""Reference SQL (DuckDB dialect) for the board of stored model reports."""

from tickloom.plans.features_sql import FEATURES_CTE

MODEL_REPORT_BOARD = "WITH " + FEATURES_CTE + """,
every AS (SELECT * FROM signal_scores WHERE interval = '1d' UNION ALL BY NAME SELECT * FROM intraday_scores WHERE interval <> '1d'),
cur AS (
  SELECT symbol, interval, bar_time, model_tag, CASE WHEN NOT isnan(proba) THEN proba END AS p FROM every
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, bar_time, model_tag ORDER BY scored_at DESC, score_id DESC) = 1
),
ends AS (SELECT symbol, interval, max(bar_time) AS last_t FROM features GROUP BY ALL),
sp AS (
  SELECT symbol, interval, model_tag, p, target AS label, (p >= 0.5)::INT AS pred,
         CASE WHEN bar_time < last_t - INTERVAL 730 DAY THEN 'train' WHEN bar_time < last_t - INTERVAL 365 DAY THEN 'val' ELSE 'test' END AS split
  FROM features JOIN ends USING (symbol, interval) JOIN cur USING (symbol, interval, bar_time) WHERE p IS NOT NULL
),
ranked AS (
  SELECT *, rank() OVER s + (count(*) OVER t - 1) / 2.0 AS place FROM sp
  WINDOW s AS (PARTITION BY symbol, interval, model_tag, split ORDER BY p), t AS (PARTITION BY symbol, interval, model_tag, split, p)
),
per AS (
  SELECT symbol, interval, model_tag, split, avg((pred = label)::INT) AS acc,
    coalesce(sum(pred * label) / nullif(sum(pred), 0), 0) AS prec, coalesce(sum(pred * label) / nullif(sum(label), 0), 0) AS rec,
    (sum(place) FILTER (WHERE label = 1) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
  FROM ranked GROUP BY ALL
),
report AS (
  SELECT symbol, interval, model_tag,
    max(acc) FILTER (WHERE split = 'train') AS acc_train, max(acc) FILTER (WHERE split = 'val') AS acc_val, max(acc) FILTER (WHERE split = 'test') AS acc_test,
    max(prec) FILTER (WHERE split = 'test') AS prec_test, max(rec) FILTER (WHERE split = 'test') AS recall_test,
    max(auc) FILTER (WHERE split = 'train') AS roc_auc_train, max(auc) FILTER (WHERE split = 'val') AS roc_auc_val, max(auc) FILTER (WHERE split = 'test') AS roc_auc_test,
    coalesce(roc_auc_train, 0) - coalesce(roc_auc_test, 0) AS gap
  FROM per GROUP BY ALL
)
SELECT a.symbol, a.display_name, r.symbol IS NOT NULL AS has_report, r.interval, r.model_tag, acc_train, acc_val, acc_test, prec_test, recall_test,
       roc_auc_train, roc_auc_val, roc_auc_test, gap, gap > 0.1 AS overfit
FROM assets a LEFT JOIN report r ON a.symbol = r.symbol"""
