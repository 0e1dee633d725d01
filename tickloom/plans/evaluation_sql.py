"""Reference SQL (DuckDB dialect) for the evaluation jobs."""

from tickloom.plans.backtests_sql import SCORES_CTE
from tickloom.plans.features_sql import FEATURES_CTE

# Feature rows with their current lgb score: label and p.
SCORED_CTE = FEATURES_CTE + "," + SCORES_CTE + """,
sr AS (
  SELECT f.symbol, f.interval, f.bar_time, f.target AS label, s.proba AS p,
         CASE WHEN s.proba >= 0.5 THEN 1 ELSE 0 END AS pred
  FROM features f JOIN lgb s USING (symbol, interval, bar_time) WHERE s.proba IS NOT NULL
),
cm AS (
  SELECT symbol, interval,
    count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn, count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn, count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp
  FROM sr GROUP BY symbol, interval
)"""

CONFUSION_COUNTS = "WITH " + SCORED_CTE + """
SELECT symbol, interval, metric, CAST(value AS BIGINT) AS value FROM cm
UNPIVOT (value FOR metric IN (tn AS 'TN', fp AS 'FP', fn AS 'FN', tp AS 'TP'))"""

CONFUSION_GRID = "WITH " + SCORED_CTE + """
SELECT symbol, interval, 0 AS actual, CAST(tn AS BIGINT) AS pred_0, CAST(fp AS BIGINT) AS pred_1 FROM cm
UNION ALL
SELECT symbol, interval, 1, CAST(fn AS BIGINT), CAST(tp AS BIGINT) FROM cm"""

CLASS_REPORT = "WITH " + SCORED_CTE + """,
r AS (
  SELECT symbol, interval, tn + fp + fn + tp AS n, tn + fp AS s0, tp + fn AS s1,
    coalesce(tn / nullif(tn + fn, 0), 0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0) AS r0,
    coalesce(tp / nullif(tp + fp, 0), 0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0) AS r1,
    coalesce((tn + tp) / nullif(tn + fp + fn + tp, 0), 0) AS acc
  FROM cm
),
r2 AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1,
              coalesce(s0 / nullif(n, 0), 0) AS w0, coalesce(s1 / nullif(n, 0), 0) AS w1 FROM r)
SELECT symbol, interval, '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM r2
UNION ALL SELECT symbol, interval, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM r2
UNION ALL SELECT symbol, interval, 'accuracy', acc, acc, acc, CAST(n AS BIGINT) FROM r2
UNION ALL SELECT symbol, interval, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM r2
UNION ALL SELECT symbol, interval, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1, f0 * w0 + f1 * w1, CAST(n AS BIGINT) FROM r2"""

# Exact AUC by comparing every positive with every negative of the series.
ROC_AUC = "WITH " + SCORED_CTE + """,
np AS (SELECT symbol, interval, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label = 0) AS n_neg FROM sr GROUP BY ALL),
pairs AS (
  SELECT a.symbol, a.interval, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS num
  FROM sr a JOIN sr b ON a.symbol = b.symbol AND a.interval = b.interval AND a.label = 1 AND b.label = 0
  GROUP BY ALL
)
SELECT np.symbol, np.interval, CASE WHEN n_pos > 0 AND n_neg > 0 THEN coalesce(num, 0) / (n_pos * n_neg) END AS auc,
       CAST(n_pos AS BIGINT) AS n_pos, CAST(n_neg AS BIGINT) AS n_neg
FROM np LEFT JOIN pairs USING (symbol, interval)"""

ROC_CURVE = "WITH " + SCORED_CTE + """,
d AS (SELECT symbol, interval, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM sr GROUP BY ALL),
c AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, row_number() OVER w AS rk,
         count(*) OVER (PARTITION BY symbol, interval) AS last_rk,
         sum(pos) OVER (PARTITION BY symbol, interval) AS n_pos, sum(neg) OVER (PARTITION BY symbol, interval) AS n_neg,
         lead(pos) OVER w AS npos, lead(neg) OVER w AS nneg
  FROM d WINDOW w AS (PARTITION BY symbol, interval ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
k AS (SELECT * FROM c WHERE rk = 1 OR rk = last_rk OR npos != pos OR nneg != neg)
SELECT symbol, interval, CAST(row_number() OVER (PARTITION BY symbol, interval ORDER BY p DESC) AS INTEGER) AS point_no,
       p AS threshold, CASE WHEN n_neg > 0 THEN fp / n_neg END AS fpr, CASE WHEN n_pos > 0 THEN tp / n_pos END AS tpr
FROM k
UNION ALL
SELECT DISTINCT symbol, interval, 0, 'inf'::DOUBLE, CASE WHEN n_neg > 0 THEN 0.0 END, CASE WHEN n_pos > 0 THEN 0.0 END FROM c"""

CALIBRATION_CURVE = "WITH " + SCORED_CTE + """
SELECT symbol, interval,
  CAST((p > 0.1)::INT + (p > 0.2)::INT + (p > 0.3)::INT + (p > 0.4)::INT + (p > 0.5)::INT
       + (p > 0.6)::INT + (p > 0.7)::INT + (p > 0.8)::INT + (p > 0.9)::INT AS INTEGER) AS bin,
  avg(p) AS mean_pred, avg(label) AS frac_pos, CAST(count(*) AS BIGINT) AS n
FROM sr GROUP BY ALL"""

HOLDOUT_CTE = SCORED_CTE + """,
sp AS (
  SELECT sr.*, CASE WHEN bar_time < last_t - INTERVAL 730 DAY THEN 'train'
                    WHEN bar_time < last_t - INTERVAL 365 DAY THEN 'val' ELSE 'test' END AS split
  FROM sr JOIN (SELECT symbol, interval, max(bar_time) AS last_t FROM features GROUP BY ALL) USING (symbol, interval)
),
per AS (
  SELECT symbol, interval, split, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS acc,
    coalesce((count(*) FILTER (WHERE pred = 1 AND label = 1)) / nullif(count(*) FILTER (WHERE pred = 1), 0), 0) AS prec,
    coalesce((count(*) FILTER (WHERE pred = 1 AND label = 1)) / nullif(count(*) FILTER (WHERE label = 1), 0), 0) AS rec,
    count(*) FILTER (WHERE label = 1) AS np_, count(*) FILTER (WHERE label = 0) AS nn_
  FROM sp GROUP BY ALL
),
pairs AS (
  SELECT a.symbol, a.interval, a.split, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS num
  FROM sp a JOIN sp b ON a.symbol = b.symbol AND a.interval = b.interval AND a.split = b.split AND a.label = 1 AND b.label = 0
  GROUP BY ALL
),
au AS (
  SELECT per.*, CASE WHEN np_ > 0 AND nn_ > 0 THEN coalesce(num, 0) / (np_ * nn_) END AS auc
  FROM per LEFT JOIN pairs USING (symbol, interval, split)
),
report AS (
  SELECT symbol, interval,
    max(acc) FILTER (WHERE split = 'train') AS acc_train, max(acc) FILTER (WHERE split = 'val') AS acc_val,
    max(acc) FILTER (WHERE split = 'test') AS acc_test, max(prec) FILTER (WHERE split = 'test') AS prec_test,
    max(rec) FILTER (WHERE split = 'test') AS recall_test,
    max(auc) FILTER (WHERE split = 'train') AS roc_auc_train, max(auc) FILTER (WHERE split = 'val') AS roc_auc_val,
    max(auc) FILTER (WHERE split = 'test') AS roc_auc_test
  FROM au GROUP BY symbol, interval
)"""

HOLDOUT_EVALUATION = "WITH " + HOLDOUT_CTE + "\nSELECT * FROM report"

OVERFIT_FLAG = "WITH " + HOLDOUT_CTE + """
SELECT symbol, interval, coalesce(roc_auc_train, 0) - coalesce(roc_auc_test, 0) AS gap,
       coalesce(roc_auc_train, 0) - coalesce(roc_auc_test, 0) > 0.1 AS overfit
FROM report"""
