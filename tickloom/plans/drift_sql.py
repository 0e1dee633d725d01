"""Reference SQL (DuckDB dialect) for the drift job."""

from tickloom.operators.features import FEATURES
from tickloom.plans.backtests_sql import SPLIT_CTE

_COLS = ", ".join(FEATURES)

# Deciles by nearest rank on train rows, ten bins per (series, feature), shares floored at 0.0001.
FEATURE_DRIFT_BY_PERIOD = "WITH " + SPLIT_CTE + f""",
wide AS (
  SELECT f.symbol, f.interval, f.bar_time, s.split, {", ".join("f." + c for c in FEATURES)}
  FROM features f JOIN split_rows s USING (symbol, interval, bar_time)
),
long AS (UNPIVOT wide ON {_COLS} INTO NAME feature VALUE value),
tr AS (
  SELECT symbol, interval, feature, value,
         row_number() OVER (PARTITION BY symbol, interval, feature ORDER BY value) AS rk,
         count(*) OVER (PARTITION BY symbol, interval, feature) AS n
  FROM long WHERE split = 'train'
),
edges AS (
  SELECT symbol, interval, feature, list(value ORDER BY d) AS e
  FROM tr, range(1, 10) t(d) WHERE rk = (d * n + 9) // 10
  GROUP BY symbol, interval, feature
),
binned AS (
  SELECT l.symbol, l.interval, l.feature, l.split, year(l.bar_time) AS yr,
         len(list_filter(e.e, lambda x: l.value > x)) AS bin
  FROM long l JOIN edges e USING (symbol, interval, feature)
),
base AS (SELECT symbol, interval, feature, bin, count(*) AS c FROM binned WHERE split = 'train' GROUP BY ALL),
base_n AS (SELECT symbol, interval, feature, sum(c) AS n FROM base GROUP BY ALL),
per_year AS (SELECT symbol, interval, feature, yr, bin, count(*) AS c FROM binned GROUP BY ALL),
year_n AS (SELECT symbol, interval, feature, yr, sum(c) AS n FROM per_year GROUP BY ALL),
grid AS (SELECT y.*, b.bin FROM year_n y, range(0, 10) b(bin)),
shares AS (
  SELECT g.symbol, g.interval, g.feature, g.yr, g.n,
         greatest(coalesce(p.c, 0) / g.n, 0.0001) AS s,
         greatest(coalesce(b.c, 0) / bn.n, 0.0001) AS b
  FROM grid g
  LEFT JOIN per_year p USING (symbol, interval, feature, yr, bin)
  LEFT JOIN base b USING (symbol, interval, feature, bin)
  JOIN base_n bn USING (symbol, interval, feature)
)
SELECT symbol, interval, feature, CAST(yr AS INTEGER) AS year, CAST(n AS BIGINT) AS n,
       sum((s - b) * ln(s / b)) AS psi
FROM shares GROUP BY symbol, interval, feature, yr, n"""
