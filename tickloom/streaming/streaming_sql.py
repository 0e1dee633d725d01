"""Reference SQL (DuckDB dialect) for the streaming jobs' final tables.

A streaming job's result after the whole input has been consumed does not
depend on how the input was cut into micro-batches, so each one is stated
here as a plain batch query over the landed tables.
"""

from tickloom.operators.features import FEATURES
from tickloom.plans.backtests_sql import SCORES_CTE
from tickloom.plans.bars_sql import BARS_CTE, CLEAN_BAR_FEED, FEED_CTE
from tickloom.plans.features_sql import INDICATORS_CTE

# The upserted bars table ends as the cleaned feed: per key the valid landing with the largest seq.
STREAMING_BAR_UPSERT = CLEAN_BAR_FEED

# The signal table ends with the latest score per bar and model and its long/flat/short signal.
STREAMING_SIGNAL_REFRESH = "WITH " + SCORES_CTE + """
SELECT symbol, interval, bar_time, model_tag, proba,
       CAST(CASE WHEN proba < 0.45 THEN -1 WHEN proba > 0.55 THEN 1 ELSE 0 END AS INTEGER) AS signal
FROM scores_cur"""

# Bars the feature stream accepts: complete rows, in seq order, later than every earlier one.
# A rejected row never raises the running maximum, so the maximum over all earlier complete
# rows equals the maximum over earlier accepted ones.
ACCEPTED_CTE = FEED_CTE + """,
complete AS (
  SELECT * FROM feed
  WHERE close IS NOT NULL AND volume IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
),
bars AS (
  SELECT * FROM complete
  QUALIFY max(bar_time) OVER (PARTITION BY symbol, interval ORDER BY seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
       OR bar_time > max(bar_time) OVER (PARTITION BY symbol, interval ORDER BY seq
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

assert INDICATORS_CTE.startswith(BARS_CTE)

INCREMENTAL_FEATURE_STREAM = "WITH " + ACCEPTED_CTE + INDICATORS_CTE[len(BARS_CTE):] + f"""
SELECT symbol, interval, bar_time, {", ".join(FEATURES)} FROM ind
WHERE {" AND ".join(f"isfinite({c})" for c in FEATURES)}"""
