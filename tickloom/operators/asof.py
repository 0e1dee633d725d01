"""Which score a trader knew at each bar: an as-of join on the time of arrival.

A score counts from the moment when it has both arrived and its own bar has begun
before the bar in question. Bars and scores are laid on one time line per series,
and each bar takes the greatest score before it. The time line is cut into days:
the greatest score of all earlier days comes from a window over one row a day, so
no task holds a whole series and no bar is paired with many scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null
from tickloom.operators.series import BUCKET, SERIES_KEYS, day_bucket


def utc_wall_time(column: str):
    """An instant as UTC wall time without zone, whatever the session's zone is."""
    seconds = (F.unix_micros(column).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def with_known_scores(bars: DataFrame, scores: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Add ``score_time`` and ``proba`` of the newest score known before each bar began.

    Known at a bar are scores with ``scored_at`` no later than its ``bar_time`` and an
    earlier ``bar_time`` of their own. The newest ``bar_time`` wins, then the latest
    ``scored_at``, then the larger ``score_id``. Both columns are NULL while none is known.
    """
    keys = list(keys)
    arrived = scores.withColumn("_arrived", utc_wall_time("scored_at")).select(
        *keys,
        F.greatest("_arrived", "bar_time").alias("_at"),
        F.when(F.col("_arrived") > F.col("bar_time"), 0).otherwise(2).alias("_turn"),  # at its own bar time a score is not known yet
        F.struct("bar_time", "_arrived", "score_id", "proba").alias("_score"),
    )
    line = bars.withColumns({"_at": F.col("bar_time"), "_turn": F.lit(1)}).unionByName(arrived, allowMissingColumns=True)
    line = line.withColumn(BUCKET, day_bucket("_at"))
    days = arrived.withColumn(BUCKET, day_bucket("_at")).groupBy(*keys, BUCKET).agg(F.max("_score").alias("_best"))
    asked = bars.select(*keys, day_bucket("bar_time").alias(BUCKET)).distinct()
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = days.join(asked, [*keys, BUCKET], "full").withColumn("_earlier", F.max("_best").over(before)).drop("_best")
    within = Window.partitionBy(*keys, BUCKET).orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, 0)
    known = line.withColumn("_today", F.max("_score").over(within)).where("_turn = 1").join(carried, [*keys, BUCKET])
    newest = F.greatest("_today", "_earlier")
    return known.select(*bars.columns, newest["bar_time"].alias("score_time"), nan_to_null(newest["proba"]).alias("proba"))
