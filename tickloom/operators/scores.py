"""External direction scores: current versions, signals and alignment with bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import class_decision, nan_to_null, signal
from tickloom.operators.series import SERIES_KEYS

SCORE_KEY = (*SERIES_KEYS, "bar_time", "model_tag")

#: Model tag of the scores the default backtest trades on.
DEFAULT_TAG = "lgb"


def latest_scores(scores: DataFrame) -> DataFrame:
    """The current score per bar and model: latest ``scored_at``, then larger ``score_id``.

    A grouped ``max_by`` with map-side partial aggregation, so rescoring runs
    collapse before the shuffle.
    """
    best = scores.groupBy(*SCORE_KEY).agg(
        F.max_by(F.struct("score_id", "proba"), F.struct("scored_at", "score_id")).alias("_s"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return best.select(
        *SCORE_KEY,
        F.col("_s.score_id").alias("score_id"),
        nan_to_null("_s.proba").alias("proba"),
        F.col("n_versions").cast("long").alias("n_versions"),
    )


def tag_scores(scores: DataFrame, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Current scores of one model tag, keyed by series and bar time."""
    current = latest_scores(scores.filter(F.col("model_tag") == model_tag))
    return current.select(*SERIES_KEYS, "bar_time", "proba")


def signals(scores: DataFrame) -> DataFrame:
    """Every score row as a long / flat / short signal and a predicted class."""
    p = nan_to_null("proba")
    return scores.select(
        "score_id", "symbol", "bar_time", "model_tag",
        signal(p).alias("signal"), class_decision(p).alias("decision"),
    )


def scored_rows(features: DataFrame, scores: DataFrame, model_tag: str = DEFAULT_TAG) -> DataFrame:
    """Feature rows with a current non-NULL score: ``label`` and ``p`` for evaluation."""
    current = tag_scores(scores, model_tag).filter(F.col("proba").isNotNull())
    return features.select(*SERIES_KEYS, "bar_time", F.col("target").alias("label")).join(
        current, [*SERIES_KEYS, "bar_time"], "inner"
    ).withColumnRenamed("proba", "p")
