"""Evaluation jobs: how well external direction scores predict the next bar.

Scored rows are feature rows with their current ``lgb`` score (rows with no
or a NULL score are left out); ``label`` is the next-bar direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import evaluation as ev
from tickloom.operators import scores as sc
from tickloom.operators import splits
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.features import build_features
from tickloom.sources.tables import SIGNAL_SCORES, read_table

KEYS = list(SERIES_KEYS)


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_features(spark, data_dir)
    return sc.scored_rows(features, read_table(spark, data_dir, SIGNAL_SCORES))


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """TN, FP, FN and TP of the scores at the 0.5 class threshold, four rows per series."""
    return ev.confusion_long(ev.confusion(scored_rows(spark, data_dir), KEYS), KEYS)


def confusion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual class by predicted class, two rows per series."""
    return ev.confusion_grid(ev.confusion(scored_rows(spark, data_dir), KEYS), KEYS)


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages."""
    return ev.class_report(ev.confusion(scored_rows(spark, data_dir), KEYS), KEYS)


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the scores per series, thinned to the corners."""
    return ev.roc_points(scored_rows(spark, data_dir), KEYS)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact area under the ROC curve per series, ties counted half."""
    return ev.auc(scored_rows(spark, data_dir), KEYS)


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and observed up-rate in ten equal-width score bins per series."""
    return ev.calibration(scored_rows(spark, data_dir), KEYS)


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    features = splits.train_val_test(build_features(spark, data_dir))
    return sc.scored_rows(features, read_table(spark, data_dir, SIGNAL_SCORES)).join(
        features.select(*KEYS, "bar_time", "split"), [*KEYS, "bar_time"], "inner"
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and AUC of the scores on the train, validation and test years."""
    return ev.holdout(holdout_rows(spark, data_dir), KEYS)


def overfit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series whose train AUC exceeds test AUC by more than 0.1."""
    return ev.overfit(holdout_evaluation(spark, data_dir), KEYS)


def pooled_score_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUC of all scored rows pooled, from a fixed-size score histogram."""
    return ev.approx_auc(scored_rows(spark, data_dir))
