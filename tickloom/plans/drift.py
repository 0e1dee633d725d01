"""Drift job: each feature's distribution per calendar year against the training years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import drift, splits
from tickloom.operators.features import FEATURES
from tickloom.plans.features import build_features


def feature_drift_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population stability index of every feature per series and calendar year, bins from train deciles."""
    labelled = splits.train_val_test(build_features(spark, data_dir))
    return drift.drift_by_year(labelled, FEATURES)
