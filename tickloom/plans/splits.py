"""Split jobs: calendar splits, expanding folds and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import splits
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.features import build_features, read_features, write_features
from tickloom.streaming.common import scratch_location

KEY = (*SERIES_KEYS, "bar_time")


def split_train_val_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row train / val / test by cut-offs one and two years before the last bar."""
    return splits.train_val_test(build_features(spark, data_dir).select(*KEY))


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feature row train / test by a cut-off one year before the last bar (boundary in train)."""
    return splits.train_test(build_features(spark, data_dir).select(*KEY))


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boundaries and sizes of five expanding train/test folds per series."""
    return splits.fold_bounds(build_features(spark, data_dir))


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and time range of each split per series."""
    labelled = splits.train_val_test(build_features(spark, data_dir).select(*KEY))
    return labelled.groupBy(*SERIES_KEYS, "split").agg(
        F.count(F.lit(1)).alias("n"), F.min("bar_time").alias("first_bar"), F.max("bar_time").alias("last_bar")
    )


def features_with_split(features: DataFrame) -> DataFrame:
    return splits.train_val_test(features)


def read_feature_split(spark: SparkSession, path: str, split: str = "test") -> DataFrame:
    """Read a stored feature table and keep one split (``train``, ``val`` or ``test``).

    Series missing from the stored table simply yield no rows.
    """
    return features_with_split(read_features(spark, path)).filter(F.col("split") == split)


def feature_table_by_split(spark: SparkSession, data_dir: str, split: str = "test", path: str | None = None) -> DataFrame:
    """The feature rows of one split (default the test year), read back from the stored table.

    The table is stored at ``path`` first, by default a fresh folder.
    """
    path = path or scratch_location(spark, "features")
    write_features(build_features(spark, data_dir), path)
    return read_feature_split(spark, path, split)
