"""Bounded samples of the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.features import build_features

KEYS = list(SERIES_KEYS)
SAMPLE_ROWS = 300
SAMPLE_SEED = 42
SAMPLE_SALT = 64


def sample_rows(features: DataFrame, n: int = SAMPLE_ROWS, seed: int = SAMPLE_SEED) -> DataFrame:
    """At most ``n`` rows per series, uniformly without replacement, repeatable per seed.

    Rows are ranked by a seeded hash. The smallest ``n`` hashes are found in
    two steps, first within (series, salt) groups and then among those
    candidates, so no series is ranked in one task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in KEYS], F.col("bar_time"))
    staged = features.withColumns({"_h": h, "_salt": F.pmod(F.xxhash64(F.col("bar_time")), F.lit(SAMPLE_SALT))})
    first = Window.partitionBy(*KEYS, "_salt").orderBy("_h", "bar_time")
    cands = staged.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") <= n)
    final = Window.partitionBy(*KEYS).orderBy("_h", "bar_time")
    return cands.withColumn("_r", F.row_number().over(final)).filter(F.col("_r") <= n).drop("_h", "_salt", "_r")


def bounded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 300 feature rows per series, drawn repeatably ahead of attribution."""
    return sample_rows(build_features(spark, data_dir)).select(*KEYS, "bar_time", "close", "target")
