"""Jobs that train one direction model on all series together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import direction as dr
from tickloom.operators import evaluation as ev
from tickloom.operators import ledger as led
from tickloom.operators.features import horizon_labels
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.features import build_features, feature_rows
from tickloom.session import materialize
from tickloom.sources import store
from tickloom.streaming.common import scratch_location

KEYS = list(SERIES_KEYS)
HORIZONS = (5, 10)
#: Trees of each walk-forward model; a run fits one per horizon and fold.
FOLD_TREES = 5


def pooled_report(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Holdout quality and test-year metrics per series of ``rows(symbol, interval, split, label, p)``."""
    train = rows.where("split = 'train'").agg(F.avg("label").alias("rate"))  # one row
    sizes = rows.crossJoin(train).groupBy(*KEYS).agg(
        *[F.count_if(F.col("split") == s).alias(f"n_{s}") for s in ("train", "val", "test")],
        F.avg(F.when(F.col("split") == "test", (F.col("label") == (F.col("rate") > 0.5).cast("int")).cast("double"))).alias("base_acc_test"),
    )
    report = sizes.join(ev.holdout(rows, KEYS), KEYS).join(led.metrics(ledger), KEYS, "left")
    return report.select(*KEYS, "n_train", "n_val", "n_test", *store.HOLDOUT_COLUMNS, "base_acc_test", *led.METRIC_COLUMNS)


def train_pooled_model(features: DataFrame, path: str) -> DataFrame:
    """Train on the training years of all series, store everything under ``path`` and report per series.

    Stored are the ``model``, the ``features`` it saw, the test year's ``ledgers`` and
    ``metrics``, and the ``report``, which this returns. Scores come from the stored
    model, as in any later job. Model and scores read the stored features, so ``features`` are
    computed once. A run replaces all that an earlier one stored under ``path``.
    """
    spark = features.sparkSession
    store.FEATURES.write_whole(features, f"{path}/features")
    rows = dr.shared_split(store.FEATURES.read(spark, f"{path}/features"))
    dr.fit_direction(rows.where("split = 'train'")).write().overwrite().save(f"{path}/model")
    scored = materialize(dr.score_direction(PipelineModel.load(f"{path}/model"), rows).select(*KEYS, "bar_time", "close", "split", F.col("target").alias("label"), "proba"))
    ledger = materialize(led.ledger(scored.where("split = 'test'").select(*KEYS, "bar_time", "close", "proba")))
    store.LEDGERS.write_whole(ledger, f"{path}/ledgers")
    store.METRICS.write_whole(led.metrics(ledger), f"{path}/metrics")
    report = materialize(pooled_report(scored.withColumnRenamed("proba", "p"), ledger))
    report.write.mode("overwrite").parquet(f"{path}/report")
    return report


def pooled_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One boosted-tree model for all series: its holdout quality and test-year backtest per series."""
    return train_pooled_model(feature_rows(spark, data_dir), scratch_location(spark, "pooled-model"))


def fold_reports(scored: DataFrame) -> DataFrame:
    """Quality and backtest of every horizon, fold and series in ``scored``, as ``walk_forward`` returns it."""
    keys = ["horizon", "fold", *KEYS]
    right = (F.col("label") == F.col("majority")).cast("double")
    sizes = scored.groupBy(*keys).agg(
        F.to_date(F.min("bar_time")).alias("test_start"), F.to_date(F.max("bar_time")).alias("test_end"),
        F.first("n_train").alias("n_train"), F.count("*").alias("n_test"), F.avg(right).alias("base_acc"),
    )
    labelled = scored.where("label is not null").withColumnRenamed("proba", "p")
    metrics = led.metrics(led.ledger(scored.select(*keys, "bar_time", "close", "proba"), keys=keys), keys=keys)
    joined = sizes.join(ev.auc(labelled, keys).select(*keys, "auc"), keys, "left").join(metrics, keys)
    return joined.select(*keys, "test_start", "test_end", "n_train", "n_test", "auc", "base_acc", *led.METRIC_COLUMNS)


def walk_forward_multi_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five expanding folds with labels 5 and 10 bars ahead; no training label reads a price of its fold."""
    features = build_features(spark, data_dir)
    rows = materialize(features.join(horizon_labels(features, HORIZONS, with_times=True), [*KEYS, "bar_time"]))
    done = [dr.walk_forward(rows.withColumns({"label": F.col(f"target_{h}"), "label_time": F.col(f"time_{h}")}), h, FOLD_TREES) for h in HORIZONS]
    done = [d.select("horizon", "fold", *KEYS, "bar_time", "close", "label", "proba", "majority", "n_train") for d in done if d is not None]
    if not done:  # too few rows for any fold
        none = rows.limit(0).withColumn("label", F.col("target"))
        done = [none.select(F.lit(0).alias("horizon"), F.lit(0).alias("fold"), *KEYS, "bar_time", "close", "label", F.lit(0.0).alias("proba"), F.lit(0).alias("majority"), F.lit(0).cast("long").alias("n_train"))]
    return fold_reports(materialize(reduce(DataFrame.unionByName, done)))
