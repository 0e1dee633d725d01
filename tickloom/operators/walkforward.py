"""Walk-forward backtests over expanding folds.

Per series, the feature rows are cut into expanding folds (see
``splits.assign_folds``): fold ``f`` trains on rows ``[0, s_f)`` and tests on
the next ``m`` rows. A learner is fitted per (series, fold), scores the fold's
test rows, and each fold is backtested from flat with equity 1 by the ledger
rule with ``fold`` added to the key. Folds with fewer than ``min_train`` rows
are skipped and keep their numbers.

Two learner shapes are supported:

* the majority-class baseline, computed for all folds at once from one
  conditional aggregate per series (no rows are copied);
* any pandas learner (``fit(X, y)`` returning an object with
  ``predict_proba``), run per (series, fold) group with ``applyInPandas``; a
  fold whose fit or scoring raises is reported and skipped, never failing
  the job.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickloom.operators import ledger as led
from tickloom.operators.features import FEATURES
from tickloom.operators.series import IDX, SERIES_KEYS, index_series
from tickloom.session import materialize
from tickloom.operators.splits import MIN_TRAIN_ROWS, N_FOLDS, assign_folds, fold_layout

FOLD_KEYS = (*SERIES_KEYS, "fold")

REPORT_COLUMNS = (
    "fold", "train_start", "train_end", "test_start", "test_end", "n_train", "n_test",
)


def fold_rows(features: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Feature rows with ``_idx``, series length ``_n``, test length ``_m`` and ``fold``."""
    return assign_folds(index_series(features), list(SERIES_KEYS), k)


def majority_fold_scores(rows: DataFrame, k: int = N_FOLDS, min_train: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Per (series, fold): ``p`` = 1 when over half of the training targets are 1, else 0."""
    _, start = fold_layout("_n", k)
    aggs = [F.first("_n").alias("_n")]
    for f in range(1, k + 1):
        aggs.append(F.sum(F.when(F.col(IDX) < start(f), F.col("target"))).alias(f"_pos{f}"))
    per_series = rows.groupBy(*SERIES_KEYS).agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("fold"),
            start(f).alias("n_train"),
            F.when(F.coalesce(F.col(f"_pos{f}"), F.lit(0)) / start(f) > 0.5, F.lit(1.0)).otherwise(F.lit(0.0)).alias("p"),
        )
        for f in range(1, k + 1)
    ]
    out = per_series.select(*SERIES_KEYS, F.inline(F.array(*structs)))
    return out.filter(F.col("n_train") >= min_train).drop("n_train")


def fold_report(rows: DataFrame, ledger_rows: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Fold boundaries (as dates) and sizes, plus the strategy metrics of each fold's ledger."""
    _, start = fold_layout("_n", k)
    bounds = rows.groupBy(*SERIES_KEYS).agg(
        F.first("_n").alias("_n"), F.first("_m").alias("_m"), F.min("bar_time").alias("_first"),
        *[F.max(F.when(F.col(IDX) == start(f) - 1, F.col("bar_time"))).alias(f"_te{f}") for f in range(1, k + 1)],
    )
    structs = [F.struct(F.lit(f).alias("fold"), F.col(f"_te{f}").alias("train_end"), start(f).alias("n_train")) for f in range(1, k + 1)]
    per_fold = bounds.select(*SERIES_KEYS, "_first", "_m", F.inline(F.array(*structs)))
    tests = ledger_rows.groupBy(*FOLD_KEYS).agg(F.min("bar_time").alias("test_start"), F.max("bar_time").alias("test_end"))
    metrics = led.metrics(ledger_rows, keys=FOLD_KEYS)
    out = metrics.join(tests, list(FOLD_KEYS), "inner").join(per_fold, list(FOLD_KEYS), "inner")
    return out.select(
        *SERIES_KEYS,
        F.col("fold").cast("int").alias("fold"),
        F.to_date("_first").alias("train_start"),
        F.to_date("train_end").alias("train_end"),
        F.to_date("test_start").alias("test_start"),
        F.to_date("test_end").alias("test_end"),
        F.col("n_train").cast("long").alias("n_train"),
        F.col("_m").cast("long").alias("n_test"),
        *led.METRIC_COLUMNS,
    )


def fold_ledgers(rows: DataFrame, fold_scores: DataFrame, k: int = N_FOLDS) -> DataFrame:
    """Ledgers of each fold's test rows, scored by the fold's learner, keyed by fold.

    Test blocks are ``_m`` rows long, so a row's place in its series tells its place in the fold.
    """
    _, start = fold_layout("_n", k)
    place = ((F.col(IDX) - start(1)) % F.col("_m")).alias(IDX)
    tests = rows.filter(F.col("fold").isNotNull()).select(*SERIES_KEYS, "fold", "bar_time", "close", place)
    scored = tests.join(fold_scores.select(*FOLD_KEYS, F.col("p").alias("proba")), list(FOLD_KEYS), "inner")
    return led.ledger(scored, keys=FOLD_KEYS, numbered=True, spread=False)


def walk_forward_majority(features: DataFrame, k: int = N_FOLDS, min_train: int = MIN_TRAIN_ROWS):
    """Ledger rows and fold report of the majority-class walk-forward.

    The learner reads targets alone, so the folds are cut from rows without the other features.
    """
    rows = materialize(fold_rows(features.select(*SERIES_KEYS, "bar_time", "close", "target"), k))
    ledger_rows = materialize(fold_ledgers(rows, majority_fold_scores(rows, k, min_train), k))
    return ledger_rows, fold_report(rows, ledger_rows, k)


def training_sets(rows: DataFrame, k: int = N_FOLDS, min_train: int = MIN_TRAIN_ROWS) -> DataFrame:
    """Rows of every usable fold, each tagged ``_role`` train or test.

    A row is copied once per later fold that trains on it (at most ``k``
    copies), so each (series, fold) group holds exactly what its learner sees.
    """
    _, start = fold_layout("_n", k)
    roles = F.array(
        *[
            F.when(
                (start(f) >= min_train) & (F.col("_m") > 0) & (F.col("_n") > k),
                F.when(F.col(IDX) < start(f), F.struct(F.lit(f).alias("f"), F.lit("train").alias("r")))
                .when(F.col("fold") == f, F.struct(F.lit(f).alias("f"), F.lit("test").alias("r"))),
            )
            for f in range(1, k + 1)
        ]
    )
    tagged = rows.withColumn("_roles", F.filter(roles, lambda x: x.isNotNull()))
    exploded = tagged.select("*", F.explode("_roles").alias("_r")).drop("_roles", "fold")
    return exploded.withColumns({"fold": F.col("_r.f"), "_role": F.col("_r.r")}).drop("_r")


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("bar_time", T.TimestampNTZType()),
        T.StructField("proba", T.DoubleType()),
        T.StructField("error", T.StringType()),
    ]
)


def pandas_fold_scorer(fit: Callable, feature_cols: Sequence[str] = FEATURES):
    """Wrap ``fit(X, y) -> model`` into a per-group function for ``applyInPandas``.

    The group holds one fold's training and test rows. Test rows come back
    with the model's probability of class 1; if fitting or scoring raises, one
    row with the error text comes back instead and the fold is skipped.
    """
    cols = list(feature_cols)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        keys = group[["symbol", "interval", "fold"]].iloc[0]
        train = group[group["_role"] == "train"]
        test = group[group["_role"] == "test"]
        try:
            model = fit(train[cols], train["target"].astype(int))
            proba = model.predict_proba(test[cols])
            p = proba[:, 1] if getattr(proba, "ndim", 1) == 2 else proba
            return pd.DataFrame(
                {"symbol": keys["symbol"], "interval": keys["interval"], "fold": int(keys["fold"]),
                 "bar_time": test["bar_time"].values, "proba": pd.Series(p, dtype="float64").values, "error": None}
            )
        except Exception as exc:
            text = "".join(traceback.format_exception_only(type(exc), exc)).strip()
            return pd.DataFrame(
                {"symbol": [keys["symbol"]], "interval": [keys["interval"]], "fold": [int(keys["fold"])],
                 "bar_time": [pd.NaT], "proba": [float("nan")], "error": [text]}
            )

    return run


def walk_forward_learner(
    features: DataFrame, fit: Callable, k: int = N_FOLDS, min_train: int = MIN_TRAIN_ROWS,
    feature_cols: Sequence[str] = FEATURES,
):
    """Ledger rows, fold report and fold errors of a walk-forward with a pandas learner."""
    rows = materialize(fold_rows(features, k))
    sets = training_sets(rows, k, min_train).select(*SERIES_KEYS, "fold", "_role", "bar_time", "target", *feature_cols)
    # several branches read the scores; stored once, each fold is fitted once
    scored = materialize(sets.groupBy(*FOLD_KEYS).applyInPandas(pandas_fold_scorer(fit, feature_cols), SCORE_SCHEMA))
    errors = scored.filter(F.col("error").isNotNull()).select(*FOLD_KEYS, "error")
    good = scored.filter(F.col("error").isNull()).join(errors.select(*FOLD_KEYS), list(FOLD_KEYS), "left_anti")
    fold_scores = good.select(*FOLD_KEYS, "bar_time", F.col("proba").alias("_p"))
    tests = rows.filter(F.col("fold").isNotNull()).select(*FOLD_KEYS, "bar_time", "close")
    scored_rows = tests.join(fold_scores, [*FOLD_KEYS, "bar_time"], "inner").withColumnRenamed("_p", "proba")
    ledger_rows = materialize(led.ledger(scored_rows, keys=FOLD_KEYS))
    return ledger_rows, fold_report(rows, ledger_rows, k), errors


class MajorityClass:
    """Pandas learner: always predicts the most frequent training class (class 0 on a tie)."""

    def __init__(self, X=None, y=None):
        self.p = 1.0 if y is not None and len(y) and float(y.mean()) > 0.5 else 0.0

    def predict_proba(self, X):
        import numpy as np

        p = np.full(len(X), self.p)
        return np.column_stack([1 - p, p])


def fit_majority(X, y) -> MajorityClass:
    return MajorityClass(X, y)
