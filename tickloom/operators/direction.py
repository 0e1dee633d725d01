"""Direction models over all series at once, trained by Spark's own boosted trees.

Trees grow from statistics that Spark sums over all partitions, so neither a
series nor the whole training set has to fit one task, and a trained model is a
saved pipeline that any later job can load.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.features import FEATURES
from tickloom.operators.series import SERIES_KEYS
from tickloom.operators.splits import MIN_TRAIN_ROWS, N_FOLDS, TEST_DAYS, VAL_DAYS

TREES, DEPTH, STEP, SEED = 20, 4, 0.1, 7


def fit_direction(rows: DataFrame, label: str = "target", trees: int = TREES, depth: int = DEPTH, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Boosted trees that tell ``label`` (0 or 1) from the features of ``rows``, which must not be empty."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    learner = GBTClassifier(
        featuresCol="_features", labelCol=label, predictionCol="_class", maxIter=trees, maxDepth=depth, stepSize=STEP, subsamplingRate=0.8, seed=SEED
    )
    learner.setProbabilityCol("_chances").setRawPredictionCol("_margin")
    return Pipeline(stages=[assembler, learner]).fit(rows)


def score_direction(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``proba``, the probability that the label is 1."""
    scored = model.transform(rows).withColumn("proba", vector_to_array("_chances")[1])
    return scored.drop("_features", "_class", "_chances", "_margin")


def shared_split(rows: DataFrame, time_col: str = "bar_time") -> DataFrame:
    """Add ``split`` by cut-offs one and two years before the latest time of all rows.

    All series share the cut-offs, so that no series' future reaches the past of another.
    """
    last = rows.agg(F.max(time_col).alias("_last"))  # one row
    test = F.col("_last") - F.make_dt_interval(F.lit(TEST_DAYS))
    val = test - F.make_dt_interval(F.lit(VAL_DAYS))
    split = F.when(F.col(time_col) < val, "train").when(F.col(time_col) < test, "val").otherwise("test")
    return rows.crossJoin(last).withColumn("split", split).drop("_last")


def shared_folds(rows: DataFrame, k: int = N_FOLDS, time_col: str = "bar_time") -> DataFrame:
    """``(fold, first_day, end_day)``: ``k`` test periods of as many days each, cut on the days that any series has.

    ``end_day`` is the first day after the period, null for the last one.
    """
    days = rows.select(F.to_date(time_col).alias("day")).distinct()
    numbered = days.withColumn("place", F.row_number().over(Window.orderBy("day")) - 1)  # one row per calendar day
    n = numbered.count()
    m = n // (k + 1)
    starts = {fold: n - (k - fold + 1) * m for fold in range(1, k + 2)}
    first = [F.max(F.when(F.col("place") == at, F.col("day"))).alias(f"day_{fold}") for fold, at in starts.items()]
    periods = F.array(*[F.struct(F.lit(f).alias("fold"), F.col(f"day_{f}").alias("first_day"), F.col(f"day_{f + 1}").alias("end_day")) for f in range(1, k + 1)])
    return numbered.agg(*first).select(F.inline(periods)).where(F.lit(m > 0))


def walk_forward(labelled: DataFrame, horizon: int, trees: int = TREES, min_train: int = MIN_TRAIN_ROWS) -> DataFrame | None:
    """Test rows of every fold, scored by a model that has read no price of the fold.

    ``labelled`` has the features, ``label``, the direction ``horizon`` rows ahead,
    and ``label_time``, the time of the row that the label reads. A row trains a
    fold only if that time lies before the fold. Returns the rows with ``horizon, fold, proba``,
    ``majority`` (the fold's most frequent training label) and ``n_train`` (of the row's series); None where no fold
    has ``min_train`` training rows.
    """
    done = None
    for fold, first_day, end_day in shared_folds(labelled).orderBy("fold").collect():  # a handful of rows
        train = labelled.where(F.to_date("label_time") < F.lit(first_day))
        n, ups = train.agg(F.count("*"), F.sum("label")).first()
        if n < min_train:
            continue
        test = labelled.where((F.to_date("bar_time") >= F.lit(first_day)) & (F.lit(True) if end_day is None else F.to_date("bar_time") < F.lit(end_day)))
        of_series = train.groupBy(*SERIES_KEYS).agg(F.count("*").alias("n_train"))
        scored = score_direction(fit_direction(train, "label", trees), test).join(of_series, list(SERIES_KEYS), "left").fillna(0, "n_train")
        scored = scored.withColumns({"horizon": F.lit(horizon), "fold": F.lit(fold), "majority": F.lit(int(2 * ups > n))})
        done = scored if done is None else done.unionByName(scored)
    return done
