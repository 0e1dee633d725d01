"""Pooled direction models: planted signals, saved models and folds without a look ahead."""

import datetime as dt
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tickloom.operators import direction as dr
from tickloom.operators.features import BAR_FIELDS, FEATURES
from tickloom.plans import direction


@pytest.fixture(scope="module")
def planted(spark):
    """Three series whose next move follows ``rsi_14``; the other features are noise."""
    rng, rows = random.Random(2), []
    for symbol, n in (("A", 1_500), ("B", 900), ("C", 30)):
        close = 100.0
        for k in range(n):
            chance = rng.random()
            features = [chance if f == "rsi_14" else rng.random() for f in FEATURES]
            up = int(rng.random() < (0.9 if chance > 0.5 else 0.1))
            rows.append((symbol, "1d", dt.datetime(2020, 1, 1) + dt.timedelta(days=k + 1_500 - n), *[close] * len(BAR_FIELDS), *features, up))
            close *= 1.01 if up else 0.99
    doubles = ", ".join(f"{c} double" for c in (*BAR_FIELDS, *FEATURES))
    return spark.createDataFrame(rows, f"symbol string, interval string, bar_time timestamp_ntz, {doubles}, target int").cache()


def test_planted_signal_is_found_and_the_model_is_kept(spark, planted, tmp_path):
    report = {r.symbol: r for r in direction.train_pooled_model(planted, str(tmp_path)).collect()}
    assert report["A"].roc_auc_test > 0.85 and report["B"].acc_test > 0.8 and report["A"].sharpe > 3
    assert (report["C"].n_train, report["C"].n_val, report["C"].n_test) == (0, 0, 30) and report["C"].acc_train is None
    assert report["A"].n_test == report["B"].n_test == 366
    model = PipelineModel.load(f"{tmp_path}/model")
    again = dr.score_direction(model, planted).where("symbol = 'A'").agg(F.sum("proba")).first()[0]
    assert again == dr.score_direction(PipelineModel.load(f"{tmp_path}/model"), planted).where("symbol = 'A'").agg(F.sum("proba")).first()[0]
    ledger = direction.store.LEDGERS.read(spark, f"{tmp_path}/ledgers")
    assert ledger.count() == 366 + 366 + 30
    stored = direction.store.FEATURES.read(spark, f"{tmp_path}/features")
    assert stored.count() == planted.count() and stored.schema == direction.store.FEATURES.schema
    assert direction.store.METRICS.read(spark, f"{tmp_path}/metrics").count() == 3
    assert not list(tmp_path.rglob("symbol=*"))  # a folder per series would cost more than its rows


def test_folds_are_shared_and_no_label_reads_test_prices(spark, planted, monkeypatch):
    trained = []

    def learn(rows, label="target", trees=0, depth=0):
        trained.append(rows.agg(F.max(F.to_date("bar_time")), F.max(F.to_date("label_time"))).first())

    monkeypatch.setattr(dr, "fit_direction", learn)
    monkeypatch.setattr(dr, "score_direction", lambda model, rows: rows.withColumn("proba", F.lit(0.5)))
    labels = direction.horizon_labels(planted, (5,), with_times=True)
    rows = planted.join(labels, ["symbol", "interval", "bar_time"]).withColumns({"label": F.col("target_5"), "label_time": F.col("time_5")})
    folds = dr.shared_folds(rows).orderBy("fold").collect()
    first = dt.date(2020, 1, 1)
    assert [(f.first_day - first).days for f in folds] == [250, 500, 750, 1_000, 1_250] and folds[-1].end_day is None
    scored = dr.walk_forward(rows, 5)
    assert [(last, read) for last, read in trained] == [(f.first_day - dt.timedelta(6), f.first_day - dt.timedelta(1)) for f in folds]
    sizes = {(r.fold, r.symbol): (r["count"], r.n_train) for r in scored.groupBy("fold", "symbol", "n_train").count().collect()}
    assert sizes[1, "A"] == (250, 245) and sizes[5, "C"] == (30, 0) and sizes[2, "B"] == (150, 0) and sizes[3, "B"] == (250, 145)
    reports = direction.fold_reports(scored)
    assert reports.count() == len(sizes) and {r.auc for r in reports.where("symbol = 'A'").collect()} == {0.5}
    assert dr.walk_forward(rows.where("symbol = 'C'"), 5) is None
