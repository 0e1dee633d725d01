"""Every landed vendor file taken from raw text to a baseline backtest, with a status for each series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators import features as feat
from tickloom.operators import ledger as led
from tickloom.operators import splits
from tickloom.operators.bars import bars_from_start, feature_input
from tickloom.operators.series import SERIES_KEYS
from tickloom.plans.backtests import write_backtest
from tickloom.plans.bars import write_bars
from tickloom.plans.features import write_features
from tickloom.session import materialize
from tickloom.sources import store, vendor
from tickloom.sources.tables import ASSETS, VENDOR_CELLS, VENDOR_FILES, read_table
from tickloom.streaming.common import scratch_location

KEYS = list(SERIES_KEYS)

#: Bar fields that no feature reads; a file need not have them.
OPTIONAL_FIELDS = ("open", "adj_close")

#: How far each series got, with the results of those that got to the end.
RUNS = store.KeyedStore(
    "symbol string, interval string, status string, n_bars long, n_features long, n_train long, n_test long, acc_test double, "
    + ", ".join(f"{c} double" for c in led.METRIC_COLUMNS)
)


def file_features(bars: DataFrame, files: DataFrame) -> DataFrame:
    """The feature table of vendor bars; a field that a series' file has no column for may stay null."""
    used = files.join(vendor.latest_files(files).select("file_id"), "file_id")
    lacks = vendor.header_positions(used).select(*KEYS, *[F.col(f"{c}_pos").isNull().alias(f"_no_{c}") for c in OPTIONAL_FIELDS])
    usable = feature_input(bars.where("close is not null and volume is not null")).join(lacks, KEYS)
    filled = usable.withColumns({c: F.when(F.col(f"_no_{c}"), 0.0).otherwise(F.col(c)) for c in OPTIONAL_FIELDS})
    table = feat.feature_table(filled.drop(*[f"_no_{c}" for c in OPTIONAL_FIELDS])).join(lacks, KEYS)
    return table.withColumns({c: F.when(~F.col(f"_no_{c}"), F.col(c)) for c in OPTIONAL_FIELDS}).drop(*[f"_no_{c}" for c in OPTIONAL_FIELDS])


def run_report(files: DataFrame, bars: DataFrame, labelled: DataFrame, ledger: DataFrame) -> DataFrame:
    """Status, sizes and baseline results of every series in ``files``.

    ``labelled`` has ``split, target`` and the baseline's ``proba`` of every feature row.
    """
    sizes = labelled.groupBy(*KEYS).agg(
        F.count("*").alias("n_features"), F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.avg(F.when(F.col("split") == "test", (F.col("target") == F.col("proba")).cast("double"))).alias("acc_test"),
    )
    found = files.select(*KEYS).distinct().join(bars.groupBy(*KEYS).agg(F.count("*").alias("n_bars")), KEYS, "left")
    found = found.join(sizes, KEYS, "left").fillna(0, ["n_bars", "n_features", "n_train", "n_test"]).join(led.metrics(ledger), KEYS, "left")
    status = F.when(F.col("n_bars") == 0, "no_bars").when(F.col("n_features") == 0, "no_features").when(F.col("n_train") == 0, "no_train").otherwise("ok")
    results = [c for c in ("acc_test", *led.METRIC_COLUMNS) if c != "cagr_buyhold"]  # holding needs no training
    return found.withColumn("status", status).withColumns({c: F.when(F.col("status") == "ok", F.col(c)) for c in results}).select(*RUNS.schema.names)


def run_files(files: DataFrame, cells: DataFrame, assets: DataFrame, path: str) -> DataFrame:
    """Ingest, featurise, split and backtest every series of ``files`` and store all of it under ``path``.

    Each series' newest file counts. Series are independent rows of the same jobs, so one that
    fails shows only in its own status, and stored series outside this run stay as they are.
    """
    bars = materialize(bars_from_start(vendor.ingest(files, cells), assets))
    write_bars(bars, f"{path}/bars")
    features = materialize(file_features(bars, files))
    write_features(features, f"{path}/features")

    rows = splits.train_val_test(features.select(*KEYS, "bar_time", "close", "target"))
    ups = rows.groupBy(*KEYS).agg(F.avg(F.when(F.col("split") == "train", F.col("target"))).alias("_ups"))
    labelled = materialize(rows.join(ups, KEYS).withColumn("proba", F.when(F.col("_ups") > 0.5, 1.0).otherwise(0.0)).drop("_ups"))
    ledger = materialize(led.ledger(labelled.where("split = 'test'").select(*KEYS, "bar_time", "close", "proba")))
    write_backtest(ledger, path)
    RUNS.write(run_report(files, bars, labelled, ledger), f"{path}/runs")
    return RUNS.read(files.sparkSession, f"{path}/runs").join(files.select(*KEYS).distinct(), KEYS, "left_semi")


def train_all_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each series of the landed vendor files got, and how its majority baseline did."""
    tables = (read_table(spark, data_dir, t) for t in (VENDOR_FILES, VENDOR_CELLS, ASSETS))
    return run_files(*tables, scratch_location(spark, "vendor-run"))
