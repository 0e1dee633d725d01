import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickloom.operators import features as feat
from tickloom.plans import backtests as pb
from tickloom.plans import bars as pbars
from tickloom.streaming import features as sf
from tickloom.streaming import upserts as su

from compare import assert_frames_match, spark_pdf

KEY = ["symbol", "interval", "bar_time"]
LOOSE = {c: (1e-6, 1e-6) for c in ("volume_zscore", "obv_zscore", "bb_pct_b", "bb_width", "rsi_14", "vol_10", "vol_20")}


def _split_feed(spark, src_dir, parts=3):
    """Copy the feed into a landing folder as several files in seq order."""
    out = tempfile.mkdtemp(prefix="landing-")
    feed = spark.read.parquet(f"{src_dir}/bar_feed.parquet")
    bounds = feed.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        cond = F.lit(True)
        if edges[i] is not None:
            cond &= F.col("seq") > edges[i]
        if edges[i + 1] is not None:
            cond &= F.col("seq") <= edges[i + 1]
        path = f"{out}/part{i}"
        feed.filter(cond).coalesce(1).write.parquet(path)
        paths.append(path)
    return out, paths


def _land(paths, landing, upto):
    """Land the first ``upto`` parts, each with a later modification time than the one before.

    The file source takes files in modification-time order, so distinct times
    make the arrival order the seq order even when files land within one tick.
    """
    os.makedirs(landing, exist_ok=True)
    for i, p in enumerate(paths[:upto]):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"f{i}-{name}")
                if not os.path.exists(target):
                    with open(os.path.join(p, name), "rb") as src, open(target, "wb") as dst:
                        dst.write(src.read())
                    stamp = 1_700_000_000 + 60 * i
                    os.utime(target, (stamp, stamp))


def test_bar_upsert_equals_batch_cleaning_across_batches_and_restart(spark, sf001):
    _, paths = _split_feed(spark, sf001)
    landing = tempfile.mkdtemp(prefix="src-") + "/bar_feed"
    work = tempfile.mkdtemp(prefix="upsert-")
    _land(paths, landing, 1)
    su.upsert_bars(spark, os.path.dirname(landing), f"{work}/bars", f"{work}/ck", max_files_per_trigger=1)
    _land(paths, landing, 3)
    su.upsert_bars(spark, os.path.dirname(landing), f"{work}/bars", f"{work}/ck", max_files_per_trigger=1)
    got = spark_pdf(su.read_merged(spark, f"{work}/bars").select(*KEY, "open", "high", "low", "close", "adj_close", "volume", "seq"))
    want = spark_pdf(pbars.clean_bar_feed(spark, sf001))
    assert_frames_match(got, want, KEY)


def test_signal_refresh_equals_latest_scores(spark, sf001):
    got = spark_pdf(su.streaming_signal_refresh(spark, sf001))
    latest = pb.latest_scores(spark, sf001)
    want = spark_pdf(latest.select(*KEY, "model_tag", "proba", F.expr("CASE WHEN proba < 0.45 THEN -1 WHEN proba > 0.55 THEN 1 ELSE 0 END").cast("int").alias("signal")))
    assert_frames_match(got, want, KEY + ["model_tag"])


def _batch_reference(spark, data_dir):
    feed = spark.read.parquet(f"{data_dir}/bar_feed.parquet")
    valid = feed.filter(" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ("close", "volume", "high", "low")))
    w = Window.partitionBy("symbol", "interval").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    accepted = valid.withColumn("_m", F.max("bar_time").over(w)).filter(F.col("_m").isNull() | (F.col("bar_time") > F.col("_m")))
    frame = feat.indicator_frame(accepted.select(*KEY, "close", "high", "low", "volume"), with_target=False)
    return feat.finite_rows(frame, feat.FEATURES).select(*KEY, *feat.FEATURES)


def test_feature_stream_matches_batch_features_and_survives_restart(spark, sf001):
    _, paths = _split_feed(spark, sf001)
    landing = tempfile.mkdtemp(prefix="src-") + "/bar_feed"
    work = tempfile.mkdtemp(prefix="feat-")
    _land(paths, landing, 2)
    sf.run_feature_stream(spark, os.path.dirname(landing), f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    _land(paths, landing, 3)
    sf.run_feature_stream(spark, os.path.dirname(landing), f"{work}/out", f"{work}/ck", max_files_per_trigger=1)
    got = spark_pdf(sf.read_stream_features(spark, f"{work}/out"))
    assert not got.duplicated(KEY).any()
    want = spark_pdf(_batch_reference(spark, sf001))
    assert_frames_match(got, want, KEY, rtol=1e-7, atol=1e-9, tol=LOOSE)


def _landings(days):
    """Made-up landings of two series: late bars, repeats, restatements and gaps in their values."""
    rng = np.random.default_rng(5)
    rows = []
    for seq in range(days):
        for k, symbol in enumerate(("HOT", "FEW")[: 1 + (seq % 3 == 0)]):
            day = seq - int(rng.integers(1, 4)) if seq % 11 == 5 else seq
            close = float(100 + 10 * np.sin(seq / 9) + rng.normal())
            rows.append((symbol, "1d", dt.datetime(2020, 1, 1) + dt.timedelta(days=day), 2 * seq + k, None if seq % 17 == 3 else close, close + 1, close - 1.5, float(rng.integers(1, 999))))
    return rows


@pytest.mark.parametrize("cuts", [[0], [0, 1, 2, 9, 30, 31, 200], [0, 350]])
def test_feature_batches_of_any_size_equal_one_pass(spark, tmp_path, cuts):
    schema = "symbol string, interval string, bar_time timestamp_ntz, seq long, close double, high double, low double, volume double"
    rows = _landings(400)
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/bar_feed.parquet")
    for n, (a, b) in enumerate(zip(cuts, [*cuts[1:], 400])):
        batch = spark.createDataFrame([r for r in rows if 2 * a <= r[3] < 2 * b], schema)
        for _ in range(1 + n % 2):  # a replayed batch changes nothing
            sf.append_features(batch, n, f"{tmp_path}/out", f"{tmp_path}/bars")
    got = spark_pdf(sf.read_stream_features(spark, f"{tmp_path}/out"))
    want = spark_pdf(_batch_reference(spark, tmp_path))
    assert len(want) > 400
    assert_frames_match(got, want, KEY, rtol=1e-7, atol=1e-9, tol=LOOSE)


def test_a_long_backlog_is_cut_into_chunks_and_buckets(spark):
    schema = "symbol string, interval string, bar_time timestamp_ntz, seq long, close double, high double, low double, volume double"
    feed, state = spark.createDataFrame(_landings(900), schema), spark.createDataFrame([], sf.STATE_SCHEMA)
    whole, cut = (sf.accepted_bars(feed, state, seq_bucket) for seq_bucket in (10**6, 50))
    assert set(whole.collect()) == set(cut.collect())
    frames = [spark_pdf(sf.resumed_frame(whole, state, chunk_rows).select(*KEY, *feat.FEATURES)) for chunk_rows in (10**6, 100)]
    assert_frames_match(*frames, KEY, rtol=1e-7, atol=1e-9, tol=LOOSE)


def _daily(spark, rows):
    return spark.createDataFrame(rows, "symbol string, interval string, day string, close double, seq long").selectExpr("symbol", "interval", "cast(day as timestamp_ntz) as bar_time", "close", "seq")


def _merged(spark, where):
    return {(r.symbol, r.interval, r.close) for r in su.read_merged(spark, where).collect()}


def test_merges_keep_untouched_rows_and_the_latest_version_in_any_order(spark, tmp_path):
    where = f"file://{tmp_path}/bars"
    batches = [
        [("A", "1d", "2024-01-02", 1.0, 4), ("B", "1d", "2024-01-03", 2.0, 2)],
        [("A", "1d", "2024-01-02", 7.0, 3), ("A", "1d", "2024-01-02", 5.0, 9), ("A", "1d", "2024-01-02", 6.0, 8)],
        [("A", "1d", "2024-01-02", 8.0, 5), ("C", "1d", "2024-02-04", 3.0, 1)],
    ]
    for n, rows in enumerate(batches):
        su.merge_into(where, _daily(spark, rows), su.BAR_KEY, ("seq",), f"file://{tmp_path}/merges/{n}")
    assert _merged(spark, where) == {("A", "1d", 5.0), ("B", "1d", 2.0), ("C", "1d", 3.0)}


def test_a_merge_that_stopped_during_its_swap_is_mended_by_its_replay(spark, tmp_path):
    where = f"file://{tmp_path}/bars"
    stored, landed = [("A", "1d", "2024-01-02", 1.0, 1), ("Z", "1d", "2024-02-02", 9.0, 1)], [("B", "1d", "2024-01-03", 2.0, 2)]
    su.merge_into(where, _daily(spark, stored), su.BAR_KEY, ("seq",), f"file://{tmp_path}/merges/0")
    su.merge_into(where, _daily(spark, landed), su.BAR_KEY, ("seq",), f"file://{tmp_path}/merges/1")
    # made up for the test: the month's old files are gone and its new ones not there yet
    (tmp_path / "bars/interval=1d/_month=2024-01-01").rename(tmp_path / "lost")
    su.merge_into(where, _daily(spark, landed), su.BAR_KEY, ("seq",), f"file://{tmp_path}/merges/1")
    assert _merged(spark, where) == {("A", "1d", 1.0), ("B", "1d", 2.0), ("Z", "1d", 9.0)}


def test_upserts_keep_no_state_between_batches(spark, sf0001, tmp_path):
    su.upsert_bars(spark, sf0001, f"{tmp_path}/bars", f"{tmp_path}/ck")
    su.refresh_signals(spark, sf0001, f"{tmp_path}/signals", f"{tmp_path}/ck-signals")
    assert not (tmp_path / "ck/state").exists() and not (tmp_path / "ck-signals/state").exists()
