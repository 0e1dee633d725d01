import numpy as np
import pytest
from pyspark.sql import functions as F

from tickloom.operators import features as feat
from tickloom.operators.series import CHUNK, IDX, with_halo
from tickloom.plans import features as pf
from tickloom.plans import features_sql

from compare import assert_frames_match, spark_pdf

KEY = ["symbol", "interval", "bar_time"]
# Z-scores over flat windows divide rounding noise by eps; compare those loosely.
LOOSE = {c: (1e-5, 1e-4) for c in ("volume_zscore", "obv_zscore", "bb_pct_b", "bb_width", "rsi_14")}


def test_build_features_matches_sql(spark, sf001, duck001):
    got = spark_pdf(pf.build_features(spark, sf001))
    want = duck001.execute(features_sql.BUILD_FEATURES).df()
    assert_frames_match(got, want, KEY, tol=LOOSE)


@pytest.mark.parametrize(
    "name",
    ["returns_and_volatility", "moving_averages", "exponential_averages", "rsi_14", "macd",
     "bollinger_bands", "average_true_range", "volume_zscores", "direction_label",
     "calendar_encoding", "range_position"],
)
def test_feature_parts_match_sql(spark, sf001, duck001, name):
    got = spark_pdf(getattr(pf, name)(spark, sf001))
    want = duck001.execute(getattr(features_sql, name.upper())).df()
    assert_frames_match(got, want, KEY, tol=LOOSE)


def test_multi_horizon_labels_match_sql(spark, sf001, duck001):
    got = spark_pdf(pf.multi_horizon_labels(spark, sf001))
    want = duck001.execute(features_sql.MULTI_HORIZON_LABELS).df()
    assert_frames_match(got, want, KEY)


def test_compact_feature_table_is_single_precision(spark, sf0001):
    df = pf.compact_feature_table(spark, sf0001)
    types = dict(df.dtypes)
    assert types["close"] == "float" and types["target"] == "int" and types["bar_time"] == "timestamp_ntz"


def _bars(spark, closes, start="2020-01-01", symbol="AAA", interval="1d"):
    rows = []
    for i, c in enumerate(closes):
        rows.append((symbol, interval, i, float(c), float(c) * 1.01, float(c) * 0.99, float(c), float(c), 1e6 + i))
    df = spark.createDataFrame(rows, "symbol string, interval string, i int, open double, high double, low double, close double, adj_close double, volume double")
    return df.withColumn("bar_time", F.to_timestamp_ntz(F.date_add(F.lit(start).cast("date"), F.col("i")))).drop("i")


def _sequential_ema(x, span):
    a = 2.0 / (span + 1)
    out, e = [], None
    for v in x:
        e = v if e is None else (1 - a) * e + a * v
        out.append(e)
    return np.array(out)


def test_ema_matches_recurrence_across_chunks_and_blocks(spark):
    rng = np.random.default_rng(7)
    closes = 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 3000)))
    bars = _bars(spark, closes)
    small = feat.indicator_frame(bars, chunk_rows=700).select("bar_time", "ema_12", "ema_26", "macd_sig").orderBy("bar_time").toPandas()
    for span, c in ((12, "ema_12"), (26, "ema_26")):
        exact = _sequential_ema(closes, span)
        assert np.max(np.abs(small[c].values - exact) / exact) < 1e-9
    macd = _sequential_ema(closes, 12) - _sequential_ema(closes, 26)
    assert np.max(np.abs(small["macd_sig"].values - _sequential_ema(macd, 9))) < 1e-9 * closes.max()


def test_ema_small_cases(spark):
    df = feat.indicator_frame(_bars(spark, [1, 2, 3])).orderBy("bar_time").toPandas()
    a = 2.0 / 13
    assert df["ema_12"].tolist() == pytest.approx([1, (1 - a) + 2 * a, ((1 - a) + 2 * a) * (1 - a) + 3 * a])
    const = feat.indicator_frame(_bars(spark, [10.0] * 50)).toPandas()
    assert np.allclose(const["ema_26"], 10.0) and np.allclose(const["macd"], 0.0)


def test_chunking_does_not_change_features(spark, sf001):
    bars = pf.feature_bars(spark, sf001)
    whole = feat.feature_table(bars).toPandas()
    cut = feat.feature_table(bars, chunk_rows=97).toPandas()
    m = whole.merge(cut, on=KEY, suffixes=("", "_c"))
    assert len(m) == len(whole) == len(cut)
    for c in feat.FEATURES:
        a, b = m[c].values, m[c + "_c"].values
        assert np.all(np.abs(a - b) <= 1e-9 * np.maximum(1.0, np.abs(a))), c
    assert (m["target"] == m["target_c"]).all()


def test_long_series_are_cut_so_that_windows_stay_small(spark):
    rows = spark.range(120_000).select(F.lit("A").alias("symbol"), F.lit("1m").alias("interval"), F.col("id").alias(IDX))
    sizes = [r["count"] for r in with_halo(rows, back=feat.HALO_ROWS, ahead=1).groupBy(CHUNK).count().collect()]
    assert len(sizes) > 2 and max(sizes) < 51_000


def test_feature_windows_share_one_sort(spark):
    plan = feat.indicator_frame(_bars(spark, range(1, 60)))._jdf.queryExecution().executedPlan().toString()
    sorts = [line for line in plan.splitlines() if "Sort [" in line and CHUNK in line]
    assert len(sorts) == 1


def test_lookahead_future_bars_do_not_change_past_features(spark):
    rng = np.random.default_rng(1)
    closes = list(100 * np.exp(np.cumsum(rng.normal(0, 0.02, 120))))
    changed = closes[:80] + [c * 3 for c in closes[80:]]
    a = feat.feature_table(_bars(spark, closes)).orderBy("bar_time").toPandas()
    b = feat.feature_table(_bars(spark, changed)).orderBy("bar_time").toPandas()
    past = a["bar_time"] < a["bar_time"].iloc[59]
    for c in feat.FEATURES:
        assert np.allclose(a.loc[past, c], b.loc[past, c], rtol=1e-12, atol=0), c


def test_clean_series_lose_exactly_twenty_rows_and_keep_last(spark):
    rng = np.random.default_rng(42)
    closes = 100 * np.exp(np.cumsum(rng.normal(0.001, 0.02, 120)))
    out = feat.feature_table(_bars(spark, closes)).orderBy("bar_time").toPandas()
    assert len(out) == 100
    assert out["target"].iloc[-1] == 0
    assert set(out["target"].unique()) <= {0, 1}
    assert ((out["rsi_14"] >= 0) & (out["rsi_14"] <= 100)).all()
    assert (out["atr_14"] >= 0).all()
    assert np.allclose(out["dow_sin"] ** 2 + out["dow_cos"] ** 2, 1.0)


def test_too_short_series_give_no_rows(spark):
    assert feat.feature_table(_bars(spark, range(100, 120))).count() == 0
    assert feat.feature_table(_bars(spark, range(100, 121))).count() == 1


def test_flat_series_rsi_zero_and_target_zero(spark):
    out = feat.indicator_frame(_bars(spark, [50.0] * 30)).toPandas()
    assert (out["rsi_14"].dropna() == 0).all()
    assert (out["target"] == 0).all()


def test_other_series_and_order_change_nothing(spark):
    rng = np.random.default_rng(3)
    a = _bars(spark, 100 * np.exp(np.cumsum(rng.normal(0, 0.02, 60))), symbol="AAA")
    b = _bars(spark, 50 * np.exp(np.cumsum(rng.normal(0, 0.02, 70))), symbol="BBB")
    alone = feat.feature_table(a).orderBy("bar_time").toPandas()
    mixed = feat.feature_table(b.unionByName(a).repartition(5)).filter("symbol = 'AAA'").orderBy("bar_time").toPandas()
    assert np.allclose(alone[list(feat.FEATURES)].values, mixed[list(feat.FEATURES)].values, rtol=1e-12)
