import datetime as dt
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from tickloom.plans import benchmark
from tickloom.plans.benchmark_sql import ROLLING_CORRELATION_TO_BENCHMARK

from compare import assert_frames_match, spark_pdf

KEY = ["symbol", "interval", "bar_time"]


def _feed(rows):
    cols = ["symbol", "interval", "bar_time", "open", "high", "low", "close", "adj_close", "volume", "seq", "landed_at", "vendor"]
    return pd.DataFrame(rows, columns=cols)


def _write_feed(spark, pdf):
    folder = tempfile.mkdtemp(prefix="bench-feed-")
    schema = (
        "symbol string, interval string, bar_time timestamp_ntz, open double, high double, low double, close double, "
        "adj_close double, volume double, seq bigint, landed_at timestamp, vendor string"
    )
    spark.createDataFrame(pdf, schema).coalesce(1).write.parquet(os.path.join(folder, "bar_feed.parquet"))
    return folder


def _built_rows():
    """Two daily series and the benchmark, with gaps, a restatement, a zero close and a flat stretch."""
    rng = np.random.default_rng(7)
    start = dt.datetime(2020, 1, 1)
    rows, seq = [], 0
    landed = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)

    def add(sym, day, close, interval="1d", volume=1.0):
        nonlocal seq
        seq += 1
        rows.append((sym, interval, start + dt.timedelta(days=day), close, close, close, close, close, volume, seq, landed, "v"))

    for day in range(140):
        add("ZORBX-USD", day, 100 + day * 0.1 + rng.normal())
        if day % 7 != 3:
            add("AAA.XQ", day, 50 + rng.normal())
        add("FLAT-USD", day, 10.0 if day < 90 else 10 + rng.normal())
    add("AAA.XQ", 30, 0.0)  # restated later with a zero close
    add("AAA.XQ", 31, 51.0, volume=None)  # invalid landing, never used
    add("ZORBX-USD", 5, 101.0, interval="1m")  # other interval of the benchmark, ignored
    add("BBB.XQ", 200, 20.0)  # no overlapping benchmark day
    return _feed(rows)


def _brute(feed: pd.DataFrame) -> pd.DataFrame:
    valid = feed[feed["close"].notna() & feed["volume"].notna()]
    bars = valid.sort_values("seq").groupby(["symbol", "interval", "bar_time"], as_index=False).last()
    daily = bars[bars["interval"] == "1d"]
    bench = daily[daily["symbol"] == "ZORBX-USD"][["bar_time", "close"]].rename(columns={"close": "bclose"})
    out = []
    for (sym, itv), g in daily[daily["symbol"] != "ZORBX-USD"].groupby(["symbol", "interval"]):
        j = g.merge(bench, on="bar_time").sort_values("bar_time").reset_index(drop=True)

        def ret(x):
            prev = x.shift(1)
            return [None if (p is None or pd.isna(p) or p == 0) else c / p - 1 for c, p in zip(x, prev)]

        r, rb = ret(j["close"]), ret(j["bclose"])
        for i in range(len(j)):
            corr = strength = None
            if i >= 59:
                a, b = r[i - 59:i + 1], rb[i - 59:i + 1]
                if all(v is not None for v in a + b) and max(a) > min(a) and max(b) > min(b):
                    corr = float(np.corrcoef(a, b)[0, 1])
            if i >= 19:
                a, b = r[i - 19:i + 1], rb[i - 19:i + 1]
                if all(v is not None for v in a + b):
                    strength = math.prod(1 + v for v in a) - math.prod(1 + v for v in b)
            out.append((sym, itv, j["bar_time"][i], corr, strength))
    return pd.DataFrame(out, columns=[*KEY, "corr_60", "rel_strength_20"])


def test_rolling_correlation_matches_brute_force(spark):
    feed = _built_rows()
    got = spark_pdf(benchmark.rolling_correlation_to_benchmark(spark, _write_feed(spark, feed)))
    want = _brute(feed)
    assert got["corr_60"].notna().sum() > 50
    assert (got[got["symbol"] == "FLAT-USD"]["corr_60"].notna().sum()) < (got["symbol"] == "FLAT-USD").sum() - 60
    assert_frames_match(got, want, KEY, rtol=1e-9, atol=1e-12)


def test_rolling_correlation_without_broadcast(spark, request):
    feed = _built_rows()
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(lambda: spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold))
    got = spark_pdf(benchmark.rolling_correlation_to_benchmark(spark, _write_feed(spark, feed)))
    assert_frames_match(got, _brute(feed), KEY, rtol=1e-9, atol=1e-12)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rolling_correlation_matches_reference_sql(spark, folder, request):
    from compare import duck_for

    data_dir = request.getfixturevalue(folder)
    got = spark_pdf(benchmark.rolling_correlation_to_benchmark(spark, data_dir))
    want = duck_for(data_dir).execute(ROLLING_CORRELATION_TO_BENCHMARK).df()
    assert_frames_match(got, want, KEY, rtol=1e-9, atol=1e-12)
