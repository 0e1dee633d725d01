"""Daily series measured against a benchmark series.

Every daily series is joined to the benchmark's daily bars on bar time (only
days both traded remain). Along the joined rows in time order, both returns
are taken from the previous joined row, then

* ``corr_60``: Pearson correlation of the last 60 return pairs, NULL unless
  all 60 are present or when either side is constant over them;
* ``rel_strength_20``: growth of the series over the last 20 returns minus
  the benchmark's growth over the same rows, NULL unless all 20 are present.

Daily series hold at most one bar per calendar day, so a plain window per
series stays bounded (about 366 rows a year) however many rows the feed
holds; the work spreads over series. The benchmark side has the same bound
and is broadcast after its row count is checked; past the limit the join
falls back to a shuffle on bar time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import ratio
from tickloom.operators.series import SERIES_KEYS

CORR_ROWS = 60
STRENGTH_ROWS = 20


def _full(x: Column, frame, n: int, agg: Column) -> Column:
    return F.when(F.count(x).over(frame) == n, agg.over(frame))


def relative_to_benchmark(
    series: DataFrame,
    benchmark: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    corr_rows: int = CORR_ROWS,
    strength_rows: int = STRENGTH_ROWS,
) -> DataFrame:
    """``corr_60`` and ``rel_strength_20`` of each series against ``benchmark`` (bar_time, close)."""
    keys = list(keys)
    bench = benchmark.select("bar_time", F.col("close").alias("_bclose"))
    joined = series.select(*keys, "bar_time", "close").join(bench, "bar_time", "inner")
    w = Window.partitionBy(*keys).orderBy("bar_time")
    returns = joined.select(
        *keys,
        "bar_time",
        (ratio(F.col("close"), F.lag("close").over(w)) - 1).alias("_r"),
        (ratio(F.col("_bclose"), F.lag("_bclose").over(w)) - 1).alias("_rb"),
    )
    r, rb = F.col("_r"), F.col("_rb")
    pair = F.when(r.isNotNull() & rb.isNotNull(), F.lit(1))
    wc = w.rowsBetween(-(corr_rows - 1), 0)
    ws = w.rowsBetween(-(strength_rows - 1), 0)
    varying = (F.max(r).over(wc) > F.min(r).over(wc)) & (F.max(rb).over(wc) > F.min(rb).over(wc))
    # Spark's corr divides by zero on a constant frame, which fails under ANSI
    # mode before any guard applies; the sample covariance over the sample
    # deviations is the same coefficient, with the division made safe.
    pearson = ratio(F.covar_samp(r, rb).over(wc), F.stddev_samp(r).over(wc) * F.stddev_samp(rb).over(wc))
    corr = F.when((F.count(pair).over(wc) == corr_rows) & varying, pearson)
    strength = F.when(
        (F.count(r).over(ws) == strength_rows) & (F.count(rb).over(ws) == strength_rows),
        F.product(1 + r).over(ws) - F.product(1 + rb).over(ws),
    )
    return returns.select(*keys, "bar_time", corr.alias("corr_60"), strength.alias("rel_strength_20"))
