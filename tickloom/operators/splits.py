"""Time-ordered splits: calendar cut-offs and expanding-window folds.

Cut-offs are measured back from each series' last bar, found with a grouped
aggregate joined back (a tiny table per series), never with a window over a
whole series. Fold membership is arithmetic on the row position ``_idx`` and
the series length, so every row lands in at most one test fold without
duplicating rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.series import IDX, SERIES_KEYS, index_series, series_length

#: Calendar days of the validation and test windows.
VAL_DAYS = 365
TEST_DAYS = 365

#: Expanding folds and the minimum training rows of a walk-forward fold.
N_FOLDS = 5
MIN_TRAIN_ROWS = 200


def with_last_time(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "bar_time") -> DataFrame:
    last = df.groupBy(*keys).agg(F.max(time_col).alias("_last"))
    return df.join(last, list(keys), "inner")


def _days_before(last: str, days: int):
    return F.col(last) - F.make_dt_interval(F.lit(days))


def train_val_test(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    val_days: int = VAL_DAYS,
    test_days: int = TEST_DAYS,
) -> DataFrame:
    """Add ``split``: test from ``last - test_days`` on, validation the year before, train earlier."""
    t = _days_before("_last", test_days)
    v = t - F.make_dt_interval(F.lit(val_days))
    split = F.when(F.col(time_col) < v, "train").when(F.col(time_col) < t, "val").otherwise("test")
    return with_last_time(df, keys, time_col).withColumn("split", split).drop("_last")


def train_test(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "bar_time", test_days: int = TEST_DAYS
) -> DataFrame:
    """Add ``split``: train up to and including ``last - test_days``, test after."""
    t = _days_before("_last", test_days)
    split = F.when(F.col(time_col) <= t, "train").otherwise("test")
    return with_last_time(df, keys, time_col).withColumn("split", split).drop("_last")


def test_slice(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "bar_time", days: int = TEST_DAYS) -> DataFrame:
    """Rows in the last ``days`` days of each series (bar time >= last - days)."""
    return with_last_time(df, keys, time_col).filter(F.col(time_col) >= _days_before("_last", days)).drop("_last")


def validation_slice(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "bar_time",
    test_days: int = TEST_DAYS, val_days: int = VAL_DAYS,
) -> DataFrame:
    """Rows in the year before the test window."""
    t = _days_before("_last", test_days)
    v = t - F.make_dt_interval(F.lit(val_days))
    return with_last_time(df, keys, time_col).filter((F.col(time_col) >= v) & (F.col(time_col) < t)).drop("_last")


def fold_layout(n: str = "_n", k: int = N_FOLDS):
    """Test length ``m = n div (k+1)`` and the start ``s_f = n - (k-f+1) m`` of fold ``f``."""
    m = F.floor(F.col(n) / F.lit(k + 1)).cast("long")
    return m, (lambda f: F.col(n) - F.lit(k - f + 1) * m)


def assign_folds(
    indexed: DataFrame, keys: Sequence[str] = SERIES_KEYS, k: int = N_FOLDS
) -> DataFrame:
    """Add ``_n`` (series length), ``_m`` (test length) and ``fold``.

    ``fold`` is the expanding fold whose test block holds the row (NULL in the
    first training block). Needs ``_idx``. Series with ``n <= k`` or ``m = 0``
    get no fold.
    """
    keys = list(keys)
    df = indexed.join(series_length(indexed, keys), keys, "inner")
    m, start = fold_layout("_n", k)
    first_test = start(1)
    fold = F.when(
        (F.col("_n") > k) & (m > 0) & (F.col(IDX) >= first_test),
        (F.floor((F.col(IDX) - first_test) / m) + 1).cast("int"),
    )
    return df.withColumns({"_m": m, "fold": fold})


def fold_bounds(
    rows: DataFrame, keys: Sequence[str] = SERIES_KEYS, time_col: str = "bar_time", k: int = N_FOLDS
) -> DataFrame:
    """Boundaries and sizes of the expanding folds of each series.

    One aggregate pass: per series, the bar times at each fold's first and
    last training and test rows are picked with conditional ``max`` / ``min``.
    """
    keys = list(keys)
    indexed = index_series(rows.select(*keys, time_col), keys, time_col)
    df = indexed.join(series_length(indexed, keys), keys, "inner")
    m, start = fold_layout("_n", k)
    t = F.col(time_col)
    aggs = [F.first("_n").alias("_n"), F.min(t).alias("_first")]
    for f in range(1, k + 1):
        s = start(f)
        aggs += [
            F.max(F.when(F.col(IDX) == s - 1, t)).alias(f"_te{f}"),
            F.max(F.when(F.col(IDX) == s, t)).alias(f"_ss{f}"),
            F.max(F.when(F.col(IDX) == s + m - 1, t)).alias(f"_se{f}"),
        ]
    agg = df.groupBy(*keys).agg(*aggs)
    m2, start2 = fold_layout("_n", k)
    structs = [
        F.struct(
            F.lit(f).alias("fold"),
            F.col("_first").alias("train_start"),
            F.col(f"_te{f}").alias("train_end"),
            F.col(f"_ss{f}").alias("test_start"),
            F.col(f"_se{f}").alias("test_end"),
            start2(f).alias("n_train"),
            m2.alias("n_test"),
        )
        for f in range(1, k + 1)
    ]
    valid = (F.col("_n") > k) & (m2 > 0)
    out = agg.filter(valid).select(*keys, F.inline(F.array(*structs)))
    return out.withColumns({"n_train": F.col("n_train").cast("long"), "n_test": F.col("n_test").cast("long")})
