"""Technical features and the next-bar direction label for every series.

The indicators are trailing row frames (returns, volatilities, moving averages,
RSI, Bollinger bands, z-scores), exponential recurrences (EMA, MACD, ATR) and
one running sum (on-balance volume). All of them are computed in one pass over
chunked series windows (see ``tickloom.operators.series``): each chunk carries
enough earlier rows for every trailing frame and for the exponential averages
to have converged, so the result does not depend on where chunks are cut.

Frames count rows, not days. A trailing statistic is NULL until its frame
holds ``n`` non-NULL values; standard deviations are the sample ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import EPS, cyclical, is_finite, ratio
from tickloom.operators.ema import BLOCK, add_emas, block_window, shared_block_rows, warmup_rows, with_blocks
from tickloom.operators.series import (
    CHUNK_ROWS,
    IDX,
    SERIES_KEYS,
    chunk_window,
    home_rows,
    index_series,
    with_halo,
)

#: The 27 model features, in model input order.
FEATURES = (
    "ret_1", "ret_5", "ret_10", "vol_10", "vol_20", "sma_10", "sma_20", "ema_12", "ema_26",
    "sma_ratio_10_20", "roc_10", "price_vs_sma20", "rsi_14", "macd", "macd_sig", "macd_hist",
    "bb_width", "bb_pct_b", "atr_14", "true_range", "daily_range_pct", "volume_zscore",
    "obv_zscore", "dow_sin", "dow_cos", "mth_sin", "mth_cos",
)

BAR_FIELDS = ("open", "high", "low", "close", "adj_close", "volume")

#: Spans of the exponential averages.
EMA_FAST, EMA_SLOW, MACD_SIGNAL, ATR_SPAN = 12, 26, 9, 14

#: The exponential averages that a later run can go on from.
AVERAGES = ("ema_12", "ema_26", "atr", "macd_sig")

#: Longest trailing frame (20 returns need 21 closes) plus one row of slack.
TRAILING_ROWS = 22

#: Earlier rows each chunk needs: trailing frames, or the MACD signal chained
#: on the slow average, whichever is longer.
HALO_ROWS = max(TRAILING_ROWS, warmup_rows(EMA_SLOW, MACD_SIGNAL) + 2, warmup_rows(ATR_SPAN) + 2)

#: Block length of all exponential averages, the chained one included.
BLOCK_ROWS = shared_block_rows(EMA_FAST, EMA_SLOW, MACD_SIGNAL, ATR_SPAN)


def _frame(keys: Sequence[str], n: int):
    return block_window(keys).rowsBetween(-(n - 1), 0)


def _full(x: Column, keys: Sequence[str], n: int, agg) -> Column:
    """``agg(x)`` over the last ``n`` rows, NULL unless all ``n`` are present."""
    w = _frame(keys, n)
    return F.when(F.count(x).over(w) == n, agg(x).over(w))


def _zscore(x: Column, keys: Sequence[str], n: int = 20) -> Column:
    return ratio(x - _full(x, keys, n, F.avg), _full(x, keys, n, F.stddev_samp) + F.lit(EPS))


def direction(close: Column, later: Column) -> Column:
    """1 if the later close is above this one, else 0; a rise from zero is 1."""
    return (
        F.when(later.isNull(), F.lit(0))
        .when(close == 0, (later > 0).cast("int"))
        .otherwise((ratio(later, close) - 1 > 0).cast("int"))
        .cast("int")
    )


def calendar_columns(time_col: str) -> dict[str, Column]:
    """Weekday and month of a bar as points on the unit circle."""
    dow_sin, dow_cos = cyclical(F.weekday(F.col(time_col)).cast("double"), 7)
    mth_sin, mth_cos = cyclical(F.month(F.col(time_col)).cast("double"), 12)
    return {"dow_sin": dow_sin, "dow_cos": dow_cos, "mth_sin": mth_sin, "mth_cos": mth_cos}


def place_in_range() -> Column:
    """Where the close sits between the bar's low (0) and high (1)."""
    close, high, low = F.col("close"), F.col("high"), F.col("low")
    return ratio(close - low, high - low + F.lit(EPS))


def indicator_frame(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    chunk_rows: int = CHUNK_ROWS,
    with_target: bool = True,
    resumed: bool = False,
) -> DataFrame:
    """Every bar of ``bars`` with all 27 features (and ``target``), warm-up rows included.

    ``bars`` must have ``close``, ``high``, ``low`` and ``volume`` present.
    The result keeps ``_idx``, the position of the row in its series.

    With ``resumed``, a series may begin with its last bars of an earlier run. On
    these the columns ``last_`` + each of ``AVERAGES`` hold the averages that run ended
    with; on new bars they are NULL. An average of equal values is that value, so
    the new bars go on from it. The result then also has ``atr``, not yet divided by the close.
    """
    def resume(name: str, source: Column) -> Column:
        return F.coalesce(F.col(f"last_{name}"), source) if resumed else source

    keys = list(keys)
    w = block_window(keys)
    chunks = with_halo(index_series(bars, keys, time_col), back=HALO_ROWS, ahead=1 if with_target else 0, chunk_rows=chunk_rows)
    df = with_blocks(chunks, BLOCK_ROWS)
    close, high, low, volume = (F.col(c) for c in ("close", "high", "low", "volume"))
    prev = F.lag(close, 1).over(w)
    df = df.withColumns(
        {
            "_prev": prev,
            "_d": close - prev,
            "ret_1": ratio(close, prev) - 1,
            "ret_5": ratio(close, F.lag(close, 5).over(w)) - 1,
            "ret_10": ratio(close, F.lag(close, 10).over(w)) - 1,
            "sma_10": _full(close, keys, 10, F.avg),
            "sma_20": _full(close, keys, 20, F.avg),
            "_sd_20": _full(close, keys, 20, F.stddev_samp),
            "_tr": F.greatest(high - low, F.abs(high - prev), F.abs(low - prev)),
            "volume_zscore": _zscore(volume, keys),
            "_obv": F.sum(F.coalesce(F.signum(close - prev), F.lit(0.0)) * volume).over(
                w.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    d = F.col("_d")
    gain = F.when(d.isNotNull(), F.greatest(d, F.lit(0.0)))
    loss = F.when(d.isNotNull(), F.greatest(-d, F.lit(0.0)))
    df = df.withColumns(
        {
            "vol_10": _full(F.col("ret_1"), keys, 10, F.stddev_samp),
            "vol_20": _full(F.col("ret_1"), keys, 20, F.stddev_samp),
            "_up": _full(gain, keys, 14, F.avg),
            "_down": _full(loss, keys, 14, F.avg),
            "obv_zscore": _zscore(F.col("_obv"), keys),
            **({"_next": F.lead(close, 1).over(w)} if with_target else {}),
        }
    )
    if with_target:
        df = df.withColumn("target", direction(close, F.col("_next"))).drop("_next")
    df = add_emas(df, {
        "ema_12": (resume("ema_12", close), EMA_FAST),
        "ema_26": (resume("ema_26", close), EMA_SLOW),
        "atr": (resume("atr", F.col("_tr")), ATR_SPAN),
    }, keys, BLOCK_ROWS)
    df = df.withColumn("macd", F.col("ema_12") - F.col("ema_26"))
    df = add_emas(df, {"macd_sig": (resume("macd_sig", F.col("macd")), MACD_SIGNAL)}, keys, BLOCK_ROWS)
    sma20, sd20 = F.col("sma_20"), F.col("_sd_20")
    upper, lower = sma20 + 2 * sd20, sma20 - 2 * sd20
    df = df.withColumns(
        {
            "sma_ratio_10_20": ratio(F.col("sma_10"), sma20 + F.lit(EPS)),
            "roc_10": F.col("ret_10"),
            "price_vs_sma20": ratio(close - sma20, sma20 + F.lit(EPS)),
            "rsi_14": 100 - ratio(F.lit(100.0), 1 + ratio(F.col("_up"), F.col("_down") + F.lit(EPS))),
            "macd_hist": F.col("macd") - F.col("macd_sig"),
            "bb_width": ratio(upper - lower, sma20 + F.lit(EPS)),
            "bb_pct_b": ratio(close - lower, upper - lower + F.lit(EPS)),
            "atr_14": ratio(F.col("atr"), close + F.lit(EPS)),
            "true_range": ratio(high - low, F.col("_prev") + F.lit(EPS)),
            "daily_range_pct": place_in_range(),
            **calendar_columns(time_col),
        }
    )
    df = home_rows(df).drop("_chunk", BLOCK, "_prev", "_d", "_sd_20", "_tr", "_obv", "_up", "_down")
    return df if resumed else df.drop("atr")


def finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL, NaN or infinite value in any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & is_finite(c)
    return df.filter(cond)


def feature_table(
    bars: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    chunk_rows: int = CHUNK_ROWS,
    with_target: bool = True,
    keep_index: bool = False,
) -> DataFrame:
    """The model feature table: bars, 27 features and ``target``.

    Warm-up rows and rows with any missing or non-finite value (``open`` and
    ``adj_close`` included) are dropped after the windows, so windows close up
    over nothing and recurrences start at the first usable bar. The last bar of
    a series keeps ``target`` 0.
    """
    frame = indicator_frame(bars, keys, time_col, chunk_rows, with_target)
    value_cols = [*BAR_FIELDS, *FEATURES]
    out_cols = [*keys, time_col, *value_cols, *(["target"] if with_target else [])]
    kept = finite_rows(frame, value_cols)
    return kept.select(*out_cols, *([IDX] if keep_index else []))


def compact(features: DataFrame) -> DataFrame:
    """Narrow every double column to single precision (NULL stays NULL)."""
    return features.select(
        *[F.col(f.name).cast("float").alias(f.name) if f.dataType.typeName() == "double" else F.col(f.name) for f in features.schema.fields]
    )


def horizon_labels(
    features: DataFrame,
    horizons: Sequence[int] = (5, 10),
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    chunk_rows: int = CHUNK_ROWS,
    with_times: bool = False,
) -> DataFrame:
    """Direction labels ``h`` rows ahead in the feature table, NULL past the end.

    ``with_times`` adds ``time_{h}``, the time of the row that a label reads.
    """
    keys = list(keys)
    w = chunk_window(keys)
    df = with_halo(index_series(features.select(*keys, time_col, "close"), keys, time_col), 0, max(horizons), chunk_rows)
    close = F.col("close")
    cols = {}
    for h in horizons:
        later = F.lead(close, h).over(w)
        cols[f"target_{h}"] = F.when(later.isNotNull(), direction(close, later)).cast("int")
        if with_times:
            cols[f"time_{h}"] = F.lead(time_col, h).over(w)
    return home_rows(df.withColumns(cols)).select(*keys, time_col, *cols.keys())
