"""Backtest ledgers and strategy metrics.

A ledger turns scored bars into positions, costs and equity curves: the
signal of a bar is held over the next bar, a change of position pays a flat
cost, and equity is the running product of ``1 + position * ret - cost``.
Everything is a lag, a frame or a running product over the series, computed
per (series, chunk) with the running products carried across chunks, so a
long series spreads over many tasks.

Metrics are one grouped aggregate over the ledger (map-side partial
aggregation, then a tiny final merge per series).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import (
    COST_BPS,
    LONG_THRESHOLD,
    PERIODS_PER_YEAR,
    SHORT_THRESHOLD,
    lit_or_col,
    ratio,
    signal,
)
from tickloom.operators.series import (
    CHUNK,
    CHUNK_ROWS,
    HOME,
    IDX,
    SERIES_KEYS,
    chunk_window,
    index_series,
    spread_chunks,
    with_halo,
)

METRIC_COLUMNS = (
    "cagr_strategy", "cagr_buyhold", "sharpe", "max_drawdown", "calmar", "win_rate", "profit_factor",
)


def ledger(
    scored: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    long=LONG_THRESHOLD,
    short=SHORT_THRESHOLD,
    cost=COST_BPS / 10_000.0,
    size: Column | None = None,
    proportional_cost: bool = False,
    chunk_rows: int = CHUNK_ROWS,
    numbered: bool = False,
    live: bool = False,
    spread: bool = True,
) -> DataFrame:
    """Backtest ledger per key in time order.

    ``scored`` holds ``keys``, ``time_col``, ``close`` and ``proba``. The
    signal is -1 below ``short``, +1 above ``long``, else 0 (``size``, a column
    expression over the same row, replaces it for sized positions). ``ret`` is
    0 on the first row; ``position`` is the previous row's signal (0 first).
    ``cost`` (a number or column) is charged where the position changes, or
    times the absolute change with ``proportional_cost``. Thresholds and cost
    may be columns, for grids. With ``numbered``, ``scored`` already has ``_idx``,
    counted from 0 per key: rows that several settings or models share are then
    put in order once, before they are multiplied, and then spread over all tasks (not without
    ``spread``, for numbered rows that nothing has multiplied). With
    ``live``, a row's signal was known before its bar began and is held over that bar, not the next.

    Adds ``ret, position, cost, strat_cum, bh_cum`` plus ``_idx``,
    ``_prev_cum`` (equity on the previous row) and the drawdowns
    ``dd_strategy, dd_buyhold``.
    """
    keys = list(keys)
    w = chunk_window(keys)
    staged = scored.withColumn("_size", size if size is not None else signal("proba", long, short).cast("double"))
    df = with_halo(staged if numbered else index_series(staged, keys, time_col), back=2, ahead=0, chunk_rows=chunk_rows)
    if numbered and spread:
        df = spread_chunks(df, keys)
    first = F.col(IDX) == 0
    df = df.withColumns(
        {
            "ret": F.when(first, F.lit(0.0)).otherwise(ratio(F.col("close"), F.lag("close", 1).over(w)) - 1),
            "position": F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.col("_size") if live else F.lag("_size", 1).over(w), F.lit(0.0))),
        }
    )
    prev_pos = F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.lag("position", 1).over(w), F.lit(0.0)))
    c = lit_or_col(cost)
    if proportional_cost:
        cost_col = c * F.abs(F.col("position") - prev_pos)
    else:
        cost_col = F.when(F.col("position") != prev_pos, c).otherwise(F.lit(0.0))
    df = df.withColumn("cost", cost_col.cast("double"))
    df = df.withColumns(
        {
            "_fs": 1 + F.col("position") * F.col("ret") - F.col("cost"),
            "_fb": 1 + F.col("ret"),
        }
    )
    df = with_equity(df, keys).withColumn("position", F.col("position").cast("double" if size is not None else "int"))
    return df.drop("_size")


def void_after_zero_close(rows: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Ledger whose equity is NULL from the first row without a return on, as after a close of zero."""
    keys = list(keys)
    ends = rows.where(F.col("ret").isNull()).groupBy(*keys).agg(F.min(IDX).alias("_void"))
    sound = F.col("_void").isNull() | (F.col(IDX) < F.col("_void"))
    equity = ("strat_cum", "bh_cum", "_prev_cum", "dd_strategy", "dd_buyhold")
    return rows.join(ends, keys, "left").withColumns({c: F.when(sound, F.col(c)) for c in equity}).drop("_void")


def with_equity(chunked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Running products of the growth factors ``_fs`` (strategy) and ``_fb`` (holding), with drawdowns.

    ``chunked`` comes from ``with_halo``. Products run within chunks, and what
    earlier chunks came to is carried in, so a long series needs no single task.
    """
    keys = list(keys)
    w = chunk_window(keys)
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    df = chunked.withColumns(
        {
            "_ls": F.product(F.when(F.col(HOME), F.col("_fs")).otherwise(F.lit(1.0))).over(run),
            "_lb": F.product(F.when(F.col(HOME), F.col("_fb")).otherwise(F.lit(1.0))).over(run),
        }
    ).filter(F.col(HOME)).drop(HOME)
    df = df.join(_equity_carry(df, keys), [*keys, CHUNK], "left").withColumns(
        {
            "strat_cum": F.col("_cs") * F.col("_ls"),
            "bh_cum": F.col("_cb") * F.col("_lb"),
        }
    )
    df = df.withColumns(
        {
            "_prev_cum": F.coalesce(F.lag("strat_cum", 1).over(w), F.when(F.col(CHUNK) > 0, F.col("_cs"))),
            "dd_strategy": F.col("strat_cum") / F.greatest(F.max("strat_cum").over(run), F.col("_ps")) - 1,
            "dd_buyhold": F.col("bh_cum") / F.greatest(F.max("bh_cum").over(run), F.col("_pb")) - 1,
        }
    )
    return df.drop(CHUNK, "_fs", "_fb", "_ls", "_lb", "_cs", "_cb", "_ps", "_pb")


def _equity_carry(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per (key, chunk): equity before the chunk and the peak equity of earlier chunks.

    Works on the small per-chunk table. Equity in chunk ``c`` is the product
    of all earlier chunk growth factors times the chunk-local running product,
    so the chunk's peak is that carry times the local maximum (or minimum,
    when the carried equity is negative).
    """
    keys = list(keys)
    per_chunk = df.groupBy(*keys, CHUNK).agg(
        F.product("_fs").alias("_ts"), F.product("_fb").alias("_tb"),
        F.max("_ls").alias("_hs"), F.min("_ls").alias("_os"),
        F.max("_lb").alias("_hb"), F.min("_lb").alias("_ob"),
    )
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumns(
        {
            "_cs": F.coalesce(F.product("_ts").over(before), F.lit(1.0)),
            "_cb": F.coalesce(F.product("_tb").over(before), F.lit(1.0)),
        }
    )
    peaks = carried.withColumns(
        {
            "_ks": F.when(F.col("_cs") >= 0, F.col("_cs") * F.col("_hs")).otherwise(F.col("_cs") * F.col("_os")),
            "_kb": F.when(F.col("_cb") >= 0, F.col("_cb") * F.col("_hb")).otherwise(F.col("_cb") * F.col("_ob")),
        }
    )
    return peaks.select(
        *keys, CHUNK, "_cs", "_cb",
        F.max("_ks").over(before).alias("_ps"), F.max("_kb").over(before).alias("_pb"),
    )


def metrics(
    led: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    periods=PERIODS_PER_YEAR,
) -> DataFrame:
    """Growth, risk and trade-quality metrics of each ledger.

    ``years = max(n / periods, 1e-6)``; CAGR is ``last^(1/years) - 1`` (NULL
    for negative equity); Sharpe is ``sqrt(periods) * mean / sd`` of the n-1
    equity changes (0 when sd < 1e-12, NULL with fewer than two); drawdown is
    the minimum of equity over its running peak minus one; Calmar is CAGR over
    the absolute drawdown (0 below 1e-6); win rate and profit factor use
    ``position * ret`` before costs (profit factor is infinite without losses).
    ``periods`` may be a column of ``led``, or a table that has it as ``periods`` beside some of
    ``keys``, once per key: rows of the ledger then need not carry it.
    """
    keys = list(keys)
    g = F.col("position") * F.col("ret")
    change = ratio(F.col("strat_cum"), F.col("_prev_cum")) - 1
    carried = []
    if not isinstance(periods, DataFrame):
        carried = [F.first(periods).alias("_per") if isinstance(periods, Column) else F.lit(float(periods)).alias("_per")]
    agg = led.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("strat_cum", IDX).alias("_last_s"),
        F.max_by("bh_cum", IDX).alias("_last_b"),
        F.avg(change).alias("_mean"),
        F.stddev_samp(change).alias("_sd"),
        F.count(change).alias("_nc"),
        F.min("dd_strategy").alias("max_drawdown"),
        F.count_if(F.col("position") != 0).alias("_in"),
        F.count_if((F.col("position") != 0) & (g > 0)).alias("_wins"),
        F.coalesce(F.sum(F.when(g > 0, g)), F.lit(0.0)).alias("_gain"),
        F.coalesce(F.sum(F.when(g < 0, g)), F.lit(0.0)).alias("_loss"),
        *carried,
    )
    if isinstance(periods, DataFrame):
        agg = agg.join(periods.withColumnRenamed("periods", "_per"), [c for c in periods.columns if c in keys], "left")
    years = F.greatest(F.col("_n") / F.col("_per"), F.lit(1e-6))

    def cagr(last: str) -> Column:
        return F.when(F.col(last) >= 0, F.pow(F.col(last), 1.0 / years) - 1)

    mdd = F.col("max_drawdown")
    return agg.select(
        *keys,
        cagr("_last_s").alias("cagr_strategy"),
        cagr("_last_b").alias("cagr_buyhold"),
        F.when(F.col("_nc") < 2, F.lit(None).cast("double"))
        .when(F.col("_sd") < 1e-12, F.lit(0.0))
        .otherwise(F.sqrt(F.col("_per")) * F.col("_mean") / F.col("_sd"))
        .alias("sharpe"),
        mdd,
        F.when(F.abs(mdd) < 1e-6, F.lit(0.0)).otherwise(ratio(cagr("_last_s"), F.abs(mdd))).alias("calmar"),
        F.when(F.col("_in") == 0, F.lit(0.0)).otherwise(F.col("_wins") / F.col("_in")).alias("win_rate"),
        F.when(F.abs(F.col("_loss")) < 1e-12, F.lit(float("inf")))
        .otherwise(F.col("_gain") / F.abs(F.col("_loss")))
        .alias("profit_factor"),
    )


def position_counts(led: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Bars held long, flat and short per key: always three rows."""
    keys = list(keys)
    agg = led.groupBy(*keys).agg(
        *[F.count_if(F.col("position") == v).alias(n) for n, v in (("_l", 1), ("_f", 0), ("_s", -1))]
    )
    rows = F.array(
        *[F.struct(F.lit(label).alias("label"), F.col(c).cast("long").alias("bars")) for label, c in (("Long", "_l"), ("Flat", "_f"), ("Short", "_s"))]
    )
    return agg.select(*keys, F.inline(rows))


def last_rows(led: DataFrame, n: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """The last ``n`` ledger rows per key, found by position rather than a sort of the series."""
    keys = list(keys)
    ends = led.groupBy(*keys).agg(F.max(IDX).alias("_end"))
    return led.join(ends, keys, "inner").filter(F.col(IDX) > F.col("_end") - n).drop("_end")
