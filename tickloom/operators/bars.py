"""Cleaning the landed bar feed into trusted bars, and checks around it.

The feed holds one row per landing: batches land twice (exact copies), bars
are restated later with a larger ``seq`` (sometimes without a close), values
go missing and rows arrive late. ``clean_bars`` keeps, per series and bar
time, the valid landing with the largest ``seq``. It is a plain hash aggregation
(``max_by``) on (symbol, interval, bar_time), so copies and restatements
collapse in the map-side partial aggregate before any shuffle, and a hot
series spreads over tasks by bar time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import nan_to_null, ntz_as_utc
from tickloom.operators.series import SERIES_KEYS
from tickloom.sources.tables import BAR_COLUMNS

BAR_KEY = (*SERIES_KEYS, "bar_time")

#: Start of analysis for an asset with no start date of its own.
DEFAULT_START = dt.date(2017, 1, 1)

#: A landing more than this many days after its bar counts as late.
LATE_DAYS = 7


def normalise_feed(feed: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every price and volume column."""
    return feed.withColumns({c: nan_to_null(c) for c in BAR_COLUMNS})


def clean_bars(feed: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One trusted bar per (symbol, interval, bar_time).

    Rows with a missing close or volume are dropped first, so an invalid later
    restatement never displaces a valid earlier one; then the largest ``seq``
    wins. Exact copies share a ``seq`` and are equal, so any one of them does.
    ``carry`` names extra feed columns to keep (such as ``landed_at``).
    """
    valid = normalise_feed(feed).filter(F.col("close").isNotNull() & F.col("volume").isNotNull())
    # One max_by per column keeps every aggregation buffer fixed-width, so the
    # plan is a hash aggregate (no sort of the feed); rows tied on seq are copies,
    # so the columns always come from the same landing.
    return valid.groupBy(*BAR_KEY).agg(
        *[F.max_by(c, "seq").alias(c) for c in BAR_COLUMNS], F.max("seq").alias("seq"),
        *[F.max_by(c, "seq").alias(c) for c in carry],
    ).select(*BAR_KEY, *BAR_COLUMNS, "seq", *carry)


def feature_input(bars: DataFrame) -> DataFrame:
    """Bars usable for indicators: high and low present as well."""
    return bars.filter(F.col("high").isNotNull() & F.col("low").isNotNull())


def distinct_landings(feed: DataFrame) -> DataFrame:
    """One row per distinct landing (rows equal in seq are copies) with its copy count."""
    norm = normalise_feed(feed)
    cols = [c for c in norm.columns if c not in (*BAR_KEY, "seq")]
    return norm.groupBy(*BAR_KEY, "seq").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols]
    )


def ingest_rejects(feed: DataFrame) -> DataFrame:
    """Every landing the cleaning step discards, with the reason.

    Reasons, in order: ``missing_close``, ``missing_volume``, ``superseded``
    (a valid landing of the same bar has a larger seq), and ``repeat`` for the
    extra copies of the landing that was kept.
    """
    rows = distinct_landings(feed)
    valid = F.col("close").isNotNull() & F.col("volume").isNotNull()
    per_bar = Window.partitionBy(*BAR_KEY)
    rows = rows.withColumn("_best", F.max(F.when(valid, F.col("seq"))).over(per_bar))
    reason = (
        F.when(F.col("close").isNull(), "missing_close")
        .when(F.col("volume").isNull(), "missing_volume")
        .when(F.col("seq") < F.col("_best"), "superseded")
        .otherwise("repeat")
    )
    copies = F.when(reason == "repeat", F.col("copies") - 1).otherwise(F.col("copies"))
    out = rows.select(*BAR_KEY, "seq", reason.alias("reason"), copies.cast("long").alias("copies"))
    return out.filter(F.col("copies") > 0)


def feed_quality(feed: DataFrame, session_time_zone: str = "UTC", late_days: int = LATE_DAYS) -> DataFrame:
    """Per series: repeats, restatements, missing values, broken ranges, late rows."""
    landings = distinct_landings(feed)
    late_us = F.lit(late_days * 86_400_000_000)
    flags = landings.select(
        *BAR_KEY,
        "copies",
        F.col("close").isNull().cast("long").alias("mc"),
        F.col("volume").isNull().cast("long").alias("mv"),
        F.col("open").isNull().cast("long").alias("mo"),
        (F.col("high") < F.col("low")).cast("long").alias("hl"),
        (
            F.unix_micros(F.col("landed_at")) - F.unix_micros(ntz_as_utc("bar_time", session_time_zone))
            > late_us
        ).cast("long").alias("late"),
    )
    per_bar = flags.groupBy(*BAR_KEY).agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        *[F.sum(F.coalesce(F.col(f), F.lit(0)) * F.col("copies")).alias(f) for f in ("mc", "mv", "mo", "hl", "late")],
    )
    return per_bar.groupBy(*SERIES_KEYS).agg(
        F.sum("rows").cast("long").alias("n_rows"),
        (F.sum("rows") - F.sum("distinct_rows")).cast("long").alias("n_repeats"),
        F.count_if(F.col("distinct_rows") > 1).cast("long").alias("n_restated"),
        F.sum("mc").cast("long").alias("n_missing_close"),
        F.sum("mv").cast("long").alias("n_missing_volume"),
        F.sum("mo").cast("long").alias("n_missing_open"),
        F.sum("hl").cast("long").alias("n_high_below_low"),
        F.sum("late").cast("long").alias("n_late"),
        F.min("bar_time").alias("first_bar"),
        F.max("bar_time").alias("last_bar"),
    )


def latest_bar(bars_with_landing: DataFrame) -> DataFrame:
    """The freshest bar of each series and when its landing arrived.

    Expects ``clean_bars(feed, carry=("landed_at",))``. A partial aggregate
    per series, so a hot series costs one row per map task.
    """
    best = bars_with_landing.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("bar_time", "close", "volume", "landed_at"), F.col("bar_time")).alias("_b")
    )
    return best.select(*SERIES_KEYS, "_b.bar_time", "_b.close", "_b.volume", "_b.landed_at")


def start_dates(assets: DataFrame) -> DataFrame:
    return assets.select("symbol", F.col("start_date").alias("_asset_start"))


def bars_from_start(bars: DataFrame, assets: DataFrame, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """Keep bars on or after the asset's start date (default when unknown).

    The asset table grows with the number of symbols, so this is a plain join;
    adaptive execution turns it into a broadcast when the table is small.
    """
    start = F.coalesce(F.col("_asset_start"), F.lit(default_start))
    joined = bars.join(start_dates(assets), "symbol", "left")
    return joined.filter(F.col("bar_time") >= F.to_timestamp_ntz(start)).drop("_asset_start")


def asset_coverage(feed: DataFrame, bars: DataFrame, assets: DataFrame, default_start: dt.date = DEFAULT_START) -> DataFrame:
    """Reconcile the asset list with the series in the feed."""
    series = feed.select(*SERIES_KEYS).distinct()
    spans = bars.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_bars"), F.min("bar_time").alias("first_bar"), F.max("bar_time").alias("last_bar")
    )
    with_span = series.join(spans, list(SERIES_KEYS), "left")
    listed = assets.select("symbol", F.col("start_date").alias("_asset_start"), F.lit(True).alias("_listed"))
    both = with_span.join(listed, "symbol", "full_outer")
    return both.select(
        "symbol",
        "interval",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("has_asset"),
        F.coalesce(F.col("n_bars"), F.lit(0)).cast("long").alias("n_bars"),
        "first_bar",
        "last_bar",
        F.coalesce(F.col("_asset_start"), F.lit(default_start)).alias("start_used"),
    )
