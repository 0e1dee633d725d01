"""Ordered-series machinery that never puts a whole series in one task.

A price series is ordered by time, and most of the work on it (lags, trailing
frames, running sums and products) looks like a window function partitioned by
the series key. A plain ``Window.partitionBy(symbol, interval)`` sends every
row of a series to one task, which breaks down when one series (a minute- or
tick-level pair) holds a large share of all rows. This module splits series
instead:

1. ``running_totals`` computes exact prefix sums in a given order with a
   two-level scan: totals per (series, bucket) are summed over earlier
   buckets on the small bucket table, and rows are summed within their bucket.
   ``index_series`` uses it to give every row its 0-based position ``_idx``.
2. ``with_halo`` cuts each series into chunks of ``chunk_rows`` consecutive
   rows and copies the last ``back`` rows of a chunk into the next one (and the
   first ``ahead`` rows into the previous one). Windows then run over
   ``chunk_window(keys)``, i.e. per (series, chunk), and see every neighbour
   they need. ``home_rows`` drops the copies afterwards.

Every step is an exchange on the series key plus a bucket or chunk number, so
a hot series spreads over as many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES_KEYS = ("symbol", "interval")

#: Rows per chunk. A chunk is one window partition, and each window of a task holds one
#: in memory; the longest halo (700 rows) still adds little to it.
CHUNK_ROWS = 50_000

#: Days per time bucket in the two-level row numbering.
BUCKET_DAYS = 1

IDX = "_idx"
CHUNK = "_chunk"
HOME = "_home"
BUCKET = "_bucket"


def day_bucket(time_col: str | Column, bucket_days: int = BUCKET_DAYS) -> Column:
    """Bucket number of a timestamp: whole days since 1970 divided by ``bucket_days``.

    Derived from the calendar date only, so it does not depend on the session
    time zone, and it never decreases as time goes on.
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.floor(F.unix_date(F.to_date(c)) / F.lit(bucket_days)).cast("long")


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    sums: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums of ``sums`` per series in ``order``.

    ``bucket`` must never decrease along ``order`` within a series; rows are
    numbered within (series, bucket) and offset by the totals of earlier
    buckets, which come from a window over the aggregated bucket table.
    """
    keys = list(keys)
    tmp = {name: f"_v_{name}" for name in sums}
    staged = df.withColumn(BUCKET, bucket).withColumns({tmp[n]: c for n, c in sums.items()})
    totals = staged.groupBy(*keys, BUCKET).agg(*[F.sum(tmp[n]).alias(tmp[n]) for n in sums])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(tmp[n]).over(before), F.lit(0)).alias(f"_off_{n}") for n in sums],
    )
    within = Window.partitionBy(*keys, BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = staged.withColumns({f"_loc_{n}": F.sum(tmp[n]).over(within) for n in sums})
    joined = local.join(offsets, [*keys, BUCKET], "inner")
    return joined.withColumns(
        {n: F.col(f"_off_{n}") + F.col(f"_loc_{n}") for n in sums}
    ).drop(BUCKET, *tmp.values(), *[f"_off_{n}" for n in sums], *[f"_loc_{n}" for n in sums])


def index_series(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "bar_time",
    bucket_days: int = BUCKET_DAYS,
    tie_breaker: Sequence[str] = (),
) -> DataFrame:
    """Add ``_idx``, the 0-based position of each row in its series by time."""
    order = [F.col(time_col), *[F.col(c) for c in tie_breaker]]
    out = running_totals(df, keys, order, day_bucket(time_col, bucket_days), {IDX: F.lit(1)})
    return out.withColumn(IDX, (F.col(IDX) - 1).cast("long"))


def with_halo(
    df: DataFrame,
    back: int,
    ahead: int = 0,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Assign rows to chunks of ``chunk_rows`` by ``_idx`` and add neighbour copies.

    A row is ``_home`` in chunk ``_idx div chunk_rows``. Chunk ``c`` also gets
    copies (``_home`` false) of the ``back`` rows before it and the ``ahead``
    rows after it. With the default chunk size almost every row has no copy;
    a halo longer than a chunk simply reaches over several chunks.
    """
    idx = F.col(IDX)
    size = F.lit(chunk_rows)
    own = F.floor(idx / size).cast("long")
    first = F.greatest(F.floor((idx - F.lit(ahead)) / size).cast("long"), F.lit(0).cast("long"))
    last = F.floor((idx + F.lit(back)) / size).cast("long")
    targets = F.when(first == last, F.array(own)).otherwise(F.sequence(first, last))
    return (
        df.withColumn("_own", own)
        .withColumn(CHUNK, F.explode(targets))
        .withColumn(HOME, F.col(CHUNK) == F.col("_own"))
        .drop("_own")
    )


def spread_chunks(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Deal chunks out to as many tasks as the session's shuffles have partitions.

    For rows that many settings or models multiply. They repeat the same bars and so compress
    very well; adaptive execution, which merges partitions by their compressed size, would
    give one task millions of them to sort.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys, CHUNK)


def chunk_window(keys: Sequence[str] = SERIES_KEYS):
    """Window over one (series, chunk), in series order."""
    return Window.partitionBy(*keys, CHUNK).orderBy(IDX)


def home_rows(df: DataFrame) -> DataFrame:
    """Keep each row once, in its own chunk, and drop the chunk helpers."""
    return df.filter(F.col(HOME)).drop(HOME)


def series_length(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, name: str = "_n") -> DataFrame:
    """Row count per series, as a small table to join back."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
