"""Exponential moving average as native window expressions.

Spark has no recursive window function. For ``e[0] = x[0]``,
``e[t] = q e[t-1] + a x[t]`` with ``a = 2/(span+1)`` and ``q = 1 - a``, the
value is a weighted running sum, ``e[t] = sum_i u_i q^(t-i)`` with ``u_0 = x_0``
and ``u_i = a x_i``. Summing ``u_i q^-i`` directly overflows on long series, so
rows are grouped in blocks of ``L`` rows (aligned on the series position):

* ``local = q^j * running_sum(u q^-j)`` within the block, ``j`` the offset in
  the block;
* ``e = local + q^(j+1) * carry``, where ``carry`` is ``local`` on the last row
  of the previous block.

``L = ceil(40 / -ln q)`` makes the weight of everything older than one block
at most ``e^-40``, far below double precision, while ``q^-j`` stays below
``e^40``. The same bound sets how many earlier rows a chunk needs in its halo
(see ``warmup_rows``): a chunk window that starts mid-series begins with
``u = a x`` and is exact to ``e^-40`` after ``L`` rows.

Blocks are numbered along the series, so rows in order of block and position are in
series order. Windows over ``block_window`` ask for that order; with the sums
within blocks they then share one sort of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.operators.series import CHUNK, IDX

BLOCK = "_blk"


def block_rows(span: float) -> int:
    """Block length for a span: rows after which old weight is below e^-40."""
    a = 2.0 / (span + 1.0)
    q = 1.0 - a
    if q <= 0.0:
        return 1
    return max(1, math.ceil(40.0 / -math.log(q)))


def warmup_rows(*spans: float) -> int:
    """Earlier rows a window must see so that chained averages are exact."""
    return sum(block_rows(s) for s in spans)


def shared_block_rows(*spans: float) -> int:
    """One block length that suits every span: long enough for the slowest.

    ``q^-j`` then reaches at most ``e^(40 * ln q_fast / ln q_slow)``, which stays
    far inside double range for spans within a factor of ten of each other.
    """
    return max(block_rows(s) for s in spans)


def with_blocks(df: DataFrame, length: int) -> DataFrame:
    """Add ``_blk``, the number of the row's block of ``length`` rows; needs ``_idx``."""
    return df.withColumn(BLOCK, F.floor(F.col(IDX) / F.lit(length)).cast("long"))


def block_window(keys: Sequence[str]):
    """Window over one (series, chunk), in series order, on rows that have a block."""
    return Window.partitionBy(*keys, CHUNK).orderBy(BLOCK, IDX)


def add_emas(df: DataFrame, specs: dict[str, tuple[str | Column, float]], keys: Sequence[str], length: int) -> DataFrame:
    """Add one exponential average per ``specs`` entry ``out: (src, span)``.

    All averages share one block length, so their block sums run in a single
    window pass and their carries in a second one. Needs ``_idx``, ``_chunk`` and
    ``_blk`` columns, as made by ``index_series``, ``with_halo`` and ``with_blocks``
    with the same ``length``, which must suit every span (see ``shared_block_rows``);
    sources must not be NULL.
    """
    keys = list(keys)
    j = (F.col(IDX) % F.lit(length)).cast("double")
    in_block = Window.partitionBy(*keys, CHUNK, BLOCK).orderBy(IDX).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = {}
    for out, (src, span) in specs.items():
        x = F.col(src) if isinstance(src, str) else src
        q = 1.0 - 2.0 / (span + 1.0)
        u = F.when(F.col(IDX) == 0, x).otherwise(F.lit(1.0 - q) * x)
        local[f"_{out}_loc"] = F.pow(F.lit(q), F.col("_j")) * F.sum(u * F.pow(F.lit(q), -F.col("_j"))).over(in_block)
    staged = df.withColumn("_j", j).withColumns(local)
    earlier = block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    block_end = F.col("_j") == F.lit(float(length - 1))
    final = {}
    for out, (_, span) in specs.items():
        q = 1.0 - 2.0 / (span + 1.0)
        loc = F.col(f"_{out}_loc")
        carry = F.last(F.when(block_end, loc), ignorenulls=True).over(earlier)
        final[out] = loc + F.pow(F.lit(q), F.col("_j") + 1.0) * F.coalesce(carry, F.lit(0.0))
    return staged.withColumns(final).drop("_j", *local.keys())
