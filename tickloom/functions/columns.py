"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Division always goes through ``try_divide``: with ANSI mode
on, a plain division by zero fails the whole job, whereas the price rules
want NULL there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Small constant added to denominators of the indicator formulas.
EPS = 1e-10

#: Default signal thresholds and cost: long above 0.55, short below 0.45, 5 bps per change.
LONG_THRESHOLD = 0.55
SHORT_THRESHOLD = 0.45
COST_BPS = 5.0

#: Bars per year used to annualise, whatever the interval.
PERIODS_PER_YEAR = 252

#: Class threshold for turning a probability into a predicted class.
CLASS_THRESHOLD = 0.5

INF = float("inf")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit_or_col(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into NULL so that NULL rules apply."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def ratio(x: Column, y: Column) -> Column:
    """x / y, NULL when y is zero or either side is NULL."""
    return F.try_divide(x, y)


def is_finite(c: str | Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite.

    Spark orders NaN above every number, so ``abs(x) < inf`` is false for
    NaN and infinity alike, and NULL for NULL.
    """
    return F.coalesce(F.abs(col(c)) < F.lit(INF), F.lit(False))


def signal(p: str | Column, long=LONG_THRESHOLD, short=SHORT_THRESHOLD) -> Column:
    """Long / flat / short signal from an up-move probability.

    Both thresholds are strict; short wins when they overlap; a NULL score is
    flat. NaN must have been turned into NULL first (Spark compares NaN as
    larger than every number).
    """
    p = col(p)
    return (
        F.when(p < lit_or_col(short), F.lit(-1))
        .when(p > lit_or_col(long), F.lit(1))
        .otherwise(F.lit(0))
        .cast("int")
    )


def class_decision(p: str | Column, threshold=CLASS_THRESHOLD) -> Column:
    """Predicted class: 1 when p >= threshold (inclusive), NULL for a NULL p."""
    p = col(p)
    return F.when(p >= lit_or_col(threshold), F.lit(1)).when(p.isNotNull(), F.lit(0)).cast("int")


def cyclical(x: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period, a point on the unit circle."""
    angle = F.lit(2.0 * math.pi) * x / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def position_label(p: str | Column) -> Column:
    p = col(p)
    return F.when(p == 1, "Long").when(p == 0, "Flat").when(p == -1, "Short")


def money_text(x: str | Column) -> Column:
    """Price as text with a dollar sign, thousands commas and two decimals: $1,234.50."""
    x = col(x)
    return F.when(x < 0, F.concat(F.lit("-$"), F.format_number(-x, 2))).otherwise(
        F.concat(F.lit("$"), F.format_number(x, 2))
    )


def percent_text(x: str | Column) -> Column:
    """A fraction as a signed percentage with two decimals: +1.23%, -0.40%, +0.00%."""
    return F.format_string("%+.2f%%", col(x) * F.lit(100.0))


def ntz_as_utc(c: str | Column, session_time_zone: str) -> Column:
    """Read a zone-less timestamp as a UTC instant, whatever the session zone.

    Casting TIMESTAMP_NTZ to TIMESTAMP reads the wall clock in the session
    zone; ``from_utc_timestamp`` then moves that wall clock back onto UTC.
    """
    return F.from_utc_timestamp(col(c).cast("timestamp"), session_time_zone)
