"""Column-level helpers (scalar expressions)."""

from tickloom.functions.columns import (
    CLASS_THRESHOLD,
    COST_BPS,
    EPS,
    LONG_THRESHOLD,
    PERIODS_PER_YEAR,
    SHORT_THRESHOLD,
    class_decision,
    cyclical,
    is_finite,
    money_text,
    nan_to_null,
    ntz_as_utc,
    percent_text,
    position_label,
    ratio,
    signal,
)

__all__ = [
    "CLASS_THRESHOLD",
    "COST_BPS",
    "EPS",
    "LONG_THRESHOLD",
    "PERIODS_PER_YEAR",
    "SHORT_THRESHOLD",
    "class_decision",
    "cyclical",
    "is_finite",
    "money_text",
    "nan_to_null",
    "ntz_as_utc",
    "percent_text",
    "position_label",
    "ratio",
    "signal",
]
