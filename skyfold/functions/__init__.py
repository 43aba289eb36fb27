"""Column expressions shared by the operators and reports."""

from skyfold.functions.numeric import digits_exceed, rounded_ratio
from skyfold.functions.time import (
    calendar_attributes,
    day_of_week,
    minute_key,
    ts_literal,
    weekend_flag,
)

__all__ = [
    "calendar_attributes",
    "day_of_week",
    "digits_exceed",
    "minute_key",
    "rounded_ratio",
    "ts_literal",
    "weekend_flag",
]
