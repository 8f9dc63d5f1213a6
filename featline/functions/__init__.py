"""Column-level helpers: value parsing, wall-clock time arithmetic, entity keys."""

from featline.functions.values import (
    numeric_value,
    is_numeric_text,
    strict_timestamp,
    canonical_entity,
)
from featline.functions.timeutil import (
    minus_months,
    minus_days,
    month_start,
    day_start,
    epoch_days,
    days_between,
)

__all__ = [
    "numeric_value",
    "is_numeric_text",
    "strict_timestamp",
    "canonical_entity",
    "minus_months",
    "minus_days",
    "month_start",
    "day_start",
    "epoch_days",
    "days_between",
]
