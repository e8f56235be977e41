"""Column expressions of the study: dates, text and numbers, all built-in Spark functions."""

from ridership.functions.dates import (
    DAY_PATTERNS,
    WEEKDAY_LABELS,
    days_since_epoch,
    match_key,
    month_label,
    month_start,
    parse_day,
    week_of_year,
    weekday,
    weekday_label,
    weekday_label_of,
    year_cycle,
)
from ridership.functions.numeric import (
    nan_to_null,
    percent_change,
    squared_gap,
    strict_mean,
    strict_sum,
    sum_or_zero,
)
from ridership.functions.text import (
    batch_of,
    clean_area_name,
    clean_column_names,
    paste,
)

__all__ = [
    "DAY_PATTERNS",
    "WEEKDAY_LABELS",
    "batch_of",
    "clean_area_name",
    "clean_column_names",
    "days_since_epoch",
    "match_key",
    "month_label",
    "month_start",
    "nan_to_null",
    "parse_day",
    "paste",
    "percent_change",
    "squared_gap",
    "strict_mean",
    "strict_sum",
    "sum_or_zero",
    "week_of_year",
    "weekday",
    "weekday_label",
    "weekday_label_of",
    "year_cycle",
]
