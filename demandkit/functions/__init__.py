"""Column expressions: date parsing, calendar parts, flags and safe arithmetic."""

from demandkit.functions.columns import (
    joint_threshold_flag,
    nan_to_null,
    nan_to_null_all,
    smoothed_ratio,
    sum_optional,
    threshold_flag,
)
from demandkit.functions.dates import (
    ISO_DATE,
    calendar_parts,
    is_strict_date,
    month_end_flag,
    parse_date_lenient,
    parse_date_strict,
    quarter_one_hot,
    weekday_monday0,
    weekend_flag,
    utc_day,
    utc_day_start_micros,
    utc_hour_start_micros,
    utc_month,
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
)

__all__ = [
    "ISO_DATE",
    "calendar_parts",
    "is_strict_date",
    "joint_threshold_flag",
    "month_end_flag",
    "nan_to_null",
    "nan_to_null_all",
    "parse_date_lenient",
    "parse_date_strict",
    "quarter_one_hot",
    "smoothed_ratio",
    "sum_optional",
    "threshold_flag",
    "weekday_monday0",
    "weekend_flag",
    "utc_day",
    "utc_day_start_micros",
    "utc_hour_start_micros",
    "utc_month",
    "MICROS_PER_DAY",
    "MICROS_PER_HOUR",
]
