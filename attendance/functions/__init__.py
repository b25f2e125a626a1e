"""Column expressions used across the library (``Column -> Column``)."""

from attendance.functions.dates import (
    afternoon_flag,
    clock_gap,
    clock_text,
    combine_date_time,
    date_parts,
    day_gap,
    parse_clock_seconds,
    parse_date,
    parse_datetime,
    target_date,
    target_date_of,
    window_start,
    window_start_of,
    weekday_name,
)
from attendance.functions.text import (
    classify_by_keywords,
    classify_same_day,
    count_phones,
    full_name,
    label_flag,
    sentinel_to_null,
    to_numeric,
)
from attendance.functions.masking import mask_national_id

__all__ = [
    "afternoon_flag",
    "classify_by_keywords",
    "classify_same_day",
    "clock_gap",
    "clock_text",
    "combine_date_time",
    "count_phones",
    "date_parts",
    "day_gap",
    "full_name",
    "label_flag",
    "mask_national_id",
    "parse_clock_seconds",
    "parse_date",
    "parse_datetime",
    "sentinel_to_null",
    "target_date",
    "target_date_of",
    "to_numeric",
    "weekday_name",
    "window_start",
    "window_start_of",
]
