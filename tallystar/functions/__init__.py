"""Column expressions shared by the jobs: date text, money, keys and flags.

Every helper returns a built-in Spark ``Column`` so that it stays inside
whole-stage code generation; none of them is a Python UDF.
"""

from tallystar.functions.calendar import (
    day_name,
    day_name_short,
    is_weekend,
    iso_week_start,
    month_name,
    month_short,
)
from tallystar.functions.dates import (
    format_date_text,
    format_timestamp_text,
    parse_date_text,
    parse_datetime_text,
    trim_space,
)
from tallystar.functions.money import exact_mean, exact_sum, money
from tallystar.functions.keys import composite_key, line_amount, threshold_flag, with_default

__all__ = [
    "composite_key",
    "day_name",
    "day_name_short",
    "exact_mean",
    "exact_sum",
    "format_date_text",
    "format_timestamp_text",
    "is_weekend",
    "iso_week_start",
    "line_amount",
    "money",
    "month_name",
    "month_short",
    "parse_date_text",
    "parse_datetime_text",
    "threshold_flag",
    "trim_space",
    "with_default",
]
