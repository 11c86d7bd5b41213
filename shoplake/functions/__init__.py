"""Column functions: built-in Spark expressions only, so they stay in generated code."""

from shoplake.functions.calendar import (
    day_of_week,
    hour_of_day,
    start_of_day,
    start_of_hour,
    start_of_month,
    status_flag,
    utc_date,
)
from shoplake.functions.events import decode_json, event_time_has_zone, json_field_names, parse_event_time
from shoplake.functions.money import (
    CENTS_TYPE,
    as_double,
    cents,
    money_count,
    money_mean,
    money_share,
    money_sum,
    percent,
    rounded_ratio,
)

__all__ = [
    "CENTS_TYPE",
    "as_double",
    "cents",
    "day_of_week",
    "decode_json",
    "event_time_has_zone",
    "json_field_names",
    "hour_of_day",
    "money_count",
    "money_mean",
    "money_share",
    "money_sum",
    "parse_event_time",
    "percent",
    "rounded_ratio",
    "start_of_day",
    "start_of_hour",
    "start_of_month",
    "status_flag",
    "utc_date",
]
