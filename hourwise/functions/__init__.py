"""Column expressions used by the operators: time buckets, measures, text rules."""

from hourwise.functions.measures import mart_measures
from hourwise.functions.text import csv_field, empty_if_null
from hourwise.functions.time import (
    day_start,
    hour_key,
    hour_start,
    is_whole_hour,
    month_key,
    ntz,
    seconds_between,
    to_second,
)

__all__ = [
    "csv_field",
    "day_start",
    "empty_if_null",
    "hour_key",
    "hour_start",
    "is_whole_hour",
    "mart_measures",
    "month_key",
    "ntz",
    "seconds_between",
    "to_second",
]
