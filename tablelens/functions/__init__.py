"""Column functions (each returns a ``Column``) and statistical tail probabilities."""

from tablelens.functions.columns import (
    binary_label,
    booleans_to_int,
    calendar_date,
    coerce_numeric,
    day_type,
    days_between,
    great_circle_miles,
    interaction_label,
    minutes_between,
    parse_timestamp,
    percent_label,
    percent_of,
    replace_values,
    time_period,
)

__all__ = [
    "binary_label",
    "booleans_to_int",
    "calendar_date",
    "coerce_numeric",
    "day_type",
    "days_between",
    "great_circle_miles",
    "interaction_label",
    "minutes_between",
    "parse_timestamp",
    "percent_label",
    "percent_of",
    "replace_values",
    "time_period",
]
