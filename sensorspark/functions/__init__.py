"""Column expressions shared by the operators."""

from sensorspark.functions.columns import (
    divider_resistance,
    event_time,
    nan_to_null,
    normalize_label,
    parse_number,
    round_half_away,
    run_start,
    seconds_between,
    sensor_number,
)
from sensorspark.functions.rules import clean_predicate, invalid_flags, is_invalid

__all__ = [
    "clean_predicate",
    "divider_resistance",
    "event_time",
    "invalid_flags",
    "is_invalid",
    "nan_to_null",
    "normalize_label",
    "parse_number",
    "round_half_away",
    "run_start",
    "seconds_between",
    "sensor_number",
]
