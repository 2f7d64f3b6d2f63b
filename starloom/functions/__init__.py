"""Column expressions shared by the operators."""

from starloom.functions.measures import (
    duration_minutes,
    nan_to_null,
    round_half_even,
    speed_mph,
    timestamp_text,
    timestamps_to_text,
)

__all__ = [
    "duration_minutes",
    "nan_to_null",
    "round_half_even",
    "speed_mph",
    "timestamp_text",
    "timestamps_to_text",
]
