"""Column expressions shared by the operators: time, event parameters, arithmetic."""

from growthlens.functions.time import (
    local_datetime,
    local_date,
    month_key,
    month_start,
    sunday_week_number,
    week_start,
    whole_seconds,
)
from growthlens.functions.params import param_int, param_string, has_params
from growthlens.functions.math import safe_divide

__all__ = [
    "local_datetime",
    "local_date",
    "month_key",
    "month_start",
    "sunday_week_number",
    "week_start",
    "whole_seconds",
    "param_int",
    "param_string",
    "has_params",
    "safe_divide",
]
