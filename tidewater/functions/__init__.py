"""Column expressions: rounding, money, ratios, time, text, JSON and UDFs."""

from tidewater.functions.numeric import (
    half_up,
    mean_half_up,
    miles_to_km,
    money,
    money_sum,
    rounded_money_sum,
    safe_ratio,
)
from tidewater.functions.temporal import (
    epoch_seconds,
    epoch_to_wall_clock,
    minutes_between,
    seconds_between,
)
from tidewater.functions.banding import bucket

__all__ = [
    "bucket",
    "epoch_seconds",
    "epoch_to_wall_clock",
    "half_up",
    "mean_half_up",
    "miles_to_km",
    "minutes_between",
    "money",
    "money_sum",
    "rounded_money_sum",
    "safe_ratio",
    "seconds_between",
]
