"""Column -> Column helpers: bands, trends, exact rounding and rule checks."""

from vintagepanel.functions.columns import (
    band,
    change,
    decimal_mean,
    deviation,
    mean_deviation_value,
    micro_units,
    over_length,
    percent_rank_value,
    rate_overflows,
    round_ratio_half_away,
    scaled,
    trend,
    whole_divide,
)

__all__ = [
    "band",
    "change",
    "decimal_mean",
    "deviation",
    "mean_deviation_value",
    "micro_units",
    "over_length",
    "percent_rank_value",
    "rate_overflows",
    "round_ratio_half_away",
    "scaled",
    "trend",
    "whole_divide",
]
