"""Column expressions: calendar parts, exact rounding and ratios, display text."""

from stellate.functions.calendar import (
    day_name,
    hour_key,
    hour_start,
    is_weekend,
    night_by_hour,
    period_label,
)
from stellate.functions.numeric import (
    floor_div,
    half_up_mean_tenths,
    half_up_pct,
    ratio,
    snap_half_even_tenth,
    tenths,
)
from stellate.functions.text import city_key, display_avg, display_pct

__all__ = [
    "city_key",
    "day_name",
    "display_avg",
    "display_pct",
    "floor_div",
    "half_up_mean_tenths",
    "half_up_pct",
    "hour_key",
    "hour_start",
    "is_weekend",
    "night_by_hour",
    "period_label",
    "ratio",
    "snap_half_even_tenth",
    "tenths",
]
