"""Column expressions: calendar parts, text cleaning and numeric helpers."""

from cadence.functions.calendar import (
    day_part,
    event_date,
    hour_of,
    time_bin,
    week_start,
    weekday_bit,
)
from cadence.functions.numeric import cluster_name, cosine, ratio, ratio_or_zero, round_half_even
from cadence.functions.text import (
    grade_band,
    grade_number,
    pass_flag,
    school_stage,
    strip_all_whitespace,
    trim_whitespace,
    truthy_flag,
)

__all__ = [
    "cluster_name",
    "cosine",
    "day_part",
    "event_date",
    "grade_band",
    "grade_number",
    "hour_of",
    "pass_flag",
    "ratio",
    "ratio_or_zero",
    "round_half_even",
    "school_stage",
    "strip_all_whitespace",
    "time_bin",
    "trim_whitespace",
    "truthy_flag",
    "week_start",
    "weekday_bit",
]
