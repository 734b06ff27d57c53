"""Column expressions shared by the operators; all run inside the JVM."""

from basketflow.functions.columns import (
    date_range_predicate,
    draw_key,
    minute_boundaries,
    rounded_ratio,
    utc_midnight,
)
from basketflow.functions.ranking import global_rank, rank_top

__all__ = [
    "date_range_predicate",
    "draw_key",
    "global_rank",
    "minute_boundaries",
    "rank_top",
    "rounded_ratio",
    "utc_midnight",
]
