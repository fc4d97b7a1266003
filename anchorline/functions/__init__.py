"""Column expressions shared by the operators (all built-in Spark functions)."""

from anchorline.functions.columns import (
    canonical_payment,
    category,
    event_gate,
    in_scope,
    iso_weekday,
    is_peak_hour,
    month_start,
    round_ratio,
    wall_micros,
    wall_timestamp,
)
from anchorline.functions.keys import user_id_from_key, user_id_from_text

__all__ = [
    "canonical_payment",
    "category",
    "event_gate",
    "in_scope",
    "iso_weekday",
    "is_peak_hour",
    "month_start",
    "round_ratio",
    "wall_micros",
    "wall_timestamp",
    "user_id_from_key",
    "user_id_from_text",
]
