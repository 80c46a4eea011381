"""Column expressions used inside the table operators."""

from gridcast.functions.timeslots import (
    abs_error,
    combine_date_seconds,
    date_at_slot,
    date_literal,
    floor_to_slot,
    pct_error,
    round3,
    slot_of,
    time_of,
    ts_literal,
    wall_seconds,
)
from gridcast.functions.workers import ship_by_value

__all__ = [
    "abs_error",
    "combine_date_seconds",
    "date_at_slot",
    "date_literal",
    "floor_to_slot",
    "pct_error",
    "round3",
    "ship_by_value",
    "slot_of",
    "time_of",
    "ts_literal",
    "wall_seconds",
]
