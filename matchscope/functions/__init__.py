"""Column expressions shared by the operators; all run inside Spark's codegen."""

from matchscope.functions.columns import (
    clamp_zero,
    distance,
    objective_label,
    parse_position,
    rounded_minutes,
    window_bounds,
)

__all__ = ["clamp_zero", "distance", "objective_label", "parse_position", "rounded_minutes", "window_bounds"]
