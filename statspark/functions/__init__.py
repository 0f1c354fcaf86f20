"""Scalar column functions."""

from statspark.functions.scalar import (
    abs_deviation,
    binarize,
    column_major_from_row_major,
    epsilon_grid_value,
    flatten_image,
    hoeffding_bound,
    linear_score,
    normal_cdf,
    parse_timestamp,
    rescale_pixels,
    round_half_even,
    sign_class,
    time_parts,
)

__all__ = [
    "abs_deviation", "binarize", "column_major_from_row_major", "epsilon_grid_value",
    "flatten_image", "hoeffding_bound", "linear_score", "normal_cdf", "parse_timestamp", "rescale_pixels",
    "round_half_even", "sign_class", "time_parts",
]
