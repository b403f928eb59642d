"""Column expressions shared by the operators."""

from tradelens.functions.binning import bin_end, bin_index, bin_start, widened_bounds
from tradelens.functions.cleaning import (
    clean_label,
    is_bad_time_text,
    is_blank_text,
    is_missing_number,
    is_positive,
    nan_to_null,
    parse_time_text,
    strip_whitespace,
)
from tradelens.functions.measures import (
    GROUP_MEASURES,
    group_measure_columns,
    profit_factor,
    win_loss_aggs,
    win_rate,
)

__all__ = [
    "GROUP_MEASURES", "bin_end", "bin_index", "bin_start", "clean_label",
    "group_measure_columns", "is_bad_time_text", "is_blank_text",
    "is_missing_number", "is_positive", "nan_to_null", "parse_time_text",
    "profit_factor", "strip_whitespace", "widened_bounds", "win_loss_aggs",
    "win_rate",
]
