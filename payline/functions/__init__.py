"""Column expressions shared by the operators: rounding, exact sums, months,
keyed random draws and text formats. All are built-in Spark functions."""

from payline.functions.keyed_random import choice, uniform
from payline.functions.months import calendar_sort_keys, is_valid_month, month_number
from payline.functions.rounding import (
    EXACT, exact, exact_sum, money_even, money_half_up, round_even, round_half_up, zero_if_null,
)
from payline.functions.text import (
    compact_money_label, fixed, grouped_whole, money_label, percent_label, signed_money_label,
)

__all__ = [
    "EXACT", "calendar_sort_keys", "choice", "compact_money_label", "exact", "exact_sum",
    "fixed", "grouped_whole", "is_valid_month", "money_even", "money_half_up", "money_label",
    "month_number", "percent_label", "round_even", "round_half_up", "signed_money_label",
    "uniform", "zero_if_null",
]
