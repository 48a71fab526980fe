"""Column expressions shared by the operators."""

from finpanel.functions.numbers import parse_amount, whole_long, fits_decimal, safe_ratio
from finpanel.functions.rounding import (
    round4_even, round_dec, ratio_round, decimal_units, scaled_round,
)
from finpanel.functions.labels import money_label, percent_label

__all__ = [
    "parse_amount", "whole_long", "fits_decimal", "safe_ratio", "round4_even", "round_dec",
    "ratio_round", "decimal_units", "scaled_round", "money_label", "percent_label",
]
