"""Readable labels for amounts and fractions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from decimal import Decimal

from finpanel.functions.rounding import decimal_units, ratio_round, scaled_round


def _one_decimal(x: Column) -> Column:
    # x is a double already rounded to one decimal; format without further rounding.
    return F.format_string("%.1f", x)


def money_label(amount: Column) -> Column:
    """'$' + amount in billions with one decimal + 'B'; 'N/A' for NULL or zero."""
    b = scaled_round(amount, 10 ** 9, 1)
    return F.when(amount.isNull() | (amount == 0), F.lit("N/A")).otherwise(
        F.concat(F.lit("$"), _one_decimal(b), F.lit("B"))
    )


def percent_label(fraction: Column, in_scale: int = 4) -> Column:
    """fraction x 100 with one decimal + '%'; 'N/A' for NULL or zero."""
    pct = ratio_round(decimal_units(fraction, in_scale) * 100, F.lit(Decimal(10) ** in_scale), 1)
    return F.when(fraction.isNull() | (fraction == 0), F.lit("N/A")).otherwise(
        F.concat(_one_decimal(pct), F.lit("%"))
    )
