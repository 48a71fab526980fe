"""Rounding rules.

Two rules are in use. The panel rounds doubles to four places half to even in binary
arithmetic. Reports compute in exact decimal and round half away from zero; means are taken
as exact integer ratios so that no intermediate rounding can move a result.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F


def round4_even(c: Column, places: int = 4) -> Column:
    """x * 10^places rounded half to even in double arithmetic, divided by 10^places."""
    scale = float(10 ** places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def round4_even_sql(name: str, places: int = 4) -> Column:
    """``round4_even`` of a column given by name, as one SQL expression."""
    scale = float(10 ** places)
    col = "`" + name.replace("`", "``") + "`"
    return F.expr(f"rint({col} * {scale!r}) / {scale!r}")


def round_dec(c: Column, places: int) -> Column:
    """Decimal value rounded half away from zero, returned as double."""
    return F.round(c, places).cast("double")


def decimal_units(c: Column, scale: int) -> Column:
    """Exact integer number of 10^-scale units in a decimal or integer value, as decimal(38,0).

    Input must carry at most ``scale`` decimals (true for the fact table's decimal types).
    """
    return (c.cast("decimal(38,10)") * F.lit(Decimal(10) ** scale)).cast("decimal(38,0)")


def exact_floor_div(a: Column, b: Column) -> Column:
    """a div b for non-negative exact integers a and b > 0, without rounding or overflow."""
    return ((a - a % b) / b).cast("decimal(38,0)")


def ratio_round(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, as double.

    ``num`` and ``den`` are exact integers (long or decimal(38,0)). Only integer arithmetic is
    used, so the result is exact for any group size. NULL when ``den`` is zero or either side
    is NULL.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    absd = F.abs(d)
    top = (F.abs(n) * F.lit(Decimal(10) ** places) * 2 + absd).cast("decimal(38,0)")
    q = F.when(absd != 0, exact_floor_div(top, (absd * 2).cast("decimal(38,0)")))
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return signed.cast("double") / F.lit(float(10 ** places))


def scaled_round(c: Column, divisor: int, places: int, in_scale: int = 0) -> Column:
    """Exact c / divisor rounded half away from zero, as double.

    ``c`` is an integer or a decimal with at most ``in_scale`` decimals.
    """
    units = decimal_units(c, in_scale)
    den = F.lit(Decimal(divisor) * Decimal(10) ** in_scale)
    return ratio_round(units, den, places)
