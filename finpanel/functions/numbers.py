"""Lenient number parsing and checked integer and decimal conversion."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import NumericType, StringType

# Plain decimal notation, white space allowed around it: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent. Anything else ('NaN', 'inf',
# '1,000', '1d', '(15.0)', '') is not a number.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_TWO_63 = 9.223372036854775807e18


def is_number_text(c: Column) -> Column:
    """True when the text, trimmed, is plain decimal notation; NULL for NULL input."""
    return c.rlike(NUMBER_PATTERN)


def parse_amount(c: Column, data_type=None) -> Column:
    """Raw amount to double: plain decimal text parses, everything else is NULL.

    Numeric input passes unchanged, except that NaN becomes NULL, so a column that is
    already numeric can go through the same cleaning step. The expression is kept small
    because it is applied to every amount column and inlined into the sparse-row filter.
    """
    if data_type is not None and isinstance(data_type, NumericType):
        d = c.cast("double")
        return F.when(~F.isnan(d), d)
    if data_type is not None and not isinstance(data_type, StringType):
        c = c.cast("string")
    # The cast trims the surrounding white space that the pattern admits.
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def parse_amount_sql(name: str) -> Column:
    """``parse_amount`` of a text column given by name, as one SQL expression.

    Used where the rule is applied to many columns at once: one expression per column keeps
    plan construction cheap.
    """
    pattern = NUMBER_PATTERN.replace("\\", "\\\\")
    c = q(name)
    return F.expr(f"CASE WHEN {c} RLIKE '{pattern}' THEN try_cast({c} AS DOUBLE) END")


def whole_long_sql(name: str) -> Column:
    """``whole_long`` of a column given by name, as one SQL expression."""
    c = f"CAST({q(name)} AS DOUBLE)"
    return F.expr(
        f"CASE WHEN {c} % 1 = 0 AND {c} >= {-_TWO_63!r} AND {c} < {_TWO_63!r} THEN CAST({c} AS BIGINT) END"
    )


def to_decimal_sql(name: str, precision: int, scale: int) -> Column:
    """``to_decimal`` of a column given by name, as one SQL expression."""
    bound = float(10 ** (precision - scale))
    c = q(name)
    return F.expr(
        f"CASE WHEN CAST({c} AS DOUBLE) > {-bound!r} AND CAST({c} AS DOUBLE) < {bound!r} "
        f"THEN try_cast({c} AS DECIMAL({precision},{scale})) END"
    )


def whole_long(c: Column) -> Column:
    """Double to long when it is a whole number within 64 bits, else NULL (never truncates)."""
    d = c.cast("double")
    ok = (d % 1 == 0) & (d >= -_TWO_63) & (d < _TWO_63)
    return F.when(ok, d.cast("long"))


def fits_decimal(c: Column, precision: int, scale: int) -> Column:
    """True when a non-NULL value lies strictly within the range of decimal(precision, scale)."""
    bound = 10.0 ** (precision - scale)
    d = c.cast("double")
    return (d > -bound) & (d < bound)


def to_decimal(c: Column, precision: int, scale: int) -> Column:
    """Value as decimal(precision, scale), NULL when it does not fit."""
    return F.when(fits_decimal(c, precision, scale), c.try_cast(f"decimal({precision},{scale})"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.try_divide(n, d)
