"""KPI operators: same-period ratios and period-over-period growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from finpanel.functions.numbers import safe_ratio
from finpanel.operators.sequence import ordered_scan
from finpanel.schema import AMOUNTS, GROWTH_DEFS, RATIO_DEFS


def ratio_columns() -> list:
    """The twelve same-period ratios as columns; NULL when a side is NULL or the divisor zero."""
    return [safe_ratio(num, den).alias(out) for out, num, den in RATIO_DEFS]


def add_ratios(df: DataFrame) -> DataFrame:
    """The twelve same-period ratios; NULL when either side is NULL or the divisor is zero."""
    return df.select("*", *ratio_columns())


def add_growth(
    df: DataFrame,
    fill_gaps: bool = True,
    entity: str = "symbol",
    order: str = "fiscal_year",
    defs: list[tuple[str, str]] = GROWTH_DEFS,
    tie_breakers: list[str] = AMOUNTS,
    keep: list[str] | None = None,
    first: str | None = None,
) -> DataFrame:
    """Change from the previous row of the same entity, in period order.

    With ``fill_gaps`` a NULL value is replaced by the entity's latest earlier non-NULL value
    before comparing, so a missing value shows zero growth. Growth is NULL on an entity's
    first row and when the base is NULL or zero. A negative base is not sign-corrected.
    The comparison is with the previous row even across a missing year. Rows sharing an
    entity and period are ordered by ``tie_breakers`` (ascending, NULLs first), so the
    result does not depend on how rows reach the scan.

    ``keep`` names the columns to return beside the growth, all by default; the scan writes
    only these and the measures. ``first`` names a further output that marks each entity's
    first row.

    The running values come from ``ordered_scan``, which spreads an entity with very many
    rows over several tasks instead of one window partition.
    """
    ties = [F.col(c).asc_nulls_first() for c in tie_breakers if c in df.columns]
    sort = [F.col(order).asc(), *ties]
    if fill_gaps:
        fills = {f"_base_{g}": m for g, m in defs}
        lags = {f"_prev_{g}": f"_base_{g}" for g, _ in defs}
        base = {g: F.col(f"_base_{g}") for g, _ in defs}
    else:
        fills = {}
        lags = {f"_prev_{g}": m for g, m in defs}
        base = {g: F.col(m) for g, m in defs}
    if first:
        lags[first] = entity
    keep = [c for c in (df.columns if keep is None else keep) if c not in dict(defs)]
    compared = [] if fill_gaps else [m for _, m in defs]
    scanned = ordered_scan(df, entity, sort, fills=fills, lags=lags, keep=list(dict.fromkeys([*keep, *compared])))
    growth = [
        (F.try_divide(base[g], F.col(f"_prev_{g}")) - F.lit(1.0)).alias(g) for g, _ in defs
    ]
    if first:
        growth.append(F.col(first).isNull().alias(first))
    return scanned.select(*keep, *growth)
