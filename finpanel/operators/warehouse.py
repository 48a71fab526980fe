"""Warehouse typing: the company dimension and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from finpanel.functions.numbers import to_decimal_sql, whole_long, whole_long_sql
from finpanel.schema import AMOUNTS, DIM_COLUMNS, EPS_TYPE, KPI_TYPE, KPIS, PROFILE_FIELDS


def companies_dim(panel: DataFrame) -> DataFrame:
    """One row per panel symbol with its profile fields.

    The profile fields come from one profile row per symbol, so they are equal on all of a
    symbol's panel rows and any one of them is taken. market_cap is stored as a long when it
    is a whole number within 64 bits, else NULL.
    """
    text = [c for c in PROFILE_FIELDS if c != "market_cap"]
    return (
        panel.groupBy("symbol")
        .agg(*[F.any_value(c).alias(c) for c in text], F.any_value("market_cap").alias("market_cap"))
        .withColumn("market_cap", whole_long(F.col("market_cap")))
        .select(*DIM_COLUMNS)
    )


def typed_amount(name: str) -> F.Column:
    if name == "eps":
        return to_decimal_sql(name, *EPS_TYPE).alias(name)
    return whole_long_sql(name).alias(name)


def financials_fact(panel: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 35-column fact table: storage types, a row key, and values that do not fit nulled.

    ``id`` is unique across all rows (a partition-local sequence, no shuffle needed); amounts
    other than eps become long only when whole, eps decimal(12,4) and KPIs decimal(8,4) only
    when within range. Amounts and KPIs that the panel was built without are left out. ``keep``
    carries extra panel columns (such as name and sector) after the fact columns, which saves
    a dimension join when both come from the same panel.
    """
    cols = [
        F.monotonically_increasing_id().alias("id"),
        F.col("symbol"),
        F.col("fiscal_year"),
        F.col("fiscal_year_int").cast("short").alias("fiscal_year_int"),
        *[typed_amount(a) for a in AMOUNTS if a in panel.columns],
        *[to_decimal_sql(k, *KPI_TYPE).alias(k) for k in KPIS if k in panel.columns],
        *[F.col(c) for c in keep],
    ]
    return panel.select(*cols)


def with_profile(financials: DataFrame, companies: DataFrame, fields=("name", "sector")) -> DataFrame:
    """Facts joined to the dimension on symbol, carrying the requested profile fields."""
    dim = companies.select("symbol", *fields)
    return financials.join(dim, "symbol", "inner")
