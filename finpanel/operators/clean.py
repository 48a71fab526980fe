"""Cleaning: mapped column selection, statement merge, numeric coercion, sparse-row rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType

from finpanel.functions.numbers import parse_amount, parse_amount_sql, q
from finpanel.schema import NON_KEY, STATEMENTS, STATEMENT_TABLES, vendor_column

KEYS = ["symbol", "fiscal_year"]


class MissingColumnsError(ValueError):
    """Raised when required mapped vendor columns are absent from a raw statement table."""

    def __init__(self, missing: list[dict]):
        self.missing = missing
        names = ", ".join(f"{m['table_name']}.{m['vendor_column']} ({m['column_name']})" for m in missing)
        super().__init__(f"required statement columns are missing: {names}")


def missing_mapped_columns(tables: dict[str, DataFrame], metrics: list[dict]) -> list[dict]:
    """Mapped vendor columns absent from the raw table of their statement.

    ``tables`` maps a statement kind (income, balance, cashflow) to its raw table. Only the
    schemas are inspected, so no data is read.
    """
    out = []
    for m in metrics:
        df = tables.get(m["statement"])
        col = vendor_column(m["vendor_name"])
        if df is None or col not in df.columns:
            out.append({
                "table_name": STATEMENT_TABLES.get(m["statement"], m["statement"]),
                "vendor_name": m["vendor_name"],
                "vendor_column": col,
                "column_name": m["column_name"],
                "required": bool(m["required"]),
            })
    return out


def statement_column_check(
    spark: SparkSession, tables: dict[str, DataFrame], metrics: list[dict]
) -> DataFrame:
    """One row per mapped vendor column missing from its raw statement table."""
    rows = [
        (m["table_name"], m["vendor_name"], m["column_name"], m["required"])
        for m in missing_mapped_columns(tables, metrics)
    ]
    return spark.createDataFrame(
        rows, "table_name string, vendor_name string, column_name string, required boolean"
    )


def check_required(tables: dict[str, DataFrame], metrics: list[dict]) -> None:
    """Fail early, naming every required mapped column that is absent."""
    missing = [m for m in missing_mapped_columns(tables, metrics) if m["required"]]
    if missing:
        raise MissingColumnsError(missing)


def select_mapped(df: DataFrame, statement: str, metrics: list[dict], coerce: bool = True) -> DataFrame:
    """Keys plus the mapped vendor columns of one statement, renamed to panel names.

    With ``coerce`` the amounts are parsed to double here, before the merge (parsing is per
    cell, so doing it early changes nothing and keeps the plan small). A missing optional
    column becomes an all-NULL column.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col("symbol"), F.col("fiscal_year")]
    for m in metrics:
        if m["statement"] != statement:
            continue
        src = vendor_column(m["vendor_name"])
        if src in df.columns:
            if not coerce:
                value = F.col(src)
            elif isinstance(types[src], StringType):
                value = parse_amount_sql(src)
            else:
                value = parse_amount(F.col(src), types[src])
            cols.append(value.alias(m["column_name"]))
        elif m["required"]:
            raise MissingColumnsError([{
                "table_name": STATEMENT_TABLES[statement], "vendor_name": m["vendor_name"],
                "vendor_column": src, "column_name": m["column_name"], "required": True,
            }])
        else:
            cols.append(F.lit(None).cast("double" if coerce else "string").alias(m["column_name"]))
    return df.select(*cols)


def merge_statements(income: DataFrame, balance: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Full outer equi-join of the three statements on the exact (symbol, fiscal_year).

    Dates one day apart stay separate rows, and a key repeated in a table multiplies rows.
    Planned as the distinct keys of all three tables left-joined to each statement in turn:
    the result is the same as chained full outer joins (every key, and for each key the
    product of its rows in each table, a missing table giving one NULL row), but the keys'
    partitioning carries through all three joins, so each statement is shuffled once and the
    joined rows are never shuffled again.
    """
    keys = (
        income.select(*KEYS).unionByName(balance.select(*KEYS)).unionByName(cashflow.select(*KEYS))
        .distinct()
    )
    return keys.join(income, KEYS, "left").join(balance, KEYS, "left").join(cashflow, KEYS, "left")


def attach_profiles(merged: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left join of the company profile on symbol; companies without a profile keep NULLs.

    The market cap text is parsed with the amounts' number rule.
    """
    cap_type = profiles.schema["market_cap"].dataType
    prof = profiles.select(
        "symbol", "name", "sector", "industry", "country",
        parse_amount(F.col("market_cap"), cap_type).alias("market_cap"), "currency",
    )
    return merged.join(prof, "symbol", "left")


def null_count(columns: list[str]) -> Column:
    """Number of NULLs among ``columns`` in a row (one SQL expression)."""
    return F.expr(" + ".join(f"CAST({q(c)} IS NULL AS INT)" for c in columns))


def with_null_count(df: DataFrame, columns: list[str] = NON_KEY, name: str = "null_count") -> DataFrame:
    return df.withColumn(name, null_count(columns))


def sparse_condition(columns: list[str] = NON_KEY, threshold: float = 0.6) -> Column:
    """True for rows whose NULL share over ``columns`` is at or above ``threshold``."""
    return null_count(columns) >= F.lit(threshold * len(columns))


def drop_sparse_rows(df: DataFrame, columns: list[str] = NON_KEY, threshold: float = 0.6) -> DataFrame:
    """Keep rows whose NULL share over ``columns`` is strictly below ``threshold``."""
    return df.filter(~sparse_condition(columns, threshold))


def mapped_statements(
    tables: dict[str, DataFrame], metrics: list[dict]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three statements reduced to their mapped columns."""
    check_required(tables, metrics)
    return tuple(select_mapped(tables[s], s, metrics) for s in STATEMENTS)


def merged_rows(tables: dict[str, DataFrame], profiles: DataFrame, metrics: list[dict]) -> DataFrame:
    """Statements merged, profiles attached and numbers coerced, before the sparse-row rule."""
    income, balance, cashflow = mapped_statements(tables, metrics)
    return attach_profiles(merge_statements(income, balance, cashflow), profiles)
