"""Small raw input tables built in the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

INCOME_COLS = ["total_revenue", "net_income", "operating_income", "gross_profit", "basic_eps", "ebitda"]
BALANCE_COLS = [
    "total_assets", "total_liabilities_net_minority_interest", "stockholders_equity", "current_assets",
    "current_liabilities", "long_term_debt", "cash_and_cash_equivalents",
]
CASHFLOW_COLS = ["operating_cash_flow", "free_cash_flow", "capital_expenditure"]

METRICS = [
    ("Total Revenue", "revenue", "income", True), ("Net Income", "net_income", "income", True),
    ("Operating Income", "operating_income", "income", True), ("Gross Profit", "gross_profit", "income", True),
    ("Basic EPS", "eps", "income", False), ("EBITDA", "ebitda", "income", False),
    ("Total Assets", "total_assets", "balance", True),
    ("Total Liabilities Net Minority Interest", "total_liabilities", "balance", True),
    ("Stockholders Equity", "equity", "balance", True), ("Current Assets", "current_assets", "balance", True),
    ("Current Liabilities", "current_liabilities", "balance", True),
    ("Long Term Debt", "long_term_debt", "balance", True),
    ("Cash And Cash Equivalents", "cash", "balance", True),
    ("Operating Cash Flow", "operating_cashflow", "cashflow", True),
    ("Free Cash Flow", "free_cashflow", "cashflow", True), ("Capital Expenditure", "capex", "cashflow", False),
]


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def statement(spark: SparkSession, cols: list[str], rows: list[tuple]) -> DataFrame:
    """Rows of (symbol, 'YYYY-MM-DD', text values...) as a raw statement table."""
    schema = "symbol string, fiscal_year date, " + ", ".join(f"{c} string" for c in cols)
    data = [(r[0], d(r[1]), *[None if v is None else str(v) for v in r[2:]]) for r in rows]
    return spark.createDataFrame(data, schema)


def profiles(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = "symbol string, name string, sector string, industry string, country string, market_cap string, currency string"
    return spark.createDataFrame(rows, schema)


def metric_map(spark: SparkSession, drop: tuple[str, ...] = ()) -> DataFrame:
    rows = [m for m in METRICS if m[1] not in drop]
    return spark.createDataFrame(rows, "vendor_name string, column_name string, statement string, required boolean")


def tables(spark, income_rows, balance_rows, cash_rows, profile_rows, income_cols=INCOME_COLS) -> dict:
    return {
        "income_statements": statement(spark, income_cols, income_rows),
        "balance_sheets": statement(spark, BALANCE_COLS, balance_rows),
        "cash_flows": statement(spark, CASHFLOW_COLS, cash_rows),
        "company_profiles": profiles(spark, profile_rows),
        "metric_map": metric_map(spark),
    }
