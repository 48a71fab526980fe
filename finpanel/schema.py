"""Column lists and storage types of the panel, the dimension and the fact table."""

from __future__ import annotations

# The 16 statement amounts of the panel, in panel order, with the statement each comes from.
AMOUNTS = [
    "revenue", "net_income", "operating_income", "gross_profit", "eps", "ebitda",
    "total_assets", "total_liabilities", "equity", "current_assets", "current_liabilities",
    "long_term_debt", "cash", "operating_cashflow", "free_cashflow", "capex",
]

# Metrics that every statement vendor is expected to send, by statement, as raw column names.
USUAL_METRICS = {
    "income": [
        "total_revenue", "cost_of_revenue", "gross_profit", "operating_income", "ebitda",
        "interest_expense", "tax_provision", "net_income", "basic_eps", "diluted_eps",
    ],
    "balance": [
        "total_assets", "current_assets", "cash_and_cash_equivalents", "inventory", "goodwill",
        "total_liabilities_net_minority_interest", "current_liabilities", "long_term_debt",
        "stockholders_equity", "retained_earnings",
    ],
    "cashflow": [
        "operating_cash_flow", "capital_expenditure", "free_cash_flow",
        "depreciation_and_amortization", "cash_dividends_paid", "repurchase_of_capital_stock",
    ],
}

STATEMENTS = ["income", "balance", "cashflow"]

# Raw statement table of each statement kind.
STATEMENT_TABLES = {
    "income": "income_statements",
    "balance": "balance_sheets",
    "cashflow": "cash_flows",
}

PROFILE_FIELDS = ["name", "sector", "industry", "country", "market_cap", "currency"]

# Columns counted by the sparse-row rule: every non-key column after the merge.
NON_KEY = AMOUNTS + PROFILE_FIELDS

RATIO_KPIS = [
    "gross_margin", "operating_margin", "net_margin", "ebitda_margin", "roe", "roa",
    "current_ratio", "cash_ratio", "debt_to_equity", "debt_to_assets", "fcf_margin",
    "cash_conversion",
]

# (output column, numerator, denominator) of each same-period ratio.
RATIO_DEFS = [
    ("gross_margin", "gross_profit", "revenue"),
    ("operating_margin", "operating_income", "revenue"),
    ("net_margin", "net_income", "revenue"),
    ("ebitda_margin", "ebitda", "revenue"),
    ("roe", "net_income", "equity"),
    ("roa", "net_income", "total_assets"),
    ("current_ratio", "current_assets", "current_liabilities"),
    ("cash_ratio", "cash", "current_liabilities"),
    ("debt_to_equity", "long_term_debt", "equity"),
    ("debt_to_assets", "total_liabilities", "total_assets"),
    ("fcf_margin", "free_cashflow", "revenue"),
    ("cash_conversion", "operating_cashflow", "net_income"),
]

# (output column, measure) of each period-over-period growth rate.
GROWTH_DEFS = [
    ("revenue_growth", "revenue"),
    ("net_income_growth", "net_income"),
    ("eps_growth", "eps"),
]
GROWTH_KPIS = [g for g, _ in GROWTH_DEFS]

KPIS = RATIO_KPIS + GROWTH_KPIS

PANEL_COLUMNS = (
    ["symbol", "fiscal_year"] + AMOUNTS + PROFILE_FIELDS + ["fiscal_year_int"] + KPIS
)

# Numeric panel columns profiled for nulls.
NUMERIC_COLUMNS = AMOUNTS + ["market_cap"] + KPIS

# Amounts stored as 64-bit integers in the fact table (all but eps).
WHOLE_AMOUNTS = [a for a in AMOUNTS if a != "eps"]

# Declared storage limits of the warehouse.
TEXT_LIMITS = {
    "symbol": 10, "name": 100, "sector": 100, "industry": 150, "country": 50, "currency": 10,
}
EPS_TYPE = (12, 4)
KPI_TYPE = (8, 4)

DIM_COLUMNS = ["symbol", "name", "sector", "industry", "country", "currency", "market_cap"]

FACT_COLUMNS = (
    ["id", "symbol", "fiscal_year", "fiscal_year_int"] + AMOUNTS + KPIS
)

PANEL_DDL = (
    "symbol string, fiscal_year date, "
    + ", ".join(f"{a} double" for a in AMOUNTS)
    + ", name string, sector string, industry string, country string, market_cap double,"
    + " currency string, fiscal_year_int int, "
    + ", ".join(f"{k} double" for k in KPIS)
)

FACT_DDL = (
    "id long, symbol string, fiscal_year date, fiscal_year_int short, "
    + ", ".join(
        f"{a} decimal({EPS_TYPE[0]},{EPS_TYPE[1]})" if a == "eps" else f"{a} long"
        for a in AMOUNTS
    )
    + ", "
    + ", ".join(f"{k} decimal({KPI_TYPE[0]},{KPI_TYPE[1]})" for k in KPIS)
)

DIM_DDL = (
    "symbol string, name string, sector string, industry string, country string,"
    " currency string, market_cap long"
)


def vendor_column(vendor_name: str) -> str:
    """Raw statement column name of a vendor metric: lower case, spaces as underscores."""
    return vendor_name.lower().replace(" ", "_")
