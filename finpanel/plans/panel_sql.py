"""Reference SQL (DuckDB) for the panel, its KPI views and the warehouse typing.

These statements state what the Spark jobs compute, in plain SQL over the raw tables
registered as views under their table names; the test suite compares the two. They are
built from shared CTE fragments so every statement uses the same panel definition.
"""

from __future__ import annotations

# Plain decimal notation, white space allowed around it.
NUMBER_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def num(x: str) -> str:
    """SQL: raw text to DOUBLE under the panel's number rule."""
    return (
        f"CASE WHEN regexp_matches({x}, '{NUMBER_RE}') "
        f"THEN TRY_CAST(regexp_replace({x}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
    )


def r4(x: str) -> str:
    """SQL: round half to even at four places in double arithmetic."""
    return f"round_even(({x}) * 10000, 0) / 10000"


def div(a: str, b: str) -> str:
    return f"({a}) / NULLIF({b}, 0)"


INCOME = [("revenue", "total_revenue"), ("net_income", "net_income"),
          ("operating_income", "operating_income"), ("gross_profit", "gross_profit"),
          ("eps", "basic_eps"), ("ebitda", "ebitda")]
BALANCE = [("total_assets", "total_assets"), ("total_liabilities", "total_liabilities_net_minority_interest"),
           ("equity", "stockholders_equity"), ("current_assets", "current_assets"),
           ("current_liabilities", "current_liabilities"), ("long_term_debt", "long_term_debt"),
           ("cash", "cash_and_cash_equivalents")]
CASHFLOW = [("operating_cashflow", "operating_cash_flow"), ("free_cashflow", "free_cash_flow"),
            ("capex", "capital_expenditure")]
AMOUNTS = [a for a, _ in INCOME + BALANCE + CASHFLOW]
# Rows sharing (symbol, fiscal_year) are ordered by their amounts, NULLs first.
TIES = ", ".join(f"{a} ASC NULLS FIRST" for a in AMOUNTS)
PROFILE = ["name", "sector", "industry", "country", "market_cap", "currency"]
RATIOS = [
    ("gross_margin", "gross_profit", "revenue"), ("operating_margin", "operating_income", "revenue"),
    ("net_margin", "net_income", "revenue"), ("ebitda_margin", "ebitda", "revenue"),
    ("roe", "net_income", "equity"), ("roa", "net_income", "total_assets"),
    ("current_ratio", "current_assets", "current_liabilities"), ("cash_ratio", "cash", "current_liabilities"),
    ("debt_to_equity", "long_term_debt", "equity"), ("debt_to_assets", "total_liabilities", "total_assets"),
    ("fcf_margin", "free_cashflow", "revenue"), ("cash_conversion", "operating_cashflow", "net_income"),
]
GROWTH = [("revenue_growth", "revenue"), ("net_income_growth", "net_income"), ("eps_growth", "eps")]
KPIS = [r[0] for r in RATIOS] + [g[0] for g in GROWTH]
PANEL_COLUMNS = ["symbol", "fiscal_year"] + AMOUNTS + PROFILE + ["fiscal_year_int"] + KPIS
NULL_COUNT = " + ".join(f"({c} IS NULL)::INT" for c in AMOUNTS + PROFILE)


def _sel(alias: str, cols: list[tuple[str, str]]) -> str:
    return ", ".join(f"{num(src)} AS {dst}" for dst, src in cols)


MERGED_CTE = f"""
inc AS (SELECT symbol, fiscal_year, {_sel('i', INCOME)} FROM income_statements),
bal AS (SELECT symbol, fiscal_year, {_sel('b', BALANCE)} FROM balance_sheets),
cf AS (SELECT symbol, fiscal_year, {_sel('c', CASHFLOW)} FROM cash_flows),
ib AS (
  SELECT coalesce(inc.symbol, bal.symbol) AS symbol, coalesce(inc.fiscal_year, bal.fiscal_year) AS fiscal_year,
         {", ".join(f"inc.{a}" for a, _ in INCOME)}, {", ".join(f"bal.{a}" for a, _ in BALANCE)}
  FROM inc FULL JOIN bal ON inc.symbol = bal.symbol AND inc.fiscal_year = bal.fiscal_year),
ibc AS (
  SELECT coalesce(ib.symbol, cf.symbol) AS symbol, coalesce(ib.fiscal_year, cf.fiscal_year) AS fiscal_year,
         {", ".join(f"ib.{a}" for a, _ in INCOME + BALANCE)}, {", ".join(f"cf.{a}" for a, _ in CASHFLOW)}
  FROM ib FULL JOIN cf ON ib.symbol = cf.symbol AND ib.fiscal_year = cf.fiscal_year),
merged AS (
  SELECT ibc.*, p.name, p.sector, p.industry, p.country, {num('p.market_cap')} AS market_cap, p.currency
  FROM ibc LEFT JOIN company_profiles p ON p.symbol = ibc.symbol)"""


def _unrounded_cte(fill: bool) -> str:
    base = [f"last_value({m} IGNORE NULLS) OVER wf AS _b_{g}" if fill else f"{m} AS _b_{g}" for g, m in GROWTH]
    growth = [f"_b_{g} / NULLIF(lag(_b_{g}) OVER wo, 0) - 1 AS {g}" for g, _ in GROWTH]
    return f"""
kept AS (SELECT * FROM merged WHERE ({NULL_COUNT}) < 13.2),
based AS (
  SELECT *, year(fiscal_year)::INT AS fiscal_year_int,
         {", ".join(f"{div(n, d)} AS {k}" for k, n, d in RATIOS)},
         {", ".join(base)}
  FROM kept
  WINDOW wf AS (PARTITION BY symbol ORDER BY fiscal_year, {TIES} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
unrounded AS (
  SELECT *, {", ".join(growth)}
  FROM based WINDOW wo AS (PARTITION BY symbol ORDER BY fiscal_year, {TIES}))"""


def _rounded(c: str) -> str:
    if c in ("symbol", "fiscal_year", "name", "sector", "industry", "country", "currency", "fiscal_year_int"):
        return c
    return f"{r4(c)} AS {c}"


def panel_cte(fill: bool = True) -> str:
    """CTEs ending in ``panel``: the 40-column rounded panel."""
    return (
        MERGED_CTE + "," + _unrounded_cte(fill)
        + f",\npanel AS (SELECT {', '.join(_rounded(c) for c in PANEL_COLUMNS)} FROM unrounded)"
    )


def _whole(c: str) -> str:
    return f"CASE WHEN {c} = floor({c}) AND {c} >= -9.2233720368547758e18 AND {c} < 9.2233720368547758e18 THEN {c}::BIGINT END"


def _dec(c: str, p: int, s: int) -> str:
    return f"CASE WHEN abs({c}) < {10 ** (p - s)} THEN {c}::DECIMAL({p},{s}) END"


FACT_VALUES = ", ".join(
    [f"{_dec('eps', 12, 4)} AS eps" if a == "eps" else f"{_whole(a)} AS {a}" for a in AMOUNTS]
    + [f"{_dec(k, 8, 4)} AS {k}" for k in KPIS]
)

FACTS_CTE = panel_cte() + f""",
facts AS (
  SELECT symbol, fiscal_year, fiscal_year_int, {FACT_VALUES}, name, sector FROM panel),
latest AS (
  SELECT * FROM facts f
  WHERE fiscal_year_int = (SELECT max(g.fiscal_year_int) FROM facts g WHERE g.symbol = f.symbol))"""

MASTER_PANEL_SQL = "WITH " + panel_cte() + "\nSELECT * FROM panel"

KPI_RATIOS_SQL = (
    "WITH " + MERGED_CTE + "," + _unrounded_cte(True)
    + f"\nSELECT symbol, fiscal_year, {', '.join(f'{r4(k)} AS {k}' for k, _, _ in RATIOS)} FROM unrounded"
)

PANEL_GROWTH_SQL = (
    "WITH " + MERGED_CTE + "," + _unrounded_cte(True)
    + f"\nSELECT symbol, fiscal_year, {', '.join(f'{r4(g)} AS {g}' for g, _ in GROWTH)} FROM unrounded"
)

GROWTH_UNFILLED_SQL = (
    "WITH " + MERGED_CTE + "," + _unrounded_cte(False)
    + f"\nSELECT symbol, fiscal_year, {', '.join(f'{r4(g)} AS {g}' for g, _ in GROWTH)} FROM unrounded"
)

SPARSE_ROWS_DROPPED_SQL = (
    "WITH " + MERGED_CTE
    + f"\nSELECT symbol, fiscal_year, ({NULL_COUNT})::INT AS null_count FROM merged WHERE ({NULL_COUNT}) >= 13.2"
)

COMPANIES_DIM_SQL = "WITH " + panel_cte() + f"""
SELECT symbol, any_value(name) AS name, any_value(sector) AS sector, any_value(industry) AS industry,
       any_value(country) AS country, any_value(currency) AS currency,
       {_whole('any_value(market_cap)')} AS market_cap
FROM panel GROUP BY symbol"""

FINANCIALS_FACT_SQL = "WITH " + FACTS_CTE + f"""
SELECT symbol, fiscal_year, fiscal_year_int::SMALLINT AS fiscal_year_int,
       {', '.join(AMOUNTS + KPIS)} FROM facts"""

PANEL_SUMMARY_SQL = "WITH " + panel_cte() + """
SELECT count(*) AS rows, count(DISTINCT symbol) AS companies,
       list_sort(list_distinct(list(fiscal_year_int) FILTER (WHERE fiscal_year_int IS NOT NULL))) AS years
FROM panel"""

NUMERIC = AMOUNTS + ["market_cap"] + KPIS

NULL_PROFILE_SQL = "WITH " + panel_cte() + ",\nprof AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, avg(({c} IS NULL)::INT)::DOUBLE AS null_fraction FROM panel" for c in NUMERIC
) + ")\nSELECT * FROM prof WHERE null_fraction > 0.1 ORDER BY null_fraction DESC"

SANITY_CHECKS_SQL = "WITH " + panel_cte() + """,
c AS (SELECT
  count(*) FILTER (WHERE revenue < 0) AS negative_revenue,
  count(*) FILTER (WHERE current_ratio < 0 OR (current_liabilities = 0 AND current_assets < 0)) AS negative_current_ratio,
  count(*) FILTER (WHERE abs(net_margin) > 5 OR (revenue = 0 AND net_income IS NOT NULL AND net_income <> 0)) AS extreme_net_margin
  FROM panel)
SELECT 'negative_revenue' AS check_name, negative_revenue AS violations, negative_revenue > 0 AS flagged FROM c
UNION ALL SELECT 'negative_current_ratio', negative_current_ratio, negative_current_ratio > 0 FROM c
UNION ALL SELECT 'extreme_net_margin', extreme_net_margin, extreme_net_margin > 0 FROM c"""

PANEL_COVERAGE_SQL = "WITH " + panel_cte() + """
SELECT symbol, min(fiscal_year_int)::INT AS first_year, max(fiscal_year_int)::INT AS last_year,
       count(*) AS periods, count(DISTINCT fiscal_year_int) AS distinct_years,
       (max(fiscal_year_int) - min(fiscal_year_int) + 1 - count(DISTINCT fiscal_year_int)) AS missing_years
FROM panel GROUP BY symbol"""

ORPHAN_AUDIT_SQL = "WITH " + panel_cte() + """
SELECT symbol, count(*) AS panel_rows FROM panel
WHERE symbol NOT IN (SELECT symbol FROM company_profiles) GROUP BY symbol"""

UNMATCHED_PERIODS_SQL = """
WITH k AS (
  SELECT symbol, fiscal_year, 0 AS t FROM income_statements
  UNION ALL SELECT symbol, fiscal_year, 1 FROM balance_sheets
  UNION ALL SELECT symbol, fiscal_year, 2 FROM cash_flows),
f AS (SELECT symbol, fiscal_year, bool_or(t = 0) AS in_income, bool_or(t = 1) AS in_balance,
             bool_or(t = 2) AS in_cashflow FROM k GROUP BY symbol, fiscal_year)
SELECT * FROM f WHERE NOT (in_income AND in_balance AND in_cashflow)"""

KEY_AUDIT_SQL = "WITH " + panel_cte() + """
SELECT 'companies' AS table_name, symbol, NULL::DATE AS fiscal_year, count(*) AS occurrences
FROM (SELECT DISTINCT symbol FROM panel) d GROUP BY symbol HAVING symbol IS NULL OR count(*) > 1
UNION ALL
SELECT 'financials', symbol, fiscal_year, count(*) FROM panel GROUP BY symbol, fiscal_year
HAVING symbol IS NULL OR fiscal_year IS NULL OR count(*) > 1"""

_TEXT_LIMITS = [("symbol", 10), ("name", 100), ("sector", 100), ("industry", 150), ("country", 50), ("currency", 10)]


def _whole_fails(c: str) -> str:
    return (f"({c} IS NOT NULL AND NOT ({c} = floor({c}) AND {c} >= -9.2233720368547758e18 "
            f"AND {c} < 9.2233720368547758e18))")


DOMAIN_AUDIT_SQL = "WITH " + panel_cte() + """,
dim AS (SELECT symbol, any_value(name) AS name, any_value(sector) AS sector, any_value(industry) AS industry,
               any_value(country) AS country, any_value(currency) AS currency, any_value(market_cap) AS market_cap
        FROM panel GROUP BY symbol),
fails AS (""" + " UNION ALL ".join(
    [f"SELECT 'companies' AS table_name, symbol, NULL::DATE AS fiscal_year, '{c}' AS column_name, 'length' AS rule "
     f"FROM dim WHERE length({c}) > {n}" for c, n in _TEXT_LIMITS]
    + [f"SELECT 'companies', symbol, NULL::DATE, 'market_cap', 'whole' FROM dim WHERE {_whole_fails('market_cap')}"]
    + ["SELECT 'financials', symbol, fiscal_year, 'symbol', 'length' FROM panel WHERE length(symbol) > 10"]
    + [f"SELECT 'financials', symbol, fiscal_year, '{a}', 'whole' FROM panel WHERE {_whole_fails(a)}"
       for a in AMOUNTS if a != "eps"]
    + ["SELECT 'financials', symbol, fiscal_year, 'eps', 'precision' FROM panel WHERE abs(eps) >= 1e8"]
    + [f"SELECT 'financials', symbol, fiscal_year, '{k}', 'precision' FROM panel WHERE abs({k}) >= 1e4" for k in KPIS]
) + ")\nSELECT * FROM fails"

_UNPARSED = [("income_statements", INCOME), ("balance_sheets", BALANCE), ("cash_flows", CASHFLOW)]
_VENDOR_NAMES = {
    "total_revenue": "Total Revenue", "net_income": "Net Income", "operating_income": "Operating Income",
    "gross_profit": "Gross Profit", "basic_eps": "Basic EPS", "ebitda": "EBITDA", "total_assets": "Total Assets",
    "total_liabilities_net_minority_interest": "Total Liabilities Net Minority Interest",
    "stockholders_equity": "Stockholders Equity", "current_assets": "Current Assets",
    "current_liabilities": "Current Liabilities", "long_term_debt": "Long Term Debt",
    "cash_and_cash_equivalents": "Cash And Cash Equivalents", "operating_cash_flow": "Operating Cash Flow",
    "free_cash_flow": "Free Cash Flow", "capital_expenditure": "Capital Expenditure",
}

UNPARSED_AMOUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, symbol, fiscal_year, '{_VENDOR_NAMES[src]}' AS vendor_name, {src} AS raw_text "
    f"FROM {t} WHERE {src} IS NOT NULL AND NOT regexp_matches({src}, '{NUMBER_RE}')"
    for t, cols in _UNPARSED for _, src in cols
)
