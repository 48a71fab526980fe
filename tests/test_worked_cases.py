"""Worked cases of the panel, KPI, ranking, band and label rules on small made-up inputs."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from finpanel.functions.labels import money_label, percent_label
from finpanel.functions.numbers import parse_amount
from finpanel.functions.rounding import round4_even
from finpanel.operators import quality, warehouse
from finpanel.operators.clean import MissingColumnsError
from finpanel.operators.kpis import add_growth, add_ratios
from finpanel.operators.latest import latest_rows
from finpanel.plans import panel as panel_plan
from finpanel.plans import reports

from builders import d, tables

PROFILE = ("AAA", "Alpha & Co", "Tech", "Software", "United States", "1000000", "USD")


def test_ratios(spark):
    row = dict(revenue=1000.0, gross_profit=400.0, operating_income=250.0, net_income=150.0, ebitda=300.0,
               total_assets=2000.0, total_liabilities=1250.0, equity=750.0, current_assets=600.0,
               current_liabilities=400.0, long_term_debt=500.0, cash=100.0, operating_cashflow=240.0,
               free_cashflow=180.0)
    df = add_ratios(spark.createDataFrame([row]))
    out = df.select(*[round4_even(F.col(c)).alias(c) for c in [
        "gross_margin", "operating_margin", "net_margin", "ebitda_margin", "roe", "roa", "current_ratio",
        "cash_ratio", "debt_to_equity", "debt_to_assets", "fcf_margin", "cash_conversion"]]).first()
    assert tuple(out) == (0.4, 0.25, 0.15, 0.3, 0.2, 0.075, 1.5, 0.25, 0.6667, 0.625, 0.18, 1.6)


def test_ratio_zero_divisor_is_null(spark):
    df = add_ratios(spark.createDataFrame([dict(
        revenue=0.0, gross_profit=1.0, operating_income=1.0, net_income=0.0, ebitda=None, total_assets=-0.0,
        total_liabilities=1.0, equity=0.0, current_assets=1.0, current_liabilities=0.0, long_term_debt=1.0,
        cash=1.0, operating_cashflow=1.0, free_cashflow=1.0)], schema=", ".join(
        f"{c} double" for c in ["revenue", "gross_profit", "operating_income", "net_income", "ebitda",
                                "total_assets", "total_liabilities", "equity", "current_assets",
                                "current_liabilities", "long_term_debt", "cash", "operating_cashflow",
                                "free_cashflow"])))
    r = df.first()
    for k in ["gross_margin", "net_margin", "ebitda_margin", "roe", "roa", "current_ratio", "cash_conversion"]:
        assert r[k] is None, k


GROWTH_VALUES = [None, 100.0, None, 150.0, 0.0, 0.0, 5.0, -10.0, -5.0, None]


@pytest.mark.parametrize("fill,expected", [
    (True, [None, None, 0.0, 0.5, -1.0, None, None, -3.0, -0.5, 0.0]),
    (False, [None, None, None, None, -1.0, None, None, -3.0, -0.5, None]),
])
def test_growth(spark, fill, expected):
    rows = [("S", d(f"{2010 + i}-12-31"), v, v, v) for i, v in enumerate(GROWTH_VALUES)]
    df = spark.createDataFrame(rows, "symbol string, fiscal_year date, revenue double, net_income double, eps double")
    out = add_growth(df, fill_gaps=fill).orderBy("fiscal_year").select(round4_even(F.col("revenue_growth"))).collect()
    assert [r[0] for r in out] == expected


@pytest.mark.parametrize("text,expected", [
    ("1e3", 1000.0), (" 12 ", 12.0), ("-1.5E-2", -0.015), (".5", 0.5), ("+7", 7.0),
    ("1,000", None), ("abc", None), ("1d", None), ("NaN", None), ("inf", None), ("", None),
    ("(1500000.0)", None), ("—", None), ("12O0000", None),
])
def test_number_rule(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_amount(F.col("t")).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize("x,expected", [(0.00015, 0.0001), (0.03125, 0.0312), (1.00005, 1.0001), (0.00305, 0.0031)])
def test_panel_rounding(spark, x, expected):
    assert spark.createDataFrame([(x,)], "x double").select(round4_even(F.col("x"))).first()[0] == expected


def _panel(spark, income, balance, cash, profiles, **kw):
    return panel_plan.build_panel(panel_plan.PanelInputs.from_tables(tables(spark, income, balance, cash, profiles, **kw)))


def test_sparse_rule_counts_all_22_columns(spark):
    # 13 NULLs of 22 stay; 14 go (the profile's six fields count too).
    income = [("AAA", "2020-12-31", 1, 1, 1, 1, 1, 1), ("BBB", "2020-12-31", 1, 1, 1, 1, None, None)]
    balance = [("AAA", "2020-12-31", 1, None, None, None, None, None, None)]
    profiles = [PROFILE]
    out = _panel(spark, income, balance, [], profiles)
    kept = {r["symbol"] for r in out.collect()}
    # AAA: 6 balance + 3 cash NULLs = 9 kept; BBB: 2 income + 7 + 3 + 6 profile = 18 dropped
    assert kept == {"AAA"}
    income2 = [("CCC", "2020-12-31", 1, 1, 1, 1, 1, 1), ("DDD", "2020-12-31", 1, 1, 1, 1, 1, None)]
    out2 = _panel(spark, income2, [], [], [])
    # CCC: 7 + 3 + 6 = 16 NULLs dropped
    assert out2.count() == 0
    income3 = [("EEE", "2020-12-31", 1, 1, 1, 1, 1, 1)]
    balance3 = [("EEE", "2020-12-31", 1, 1, 1, 1, 1, 1, 1)]
    out3 = _panel(spark, income3, balance3, [], [])
    # 3 cash flow + 6 profile = 9 NULLs: kept
    assert out3.count() == 1


def test_sparse_rule_threshold_boundary(spark):
    # 13 NULLs: kept. 14 NULLs: dropped.
    income = [("AAA", "2020-12-31", 1, 1, 1, 1, None, None), ("BBB", "2020-12-31", 1, 1, 1, None, None, None)]
    balance = [("AAA", "2020-12-31", 1, 1, 1, 1, 1, None, None), ("BBB", "2020-12-31", 1, 1, 1, 1, 1, None, None)]
    # AAA: 2 income + 2 balance + 3 cash + 6 profile = 13; BBB = 14
    out = _panel(spark, income, balance, [], [])
    assert {r["symbol"] for r in out.collect()} == {"AAA"}


def test_one_day_apart_stays_two_rows(spark):
    income = [("AAA", "2023-09-30", 10, 1, 1, 1, 1, 1)]
    balance = [("AAA", "2023-10-01", 1, 1, 1, 1, 1, 1, 1)]
    out = _panel(spark, income, balance, [], [PROFILE])
    assert sorted(str(r["fiscal_year"]) for r in out.collect()) == ["2023-09-30", "2023-10-01"]


def test_missing_optional_and_required_columns(spark):
    no_ebitda = [c for c in ["total_revenue", "net_income", "operating_income", "gross_profit", "basic_eps"]]
    income = [("AAA", "2020-12-31", 100, 10, 10, 10, 1)]
    balance = [("AAA", "2020-12-31", 1, 1, 1, 1, 1, 1, 1)]
    out = _panel(spark, income, balance, [], [PROFILE], income_cols=no_ebitda).first()
    assert out["ebitda"] is None and out["ebitda_margin"] is None and out["net_margin"] == 0.1
    no_revenue = ["net_income", "operating_income", "gross_profit", "basic_eps", "ebitda"]
    with pytest.raises(MissingColumnsError, match="total_revenue"):
        _panel(spark, [("AAA", "2020-12-31", 1, 1, 1, 1, 1)], balance, [], [PROFILE], income_cols=no_revenue)


def _facts(spark, rows):
    """Fact rows from (symbol, 'date', sector, net_margin, debt_to_equity, revenue)."""
    data = [
        (s, d(fy), int(fy[:4]), sec, None if nm is None else Decimal(str(nm)),
         None if de is None else Decimal(str(de)), rev, f"{s} Inc")
        for s, fy, sec, nm, de, rev in rows
    ]
    df = spark.createDataFrame(data, "symbol string, fiscal_year date, fiscal_year_int int, sector string, "
                               "net_margin decimal(8,4), debt_to_equity decimal(8,4), revenue long, name string")
    extra = {k: F.lit(None).cast("decimal(8,4)") for k in
             ["roe", "current_ratio", "revenue_growth", "fcf_margin", "gross_margin"]}
    return df.withColumns(extra).withColumn("fiscal_year_int", F.col("fiscal_year_int").cast("short"))


def test_sector_rank_and_mean(spark):
    f = _facts(spark, [("A", "2023-12-31", "X", 0.3, 1, 1), ("B", "2023-12-31", "X", 0.3, 1, 1),
                       ("C", "2023-12-31", "X", 0.1, 1, 1), ("D", "2023-12-31", "X", None, 1, 1)])
    out = {r["symbol"]: r for r in reports.sector_profitability_rank(f).collect()}
    assert [out[s]["sector_rank"] for s in "ABCD"] == [1, 1, 3, 4]
    assert out["A"]["sector_avg_margin_pct"] == 23.33


def test_latest_keeps_ties_within_year(spark):
    f = _facts(spark, [("A", "2022-12-31", "X", 0.1, 1, 1), ("A", "2023-12-31", "X", 0.1, 1, 1),
                       ("B", "2024-01-01", "X", 0.1, 1, 1), ("B", "2024-12-31", "X", 0.1, 1, 1)])
    got = sorted((r["symbol"], str(r["fiscal_year"])) for r in latest_rows(f).collect())
    assert got == [("A", "2023-12-31"), ("B", "2024-01-01"), ("B", "2024-12-31")]


@pytest.mark.parametrize("values,expected", [
    ([1, 1, 1, 9], {9: ("High Risk", 3.0)}),
    ([1, 1, 4], {4: ("Elevated", 2.0)}),
    ([3, 5], {5: ("Normal", 1.25)}),
    ([-2], {-2: ("High Risk", 1.0)}),
    ([1, -1], {1: ("High Risk", None), -1: ("Normal", None)}),
    ([None, 2], {2: ("Normal", 1.0), None: ("Normal", None)}),
])
def test_debt_bands(spark, values, expected):
    f = _facts(spark, [(f"S{i}", "2023-12-31", "X", 0.1, v, 1) for i, v in enumerate(values)])
    out = reports.debt_risk_flags(f).collect()
    for r in out:
        v = None if r["debt_to_equity"] is None else int(r["debt_to_equity"])
        if v in expected:
            assert (r["debt_flag"], r["ratio_vs_sector"]) == expected[v]
    if values == [1, 1, 1, 9]:
        assert sorted(r["ratio_vs_sector"] for r in out) == [0.33, 0.33, 0.33, 3.0]


def test_top_k_ties_by_symbol(spark):
    f = _facts(spark, [(s, "2023-12-31", "X", 0.2, 1, 1) for s in ["F", "B", "E", "A", "D", "C"]])
    out = reports.top_margin_per_year(f).orderBy("position").collect()
    assert [r["symbol"] for r in out] == ["A", "B", "C", "D", "E"]


def test_snapshot_puts_null_revenue_first(spark):
    f = _facts(spark, [("A", "2023-12-31", "X", 0.1, 1, 5), ("B", "2023-12-31", "X", 0.1, 1, None),
                       ("C", "2023-12-31", "X", 0.1, 1, 9)])
    assert [r["symbol"] for r in reports.latest_snapshot(f).collect()] == ["B", "C", "A"]


def test_revenue_history_exact_billions(spark):
    f = _facts(spark, [("A", f"{2020 + i}-12-31", "X", 0.1, 1, v)
                       for i, v in enumerate([None, 1_005_000_000, None, 2_000_000_000])])
    out = reports.revenue_history(f).orderBy("year").collect()
    assert [r["revenue_b"] for r in out] == [None, 1.01, None, 2.0]
    assert [r["cumulative_revenue_b"] for r in out] == [None, 1.01, 1.01, 3.01]
    assert [r["prior_year_revenue_b"] for r in out] == [None, None, 1.01, None]


def test_labels(spark):
    df = spark.createDataFrame([(0, Decimal("0")), (None, None), (2_340_000_000, Decimal("0.2417")),
                                (-400_000_000, Decimal("-0.0005"))], "r long, m decimal(8,4)")
    got = df.select(money_label(F.col("r")), percent_label(F.col("m"))).collect()
    assert [tuple(r) for r in got] == [("N/A", "N/A"), ("N/A", "N/A"), ("$2.3B", "24.2%"), ("$-0.4B", "-0.1%")]


def test_domain_audit_finds_three_violations(spark):
    income = [("ABCDEFGHIJK", "2020-12-31", "1.5", 1, 1, 1, 1, 1)]
    balance = [("ABCDEFGHIJK", "2020-12-31", 1, 1, 1, 1, 1, 1, 1)]
    cash = [("ABCDEFGHIJK", "2020-12-31", 1, 1, 1)]
    panel = _panel(spark, income, balance, cash, [])
    # revenue 1.5 is not whole, net_income / revenue is fine; make one KPI too large:
    panel = panel.withColumn("roe", F.lit(10000.0))
    got = sorted((r["table_name"], r["column_name"], r["rule"]) for r in quality.domain_audit(panel).collect())
    assert ("financials", "revenue", "whole") in got
    assert ("financials", "roe", "precision") in got
    assert ("financials", "symbol", "length") in got and ("companies", "symbol", "length") in got
    fact = warehouse.financials_fact(panel).first()
    assert fact["revenue"] is None and fact["roe"] is None


def test_statement_column_check_reports_missing_columns(spark):
    from finpanel.operators.clean import statement_column_check
    from builders import METRICS, statement

    t = {
        "income": statement(spark, ["net_income", "operating_income", "gross_profit", "basic_eps"], []),
        "balance": statement(spark, ["total_assets", "total_liabilities_net_minority_interest", "stockholders_equity",
                                     "current_assets", "current_liabilities", "long_term_debt",
                                     "cash_and_cash_equivalents"], []),
        "cashflow": statement(spark, ["operating_cash_flow", "free_cash_flow", "capital_expenditure"], []),
    }
    metrics = [dict(vendor_name=v, column_name=c, statement=s, required=r) for v, c, s, r in METRICS]
    got = sorted(tuple(r) for r in statement_column_check(spark, t, metrics).collect())
    assert got == [("income_statements", "EBITDA", "ebitda", False),
                   ("income_statements", "Total Revenue", "revenue", True)]
