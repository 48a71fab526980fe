"""Each job against its reference SQL over the sf0.01 tables."""

from __future__ import annotations

import pytest

from finpanel import jobs
from finpanel.plans import panel_sql as P
from finpanel.plans import reports_sql as R

from compare import spark_vs_sql
from conftest import data_root, duck_for

# Jobs whose result is fully determined by the tables.
EXACT = [
    (jobs.master_panel, P.MASTER_PANEL_SQL),
    (jobs.kpi_ratios, P.KPI_RATIOS_SQL),
    (jobs.sparse_rows_dropped, P.SPARSE_ROWS_DROPPED_SQL),
    (jobs.companies_dim, P.COMPANIES_DIM_SQL),
    (jobs.panel_summary, P.PANEL_SUMMARY_SQL),
    (jobs.null_profile, P.NULL_PROFILE_SQL),
    (jobs.sanity_checks, P.SANITY_CHECKS_SQL),
    (jobs.panel_coverage, P.PANEL_COVERAGE_SQL),
    (jobs.orphan_audit, P.ORPHAN_AUDIT_SQL),
    (jobs.unmatched_periods, P.UNMATCHED_PERIODS_SQL),
    (jobs.latest_snapshot, R.LATEST_SNAPSHOT_SQL),
    (jobs.sector_profitability_rank, R.SECTOR_PROFITABILITY_RANK_SQL),
    (jobs.sector_benchmarks, R.SECTOR_BENCHMARKS_SQL),
    (jobs.top_margin_per_year, R.TOP_MARGIN_PER_YEAR_SQL),
    (jobs.debt_risk_flags, R.DEBT_RISK_FLAGS_SQL),
    (jobs.debt_risk_flags_all_years, R.DEBT_RISK_FLAGS_ALL_YEARS_SQL),
    (jobs.dash_headline, R.DASH_HEADLINE_SQL),
    (jobs.dash_revenue_by_company, R.DASH_REVENUE_BY_COMPANY_SQL),
    (jobs.dash_sector_revenue_share, R.DASH_SECTOR_REVENUE_SHARE_SQL),
    (jobs.dash_revenue_trend, R.DASH_REVENUE_TREND_SQL),
    (jobs.dash_margin_comparison, R.DASH_MARGIN_COMPARISON_SQL),
    (jobs.dash_sector_vs_overall_margin, R.DASH_SECTOR_VS_OVERALL_MARGIN_SQL),
    (jobs.dash_revenue_vs_margin, R.DASH_REVENUE_VS_MARGIN_SQL),
    (jobs.dash_liquidity_vs_leverage, R.DASH_LIQUIDITY_VS_LEVERAGE_SQL),
    (jobs.dash_growth_consistency_sector, R.DASH_GROWTH_CONSISTENCY_SECTOR_SQL),
    (jobs.dash_growth_consistency_company, R.DASH_GROWTH_CONSISTENCY_COMPANY_SQL),
    (jobs.leverage_vs_sector, R.LEVERAGE_VS_SECTOR_SQL),
    (jobs.kpi_completeness, R.KPI_COMPLETENESS_SQL),
    (jobs.dash_leverage_status, R.DASH_LEVERAGE_STATUS_SQL),
    (jobs.dash_sector_growth_trend, R.DASH_SECTOR_GROWTH_TREND_SQL),
    (jobs.peer_relative_kpis, R.PEER_RELATIVE_KPIS_SQL),
    (jobs.entity_history, R.ENTITY_HISTORY_SQL),
    (jobs.key_audit, P.KEY_AUDIT_SQL),
    (jobs.domain_audit, P.DOMAIN_AUDIT_SQL),
    (jobs.unparsed_amounts, P.UNPARSED_AMOUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_reference(spark, sf001, duck001, job, sql):
    spark_vs_sql(job(spark, sf001), duck001, sql, rel=1e-9)


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_job_matches_reference_on_odd_rows(spark, job, sql):
    """The same comparison on the small tables with NULLs, repeated rows and repeated keys."""
    path = str(data_root() / "odd")
    spark_vs_sql(job(spark, path), duck_for(path), sql, rel=1e-9)


def test_financials_fact_matches_reference(spark, sf001, duck001):
    spark_vs_sql(jobs.financials_fact(spark, sf001), duck001, P.FINANCIALS_FACT_SQL, drop=("id",))


def _unique_keys(duck, table_sql):
    rows = duck.sql(
        f"WITH {table_sql} SELECT symbol FROM panel GROUP BY symbol HAVING count(*) = count(DISTINCT fiscal_year)"
    ).fetchall()
    return {r[0] for r in rows}


@pytest.fixture(scope="module")
def clean_symbols(duck001):
    """Symbols whose panel periods are unique, where growth and running values are fixed."""
    return _unique_keys(duck001, P.panel_cte())


# Jobs whose values depend on the order of rows sharing (symbol, fiscal_year); compared on
# symbols without such rows.
ORDERED = [
    (jobs.panel_growth, P.PANEL_GROWTH_SQL),
    (jobs.growth_unfilled, P.GROWTH_UNFILLED_SQL),
    (jobs.revenue_history, R.REVENUE_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_job_matches_reference(spark, sf001, duck001, clean_symbols, job, sql):
    spark_vs_sql(job(spark, sf001), duck001, sql, where=lambda r: r["symbol"] in clean_symbols)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_job_with_repeated_periods(spark, job, sql, folder):
    """Rows sharing (symbol, fiscal_year) are ordered by their amounts on both sides, so
    the values match for every company, repeated periods included."""
    path = str(data_root() / folder)
    spark_vs_sql(job(spark, path), duck_for(path), sql)


# Quartile buckets: rows sharing (symbol, fiscal_year) may swap positions (the order among
# them is open), which never moves any other row.
BUCKETED = [
    (jobs.health_score, R.HEALTH_SCORE_SQL),
    (jobs.health_score_nulls_first, R.HEALTH_SCORE_NULLS_FIRST_SQL),
    (jobs.metric_quartiles, R.METRIC_QUARTILES_SQL),
    (jobs.dash_health_rank, R.DASH_HEALTH_RANK_SQL),
    (jobs.dash_risk_summary, R.DASH_RISK_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", BUCKETED, ids=[j.__name__ for j, _ in BUCKETED])
def test_bucketed_job_matches_reference(spark, sf001, duck001, job, sql):
    spark_vs_sql(job(spark, sf001), duck001, sql)


# A rank counts every row with a higher score, including rows whose buckets are open, so
# the rank dataset is compared on sf0.01 only.
ROW_LEVEL_BUCKETED = [(j, q) for j, q in BUCKETED if j is not jobs.dash_health_rank]


@pytest.mark.parametrize("job,sql", ROW_LEVEL_BUCKETED, ids=[j.__name__ for j, _ in ROW_LEVEL_BUCKETED])
def test_bucketed_job_on_odd_rows(spark, job, sql):
    path = str(data_root() / "odd")
    con = duck_for(path)
    clean = _unique_keys(con, P.panel_cte())
    spark_vs_sql(job(spark, path), con, sql, where=lambda r: r["symbol"] in clean)
