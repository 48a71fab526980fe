"""Physical plan properties: no Python UDFs, no single-task windows, pushdown, partial top-k."""

from __future__ import annotations

import pytest

from finpanel import jobs
from finpanel.operators import sequence
from finpanel.plans import panel as panel_plan
from finpanel.sources import storage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PY_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("job", [
    jobs.master_panel, jobs.latest_snapshot, jobs.sector_profitability_rank, jobs.health_score,
    jobs.debt_risk_flags, jobs.collect_statements, jobs.collect_profiles, jobs.dash_risk_summary,
])
def test_no_python_in_plan(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(n in plan for n in PY_NODES), plan


@pytest.mark.parametrize("job", [jobs.health_score, jobs.metric_quartiles, jobs.sector_profitability_rank])
def test_no_single_partition_exchange(spark, sf0001, job):
    assert "SinglePartition" not in _plan(job(spark, sf0001))


def test_entity_filter_pushed_to_parquet(spark, sf0001):
    inputs = panel_plan.PanelInputs.read(spark, sf0001).for_symbols(["NA"])
    plan = _plan(panel_plan.kept_rows(inputs))
    # income, balance, cash flow and profile scans all skip other companies' row groups
    assert plan.count("EqualTo(symbol,NA)") >= 4, plan
    assert jobs.entity_history(spark, sf0001, "NA").count() > 0


def test_top_k_is_limited_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.top_margin_per_year(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_statement_merge_shuffles_each_table_once(spark, sf0001):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")  # plan as for tables too large to broadcast
    try:
        df = panel_plan.kept_rows(panel_plan.PanelInputs.read(spark, sf0001))
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
    finally:
        spark.conf.set(key, before)
    # keys of the three statements plus each statement, all on (symbol, fiscal_year); the
    # joined rows are not shuffled again before the profile join
    assert plan.count("SortMergeJoin") == 4
    assert len([ln for ln in plan.splitlines() if "Exchange hashpartitioning" in ln and "fiscal_year" in ln]) == 4


@pytest.mark.parametrize("job,most", [
    (jobs.master_panel, {"row_id"}), (jobs.panel_growth, {"fiscal_year"}), (jobs.growth_unfilled, {"fiscal_year"}),
    (jobs.health_score, {"fiscal_year", "fiscal_year_int", "name", "sector", *jobs.HEALTH}),
    (jobs.dash_growth_consistency_sector, {"fiscal_year", "fiscal_year_int", "name", "sector"}),
])
def test_growth_scan_writes_keys_and_measures_only(spark, sf0001, monkeypatch, job, most):
    written = []
    monkeypatch.setattr(sequence, "checkpoint", lambda df: written.append(set(df.columns)) or storage.checkpoint(df))
    job(spark, sf0001)
    assert written and all(columns <= {"symbol", "revenue", "net_income", "eps", "_mid", *most} for columns in written)
