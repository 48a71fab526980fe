"""A panel without rows is a result like any other: every job reports it and none stops."""

from __future__ import annotations

import pytest

from builders import tables
from finpanel import jobs


@pytest.fixture(scope="module", params=["no rows", "only sparse rows"])
def folder(request, spark, tmp_path_factory):
    """Made-up tables that leave no panel row; the second has rows, which the sparse-row rule drops."""
    path = tmp_path_factory.mktemp("tables")
    income = [("AAA", "2023-12-31", 1, None, None, None, None, None)] if request.param != "no rows" else []
    for name, df in tables(spark, income, [], [], []).items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path), len(income)


def test_build_report_of_an_empty_panel(spark, folder):
    path, dropped = folder
    assert jobs.master_panel(spark, path).isEmpty()
    assert [tuple(r) for r in jobs.panel_build_report(spark, path).collect()] == [(0, 0, [], dropped)]


@pytest.mark.parametrize("job", [
    jobs.null_profile, jobs.latest_snapshot, jobs.revenue_history, jobs.health_score, jobs.sector_benchmarks, jobs.key_audit,
    jobs.companies_dim, jobs.panel_growth,
])
def test_jobs_on_an_empty_panel(spark, folder, job):
    assert job(spark, folder[0]).isEmpty()


def test_sanity_checks_of_an_empty_panel(spark, folder):
    assert {tuple(r)[1:] for r in jobs.sanity_checks(spark, folder[0]).collect()} == {(0, False)}
