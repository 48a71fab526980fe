"""Approximate statistics stay within their stated error against exact values."""

from __future__ import annotations

from collections import defaultdict

from finpanel import jobs


def test_company_count_error(spark, sf001):
    approx = {(r["sector"], r["year"]): r["company_count_approx"] for r in jobs.approx_company_count(spark, sf001).collect()}
    exact = {(r["sector"], r["year"]): r["company_count"] for r in jobs.sector_benchmarks(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_margin_quartiles_rank_error(spark, sf001):
    facts = jobs.enriched_facts(spark, sf001)
    values = defaultdict(list)
    for r in facts.select("sector", "fiscal_year_int", "net_margin").collect():
        if r["net_margin"] is not None:
            values[(r["sector"], r["fiscal_year_int"])].append(float(r["net_margin"]))
    out = jobs.approx_margin_quartiles(spark, sf001).collect()
    assert len(out) == len(values)
    for r in out:
        xs = values[(r["sector"], r["year"])]
        assert r["n"] == len(xs)
        for p, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in xs
            assert sum(x < v for x in xs) <= (p + 0.01) * len(xs)
            assert sum(x <= v for x in xs) >= (p - 0.01) * len(xs)
