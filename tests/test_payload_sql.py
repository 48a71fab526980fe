"""Collection jobs against their reference SQL over the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from finpanel import jobs
from finpanel.sources import payloads_sql as Q

from compare import spark_vs_sql
from conftest import data_root, duck_for

CASES = [
    (jobs.collect_statements, Q.COLLECT_STATEMENTS_SQL),
    (jobs.collect_profiles, Q.COLLECT_PROFILES_SQL),
    (jobs.ingest_rejects, Q.INGEST_REJECTS_SQL),
    (jobs.collect_counts, Q.COLLECT_COUNTS_SQL),
    (jobs.restated_values, Q.RESTATED_VALUES_SQL),
    (jobs.universe_fetch_gaps, Q.UNIVERSE_FETCH_GAPS_SQL),
    (jobs.fetch_latency, Q.FETCH_LATENCY_SQL),
    (jobs.panel_schema_drift_union, Q.STATEMENT_UNION_SQL),
    (jobs.statement_upsert, Q.STATEMENT_UPSERT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_collection_matches_reference(spark, job, sql, folder):
    path = str(data_root() / folder)
    spark_vs_sql(job(spark, path), duck_for(path), sql)
