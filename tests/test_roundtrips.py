"""Sinks and refresh jobs: exact CSV round trip, audited publish, restarts, incremental refresh."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from finpanel import jobs
from finpanel.plans import publish, refresh
from finpanel.schema import PANEL_COLUMNS, PANEL_DDL
from finpanel.sources import csv, payloads as pl, storage
from finpanel.sources.bucketed import BucketedTables
from finpanel.sources.raw import read_table

from compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.select(*PANEL_COLUMNS).collect()]


def _fresh_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_round_trip_is_exact(spark, sf0001):
    panel = jobs.master_panel(spark, sf0001)
    template = panel.first().asDict()
    odd = []
    # made-up text that CSV handling commonly damages
    for i, text in enumerate(['a, b', 'say "hi"', "two\nlines", "Ča & Ø'strom ", "", None, "NA", "  lead"]):
        row = dict(template)
        row.update(symbol="NA" if i == 6 else f"X{i}", name=text, industry=text, sector=text)
        odd.append(row)
    extra = spark.createDataFrame([tuple(r[c] for c in PANEL_COLUMNS) for r in odd], PANEL_DDL)
    df = panel.unionByName(extra)
    path = f"{_fresh_dir()}/panel_csv"
    csv.write_csv(df, path)
    back = csv.read_csv(spark, path)
    assert back.schema == spark.createDataFrame([], PANEL_DDL).schema
    assert_same_rows(_rows(back), _rows(df), PANEL_COLUMNS, rel=0.0)


def test_publish_counts_and_strict_audit(spark, sf0001):
    root = _fresh_dir()
    panel = jobs.master_panel(spark, sf0001)
    counts = {r["table_name"]: r["rows"] for r in publish.load_warehouse(panel, root).collect()}
    assert counts == {"companies": jobs.companies_dim(spark, sf0001).count(), "financials": panel.count()}
    bad = panel.withColumn("roe", F.lit(123456.0))
    with pytest.raises(publish.AuditFailed):
        publish.load_warehouse(bad, root, strict=True)
    companies, financials = publish.read_warehouse(spark, root)
    assert financials.count() == counts["financials"]
    assert financials.filter(F.col("roe") == 123456).count() == 0
    assert dict(financials.dtypes)["fiscal_year_int"] == "smallint"


def _collect_inputs(spark, folder):
    payloads = pl.read_payloads(spark, f"{folder}/statement_payloads.parquet")
    universe = pl.read_universe(spark, f"{folder}/universe.parquet")
    return payloads, universe, read_table(spark, folder, "metric_map")


def test_end_to_end_restart_gives_same_result(spark, sf0001):
    payloads, universe, metric_map = _collect_inputs(spark, sf0001)
    clean_root, stopped_root = _fresh_dir(), _fresh_dir()
    full = {r["table_name"]: r["rows"] for r in
            refresh.end_to_end_refresh(spark, payloads, universe, metric_map, clean_root).collect()}
    # a run that stopped after the collection stage, then started again
    refresh.collect_stage(payloads, universe, stopped_root)
    resumed = {r["table_name"]: r["rows"] for r in
               refresh.end_to_end_refresh(spark, payloads, universe, metric_map, stopped_root).collect()}
    again = {r["table_name"]: r["rows"] for r in
             refresh.end_to_end_refresh(spark, payloads, universe, metric_map, stopped_root).collect()}
    assert full == resumed == again
    assert set(full) == {"income_statements", "balance_sheets", "cash_flows", "company_info", "master_panel",
                         "companies", "financials"}


def test_incremental_refresh_equals_full_build(spark, sf0001):
    payloads, universe, metric_map = _collect_inputs(spark, sf0001)
    full_root, inc_root = _fresh_dir(), _fresh_dir()
    refresh.end_to_end_refresh(spark, payloads, universe, metric_map, full_root)
    full_panel = refresh.read_group(spark, full_root, refresh.PANEL_GROUP, "master_panel")
    cuts = refresh.landing_cutoffs(payloads, 3)
    for c in cuts:
        assert refresh.incremental_refresh(spark, payloads, universe, metric_map, inc_root, c)
    # a restart re-offers the last batch: it is not applied twice
    assert not refresh.incremental_refresh(spark, payloads, universe, metric_map, inc_root, cuts[-1])
    inc_panel = refresh.read_incremental(spark, inc_root)
    assert_same_rows(_rows(inc_panel), _rows(full_panel), PANEL_COLUMNS, rel=1e-12)
    fin = refresh.read_incremental(spark, inc_root, "financials")
    assert fin.select("id").distinct().count() == fin.count() == full_panel.count()


def test_dashboard_refresh_for_one_year(spark, sf0001):
    root = _fresh_dir()
    publish.load_warehouse(jobs.panel(spark, sf0001), root)
    latest = {r["dataset_name"]: r["rows"] for r in publish.dashboard_refresh(spark, root).collect()}
    year = {r["dataset_name"]: r["rows"] for r in publish.dashboard_refresh(spark, root, year=2023).collect()}
    assert latest.keys() == year.keys() and len(latest) == 14
    facts_2023 = publish.read_warehouse(spark, root)[1].filter("fiscal_year_int = 2023").count()
    assert year["dash_revenue_vs_margin"] == facts_2023
    assert year["dash_margin_comparison"] == 3 * facts_2023
    snapshot = publish.read_dataset(spark, root, publish.DASHBOARD_GROUP, "latest_snapshot")
    assert set(r["year"] for r in snapshot.collect()) == {2023}


def test_views_answer_sql(spark, sf0001):
    root = _fresh_dir()
    panel = jobs.panel(spark, sf0001)
    publish.load_warehouse(panel, root)
    assert publish.register_views(spark, root) == ["companies", "financials", "v_latest_snapshot"]
    latest_sql = spark.sql("""
        SELECT f.symbol, f.fiscal_year FROM financials f JOIN companies c USING (symbol)
        WHERE f.fiscal_year_int = (SELECT max(g.fiscal_year_int) FROM financials g WHERE g.symbol = f.symbol)
    """)
    assert latest_sql.count() == spark.table("v_latest_snapshot").count()
    by_sector = spark.sql("SELECT sector, count(DISTINCT symbol) AS n FROM companies GROUP BY sector")
    assert by_sector.agg({"n": "sum"}).first()[0] == spark.table("companies").count()


def test_reports_run_counts_match_the_reports(spark, sf0001):
    counts = {r["report_name"]: r["rows"] for r in jobs.reports_run(spark, sf0001).collect()}
    assert counts["latest_snapshot"] == jobs.latest_snapshot(spark, sf0001).count()
    assert counts["top_margin_per_year"] == jobs.top_margin_per_year(spark, sf0001).count()
    assert counts["revenue_history"] == jobs.financials_fact(spark, sf0001).count()
    assert spark.table("v_latest_snapshot").count() == counts["latest_snapshot"]


def test_keyed_merge_is_idempotent(spark, sf0001):
    payloads, universe, _ = _collect_inputs(spark, sf0001)
    root = _fresh_dir()
    items = pl.all_usable_items(payloads, universe)
    cols = ["symbol", "statement", "fiscal_year", "metric", "value", "fetch_id", "fetched_at"]
    once = sorted(tuple(r) for r in refresh.merge_statement_items(spark, root, items).select(*cols).collect())
    twice = sorted(tuple(r) for r in refresh.merge_statement_items(spark, root, items).select(*cols).collect())
    assert once == twice and len(once) > 0


# Payload rows invented for the tests below: one company whose later fetch is empty.
def _landed(spark, rows):
    from datetime import datetime

    day = [datetime(2024, 1, d) for d in range(1, 6)]
    return spark.createDataFrame(
        [(i, s, "income", "ok", body, day[d], day[d]) for i, (s, body, d) in enumerate(rows)], pl.PAYLOAD_SCHEMA
    )


BODY = '{"2023-12-31": {"Total Revenue": 5.0, "Net Income": 1.0}}'


def test_bucketed_tables_drop_emptied_buckets_and_ignore_a_stopped_batch(spark):
    root = _fresh_dir()
    rows = spark.createDataFrame([("A", 1), ("B", 2)], "symbol string, x int")
    store = BucketedTables(spark, root)
    store.replace("t", rows, store.touched(rows))
    assert BucketedTables(spark, root).read("t") is None  # a stop before the switch
    store.commit(1)
    later = BucketedTables(spark, root)
    later.replace("t", rows.limit(0), later.touched(rows.filter("symbol = 'A'")))
    assert BucketedTables(spark, root).read("t").count() == 2
    later.commit(2)
    assert [r.symbol for r in BucketedTables(spark, root).read("t").collect()] == ["B"]


def test_incremental_refresh_forgets_companies_without_rows(spark, sf0001):
    payloads, universe, metric_map = _collect_inputs(spark, sf0001)
    symbol = universe.orderBy("symbol").first()["symbol"]
    landed = _landed(spark, [(symbol, "{}", 0), (symbol, BODY, 1), (symbol, "{}", 2)])
    root = _fresh_dir()
    for cut in sorted(r[0] for r in landed.select(F.unix_micros("landed_at")).collect()):
        refresh.incremental_refresh(spark, landed, universe, metric_map, root, cut)
    assert refresh.read_incremental(spark, root, "latest_fetches").count() == 1
    assert refresh.read_incremental(spark, root).count() == 0


def test_end_to_end_takes_in_new_payloads(spark, sf0001):
    payloads, universe, metric_map = _collect_inputs(spark, sf0001)
    root = _fresh_dir()

    def panel_rows(landed):
        counts = refresh.end_to_end_refresh(spark, landed, universe, metric_map, root).collect()
        return {r["table_name"]: r["rows"] for r in counts}["master_panel"]

    first = panel_rows(payloads.filter(F.xxhash64("symbol") % 2 == 0))
    assert panel_rows(payloads) > first


def test_domain_violations_are_recorded(spark, sf0001):
    root = _fresh_dir()
    bad = jobs.master_panel(spark, sf0001).withColumn("roe", F.lit(123456.0))
    publish.load_warehouse(bad, root)
    assert storage.read_group_table(spark, root, publish.WAREHOUSE, "domain_audit").count() >= bad.count() > 0


def test_payload_must_be_one_json_object(spark):
    # Texts invented to be almost JSON.
    texts = ['{"a":1}', ' {"a":{"b":null}}\n', '{}', '{"a":1} x', "{'a':1}", '{"a":1}]', '[{"a":1}]', '{"a":1},{"b":2}', "", None, '{"a":']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    good = rows.select("i", pl.is_object(F.col("t")).alias("ok")).filter("ok").collect()
    assert sorted(r.i for r in good) == [0, 1, 2]
