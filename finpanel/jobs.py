"""Named jobs: one function per job, each taking ``(spark, source_dir)``.

``source_dir`` is a folder of Parquet tables named ``<table>.parquet``: the raw statement
tables, company profiles and metric map, and for the collection jobs the landed payloads
and the universe. Every job reads its inputs there and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from finpanel.operators import clean as clean_ops
from finpanel.operators import quality, warehouse
from finpanel.plans import dashboard, extras, history, publish, refresh
from finpanel.plans import panel as panel_plan
from finpanel.plans import reports
from finpanel.schema import AMOUNTS, GROWTH_KPIS, KPIS, PANEL_COLUMNS, USUAL_METRICS
from finpanel.sources import csv, storage
from finpanel.sources import payloads as pl
from finpanel.sources.raw import read_raw_tables, read_table


# Panel ------------------------------------------------------------------------------------

def _inputs(spark: SparkSession, source_dir: str) -> panel_plan.PanelInputs:
    return panel_plan.PanelInputs.read(spark, source_dir)


#: The panel without growth, which alone needs a sort of all rows.
PLAIN_COLUMNS = [c for c in PANEL_COLUMNS if c not in GROWTH_KPIS]
#: What the snapshot and the sector benchmarks show, and the KPIs behind the health score.
OVERVIEW = ["revenue", "net_margin", "roe", "current_ratio", "debt_to_equity", "revenue_growth"]
HEALTH = [kpi for kpi, _ in reports.HEALTH_WEIGHTS]


def panel(spark: SparkSession, source_dir: str, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """The cleaned company-by-period panel, or some of its columns, not written.

    With growth columns all rows are sorted into a checkpoint while the plan is built;
    without them the panel stays lazy.
    """
    return panel_plan.build_panel(_inputs(spark, source_dir), columns=columns)


def master_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, write and validate the panel; returns the written panel.

    Beside the panel the run writes its summary (rows, companies, years, dropped rows), the
    NULL profile and the sanity checks.
    """
    return refresh.publish_panel(_inputs(spark, source_dir), run_dir(spark, "master_panel"))


def panel_build_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What one build of the panel kept and dropped: rows, companies, years and dropped rows."""
    root = run_dir(spark, "panel_build_report")
    refresh.publish_panel(_inputs(spark, source_dir), root)
    return refresh.read_group(spark, root, refresh.PANEL_GROUP, "panel_summary")


def kpi_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twelve same-period KPI ratios of every panel row."""
    return panel_plan.ratio_view(_inputs(spark, source_dir))


def panel_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of revenue, net income and EPS against the previous panel row, gaps filled."""
    return panel_plan.growth_view(_inputs(spark, source_dir), fill_gaps=True)


def growth_unfilled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth without forward filling: a missing value or base gives NULL growth."""
    return panel_plan.growth_view(_inputs(spark, source_dir), fill_gaps=False)


def sparse_rows_dropped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merged rows removed by the panel's sparse-row rule, with their NULL count."""
    return panel_plan.sparse_rows(_inputs(spark, source_dir))


def companies_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company dimension: one row per symbol surviving in the panel."""
    return warehouse.companies_dim(panel(spark, source_dir, PLAIN_COLUMNS))


def financials_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 35-column fact table with storage types and a row key."""
    return warehouse.financials_fact(panel(spark, source_dir))


def plain_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with name and sector but no growth, for reports that read them once."""
    return warehouse.financials_fact(panel(spark, source_dir, PLAIN_COLUMNS), keep=("name", "sector"))


def enriched_facts(spark: SparkSession, source_dir: str, columns: list[str] = AMOUNTS + KPIS) -> DataFrame:
    """Keys, name, sector and the given ``columns`` of the fact rows, materialised once.

    Without ``columns`` all amounts and KPIs are kept.

    Name and sector come from the same panel rows, whose profile fields equal the
    dimension's, so they are carried along instead of joining the dimension back. The
    reports use the facts in several branches (latest keys, peer groups, histograms), so the
    facts are checkpointed to the shared folder: the statement joins run once, not once per
    branch, and a lost executor does not send the reports back to the raw tables.
    """
    keys = ["symbol", "fiscal_year", "fiscal_year_int", "name", "sector"]
    facts = warehouse.financials_fact(panel(spark, source_dir, [*keys, *columns]), keep=("name", "sector"))
    return storage.checkpoint(facts.select("id", *keys, *columns))


def staged_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel materialised once in the shared folder, for jobs that read it repeatedly."""
    return storage.checkpoint(panel(spark, source_dir))


# Reports ----------------------------------------------------------------------------------

def latest_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest-period snapshot of every company, also published as view v_latest_snapshot."""
    snapshot = reports.latest_snapshot(enriched_facts(spark, source_dir, OVERVIEW))
    snapshot.createOrReplaceTempView("v_latest_snapshot")
    return snapshot


def sector_profitability_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest net margin ranked within each sector beside the sector mean."""
    return reports.sector_profitability_rank(enriched_facts(spark, source_dir, ["net_margin"]))


def revenue_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue history per company with growth, running total and prior value."""
    return reports.revenue_history(enriched_facts(spark, source_dir, [*AMOUNTS, "revenue_growth"]))


def health_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite health score of each latest row; missing KPIs count as best."""
    return reports.health_score(enriched_facts(spark, source_dir, HEALTH), nulls_last=True)


def health_score_nulls_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """Health score variant in which missing KPIs score worst."""
    return reports.health_score(enriched_facts(spark, source_dir, HEALTH), nulls_last=False)


def metric_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global quartile buckets of the five health KPIs for each latest row."""
    return reports.metric_quartiles(enriched_facts(spark, source_dir, HEALTH))


def sector_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean KPIs and distinct company count per sector and year."""
    return reports.sector_benchmarks(enriched_facts(spark, source_dir, OVERVIEW))


def top_margin_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five highest net margins of each year."""
    return reports.top_margin_per_year(enriched_facts(spark, source_dir, ["net_margin", "revenue"]))


def debt_risk_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest leverage flagged against the sector-year mean."""
    return reports.debt_risk_flags(enriched_facts(spark, source_dir, ["debt_to_equity"]))


def debt_risk_flags_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debt bands for every company-period against its sector-year mean."""
    return reports.debt_risk_flags_all_years(enriched_facts(spark, source_dir, ["debt_to_equity"]))


# Quality ----------------------------------------------------------------------------------



def panel_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, distinct companies and the sorted years of the panel."""
    return quality.panel_summary(panel(spark, source_dir, PLAIN_COLUMNS))


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numeric panel columns with more than ten percent NULLs, worst first."""
    return quality.null_profile(panel(spark, source_dir))


def sanity_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows breaking each of the three sanity rules."""
    return quality.sanity_checks(panel(spark, source_dir, PLAIN_COLUMNS))


def key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL or repeated keys of the dimension, one row per panel symbol, and of the fact table."""
    keys = storage.checkpoint(panel(spark, source_dir, ["symbol", "fiscal_year"]))
    return quality.key_audit(keys.select("symbol").distinct(), keys)


def orphan_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel companies without a company profile."""
    return quality.orphan_audit(panel(spark, source_dir, PLAIN_COLUMNS), read_table(spark, source_dir, "company_profiles"))


def domain_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Values that break the warehouse's declared lengths, whole amounts or precision."""
    return quality.domain_audit(staged_panel(spark, source_dir))


def entity_history(spark: SparkSession, source_dir: str, symbol: str = "NA") -> DataFrame:
    """One company's history with readable labels (default symbol: the text 'NA').

    Only that company's raw rows are read: the symbol filter goes to the table scans.
    """
    panel = panel_plan.build_panel(_inputs(spark, source_dir).for_symbols([symbol]), columns=PLAIN_COLUMNS)
    facts = warehouse.financials_fact(panel, keep=("name", "sector"))
    return quality.entity_history(facts, symbol)


def statement_column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped vendor columns missing from each raw statement table."""
    inputs = _inputs(spark, source_dir)
    return clean_ops.statement_column_check(spark, inputs.statements, inputs.metrics)


def unmatched_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Period ends present in some statement tables but not all three."""
    t = read_raw_tables(spark, source_dir)
    return quality.unmatched_periods(t["income_statements"], t["balance_sheets"], t["cash_flows"])


def panel_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per company: year span, period count and missing years in the panel."""
    return quality.panel_coverage(panel(spark, source_dir, PLAIN_COLUMNS))


def unparsed_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw statement cells whose text is not a number."""
    inputs = _inputs(spark, source_dir)
    return quality.unparsed_amounts(inputs.statements, inputs.metrics)


# Collection -------------------------------------------------------------------------------



def _payload_inputs(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    base = source_dir.rstrip("/")
    return (
        pl.read_payloads(spark, f"{base}/statement_payloads.parquet"),
        pl.read_universe(spark, f"{base}/universe.parquet"),
    )


def _collected(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Run the collection stage into a fresh folder and read back one of its tables.

    The stage writes the rejects, the long statement rows, the three wide statement tables
    and the profiles together.
    """
    root = run_dir(spark, "collect")
    refresh.collect_stage(*_payload_inputs(spark, source_dir), root)
    return refresh.read_group(spark, root, refresh.RAW_GROUP, table)


def collect_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long statement rows from the latest usable fetch per universe symbol and kind.

    Writes the wide income, balance and cash-flow tables, the profiles and the rejects.
    """
    return _collected(spark, source_dir, "statements_long")


def collect_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One company profile per universe symbol from its latest usable info fetch."""
    return _collected(spark, source_dir, "company_profiles")


def ingest_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed payload rows that yield no data, with the first reason, written beside the
    collected tables."""
    return _collected(spark, source_dir, "ingest_rejects")


def collect_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and company counts of each raw table the collection writes."""
    payloads, universe = _payload_inputs(spark, source_dir)
    return pl.collect_counts(pl.collect_statements(payloads, universe), universe)


def restated_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement items whose value changed between fetches."""
    return pl.restated_values(*_payload_inputs(spark, source_dir))


def universe_fetch_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Universe symbols lacking a usable fetch of a kind, with what was tried."""
    return pl.universe_fetch_gaps(*_payload_inputs(spark, source_dir))


# Dashboard datasets -----------------------------------------------------------------------



def dash_headline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Headline figures over each company's latest period."""
    return dashboard.headline(enriched_facts(spark, source_dir, ["revenue", "net_margin", "roe", "debt_to_equity"]))


def dash_revenue_by_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revenue of each company."""
    return dashboard.revenue_by_company(enriched_facts(spark, source_dir, ["revenue"]))


def dash_sector_revenue_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each sector's share of total latest revenue."""
    return dashboard.sector_revenue_share(enriched_facts(spark, source_dir, ["revenue"]))


def dash_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per year."""
    return dashboard.revenue_trend(plain_facts(spark, source_dir))


def dash_margin_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross, net and free-cash-flow margins of each latest row, long form."""
    return dashboard.margin_comparison(enriched_facts(spark, source_dir, ["gross_margin", "net_margin", "fcf_margin"]))


def dash_sector_vs_overall_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean latest net margin per sector against the overall mean."""
    return dashboard.sector_vs_overall_margin(enriched_facts(spark, source_dir, ["net_margin"]))


def dash_revenue_vs_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revenue against latest net margin per company."""
    return dashboard.revenue_vs_margin(enriched_facts(spark, source_dir, ["revenue", "net_margin"]))


def dash_sector_growth_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean revenue growth per sector and year."""
    return dashboard.sector_growth_trend(enriched_facts(spark, source_dir, OVERVIEW))


def dash_leverage_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Traffic-light leverage status of each latest row."""
    return dashboard.leverage_status(enriched_facts(spark, source_dir, ["debt_to_equity"]))


def dash_health_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies ranked by health score."""
    return dashboard.health_rank(enriched_facts(spark, source_dir, HEALTH))


def dash_liquidity_vs_leverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest current ratio against latest debt-to-equity per company."""
    return dashboard.liquidity_vs_leverage(enriched_facts(spark, source_dir, ["current_ratio", "debt_to_equity"]))


def dash_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk table of latest rows: debt flag, liquidity and health score."""
    return dashboard.risk_summary(enriched_facts(spark, source_dir, [*HEALTH, "debt_to_equity"]))


def dash_growth_consistency_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steadiness of revenue growth per sector."""
    return dashboard.growth_consistency_sector(enriched_facts(spark, source_dir, ["revenue_growth"]))


def dash_growth_consistency_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """Steadiness of revenue growth per company."""
    return dashboard.growth_consistency_company(enriched_facts(spark, source_dir, ["revenue_growth"]))


# Publishing and refresh -------------------------------------------------------------------

def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` inside the cluster's shared folder."""
    return f"{storage.shared_dir(spark).rstrip('/')}/finpanel-runs/{job}-{storage.new_version()}"


def _staged_panel(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """The panel written once to ``root`` and read back, so later stages reuse it."""
    path = f"{root}/staged_panel"
    panel(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _published(spark: SparkSession, source_dir: str, job: str) -> str:
    root = run_dir(spark, job)
    publish.load_warehouse(_staged_panel(spark, source_dir, root), root)
    return root


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit and publish the dimension and fact table; counts read back."""
    root = run_dir(spark, "load_warehouse")
    return publish.load_warehouse(_staged_panel(spark, source_dir, root), root)


def reports_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven reports on the published warehouse, with their row counts."""
    return publish.reports_run(spark, _published(spark, source_dir, "reports_run"))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard dataset rebuilt from the published warehouse, with row counts."""
    return publish.dashboard_refresh(spark, _published(spark, source_dir, "dashboard_refresh"))


def end_to_end_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Collection, cleaning and warehouse load from landed payloads, with table counts.

    Tables go to ``root``; a call with the same root goes on with a run that stopped. Without
    it every call writes to a folder of its own.
    """
    payloads, universe = _payload_inputs(spark, source_dir)
    metric_map = read_table(spark, source_dir, "metric_map")
    return refresh.end_to_end_refresh(spark, payloads, universe, metric_map, root or run_dir(spark, "end_to_end"))


def incremental_panel_refresh(spark: SparkSession, source_dir: str, batches: int = 4) -> DataFrame:
    """The panel refreshed batch by batch in landing order, replacing changed companies."""
    payloads, universe = _payload_inputs(spark, source_dir)
    metric_map = read_table(spark, source_dir, "metric_map")
    root = run_dir(spark, "incremental")
    for cutoff in refresh.landing_cutoffs(payloads, batches):
        refresh.incremental_refresh(spark, payloads, universe, metric_map, root, cutoff)
    return refresh.read_incremental(spark, root)


def panel_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel written as CSV with a header and read back with declared types."""
    path = f"{run_dir(spark, 'panel_csv')}/panel_csv"
    csv.write_csv(panel(spark, source_dir), path)
    return csv.read_csv(spark, path)


def statement_upsert(spark: SparkSession, source_dir: str, batches: int = 3) -> DataFrame:
    """Every usable statement fetch merged into a keyed long table, in landing batches."""
    payloads, universe = _payload_inputs(spark, source_dir)
    root = run_dir(spark, "statement_upsert")
    result = None
    lo = None
    for cutoff in refresh.landing_cutoffs(payloads, batches) or [0]:
        landed = F.unix_micros("landed_at")
        window = landed <= F.lit(cutoff) if lo is None else (landed > F.lit(lo)) & (landed <= F.lit(cutoff))
        items = pl.all_usable_items(payloads.filter(window), universe)
        result = refresh.merge_statement_items(spark, root, items)
        lo = cutoff
    return result


# Further analyses -------------------------------------------------------------------------

def leverage_vs_sector(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debt-to-equity of every company-period relative to its sector's all-years mean."""
    return extras.leverage_vs_sector(enriched_facts(spark, source_dir, ["debt_to_equity"]))


def peer_relative_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every KPI beside its sector-year peer mean, long form."""
    return extras.peer_relative_kpis(enriched_facts(spark, source_dir, KPIS))


def approx_company_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct companies per sector and year."""
    return extras.approx_company_count(plain_facts(spark, source_dir))


def approx_margin_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate net-margin quartiles per sector and year."""
    return extras.approx_margin_quartiles(plain_facts(spark, source_dir))


def panel_schema_drift_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collected statements, whose metrics differ, as one table with the usual metrics.

    The table written keeps every other metric that arrived, too.
    """
    root = run_dir(spark, "statement_union")
    refresh.collect_stage(*_payload_inputs(spark, source_dir), root)
    usual = [m for found in USUAL_METRICS.values() for m in found]
    return refresh.union_stage(spark, root).select(*pl.WIDE_KEYS, *usual)


def fetch_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landing delay of payloads per kind, with the rows landing over an hour late."""
    payloads, _ = _payload_inputs(spark, source_dir)
    return pl.fetch_latency(payloads)


def kpi_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of facts with each KPI present, per sector and year."""
    return quality.kpi_completeness(enriched_facts(spark, source_dir, KPIS))


def like_for_like_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth per sector and year over companies reporting in both years."""
    return extras.like_for_like_revenue(enriched_facts(spark, source_dir, ["revenue"]))


# History ----------------------------------------------------------------------------------

def profile_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of each company's profile with the time each one held."""
    return history.profile_history(*_payload_inputs(spark, source_dir))


def point_in_time_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The panel as it was known at the end of each month in which payloads landed."""
    metric_map = read_table(spark, source_dir, "metric_map")
    return history.point_in_time_panel(*_payload_inputs(spark, source_dir), metric_map, run_dir(spark, "point_in_time"))


def risk_flag_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose debt risk flag changed from one month to the next."""
    payloads, universe = _payload_inputs(spark, source_dir)
    panels = point_in_time_panel(spark, source_dir)
    return history.risk_flag_changes(panels, history.landing_months(payloads), universe)
