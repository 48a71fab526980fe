"""Warehouse publishing: audited load of the star, reports and dashboard datasets.

Tables are written as new versions beside the current ones and switched over with one
pointer per table group, so a reader sees either the previous complete set or the new one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from finpanel.operators import quality, warehouse
from finpanel.plans import dashboard, reports
from finpanel.schema import DIM_DDL, FACT_DDL
from finpanel.sources import storage

WAREHOUSE = "warehouse"
REPORTS_GROUP = "reports"
DASHBOARD_GROUP = "dashboards"


class AuditFailed(RuntimeError):
    """The warehouse audit found violations that stop the publish."""


def _has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) > 0


def _group_dir(root: str, group: str, version: str) -> str:
    return f"{root.rstrip('/')}/{group}/v={version}"


def financials_layout(financials: DataFrame) -> DataFrame:
    """Rows ordered for the fact layout: by year, then symbol inside each file.

    A range repartition on (year, symbol) spreads each year over several tasks (a year is
    not one task) while keeping each file's rows sorted by symbol for data skipping.
    """
    return financials.repartitionByRange("fiscal_year_int", "symbol").sortWithinPartitions(
        "fiscal_year_int", "symbol"
    )


def load_warehouse(panel: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Audit, then publish the company dimension and the fact table; return read-back counts.

    Dimension key violations always stop the load. Values that do not fit their storage type
    are recorded in the ``domain_audit`` table beside the published ones and are NULL in the
    fact table; in strict mode they stop the load too. Nothing is replaced unless the audit
    passes.
    """
    spark = panel.sparkSession
    companies = warehouse.companies_dim(panel)
    financials = warehouse.financials_fact(panel)
    if _has_rows(quality.dimension_key_audit(companies)):
        raise AuditFailed("companies has NULL or repeated symbols")
    version = storage.new_version()
    base = _group_dir(root, WAREHOUSE, version)
    audit = quality.domain_audit(panel)
    audit.write.mode("overwrite").parquet(f"{base}/domain_audit")
    if strict and _has_rows(spark.read.schema(audit.schema).parquet(f"{base}/domain_audit")):
        raise AuditFailed(f"values do not fit the warehouse types; see {base}/domain_audit")
    companies.write.mode("overwrite").parquet(f"{base}/companies")
    financials_layout(financials).write.mode("overwrite").partitionBy("fiscal_year_int").parquet(
        f"{base}/financials"
    )
    storage.commit_group(spark, root, WAREHOUSE, version, ["companies", "financials", "domain_audit"])
    return warehouse_counts(spark, root)


def read_warehouse(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The current published (companies, financials) tables, with their declared types."""
    meta = storage.read_text(spark, f"{root.rstrip('/')}/{WAREHOUSE}/_CURRENT")
    if meta is None:
        raise FileNotFoundError(f"no published warehouse under {root}")
    version = json.loads(meta)["version"]
    base = _group_dir(root, WAREHOUSE, version)
    companies = spark.read.schema(DIM_DDL).parquet(f"{base}/companies")
    financials = spark.read.schema(FACT_DDL).parquet(f"{base}/financials")
    return companies, financials


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts read back from the published tables."""
    companies, financials = read_warehouse(spark, root)
    c = companies.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("companies").alias("table_name"), "rows")
    f = financials.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("financials").alias("table_name"), "rows")
    return c.unionByName(f)


def published_facts(spark: SparkSession, root: str) -> DataFrame:
    """Published facts joined to the dimension, materialised once for the many report branches."""
    companies, financials = read_warehouse(spark, root)
    return storage.checkpoint(warehouse.with_profile(financials, companies))


def _publish_group(spark: SparkSession, root: str, group: str, frames: dict[str, DataFrame], label: str) -> DataFrame:
    version = storage.new_version()
    base = _group_dir(root, group, version)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    storage.commit_group(spark, root, group, version, list(frames))
    parts = [
        spark.read.parquet(f"{base}/{name}").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias(label), "rows")
        for name in frames
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reports_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the seven reports on the published tables, publish their rows and the snapshot view."""
    facts = published_facts(spark, root)
    frames = {name: fn(facts) for name, fn in reports.REPORTS.items()}
    out = _publish_group(spark, root, REPORTS_GROUP, frames, "report_name")
    register_views(spark, root)
    return out


def dashboard_refresh(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Rebuild every dashboard dataset from the published tables and publish them together."""
    facts = published_facts(spark, root)
    frames = {name: fn(facts, year) for name, fn in dashboard.DATASETS.items()}
    return _publish_group(spark, root, DASHBOARD_GROUP, frames, "dataset_name")


def read_dataset(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    """One table of the current version of a published group."""
    return storage.read_group_table(spark, root, group, name)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register the published warehouse for SQL: ``companies``, ``financials`` and
    ``v_latest_snapshot`` as temporary views of this session.

    SQL written against the warehouse tables (joins on symbol, latest-year subqueries,
    grouped means) then runs on Spark unchanged in form, and Catalyst plans it like the
    DataFrame jobs.
    """
    companies, financials = read_warehouse(spark, root)
    companies.createOrReplaceTempView("companies")
    financials.createOrReplaceTempView("financials")
    reports.latest_snapshot(warehouse.with_profile(financials, companies)).createOrReplaceTempView(
        "v_latest_snapshot"
    )
    return ["companies", "financials", "v_latest_snapshot"]
