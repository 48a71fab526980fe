"""Refresh jobs: the end-to-end run from landed payloads and the incremental panel refresh.

Every stage writes its tables as a new version and then switches one pointer, so a stop
leaves either the previous complete state or the new one. The end-to-end run records its
finished stages; after a stop it goes on with the next one.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, functions as F

from finpanel.operators import warehouse
from finpanel.plans import panel as panel_plan
from finpanel.plans import publish
from finpanel.schema import PANEL_COLUMNS, STATEMENT_TABLES, STATEMENTS, USUAL_METRICS, vendor_column
from finpanel.sources import csv, storage
from finpanel.sources import payloads as pl
from finpanel.sources.bucketed import BucketedTables
from finpanel.sources.raw import metric_rows

RAW_GROUP = "raw"
PANEL_GROUP = "panel"
INCREMENTAL_GROUP = "incremental"


def _group_meta(spark: SparkSession, root: str, group: str) -> dict | None:
    text = storage.read_text(spark, f"{root.rstrip('/')}/{group}/_CURRENT")
    return json.loads(text) if text else None


def _group_path(root: str, group: str, version: str, name: str) -> str:
    return f"{root.rstrip('/')}/{group}/v={version}/{name}"


def read_group(spark: SparkSession, root: str, group: str, name: str) -> DataFrame:
    meta = _group_meta(spark, root, group)
    if meta is None:
        raise FileNotFoundError(f"{group} has not been published under {root}")
    return spark.read.parquet(_group_path(root, group, meta["version"], name))


def collect_stage(payloads: DataFrame, universe: DataFrame, root: str) -> None:
    """Collection: rejects, long statements, the three wide statements and the profiles.

    The latest usable fetches are written first and everything else is derived from that
    small table, so the large payload table is scanned twice (rejects and fetches) only.
    """
    spark = payloads.sparkSession
    version = storage.new_version()

    def path(name: str) -> str:
        return _group_path(root, RAW_GROUP, version, name)

    classified = pl.classify(payloads, universe)
    pl.rejects(classified).write.mode("overwrite").parquet(path("ingest_rejects"))
    pl.latest_fetches(pl.usable(classified, pl.KINDS)).write.mode("overwrite").parquet(path("latest_fetches"))
    latest = spark.read.parquet(path("latest_fetches"))
    long_rows = pl.explode_items(latest.filter(F.col("kind").isin(*STATEMENTS))).select(*pl.LONG_COLUMNS)
    long_rows.write.mode("overwrite").parquet(path("statements_long"))
    long_rows = spark.read.parquet(path("statements_long"))
    metrics = pl.statement_metrics(long_rows)
    for kind in STATEMENTS:
        pl.wide_statement(long_rows, kind, metrics.get(kind, [])).write.mode("overwrite").parquet(
            path(STATEMENT_TABLES[kind])
        )
    pl.profiles_from_latest(latest, universe).write.mode("overwrite").parquet(path("company_profiles"))
    storage.commit_group(spark, root, RAW_GROUP, version, ["statements_long", "company_profiles"])


def union_stage(spark: SparkSession, root: str) -> DataFrame:
    """The collected statements of all kinds as one table, written beside them with every metric."""
    wide = {kind: read_group(spark, root, RAW_GROUP, table) for kind, table in STATEMENT_TABLES.items()}
    path = _group_path(root, "union", storage.new_version(), "statements")
    pl.statement_union(wide, [m for found in USUAL_METRICS.values() for m in found]).write.parquet(path)
    return spark.read.parquet(path)


def panel_stage(spark: SparkSession, metric_map: DataFrame, root: str) -> None:
    """Panel build from the collected tables, written as its own table."""
    tables = {t: read_group(spark, root, RAW_GROUP, t) for t in STATEMENT_TABLES.values()}
    tables["company_profiles"] = read_group(spark, root, RAW_GROUP, "company_profiles")
    tables["metric_map"] = metric_map
    publish_panel(panel_plan.PanelInputs.from_tables(tables), root)


def publish_panel(inputs: panel_plan.PanelInputs, root: str) -> DataFrame:
    """Write the panel with its summary, NULL profile and sanity checks; return the panel.

    The panel replaces any earlier one under ``root`` in one pointer switch, together with
    its validation tables.
    """
    spark = inputs.profiles.sparkSession
    version = storage.new_version()
    report = panel_plan.write_panel(inputs, _group_path(root, PANEL_GROUP, version, "master_panel"))
    report.null_profile.write.mode("overwrite").parquet(_group_path(root, PANEL_GROUP, version, "null_profile"))
    report.sanity_checks.write.mode("overwrite").parquet(_group_path(root, PANEL_GROUP, version, "sanity_checks"))
    spark.createDataFrame(
        [(report.rows, report.companies, report.years, report.dropped_rows)],
        "rows long, companies long, years array<int>, dropped_rows long",
    ).write.mode("overwrite").parquet(_group_path(root, PANEL_GROUP, version, "panel_summary"))
    storage.commit_group(spark, root, PANEL_GROUP, version, ["master_panel", "null_profile", "sanity_checks", "panel_summary"])
    return spark.read.parquet(_group_path(root, PANEL_GROUP, version, "master_panel"))


def refresh_from_csv(spark: SparkSession, source_dir: str, metric_map: DataFrame, root: str) -> DataFrame:
    """Panel and warehouse tables under ``root`` from a folder of raw CSV files; returns the panel.

    The folder holds the three statement tables and ``company_info.csv``. Missing required
    columns stop the run before anything is written.
    """
    tables = csv.read_raw_csv(spark, source_dir) | {"metric_map": metric_map}
    panel = publish_panel(panel_plan.PanelInputs.from_tables(tables), root)
    publish.load_warehouse(panel, root)
    return panel


def end_to_end_refresh(
    spark: SparkSession, payloads: DataFrame, universe: DataFrame, metric_map: DataFrame, root: str,
    strict: bool = False,
) -> DataFrame:
    """Collection, cleaning and warehouse load as one restartable run; returns row counts.

    The finished stages of a run are recorded under ``root``. A run that stopped goes on
    after its last finished stage; once all are finished, the next call starts a new run
    and so takes in payloads that have landed since.
    """
    record = f"{root.rstrip('/')}/_RUN"
    text = storage.read_text(spark, record)
    finished = json.loads(text) if text else []
    stages = {
        "collect": lambda: collect_stage(payloads, universe, root),
        "panel": lambda: panel_stage(spark, metric_map, root),
        "warehouse": lambda: publish.load_warehouse(read_group(spark, root, PANEL_GROUP, "master_panel"), root, strict),
    }
    if len(finished) == len(stages):
        finished = []
    for name, stage in stages.items():
        if name not in finished:
            stage()
            finished.append(name)
            storage.write_text(spark, record, json.dumps(finished))
    return refresh_counts(spark, root)


def refresh_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every table an end-to-end run writes."""
    parts = []
    long_rows = read_group(spark, root, RAW_GROUP, "statements_long")
    keys = long_rows.select("statement", "symbol", "fiscal_year").distinct()
    names = spark.createDataFrame([(k, STATEMENT_TABLES[k]) for k in STATEMENTS], "statement string, table_name string")
    per = keys.groupBy("statement").agg(F.count(F.lit(1)).alias("rows"))
    parts.append(names.join(per, "statement", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    for name, df in [
        ("company_info", read_group(spark, root, RAW_GROUP, "company_profiles")),
        ("master_panel", read_group(spark, root, PANEL_GROUP, "master_panel")),
    ]:
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    parts.append(publish.warehouse_counts(spark, root))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def panel_for(latest: DataFrame, universe: DataFrame, metrics: list[dict]) -> DataFrame:
    """Panel rows of the symbols whose latest fetches are given (every step is per symbol).

    Metric names follow the full run's column rule; a mapped metric that these symbols lack
    is NULL for them.
    """
    long_rows = storage.checkpoint(pl.explode_items(latest.filter(F.col("kind").isin(*STATEMENTS))).select(*pl.LONG_COLUMNS))
    seen = pl.statement_metrics(long_rows)
    statements = {}
    for kind in STATEMENTS:
        mapped = [vendor_column(m["vendor_name"]) for m in metrics if m["statement"] == kind]
        wide = pl.wide_statement(long_rows, kind, [c for c in seen[kind] if c in mapped])
        statements[kind] = wide.withColumns({c: F.lit(None).cast("double") for c in mapped if c not in wide.columns})
    symbols = latest.select("symbol").distinct()
    profiles = pl.profiles_from_latest(latest, universe.join(symbols, "symbol", "left_semi"))
    return panel_plan.build_panel(panel_plan.PanelInputs(statements, profiles, metrics))


def incremental_refresh(
    spark: SparkSession,
    payloads: DataFrame,
    universe: DataFrame,
    metric_map: DataFrame,
    root: str,
    landed_until: int,
    buckets: int = 64,
) -> bool:
    """Apply the payloads landed after the last applied cut-off and up to ``landed_until``.

    ``landed_until`` is in epoch microseconds. Symbols with a new usable fetch get all their
    panel, dimension and fact rows rebuilt from the current latest fetches and replaced as a
    unit; other symbols are untouched, and a company left without rows disappears. Only the
    buckets of changed symbols are rewritten, and all tables switch together. Returns False
    when this cut-off was already applied; a batch that stopped midway has changed nothing
    and is applied again.
    """
    metrics = metric_rows(metric_map)
    store = BucketedTables(spark, f"{root.rstrip('/')}/{INCREMENTAL_GROUP}", buckets)
    done, cutoff = store.applied, int(landed_until)
    if done is not None and cutoff <= done:
        return False
    landed = F.unix_micros("landed_at")
    window = landed <= F.lit(cutoff)
    if done is not None:
        window = window & (landed > F.lit(done))
    scratch = f"{store.root}/_staging/{store.version}"
    batch = pl.latest_fetches(pl.usable(pl.classify(payloads.filter(window), universe), pl.KINDS))
    batch.write.parquet(f"{scratch}/batch")
    batch = spark.read.schema(batch.schema).parquet(f"{scratch}/batch")
    touched = store.touched(batch)
    if touched:
        changed = batch.select("symbol").distinct()
        old = store.read("latest_fetches", touched)
        store.replace("latest_fetches", batch if old is None else pl.latest_fetches(old.unionByName(batch)), touched)
        latest = store.read("latest_fetches", touched).join(changed, "symbol", "left_semi")
        fresh = panel_for(latest, universe, metrics)
        fresh.write.parquet(f"{scratch}/fresh")
        fresh = spark.read.schema(fresh.schema).parquet(f"{scratch}/fresh")
        facts, before = warehouse.financials_fact(fresh), store.read("financials")
        if before is not None:
            top = before.agg(F.max("id")).first()[0]
            facts = facts.withColumn("id", F.col("id") + F.lit(0 if top is None else top + 1))
        for name, rows in [
            ("master_panel", fresh.select(*PANEL_COLUMNS)), ("companies", warehouse.companies_dim(fresh)), ("financials", facts),
        ]:
            old = store.read(name, touched)
            kept = rows if old is None else old.join(changed, "symbol", "left_anti").unionByName(rows)
            store.replace(name, kept, touched)
    store.commit(cutoff)
    storage.remove_own(spark, scratch)
    return True


def landing_cutoffs(payloads: DataFrame, batches: int) -> list[int]:
    """``batches`` evenly spaced landed_at cut-offs (epoch microseconds) covering the payloads.

    Only the two extreme timestamps reach the driver.
    """
    lo, hi = payloads.agg(F.min(F.unix_micros("landed_at")), F.max(F.unix_micros("landed_at"))).collect()[0]
    if lo is None:
        return []
    step = (hi - lo) // batches
    return [lo + step * (i + 1) for i in range(batches - 1)] + [hi]


def read_incremental(spark: SparkSession, root: str, name: str = "master_panel") -> DataFrame:
    """A table kept by the incremental refresh: master_panel, companies, financials or
    latest_fetches."""
    df = BucketedTables(spark, f"{root.rstrip('/')}/{INCREMENTAL_GROUP}").read(name)
    if df is None:
        raise FileNotFoundError(f"no incremental state under {root}")
    return df.select(*PANEL_COLUMNS) if name == "master_panel" else df


UPSERT_TABLE = "statement_items"


def merge_statement_items(spark: SparkSession, root: str, items: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge fetch items into the keyed long statement table under ``root``; returns it.

    Only buckets that receive items are read, merged with ``upsert_items`` and replaced, so
    a merge costs the size of the touched buckets, not the table. Merging the same items
    again leaves the rows unchanged.
    """
    store = BucketedTables(spark, f"{root.rstrip('/')}/{UPSERT_TABLE}", buckets)
    scratch = f"{store.root}/_staging/{store.version}"
    items.write.parquet(f"{scratch}/items")
    new_items = spark.read.schema(items.schema).parquet(f"{scratch}/items")
    touched = store.touched(new_items)
    store.replace("items", pl.upsert_items(store.read("items", touched), new_items), touched)
    store.commit()
    storage.remove_own(spark, scratch)
    return store.read("items")
