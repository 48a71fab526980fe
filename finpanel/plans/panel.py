"""The cleaned company-by-period panel.

Steps, in the order that fixes the results: select and rename the mapped vendor columns,
full outer join the three statements on the exact period end, attach the profile, coerce
numbers, drop rows with 60% or more NULLs over the 22 non-key columns, add the year, derive
ratios and growth from unrounded values, then round every double to four places.

Growth needs the rows in order. Only keys and measures go through that scan: a job that wants
some columns carries just these, and for the whole panel the growth is joined back to the
merged rows by a row id.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from finpanel.functions.rounding import round4_even, round4_even_sql
from finpanel.operators import quality
from finpanel.operators.clean import drop_sparse_rows, merged_rows, sparse_condition, with_null_count
from finpanel.operators.kpis import add_growth, ratio_columns
from finpanel.schema import AMOUNTS, GROWTH_KPIS, NON_KEY, NUMERIC_COLUMNS, PANEL_COLUMNS, RATIO_KPIS
from finpanel.sources.raw import metric_rows, read_raw_tables
from finpanel.sources.storage import checkpoint

ROW_ID = "row_id"


@dataclass
class PanelInputs:
    """Raw inputs of the panel: the three statements by kind, profiles and the metric map."""

    statements: dict[str, DataFrame]
    profiles: DataFrame
    metrics: list[dict]

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "PanelInputs":
        return cls(
            statements={
                "income": tables["income_statements"],
                "balance": tables["balance_sheets"],
                "cashflow": tables["cash_flows"],
            },
            profiles=tables["company_profiles"],
            metrics=metric_rows(tables["metric_map"]),
        )

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "PanelInputs":
        return cls.from_tables(read_raw_tables(spark, source_dir))

    def for_symbols(self, symbols: list[str]) -> "PanelInputs":
        """Inputs restricted to some companies.

        Every panel step is keyed by symbol (joins, profile lookup, growth window), so the
        panel of the restricted inputs is exactly those companies' rows of the full panel.
        Filtering here lets the predicate reach the Parquet scans, which Spark cannot do
        through the full outer joins on its own.
        """
        keep = F.col("symbol").isin(*symbols)
        return PanelInputs(
            statements={k: v.filter(keep) for k, v in self.statements.items()},
            profiles=self.profiles.filter(keep),
            metrics=self.metrics,
        )


def merged(inputs: PanelInputs) -> DataFrame:
    """Merged and coerced rows before the sparse-row rule, with every amount column present."""
    df = merged_rows(inputs.statements, inputs.profiles, inputs.metrics)
    missing = [a for a in AMOUNTS if a not in df.columns]
    if missing:
        df = df.withColumns({a: F.lit(None).cast("double") for a in missing})
    return df


def sparse_rows(inputs: PanelInputs, threshold: float = 0.6) -> DataFrame:
    """Merged rows that the sparse-row rule removes, with their NULL count."""
    df = merged(inputs)
    return (
        with_null_count(df, NON_KEY)
        .filter(sparse_condition(NON_KEY, threshold))
        .select("symbol", "fiscal_year", "null_count")
    )


def with_ratios(merged_rows: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Merged rows that pass the sparse-row rule, with the year and the twelve ratios."""
    df = merged_rows.filter(~sparse_condition(NON_KEY, threshold))
    return df.select("*", F.year("fiscal_year").alias("fiscal_year_int"), *ratio_columns())


def kept_rows(inputs: PanelInputs) -> DataFrame:
    """The panel's rows with the year and the twelve ratios, not yet rounded."""
    return with_ratios(merged(inputs))


def rounded(columns: list[str], types: dict) -> list[F.Column]:
    """Columns in order, doubles rounded half to even at four places."""
    return [
        round4_even_sql(c).alias(c) if types[c].typeName() == "double" else F.col(c)
        for c in columns
    ]


def with_row_id(merged_rows: DataFrame) -> DataFrame:
    """Merged rows numbered for ``finished_panel``. Write them before use: the numbers last only then."""
    return merged_rows.withColumn(ROW_ID, F.monotonically_increasing_id())


def finished_panel(
    merged_rows: DataFrame, threshold: float = 0.6, columns: list[str] = PANEL_COLUMNS, first: str | None = None,
) -> DataFrame:
    """Merged rows turned into the panel's ``columns``, every double rounded half to even at four places.

    Rows with a row id, written beforehand, only send their keys and measures through the
    growth scan. ``first`` adds a column that marks each company's first row.
    """
    df = with_ratios(merged_rows, threshold)
    if first or any(g in columns for g in GROWTH_KPIS):
        if ROW_ID in df.columns:
            df = df.join(add_growth(df, keep=[ROW_ID], first=first), ROW_ID)
        else:
            df = add_growth(df, keep=[c for c in columns if c not in GROWTH_KPIS], first=first)
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*rounded(columns, types), *([first] if first else []))


def build_panel(inputs: PanelInputs, threshold: float = 0.6, columns: list[str] = PANEL_COLUMNS) -> DataFrame:
    """The panel, or only some of its ``columns``.

    Growth needs a sort of all rows, so jobs that do not use it should leave it out.
    """
    rows = merged(inputs)
    if set(columns) == set(PANEL_COLUMNS):
        rows = checkpoint(with_row_id(rows))
    return finished_panel(rows, threshold, columns)


def ratio_view(inputs: PanelInputs) -> DataFrame:
    """The twelve ratios of every panel row, rounded as in the panel."""
    df = kept_rows(inputs)
    return df.select("symbol", "fiscal_year", *[round4_even(F.col(k)).alias(k) for k in RATIO_KPIS])


def growth_view(inputs: PanelInputs, fill_gaps: bool = True) -> DataFrame:
    """Growth of revenue, net income and EPS of every panel row, rounded as in the panel."""
    df = add_growth(drop_sparse_rows(merged(inputs)), fill_gaps=fill_gaps, keep=["symbol", "fiscal_year"])
    return df.select("symbol", "fiscal_year", *[round4_even(F.col(g)).alias(g) for g in GROWTH_KPIS])


@dataclass
class PanelBuildReport:
    """What a panel build wrote: counts, years and the three validation tables."""

    rows: int
    companies: int
    years: list[int]
    dropped_rows: int
    null_profile: DataFrame
    sanity_checks: DataFrame


def _observed(df: DataFrame, path: str, *counts: F.Column, drop: str = "") -> dict:
    """Write ``df`` without ``drop`` to ``path``; returns ``counts`` of the rows as they are written."""
    seen = Observation()
    df.observe(seen, *counts).drop(drop).write.mode("overwrite").parquet(path)
    return seen.get


def write_panel(inputs: PanelInputs, path: str, threshold: float = 0.6) -> PanelBuildReport:
    """Build the panel, write it to ``path`` (replacing earlier output) and validate it.

    The merged rows are written once beside the panel, which starts from them. All counts
    come from the two passes that write, so nothing is read again. Checks report and never
    stop the job.
    """
    spark = inputs.profiles.sparkSession
    dropped = _observed(
        with_row_id(merged(inputs)), f"{path}_merged", F.count_if(sparse_condition(NON_KEY, threshold)).alias("dropped")
    )
    panel = finished_panel(spark.read.parquet(f"{path}_merged"), threshold, first="first")
    names = [*NUMERIC_COLUMNS, *quality.sanity_rules(), "rows", "companies"]
    seen = _observed(
        panel, path, *quality.null_counts(), *quality.sanity_counts(),
        F.count_if(F.col("first") & F.col("symbol").isNotNull()).alias("companies"),
        F.collect_set(F.col("fiscal_year_int").cast("int")).alias("years"), drop="first",
    )
    counts = spark.createDataFrame([[seen.get(n) or 0 for n in names]], ", ".join(f"{n} long" for n in names))
    return PanelBuildReport(
        rows=seen.get("rows") or 0, companies=seen.get("companies") or 0, years=sorted(seen.get("years") or []),
        dropped_rows=dropped.get("dropped") or 0, null_profile=quality.null_profile_of(counts),
        sanity_checks=quality.sanity_checks_of(counts),
    )
