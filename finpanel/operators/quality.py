"""Data-quality operators: summaries, null profile, sanity rules and warehouse audits.

All of them return DataFrames and never stop a job themselves; the warehouse load decides
what a violation means.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from finpanel.functions.labels import money_label, percent_label
from finpanel.functions.numbers import fits_decimal, is_number_text, whole_long
from finpanel.schema import (
    EPS_TYPE, KPI_TYPE, KPIS, NUMERIC_COLUMNS, STATEMENT_TABLES, TEXT_LIMITS, WHOLE_AMOUNTS,
    vendor_column,
)


def panel_summary(panel: DataFrame) -> DataFrame:
    """Row count, distinct companies and the ascending list of distinct years."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("symbol").alias("companies"),
        F.sort_array(F.collect_set(F.col("fiscal_year_int").cast("int"))).alias("years"),
    )


def null_counts(columns: list[str] = NUMERIC_COLUMNS) -> list[Column]:
    """The rows of a panel and the NULLs of each column, as aggregates for ``null_profile_of``."""
    return [F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]]


def null_profile(panel: DataFrame, columns: list[str] = NUMERIC_COLUMNS, threshold: float = 0.1) -> DataFrame:
    """Columns whose NULL share strictly exceeds ``threshold``, worst first (one pass).

    A panel without rows has no such columns.
    """
    return null_profile_of(panel.agg(*null_counts(columns)), columns, threshold)


def null_profile_of(counts: DataFrame, columns: list[str] = NUMERIC_COLUMNS, threshold: float = 0.1) -> DataFrame:
    """The NULL profile from one row of ``null_counts``."""
    longf = counts.unpivot("rows", columns, "column_name", "_nulls")
    return (
        longf.select("column_name", F.try_divide("_nulls", "rows").alias("null_fraction"))
        .filter(F.col("null_fraction") > threshold)
        .orderBy(F.col("null_fraction").desc(), "column_name")
    )


def sanity_rules() -> dict[str, Column]:
    """The three sanity rules. Ratios the panel leaves NULL for a zero divisor are caught
    from their inputs: zero liabilities with negative assets, zero revenue with income."""
    return {
        "negative_revenue": F.col("revenue") < 0,
        "negative_current_ratio": (F.col("current_ratio") < 0)
        | ((F.col("current_liabilities") == 0) & (F.col("current_assets") < 0)),
        "extreme_net_margin": (F.abs(F.col("net_margin")) > 5)
        | ((F.col("revenue") == 0) & F.col("net_income").isNotNull() & (F.col("net_income") != 0)),
    }


def sanity_counts() -> list[Column]:
    """The rows that break each sanity rule, as aggregates for ``sanity_checks_of``."""
    return [F.count_if(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in sanity_rules().items()]


def sanity_checks(panel: DataFrame) -> DataFrame:
    """Rows breaking each sanity rule, always one row per rule, counted in one pass."""
    return sanity_checks_of(panel.agg(*sanity_counts()))


def sanity_checks_of(counts: DataFrame) -> DataFrame:
    """The sanity checks from one row of ``sanity_counts``."""
    longf = counts.unpivot([], list(sanity_rules()), "check_name", "violations")
    return longf.select(
        "check_name", F.col("violations").cast("long"), (F.col("violations") > 0).alias("flagged")
    )


def dimension_key_audit(companies: DataFrame) -> DataFrame:
    """Dimension symbols that are NULL or occur more than once."""
    return (
        companies.groupBy("symbol").agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("symbol").isNull() | (F.col("occurrences") > 1))
        .select(F.lit("companies").alias("table_name"), "symbol",
                F.lit(None).cast("date").alias("fiscal_year"), "occurrences")
    )


def fact_key_audit(financials: DataFrame) -> DataFrame:
    """Fact (symbol, fiscal_year) keys with a NULL part or more than one row."""
    return (
        financials.groupBy("symbol", "fiscal_year").agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("symbol").isNull() | F.col("fiscal_year").isNull() | (F.col("occurrences") > 1))
        .select(F.lit("financials").alias("table_name"), "symbol", "fiscal_year", "occurrences")
    )


def key_audit(companies: DataFrame, financials: DataFrame) -> DataFrame:
    """NULL or repeated keys of the dimension and repeated company-period keys of the facts."""
    return dimension_key_audit(companies).unionByName(fact_key_audit(financials))


def orphan_audit(panel: DataFrame, profiles: DataFrame) -> DataFrame:
    """Panel symbols with no company profile under exactly the same symbol text."""
    counts = panel.groupBy("symbol").agg(F.count(F.lit(1)).alias("panel_rows"))
    return counts.join(profiles.select("symbol"), "symbol", "left_anti")


def _failures(checks: list[tuple[str, str, Column]]) -> Column:
    """Array of (column_name, rule) structs of the checks that fail on a row."""
    items = [F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
             for c, r, cond in checks]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def dimension_candidates(panel: DataFrame) -> DataFrame:
    """Dimension rows before typing: one per panel symbol, market_cap still a double."""
    fields = ["name", "sector", "industry", "country", "currency", "market_cap"]
    return panel.groupBy("symbol").agg(*[F.any_value(c).alias(c) for c in fields])


def domain_audit(panel: DataFrame) -> DataFrame:
    """Values of the dimension and fact candidates that break the declared storage limits.

    Rules: 'length' (text longer than its column allows), 'whole' (amounts and market cap must
    be whole numbers within 64 bits) and 'precision' (eps within +-10^8, KPIs within +-10^4).
    NULLs never fail. One output row per failing value.
    """
    dim = dimension_candidates(panel)
    dim_checks = [(c, "length", F.length(c) > n) for c, n in TEXT_LIMITS.items()]
    dim_checks.append(("market_cap", "whole", F.col("market_cap").isNotNull() & whole_long(F.col("market_cap")).isNull()))
    dim_rows = dim.select(
        F.lit("companies").alias("table_name"), "symbol",
        F.lit(None).cast("date").alias("fiscal_year"), F.explode(_failures(dim_checks)).alias("_f"),
    )
    fact_checks = [("symbol", "length", F.length("symbol") > TEXT_LIMITS["symbol"])]
    fact_checks += [(a, "whole", F.col(a).isNotNull() & whole_long(F.col(a)).isNull()) for a in WHOLE_AMOUNTS]
    fact_checks.append(("eps", "precision", F.col("eps").isNotNull() & ~fits_decimal(F.col("eps"), *EPS_TYPE)))
    fact_checks += [(k, "precision", F.col(k).isNotNull() & ~fits_decimal(F.col(k), *KPI_TYPE)) for k in KPIS]
    fact_rows = panel.select(
        F.lit("financials").alias("table_name"), "symbol", "fiscal_year",
        F.explode(_failures(fact_checks)).alias("_f"),
    )
    return dim_rows.unionByName(fact_rows).select(
        "table_name", "symbol", "fiscal_year", F.col("_f.column_name").alias("column_name"),
        F.col("_f.rule").alias("rule"),
    )


def unmatched_periods(income: DataFrame, balance: DataFrame, cashflow: DataFrame) -> DataFrame:
    """Exact (symbol, period end) keys present in some statement tables but not all three."""
    tagged = [
        t.select("symbol", "fiscal_year", F.lit(i).alias("_t"))
        for i, t in enumerate([income, balance, cashflow])
    ]
    keys = reduce(DataFrame.unionByName, tagged)
    flags = keys.groupBy("symbol", "fiscal_year").agg(
        F.max((F.col("_t") == 0).cast("int")).alias("_i"),
        F.max((F.col("_t") == 1).cast("int")).alias("_b"),
        F.max((F.col("_t") == 2).cast("int")).alias("_c"),
    )
    return flags.filter((F.col("_i") + F.col("_b") + F.col("_c")) < 3).select(
        "symbol", "fiscal_year",
        (F.col("_i") == 1).alias("in_income"), (F.col("_b") == 1).alias("in_balance"),
        (F.col("_c") == 1).alias("in_cashflow"),
    )


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Per company: first and last year, period count, distinct years and missing years inside."""
    g = panel.groupBy("symbol").agg(
        F.min("fiscal_year_int").cast("int").alias("first_year"),
        F.max("fiscal_year_int").cast("int").alias("last_year"),
        F.count(F.lit(1)).alias("periods"),
        F.count_distinct("fiscal_year_int").alias("distinct_years"),
    )
    return g.withColumn(
        "missing_years",
        (F.col("last_year") - F.col("first_year") + 1 - F.col("distinct_years")).cast("long"),
    )


def unparsed_amounts(statements: dict[str, DataFrame], metrics: list[dict]) -> DataFrame:
    """Raw mapped statement cells whose non-NULL text is not a number, with the text as stored."""
    parts = []
    for kind, df in statements.items():
        cols = [m for m in metrics if m["statement"] == kind and vendor_column(m["vendor_name"]) in df.columns]
        if not cols:
            continue
        cells = F.array(*[
            F.struct(F.lit(m["vendor_name"]).alias("vendor_name"),
                     F.col(vendor_column(m["vendor_name"])).cast("string").alias("raw_text"))
            for m in cols
        ])
        bad = F.filter(cells, lambda x: x["raw_text"].isNotNull() & ~is_number_text(x["raw_text"]))
        parts.append(df.select(
            F.lit(STATEMENT_TABLES[kind]).alias("table_name"), "symbol", "fiscal_year",
            F.explode(bad).alias("_c"),
        ).select("table_name", "symbol", "fiscal_year", "_c.vendor_name", "_c.raw_text"))
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], "table_name string, symbol string, fiscal_year date, vendor_name string, raw_text string")
    return reduce(DataFrame.unionByName, parts)


def entity_history(facts: DataFrame, symbol: str = "NA") -> DataFrame:
    """One company's periods by year with readable revenue and margin labels.

    The symbol is exact text ('NA' is a ticker, not a missing value). The filter is on the
    key of every join and window upstream, so it reaches the raw table scans.
    """
    rows = facts.filter(F.col("symbol") == F.lit(symbol))
    return rows.orderBy("fiscal_year").select(
        "symbol", "name", F.col("fiscal_year_int").cast("int").alias("year"), "revenue",
        F.col("net_margin").cast("double").alias("net_margin"),
        money_label(F.col("revenue")).alias("revenue_label"),
        percent_label(F.col("net_margin")).alias("margin_label"),
    )


def kpi_completeness(facts: DataFrame, kpis: list[str] = KPIS) -> DataFrame:
    """Share of facts with each KPI present, per sector (NULL a group) and year, long form.

    Shows where ratios are missing because inputs were absent or divisors zero (banks
    without current items, first periods without growth), so readers of the peer means
    know how many companies stand behind them.
    """
    longf = facts.select(
        "sector", "fiscal_year_int", *[F.col(k).cast("double").alias(k) for k in kpis]
    ).unpivot(["sector", "fiscal_year_int"], kpis, "kpi", "value")
    g = longf.groupBy("sector", "fiscal_year_int", "kpi").agg(
        F.count(F.lit(1)).alias("facts"), F.count("value").alias("present")
    )
    return g.select(
        "sector", F.col("fiscal_year_int").cast("int").alias("year"), "kpi", "facts", "present",
        (F.col("present") / F.col("facts")).alias("share"),
    )
