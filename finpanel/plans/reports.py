"""The seven analysis reports over the fact table enriched with name and sector.

Every report takes ``facts``: fact rows carrying ``name`` and ``sector`` (the fact table
joined to the company dimension, see ``operators.warehouse.with_profile``). Figures are
computed in exact decimal or integer arithmetic and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W, functions as F

from finpanel.functions.rounding import decimal_units, ratio_round, round_dec, scaled_round
from finpanel.operators.joins import null_safe_join
from finpanel.operators.latest import latest_rows
from finpanel.operators.peers import band, mean_round, peer_sums, relative_round
from finpanel.operators.ranking import ntile_buckets, rank_within
from finpanel.operators.sequence import ordered_scan
from finpanel.schema import AMOUNTS

HEALTH_WEIGHTS = [  # KPI and weight in hundredths; the weights sum to 100
    ("net_margin", 30), ("current_ratio", 20), ("revenue_growth", 25), ("roe", 15),
    ("fcf_margin", 10),
]

TOP_K = 5


def _pct(c: str) -> F.Column:
    return round_dec(F.col(c) * 100, 2)


def _year() -> F.Column:
    return F.col("fiscal_year_int").cast("int").alias("year")


def latest_snapshot(facts: DataFrame) -> DataFrame:
    """Each company's latest period: revenue in billions, margins, returns, liquidity, growth.

    Ordered by unrounded revenue descending, NULL revenue first.
    """
    latest = latest_rows(facts)
    return latest.orderBy(
        F.col("revenue").desc_nulls_first(), F.col("symbol"), F.col("fiscal_year")
    ).select(
        "symbol", "name", "sector", _year(),
        scaled_round(F.col("revenue"), 10 ** 9, 2).alias("revenue_b"),
        _pct("net_margin").alias("net_margin_pct"),
        _pct("roe").alias("roe_pct"),
        round_dec(F.col("current_ratio"), 2).alias("current_ratio"),
        round_dec(F.col("debt_to_equity"), 2).alias("debt_to_equity"),
        _pct("revenue_growth").alias("revenue_growth_pct"),
    )


def sector_profitability_rank(facts: DataFrame) -> DataFrame:
    """Latest net margin ranked within the sector (gaps for ties, NULLs last) and the sector mean.

    A NULL sector is a group of its own.
    """
    latest = latest_rows(facts).select("symbol", "name", "sector", "fiscal_year_int", "net_margin")
    ranked = rank_within(latest, "sector", "net_margin", out="sector_rank")
    means = latest.groupBy("sector").agg(
        F.sum(decimal_units(F.col("net_margin"), 4)).alias("_u"), F.count("net_margin").alias("_n")
    )
    joined = null_safe_join(ranked, means, ["sector"])
    return joined.orderBy(F.col("sector").asc_nulls_last(), "sector_rank", "symbol").select(
        "sector", "symbol", "name", _year(),
        _pct("net_margin").alias("net_margin_pct"),
        F.col("sector_rank").cast("int"),
        mean_round(F.col("_u"), F.col("_n"), 2, multiplier=100).alias("sector_avg_margin_pct"),
    )


def revenue_history(facts: DataFrame) -> DataFrame:
    """Revenue per company over all periods with stored growth, running total and prior value.

    Rows sharing a symbol and period are ordered by their amounts, so the running values are
    reproducible. The running total and prior value come from ``ordered_scan``, which keeps
    a company with very many rows from landing in a single task.
    """
    present = [a for a in AMOUNTS if a in facts.columns and a != "revenue"]
    order = [F.col("fiscal_year_int").asc(), F.col("fiscal_year").asc()] + [
        F.col(a).asc_nulls_first() for a in ["revenue"] + present
    ]
    staged = facts.select(
        "symbol", "name", "fiscal_year", "fiscal_year_int", "revenue_growth", "revenue", *present,
        scaled_round(F.col("revenue"), 10 ** 9, 2).alias("_rb"),
        F.col("revenue").cast("decimal(38,0)").alias("_rev"),
    )
    scanned = ordered_scan(staged, "symbol", order, lags={"_prior": "_rb"}, sums={"_cum": "_rev"},
                           keep=["symbol", "name", "fiscal_year_int", "revenue_growth", "_rb"])
    return scanned.select(
        "symbol", "name", _year(),
        F.col("_rb").alias("revenue_b"),
        _pct("revenue_growth").alias("yoy_growth_pct"),
        scaled_round(F.col("_cum"), 10 ** 9, 2).alias("cumulative_revenue_b"),
        F.col("_prior").alias("prior_year_revenue_b"),
    )


def health_buckets(facts: DataFrame, nulls_last: bool = True, latest: DataFrame | None = None) -> DataFrame:
    """Latest rows with the global quartile bucket (1-4) of each health KPI."""
    rows = latest if latest is not None else latest_rows(facts)
    return ntile_buckets(
        rows, [m for m, _ in HEALTH_WEIGHTS], ["symbol", "fiscal_year"], k=4, nulls_last=nulls_last
    )


def health_score_expr() -> F.Column:
    """(sum of weight x bucket) / 4 x 100, rounded to one decimal half away from zero."""
    total = None
    for m, wt in HEALTH_WEIGHTS:
        term = F.col(f"b_{m}").cast("long") * wt
        total = term if total is None else total + term
    # weights are in hundredths, so the score is total / 4 exactly
    return ratio_round(total, F.lit(4), 1)


def health_score(facts: DataFrame, nulls_last: bool = True) -> DataFrame:
    """Composite score of each latest row from global KPI quartiles with fixed weights.

    With ``nulls_last`` (the default) a missing KPI sorts last and so lands in the best
    bucket; with ``nulls_last=False`` it sorts first and scores worst.
    """
    b = health_buckets(facts, nulls_last)
    return b.select(
        "symbol", "name", "sector", _year(),
        _pct("net_margin").alias("net_margin_pct"),
        round_dec(F.col("current_ratio"), 2).alias("current_ratio"),
        _pct("revenue_growth").alias("revenue_growth_pct"),
        health_score_expr().alias("health_score"),
    )


def metric_quartiles(facts: DataFrame) -> DataFrame:
    """The five bucket numbers behind the health score, one row per latest row."""
    b = health_buckets(facts, True)
    return b.select("symbol", "fiscal_year", *[F.col(f"b_{m}") for m, _ in HEALTH_WEIGHTS])


def sector_benchmarks(facts: DataFrame) -> DataFrame:
    """Mean KPIs and distinct company count per sector and year over all periods."""
    kpi4 = ["net_margin", "roe", "current_ratio", "debt_to_equity", "revenue_growth"]
    aggs = [F.count_distinct("symbol").alias("company_count"),
            F.sum(F.col("revenue").cast("decimal(38,0)")).alias("_u_revenue"),
            F.count("revenue").alias("_n_revenue")]
    for k in kpi4:
        aggs += [F.sum(decimal_units(F.col(k), 4)).alias(f"_u_{k}"), F.count(k).alias(f"_n_{k}")]
    g = facts.groupBy("sector", "fiscal_year_int").agg(*aggs)
    return g.orderBy(F.col("sector").asc_nulls_last(), "fiscal_year_int").select(
        "sector", _year(), F.col("company_count").cast("long"),
        ratio_round(F.col("_u_revenue"), F.col("_n_revenue") * 10 ** 9, 2).alias("avg_revenue_b"),
        mean_round(F.col("_u_net_margin"), F.col("_n_net_margin"), 2, multiplier=100).alias("avg_net_margin_pct"),
        mean_round(F.col("_u_roe"), F.col("_n_roe"), 2, multiplier=100).alias("avg_roe_pct"),
        mean_round(F.col("_u_current_ratio"), F.col("_n_current_ratio"), 2).alias("avg_current_ratio"),
        mean_round(F.col("_u_debt_to_equity"), F.col("_n_debt_to_equity"), 2).alias("avg_debt_to_equity"),
        mean_round(F.col("_u_revenue_growth"), F.col("_n_revenue_growth"), 2, multiplier=100).alias("avg_revenue_growth_pct"),
    )


def top_margin_per_year(facts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k highest net margins of each year; NULL margins fill a thin year.

    ``row_number() <= k`` is planned as a window group limit, so each task keeps only its
    own top k per year before the shuffle.
    """
    w = W.partitionBy("fiscal_year_int").orderBy(
        F.col("net_margin").desc_nulls_last(), F.col("symbol").asc(), F.col("fiscal_year").asc()
    )
    ranked = facts.select(
        "fiscal_year_int", "symbol", "name", "sector", "fiscal_year", "net_margin",
        F.row_number().over(w).alias("position"),
    ).filter(F.col("position") <= k)
    return ranked.orderBy("fiscal_year_int", "position").select(
        _year(), F.col("position").cast("int"), "symbol", "name", "sector",
        _pct("net_margin").alias("net_margin_pct"),
    )


def debt_peers(facts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Exact debt-to-equity sum and count per (sector, year) over all facts with a sector."""
    return peer_sums(facts, ["sector", "fiscal_year_int", *within], "debt_to_equity")


def flag_columns() -> list[F.Column]:
    u, n = F.col("_peer_units"), F.col("_peer_n")
    return [
        round_dec(F.col("debt_to_equity"), 2).alias("debt_to_equity"),
        mean_round(u, n, 2).alias("sector_avg_dte"),
        relative_round(F.col("debt_to_equity"), u, n, 2).alias("ratio_vs_sector"),
        band(F.col("debt_to_equity"), u, n).alias("debt_flag"),
    ]


def _flagged(rows: DataFrame, peers: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    return rows.filter(F.col("sector").isNotNull()).join(peers, ["sector", "fiscal_year_int", *within], "inner")


def latest_debt_flags(facts: DataFrame, within: tuple[str, ...]) -> DataFrame:
    """The debt flag and its figures for each latest fact, with its period end.

    Facts that differ in the ``within`` columns, such as a snapshot date, are neither peers
    nor later periods of one another.
    """
    flagged = _flagged(latest_rows(facts, within=within), debt_peers(facts, within), within)
    return flagged.select(*within, "symbol", "fiscal_year", *flag_columns())


def debt_risk_flags(facts: DataFrame) -> DataFrame:
    """Latest leverage against the mean debt-to-equity of the sector in that year.

    The peer mean covers every fact of the sector and year, not only latest rows; rows with
    a NULL sector have no peers and drop out. Ordered by ratio descending, NULLs last.
    """
    flagged = _flagged(latest_rows(facts), debt_peers(facts))
    return flagged.select(
        "symbol", "name", "sector", _year(), *flag_columns()
    ).orderBy(F.col("ratio_vs_sector").desc_nulls_last(), "symbol")


def debt_risk_flags_all_years(facts: DataFrame) -> DataFrame:
    """The debt bands applied to every fact with a sector, against its own sector-year mean."""
    flagged = _flagged(facts, debt_peers(facts))
    return flagged.select("symbol", "name", "sector", _year(), *flag_columns())


REPORTS = {
    "latest_snapshot": latest_snapshot,
    "sector_profitability_rank": sector_profitability_rank,
    "revenue_history": revenue_history,
    "health_score": health_score,
    "sector_benchmarks": sector_benchmarks,
    "top_margin_per_year": top_margin_per_year,
    "debt_risk_flags": debt_risk_flags,
}
