"""Dashboard datasets: the table behind each visual of the financial dashboard.

Each takes ``facts`` (fact rows with name and sector) and an optional ``year``. Point-in-time
datasets use each company's latest rows by default, or the facts of ``year`` when given;
trends use every period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window as W, functions as F

from finpanel.functions.rounding import round_dec
from finpanel.operators.latest import latest_rows
from finpanel.operators.peers import band
from finpanel.operators.ranking import rank_within
from finpanel.plans import reports

STATUS = {"High Risk": "red", "Elevated": "amber", "Normal": "green"}


def point_rows(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Latest rows per company, or the facts of one fiscal year."""
    if year is None:
        return latest_rows(facts)
    return facts.filter(F.col("fiscal_year_int") == F.lit(year))


def _mean(c: str) -> F.Column:
    """Unrounded mean of the non-NULL values (decimal sum / count, as double)."""
    return F.sum(F.col(c)).cast("double") / F.count(c)


def headline(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Total revenue, mean net margin, mean ROE and the number of high-risk companies.

    One aggregate over the point-in-time rows, each left-joined to its sector-year peer
    group (rows without a sector find none and are never high risk).
    """
    rows = point_rows(facts, year).join(reports.debt_peers(facts), ["sector", "fiscal_year_int"], "left")
    flag = band(F.col("debt_to_equity"), F.col("_peer_units"), F.col("_peer_n"))
    return rows.agg(
        F.sum("revenue").cast("long").alias("total_revenue"),
        F.when(F.count("net_margin") > 0, _mean("net_margin")).alias("avg_net_margin"),
        F.when(F.count("roe") > 0, _mean("roe")).alias("avg_roe"),
        F.count_if(F.col("sector").isNotNull() & (flag == "High Risk")).cast("long").alias("high_risk_count"),
    )


def _flags(facts: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return reports.debt_risk_flags(facts)
    peers = reports.debt_peers(facts)
    rows = point_rows(facts, year).filter(F.col("sector").isNotNull())
    return rows.join(peers, ["sector", "fiscal_year_int"]).select(
        "symbol", "name", "sector", F.col("fiscal_year_int").cast("int").alias("year"), *reports.flag_columns()
    )


def revenue_by_company(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Revenue of each company over its point-in-time rows."""
    return point_rows(facts, year).groupBy("symbol").agg(
        F.any_value("name").alias("name"), F.sum("revenue").cast("long").alias("revenue")
    )


def sector_revenue_share(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Each sector's share of total point-in-time revenue; a NULL sector is a group."""
    g = point_rows(facts, year).groupBy("sector").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("long").alias("revenue")
    )
    # one row per sector: the total is a window over this small grouped table
    total = F.sum("revenue").over(W.partitionBy(F.lit(1)))
    return g.withColumn("share", F.when(total != 0, F.col("revenue") / total))


def revenue_trend(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Total revenue per year over all companies and periods."""
    return facts.groupBy("fiscal_year_int").agg(F.sum("revenue").cast("long").alias("revenue")).select(
        F.col("fiscal_year_int").cast("int").alias("year"), "revenue"
    )


def margin_comparison(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Gross, net and free-cash-flow margin of each point-in-time row, in long form."""
    rows = point_rows(facts, year).select(
        "symbol", "fiscal_year",
        F.col("gross_margin").cast("double").alias("gross"),
        F.col("net_margin").cast("double").alias("net"),
        F.col("fcf_margin").cast("double").alias("fcf"),
    )
    return rows.unpivot(["symbol", "fiscal_year"], ["gross", "net", "fcf"], "margin_kind", "value")


def sector_vs_overall_margin(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Mean net margin per sector against the mean over all companies, and their multiple."""
    rows = point_rows(facts, year)
    g = rows.groupBy("sector").agg(
        F.sum("net_margin").alias("_s"), F.count("net_margin").alias("_n")
    )
    w = W.partitionBy(F.lit(1))
    overall = F.sum("_s").over(w).cast("double") / F.sum("_n").over(w)
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    out = g.select("sector", avg.alias("avg_net_margin"), F.when(F.sum("_n").over(w) > 0, overall).alias("overall_avg"))
    return out.withColumn(
        "multiple", F.when(F.col("overall_avg") != 0, F.col("avg_net_margin") / F.col("overall_avg"))
    )


def revenue_vs_margin(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Point-in-time revenue against net margin per company."""
    return point_rows(facts, year).select(
        "symbol", "sector", "revenue", F.col("net_margin").cast("double").alias("net_margin")
    )


def sector_growth_trend(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Mean revenue growth per sector and year, as in the sector benchmarks."""
    return reports.sector_benchmarks(facts).select("sector", "year", "avg_revenue_growth_pct")


def leverage_status(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Traffic-light leverage status from the debt risk bands."""
    status = F.create_map(*[F.lit(x) for kv in STATUS.items() for x in kv])
    return _flags(facts, year).select(
        "symbol", "year", "debt_to_equity", status[F.col("debt_flag")].alias("status")
    )


def _health(facts: DataFrame, year: int | None) -> DataFrame:
    if year is None:
        return reports.health_score(facts)
    b = reports.health_buckets(facts, True, latest=point_rows(facts, year))
    return b.select("symbol", "name", "sector", F.col("fiscal_year_int").cast("int").alias("year"),
                    reports.health_score_expr().alias("health_score"))


def health_rank(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Companies ranked by health score, highest first, ties sharing a rank.

    Scores take at most 751 distinct values (25.0 to 100.0 by 0.1), so the histogram the
    rank is computed from is bounded whatever the number of companies.
    """
    h = _health(facts, year).select("symbol", "year", "health_score").withColumn("_all", F.lit(1))
    return rank_within(h, "_all", "health_score", out="rank").select("symbol", "year", "health_score", "rank")


def liquidity_vs_leverage(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Point-in-time current ratio against debt-to-equity per company."""
    return point_rows(facts, year).select(
        "symbol", "sector", F.col("current_ratio").cast("double").alias("current_ratio"),
        F.col("debt_to_equity").cast("double").alias("debt_to_equity"),
    )


def risk_summary(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Debt flag, liquidity and health score of each point-in-time row with a sector.

    The score and the flag are computed on the same rows, so each flag is paired with the
    score of exactly its own fact row.
    """
    rows = point_rows(facts, year)
    scored = reports.health_buckets(facts, True, latest=rows).withColumn(
        "health_score", reports.health_score_expr()
    )
    peers = reports.debt_peers(facts)
    flagged = scored.filter(F.col("sector").isNotNull()).join(peers, ["sector", "fiscal_year_int"])
    return flagged.select(
        "symbol", "name", "sector", F.col("fiscal_year_int").cast("int").alias("year"),
        *reports.flag_columns(),
        round_dec(F.col("current_ratio"), 2).alias("current_ratio"), "health_score",
    )


def _growth_consistency(facts: DataFrame, key: str) -> DataFrame:
    g = F.col("revenue_growth").cast("double")
    return facts.groupBy(key).agg(
        F.avg(g).alias("avg_growth"), F.stddev_samp(g).alias("growth_stddev"),
        F.count(g).alias("n"),
    )


def growth_consistency_sector(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Mean, sample spread and count of revenue growth per sector over all periods."""
    return _growth_consistency(facts, "sector")


def growth_consistency_company(facts: DataFrame, year: int | None = None) -> DataFrame:
    """Mean, sample spread and count of revenue growth per company over all periods."""
    return _growth_consistency(facts, "symbol")


def snapshot(facts: DataFrame, year: int | None = None) -> DataFrame:
    """The company snapshot table."""
    if year is None:
        return reports.latest_snapshot(facts)
    return reports.latest_snapshot(point_rows(facts, year))


DATASETS = {
    "dash_headline": headline,
    "dash_revenue_by_company": revenue_by_company,
    "dash_sector_revenue_share": sector_revenue_share,
    "dash_revenue_trend": revenue_trend,
    "latest_snapshot": snapshot,
    "dash_margin_comparison": margin_comparison,
    "dash_sector_vs_overall_margin": sector_vs_overall_margin,
    "dash_revenue_vs_margin": revenue_vs_margin,
    "dash_sector_growth_trend": sector_growth_trend,
    "dash_leverage_status": leverage_status,
    "dash_health_rank": health_rank,
    "dash_liquidity_vs_leverage": liquidity_vs_leverage,
    "dash_risk_summary": risk_summary,
    "dash_growth_consistency_sector": growth_consistency_sector,
}
