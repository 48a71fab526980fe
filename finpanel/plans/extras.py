"""Further analyses of the fact table: peer-relative KPIs, leverage and approximate statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from finpanel.functions.rounding import ratio_round
from finpanel.schema import KPIS


def leverage_vs_sector(facts: DataFrame) -> DataFrame:
    """Each fact's debt-to-equity relative to the all-years mean of its sector (unrounded)."""
    rows = facts.filter(F.col("sector").isNotNull())
    means = rows.groupBy("sector").agg(
        F.sum("debt_to_equity").alias("_s"), F.count("debt_to_equity").alias("_n")
    ).select("sector", F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("sector_mean_dte"))
    out = rows.join(means, "sector")
    dte = F.col("debt_to_equity").cast("double")
    return out.select(
        "symbol", "fiscal_year", "sector", dte.alias("debt_to_equity"), "sector_mean_dte",
        F.when(F.col("sector_mean_dte") != 0, dte / F.col("sector_mean_dte")).alias("relative_leverage"),
    )


def peer_relative_kpis(facts: DataFrame, kpis: list[str] = KPIS) -> DataFrame:
    """Every KPI of every fact with a sector beside its sector-year peer mean, long form.

    The peer statistics are a grouped aggregate joined back on (sector, year, kpi), so a
    large peer group is combined map-side instead of gathered into one window task.
    """
    rows = facts.filter(F.col("sector").isNotNull()).select(
        "symbol", "fiscal_year", "sector", "fiscal_year_int",
        *[F.col(k).cast("double").alias(k) for k in kpis],
    )
    longf = rows.unpivot(["symbol", "fiscal_year", "sector", "fiscal_year_int"], kpis, "kpi", "value")
    peers = longf.groupBy("sector", "fiscal_year_int", "kpi").agg(
        F.avg("value").alias("peer_mean"), F.count("value").alias("peer_count")
    )
    return longf.join(peers, ["sector", "fiscal_year_int", "kpi"]).select(
        "symbol", "fiscal_year", "sector", "kpi", "value", "peer_mean", "peer_count",
        (F.col("value") - F.col("peer_mean")).alias("gap"),
    )


def approx_company_count(facts: DataFrame, lg_k: int = 15) -> DataFrame:
    """Approximate distinct companies per sector and year from mergeable HLL sketches.

    Sketches combine map-side, so each task sends one small sketch per group however many
    rows it holds. Small groups stay in the sketch's exact list mode.
    """
    g = facts.groupBy("sector", "fiscal_year_int").agg(F.hll_sketch_agg("symbol", lg_k).alias("_sk"))
    return g.select(
        "sector", F.col("fiscal_year_int").cast("int").alias("year"),
        F.hll_sketch_estimate("_sk").cast("long").alias("company_count_approx"),
    )


def approx_margin_quartiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate net-margin quartiles per sector and year (rank error about 1/accuracy)."""
    m = F.col("net_margin").cast("double")
    g = facts.filter(F.col("net_margin").isNotNull()).groupBy("sector", "fiscal_year_int").agg(
        F.count(m).alias("n"), F.percentile_approx(m, [0.25, 0.5, 0.75], accuracy).alias("_q")
    )
    return g.select(
        "sector", F.col("fiscal_year_int").cast("int").alias("year"), "n",
        F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"),
    )


def like_for_like_revenue(facts: DataFrame) -> DataFrame:
    """Revenue growth per sector and year over the companies that report in both years.

    A company's revenue in a year is that of its latest period end in the year, and only if
    all facts of that date agree on one value; so exact repeats count once.
    """
    rows = facts.select("symbol", "sector", F.col("fiscal_year_int").cast("int").alias("year"), "fiscal_year", "revenue")
    per_date = rows.groupBy("symbol", "sector", "year", "fiscal_year").agg(
        F.min("revenue").alias("low"), F.max("revenue").alias("high"),
        (F.count("revenue") == F.count(F.lit(1))).alias("complete"),
    )
    agreed = F.when(F.col("complete") & (F.col("low") == F.col("high")), F.col("low"))
    yearly = (
        per_date.groupBy("symbol", "sector", "year").agg(F.max_by(agreed, "fiscal_year").alias("revenue"))
        .filter("revenue is not null")
    )
    prior = yearly.select("symbol", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prior"))
    now, then = (F.sum(F.col(c).cast("decimal(28,0)")) for c in ("revenue", "prior"))
    sums = yearly.join(prior, ["symbol", "year"]).groupBy("sector", "year").agg(
        F.count(F.lit(1)).alias("companies"), now.alias("revenue"), then.alias("prior_revenue"),
    )
    change = (F.col("revenue") - F.col("prior_revenue")) * 100
    return sums.select(
        "sector", "year", "companies", F.col("revenue").try_cast("long").alias("revenue"),
        F.col("prior_revenue").try_cast("long").alias("prior_revenue"),
        ratio_round(change, F.col("prior_revenue"), 2).alias("growth_pct"),
    )
