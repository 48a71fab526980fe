"""Reference SQL (DuckDB) for the reports and dashboard datasets.

Decimal results use integer arithmetic (HUGEINT) so that rounding half away from zero is
exact, since DuckDB turns decimal division and decimal means into DOUBLE.
"""

from __future__ import annotations

from finpanel.plans.panel_sql import FACTS_CTE, KPIS, TIES


def units(c: str) -> str:
    """SQL: a decimal(.,4) value as an exact count of 10^-4 units."""
    return f"({c} * 10000)::HUGEINT"


def ratio_round(num: str, den: str, places: int) -> str:
    """SQL: num / den rounded half away from zero to ``places`` decimals, as DOUBLE."""
    p = 10 ** places
    return (
        f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
        f"((abs({num})::HUGEINT * {2 * p} + abs({den})::HUGEINT) // (2 * abs({den})::HUGEINT)) END)::DOUBLE / {p}"
    )


def pct(c: str) -> str:
    return f"round({c} * 100, 2)::DOUBLE"


def billions(c: str) -> str:
    return ratio_round(c, "1000000000", 2)


LATEST_SNAPSHOT_SQL = "WITH " + FACTS_CTE + f"""
SELECT symbol, name, sector, fiscal_year_int::INT AS year, {billions('revenue')} AS revenue_b,
       {pct('net_margin')} AS net_margin_pct, {pct('roe')} AS roe_pct,
       round(current_ratio, 2)::DOUBLE AS current_ratio, round(debt_to_equity, 2)::DOUBLE AS debt_to_equity,
       {pct('revenue_growth')} AS revenue_growth_pct
FROM latest ORDER BY revenue DESC NULLS FIRST"""

SECTOR_PROFITABILITY_RANK_SQL = "WITH " + FACTS_CTE + f""",
m AS (SELECT sector, sum({units('net_margin')}) AS u, count(net_margin) AS n FROM latest GROUP BY sector)
SELECT l.sector, symbol, name, fiscal_year_int::INT AS year, {pct('net_margin')} AS net_margin_pct,
       (rank() OVER (PARTITION BY l.sector ORDER BY net_margin DESC NULLS LAST))::INT AS sector_rank,
       {ratio_round('m.u * 100', 'm.n * 10000', 2)} AS sector_avg_margin_pct
FROM latest l JOIN m ON l.sector IS NOT DISTINCT FROM m.sector"""

REVENUE_HISTORY_SQL = "WITH " + FACTS_CTE + f""",
h AS (SELECT *, sum(revenue::HUGEINT) OVER (PARTITION BY symbol ORDER BY fiscal_year_int, fiscal_year, {TIES}
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM facts)
SELECT symbol, name, fiscal_year_int::INT AS year, {billions('revenue')} AS revenue_b,
       {pct('revenue_growth')} AS yoy_growth_pct, {billions('cum')} AS cumulative_revenue_b,
       lag({billions('revenue')}) OVER (PARTITION BY symbol ORDER BY fiscal_year_int, fiscal_year, {TIES}) AS prior_year_revenue_b
FROM h"""

HEALTH_METRICS = [("net_margin", 30), ("current_ratio", 20), ("revenue_growth", 25), ("roe", 15), ("fcf_margin", 10)]


def _buckets(nulls: str) -> str:
    return ", ".join(
        f"ntile(4) OVER (ORDER BY {m} ASC NULLS {nulls}, symbol, fiscal_year) AS b_{m}" for m, _ in HEALTH_METRICS
    )


def _health(nulls: str) -> str:
    total = " + ".join(f"{w} * b_{m}" for m, w in HEALTH_METRICS)
    return "WITH " + FACTS_CTE + f""",
b AS (SELECT *, {_buckets(nulls)} FROM latest)
SELECT symbol, name, sector, fiscal_year_int::INT AS year, {pct('net_margin')} AS net_margin_pct,
       round(current_ratio, 2)::DOUBLE AS current_ratio, {pct('revenue_growth')} AS revenue_growth_pct,
       {ratio_round(total, '4', 1)} AS health_score
FROM b"""


HEALTH_SCORE_SQL = _health("LAST")
HEALTH_SCORE_NULLS_FIRST_SQL = _health("FIRST")

METRIC_QUARTILES_SQL = "WITH " + FACTS_CTE + f"""
SELECT symbol, fiscal_year, {_buckets('LAST')} FROM latest"""


def _mean(c: str, mult: int = 1, scale: str = "10000") -> str:
    return ratio_round(f"sum({units(c)}) * {mult}", f"count({c}) * {scale}", 2)


SECTOR_BENCHMARKS_SQL = "WITH " + FACTS_CTE + f"""
SELECT sector, fiscal_year_int::INT AS year, count(DISTINCT symbol) AS company_count,
       {ratio_round('sum(revenue::HUGEINT)', 'count(revenue) * 1000000000', 2)} AS avg_revenue_b,
       {_mean('net_margin', 100)} AS avg_net_margin_pct, {_mean('roe', 100)} AS avg_roe_pct,
       {_mean('current_ratio')} AS avg_current_ratio, {_mean('debt_to_equity')} AS avg_debt_to_equity,
       {_mean('revenue_growth', 100)} AS avg_revenue_growth_pct
FROM facts GROUP BY sector, fiscal_year_int"""

TOP_MARGIN_PER_YEAR_SQL = "WITH " + FACTS_CTE + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY fiscal_year_int
                                   ORDER BY net_margin DESC NULLS LAST, symbol, fiscal_year) AS position FROM facts)
SELECT fiscal_year_int::INT AS year, position::INT AS position, symbol, name, sector, {pct('net_margin')} AS net_margin_pct
FROM r WHERE position <= 5"""

PEERS_CTE = f""",
peers AS (SELECT sector, fiscal_year_int, sum({units('debt_to_equity')}) AS pu, count(debt_to_equity) AS pn
          FROM facts WHERE sector IS NOT NULL GROUP BY sector, fiscal_year_int)"""

FLAG_COLUMNS = f"""round(debt_to_equity, 2)::DOUBLE AS debt_to_equity,
       {ratio_round('pu', 'pn * 10000', 2)} AS sector_avg_dte,
       {ratio_round(f"{units('debt_to_equity')} * pn", 'pu', 2)} AS ratio_vs_sector,
       CASE WHEN {units('debt_to_equity')} * pn > 2 * pu THEN 'High Risk'
            WHEN {units('debt_to_equity')} * pn * 4 > 5 * pu THEN 'Elevated' ELSE 'Normal' END AS debt_flag"""

DEBT_RISK_FLAGS_SQL = "WITH " + FACTS_CTE + PEERS_CTE + f"""
SELECT symbol, name, l.sector, fiscal_year_int::INT AS year, {FLAG_COLUMNS}
FROM latest l JOIN peers USING (sector, fiscal_year_int)"""

DEBT_RISK_FLAGS_ALL_YEARS_SQL = "WITH " + FACTS_CTE + PEERS_CTE + f"""
SELECT symbol, name, f.sector, fiscal_year_int::INT AS year, {FLAG_COLUMNS}
FROM facts f JOIN peers USING (sector, fiscal_year_int)"""

DASH_HEADLINE_SQL = "WITH " + FACTS_CTE + PEERS_CTE + f""",
fl AS (SELECT symbol, CASE WHEN {units('debt_to_equity')} * pn > 2 * pu THEN 1 ELSE 0 END AS hr
       FROM latest JOIN peers USING (sector, fiscal_year_int))
SELECT (SELECT sum(revenue) FROM latest)::BIGINT AS total_revenue,
       (SELECT avg(net_margin)::DOUBLE FROM latest) AS avg_net_margin,
       (SELECT avg(roe)::DOUBLE FROM latest) AS avg_roe,
       (SELECT sum(hr) FROM fl)::BIGINT AS high_risk_count"""

DASH_REVENUE_BY_COMPANY_SQL = "WITH " + FACTS_CTE + """
SELECT symbol, any_value(name) AS name, sum(revenue)::BIGINT AS revenue FROM latest GROUP BY symbol"""

DASH_SECTOR_REVENUE_SHARE_SQL = "WITH " + FACTS_CTE + """,
g AS (SELECT sector, coalesce(sum(revenue), 0)::BIGINT AS revenue FROM latest GROUP BY sector)
SELECT sector, revenue, revenue / NULLIF(sum(revenue) OVER (), 0) AS share FROM g"""

DASH_REVENUE_TREND_SQL = "WITH " + FACTS_CTE + """
SELECT fiscal_year_int::INT AS year, sum(revenue)::BIGINT AS revenue FROM facts GROUP BY fiscal_year_int"""

DASH_MARGIN_COMPARISON_SQL = "WITH " + FACTS_CTE + """
SELECT symbol, fiscal_year, 'gross' AS margin_kind, gross_margin::DOUBLE AS value FROM latest
UNION ALL SELECT symbol, fiscal_year, 'net', net_margin::DOUBLE FROM latest
UNION ALL SELECT symbol, fiscal_year, 'fcf', fcf_margin::DOUBLE FROM latest"""

DASH_SECTOR_VS_OVERALL_MARGIN_SQL = "WITH " + FACTS_CTE + """,
g AS (SELECT sector, avg(net_margin)::DOUBLE AS avg_net_margin FROM latest GROUP BY sector),
o AS (SELECT avg(net_margin)::DOUBLE AS overall_avg FROM latest)
SELECT sector, avg_net_margin, overall_avg, avg_net_margin / NULLIF(overall_avg, 0) AS multiple FROM g, o"""

DASH_REVENUE_VS_MARGIN_SQL = "WITH " + FACTS_CTE + """
SELECT symbol, sector, revenue, net_margin::DOUBLE AS net_margin FROM latest"""

DASH_LIQUIDITY_VS_LEVERAGE_SQL = "WITH " + FACTS_CTE + """
SELECT symbol, sector, current_ratio::DOUBLE AS current_ratio, debt_to_equity::DOUBLE AS debt_to_equity FROM latest"""

DASH_GROWTH_CONSISTENCY_SECTOR_SQL = "WITH " + FACTS_CTE + """
SELECT sector, avg(revenue_growth::DOUBLE) AS avg_growth, stddev_samp(revenue_growth::DOUBLE) AS growth_stddev,
       count(revenue_growth) AS n FROM facts GROUP BY sector"""

DASH_GROWTH_CONSISTENCY_COMPANY_SQL = "WITH " + FACTS_CTE + """
SELECT symbol, avg(revenue_growth::DOUBLE) AS avg_growth, stddev_samp(revenue_growth::DOUBLE) AS growth_stddev,
       count(revenue_growth) AS n FROM facts GROUP BY symbol"""

LEVERAGE_VS_SECTOR_SQL = "WITH " + FACTS_CTE + """,
s AS (SELECT sector, avg(debt_to_equity)::DOUBLE AS sector_mean_dte FROM facts WHERE sector IS NOT NULL GROUP BY sector)
SELECT symbol, fiscal_year, f.sector, debt_to_equity::DOUBLE AS debt_to_equity, sector_mean_dte,
       debt_to_equity::DOUBLE / NULLIF(sector_mean_dte, 0) AS relative_leverage
FROM facts f JOIN s ON f.sector = s.sector"""

KPI_COMPLETENESS_SQL = "WITH " + FACTS_CTE + ",\nl AS (" + " UNION ALL ".join(
    f"SELECT sector, fiscal_year_int, '{k}' AS kpi, {k} AS value FROM facts" for k in KPIS
) + """)
SELECT sector, fiscal_year_int::INT AS year, kpi, count(*) AS facts, count(value) AS present,
       count(value) / count(*) AS share
FROM l GROUP BY sector, fiscal_year_int, kpi"""

_HEALTH_SCORED = "WITH " + FACTS_CTE + f""",
b AS (SELECT *, {_buckets('LAST')} FROM latest),
hs AS (SELECT *, {ratio_round(' + '.join(f'{w} * b_{m}' for m, w in HEALTH_METRICS), '4', 1)} AS health_score FROM b)"""

DASH_HEALTH_RANK_SQL = _HEALTH_SCORED + """
SELECT symbol, fiscal_year_int::INT AS year, health_score, (rank() OVER (ORDER BY health_score DESC))::INT AS rank FROM hs"""

DASH_RISK_SUMMARY_SQL = _HEALTH_SCORED + PEERS_CTE + f"""
SELECT symbol, name, hs.sector, fiscal_year_int::INT AS year, {FLAG_COLUMNS},
       round(current_ratio, 2)::DOUBLE AS current_ratio, health_score
FROM hs JOIN peers USING (sector, fiscal_year_int)"""

DASH_LEVERAGE_STATUS_SQL = "WITH " + FACTS_CTE + PEERS_CTE + f""",
f AS (SELECT symbol, fiscal_year_int::INT AS year, {FLAG_COLUMNS}
      FROM latest l JOIN peers USING (sector, fiscal_year_int))
SELECT symbol, year, debt_to_equity,
       CASE debt_flag WHEN 'High Risk' THEN 'red' WHEN 'Elevated' THEN 'amber' ELSE 'green' END AS status FROM f"""

DASH_SECTOR_GROWTH_TREND_SQL = "WITH " + FACTS_CTE + f"""
SELECT sector, fiscal_year_int::INT AS year, {_mean('revenue_growth', 100)} AS avg_revenue_growth_pct
FROM facts GROUP BY sector, fiscal_year_int"""

PEER_RELATIVE_KPIS_SQL = "WITH " + FACTS_CTE + ",\nl AS (" + " UNION ALL ".join(
    f"SELECT symbol, fiscal_year, sector, fiscal_year_int, '{k}' AS kpi, {k}::DOUBLE AS value FROM facts WHERE sector IS NOT NULL"
    for k in KPIS
) + """),
p AS (SELECT sector, fiscal_year_int, kpi, avg(value) AS peer_mean, count(value) AS peer_count FROM l GROUP BY ALL)
SELECT symbol, fiscal_year, sector, kpi, value, peer_mean, peer_count, value - peer_mean AS gap
FROM l JOIN p USING (sector, fiscal_year_int, kpi)"""

ENTITY_HISTORY_SQL = "WITH " + FACTS_CTE + f"""
SELECT symbol, name, fiscal_year_int::INT AS year, revenue, net_margin::DOUBLE AS net_margin,
       CASE WHEN revenue IS NULL OR revenue = 0 THEN 'N/A'
            ELSE '$' || printf('%.1f', {ratio_round('revenue', '1000000000', 1)}) || 'B' END AS revenue_label,
       CASE WHEN net_margin IS NULL OR net_margin = 0 THEN 'N/A'
            ELSE printf('%.1f', {ratio_round(units('net_margin') + ' * 100', '10000', 1)}) || '%' END AS margin_label
FROM facts WHERE symbol = 'NA' ORDER BY fiscal_year"""
