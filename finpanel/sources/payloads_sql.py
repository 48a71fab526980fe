"""Reference SQL (DuckDB) for the collection of landed payloads.

Statement and profile payloads are parsed with DuckDB's JSON functions, independently of the
Spark parser, over ``statement_payloads`` and ``universe`` registered as views.
"""

from __future__ import annotations

from finpanel.schema import USUAL_METRICS

CLASSIFIED_CTE = """
classified AS (
  SELECT p.*,
    CASE WHEN p.symbol NOT IN (SELECT symbol FROM universe) THEN 'not_in_universe'
         WHEN p.kind NOT IN ('income', 'balance', 'cashflow', 'info') THEN 'unknown_kind'
         WHEN p.status IS DISTINCT FROM 'ok' THEN 'fetch_failed'
         WHEN p.payload IS NULL OR NOT json_valid(p.payload) OR json_type(p.payload::JSON) <> 'OBJECT' THEN 'bad_json'
    END AS reason
  FROM statement_payloads p),
latest AS (
  SELECT * FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, fetch_id DESC) = 1)"""

ITEMS = """
periods AS (
  SELECT symbol, kind, payload::JSON AS j, unnest(json_keys(payload::JSON)) AS label FROM {source}
  WHERE kind IN ('income', 'balance', 'cashflow')),
bodies AS (
  SELECT symbol, kind, label, json_extract(j, '$."' || label || '"') AS body{extra} FROM periods),
items AS (
  SELECT symbol, kind AS statement, TRY_CAST(substr(label, 1, 10) AS DATE) AS fiscal_year,
         unnest(json_keys(body)) AS metric, body{extra} FROM bodies WHERE json_type(body) = 'OBJECT'),
valued AS (
  SELECT symbol, statement, fiscal_year, metric,
         TRY_CAST(json_extract(body, '$."' || metric || '"') AS DOUBLE) AS value{extra} FROM items
  WHERE fiscal_year IS NOT NULL)"""

COLLECT_STATEMENTS_SQL = "WITH " + CLASSIFIED_CTE + "," + ITEMS.format(source="latest", extra="") + """
SELECT symbol, statement, fiscal_year, metric, value FROM valued"""

STATEMENT_UNION_SQL = "WITH " + CLASSIFIED_CTE + "," + ITEMS.format(source="latest", extra="") + f"""
SELECT symbol, statement, fiscal_year, {", ".join(
    f"max(value) FILTER (lower(replace(metric, ' ', '_')) = '{m}') AS {m}" for found in USUAL_METRICS.values() for m in found
)} FROM valued GROUP BY ALL"""

INGEST_REJECTS_SQL = "WITH " + CLASSIFIED_CTE + """
SELECT fetch_id, symbol, kind, reason FROM classified WHERE reason IS NOT NULL"""


def _field(key: str, default: str | None) -> str:
    dflt = "NULL" if default is None else f"'{default}'"
    return (
        f"CASE WHEN j IS NULL THEN NULL WHEN json_exists(j, '$.\"{key}\"') "
        f"THEN json_extract_string(j, '$.\"{key}\"') ELSE {dflt} END"
    )


COLLECT_PROFILES_SQL = "WITH " + CLASSIFIED_CTE + f""",
info AS (SELECT symbol, payload::JSON AS j FROM latest WHERE kind = 'info'),
cap AS (SELECT symbol, j, TRY_CAST(json_extract_string(j, '$.marketCap') AS DECIMAL(38,6)) AS mc FROM info)
SELECT u.symbol, u.name, {_field('sector', 'Unknown')} AS sector, {_field('industry', 'Unknown')} AS industry,
       {_field('country', 'Unknown')} AS country,
       CASE WHEN mc = floor(mc) THEN TRY_CAST(mc AS BIGINT) END AS market_cap,
       {_field('financialCurrency', 'USD')} AS currency
FROM universe u LEFT JOIN cap ON cap.symbol = u.symbol"""

COLLECT_COUNTS_SQL = "WITH " + CLASSIFIED_CTE + "," + ITEMS.format(source="latest", extra="") + """,
k AS (SELECT DISTINCT statement, symbol, fiscal_year FROM valued),
t AS (SELECT * FROM (VALUES ('income', 'income_statements'), ('balance', 'balance_sheets'),
                            ('cashflow', 'cash_flows')) v(statement, table_name))
SELECT t.table_name, count(k.symbol) AS rows, count(DISTINCT k.symbol) AS companies
FROM t LEFT JOIN k USING (statement) GROUP BY t.table_name
UNION ALL SELECT 'company_info', count(*), count(*) FROM universe"""

RESTATED_VALUES_SQL = "WITH " + CLASSIFIED_CTE + """,
fetches AS (SELECT DISTINCT ON (fetch_id) * FROM classified WHERE reason IS NULL),""" + ITEMS.format(
    source="fetches", extra=", fetch_id"
).replace("SELECT symbol, kind, payload::JSON AS j,", "SELECT symbol, kind, fetch_id, payload::JSON AS j,") + """
SELECT symbol, statement, fiscal_year, metric, count(DISTINCT fetch_id) AS fetches,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value
FROM valued GROUP BY symbol, statement, fiscal_year, metric HAVING count(DISTINCT value) >= 2"""

UNIVERSE_FETCH_GAPS_SQL = "WITH " + CLASSIFIED_CTE + """,
kinds AS (SELECT * FROM (VALUES ('income'), ('balance'), ('cashflow'), ('info')) v(kind)),
stats AS (
  SELECT symbol, kind, count(*) AS fetches, arg_max(status, (fetched_at, fetch_id)) AS last_status,
         bool_or(reason IS NULL) AS has_usable
  FROM classified GROUP BY symbol, kind)
SELECT u.symbol, k.kind, coalesce(s.fetches, 0) AS fetches, s.last_status
FROM universe u CROSS JOIN kinds k LEFT JOIN stats s ON s.symbol = u.symbol AND s.kind = k.kind
WHERE NOT coalesce(s.has_usable, false)"""

FETCH_LATENCY_SQL = """
SELECT kind, count(*) AS rows,
       avg((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS mean_delay_sec,
       max((epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6) AS max_delay_sec,
       count(*) FILTER (WHERE (epoch_us(landed_at) - epoch_us(fetched_at)) / 1e6 > 3600) AS late_rows
FROM statement_payloads GROUP BY kind"""

STATEMENT_UPSERT_SQL = "WITH " + CLASSIFIED_CTE + """,
fetches AS (SELECT DISTINCT ON (fetch_id) * FROM classified WHERE reason IS NULL),""" + ITEMS.format(
    source="fetches", extra=", fetch_id, fetched_at"
).replace("SELECT symbol, kind, payload::JSON AS j,", "SELECT symbol, kind, fetch_id, fetched_at, payload::JSON AS j,") + """
SELECT symbol, statement, fiscal_year, metric,
       arg_max_null(value, (fetched_at, fetch_id)) AS value,
       arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id, max(fetched_at) AS fetched_at
FROM valued GROUP BY symbol, statement, fiscal_year, metric"""
