"""Collection rules on small made-up landed payloads."""

from __future__ import annotations

import datetime as dt

from finpanel.plans import refresh
from finpanel.schema import USUAL_METRICS
from finpanel.sources import payloads as pl

UNIVERSE = [("AAA", "Alpha"), ("BBB", "Beta"), ("CCC", "Gamma")]


def _ts(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 1, day, hour)


def _payloads(spark, rows):
    data = [(fid, s, k, st, p, _ts(f), _ts(landed)) for fid, s, k, st, p, f, landed in rows]
    return spark.createDataFrame(data, pl.PAYLOAD_SCHEMA)


def _universe(spark):
    return spark.createDataFrame(UNIVERSE, pl.UNIVERSE_SCHEMA)


def test_latest_usable_fetch_wins(spark):
    rows = [
        # AAA income: fetch 2 is later by fetched_at though it landed first; fetch 3 is truncated
        (1, "AAA", "income", "ok", '{"2023-12-31": {"Total Revenue": 1.0}}', 1, 9),
        (2, "AAA", "income", "ok", '{"2023-12-31 00:00:00": {"Total Revenue": 2.0, "EBITDA": null}}', 5, 5),
        (3, "AAA", "income", "ok", '{"2023-12-31": {"Total', 7, 7),
        (2, "AAA", "income", "ok", '{"2023-12-31 00:00:00": {"Total Revenue": 2.0, "EBITDA": null}}', 5, 6),
        # BBB balance: the latest usable fetch is an empty object, so BBB has no balance rows
        (4, "BBB", "balance", "ok", '{"2022-12-31": {"Total Assets": 5.0}}', 1, 1),
        (5, "BBB", "balance", "ok", "{}", 2, 2),
        # not in the universe, unknown kind, failed
        (6, "ZZZ", "income", "ok", '{"2023-12-31": {"Total Revenue": 1.0}}', 1, 1),
        (7, "CCC", "earnings", "ok", "{}", 1, 1),
        (8, "CCC", "cashflow", "error", "HTTP 500", 1, 1),
    ]
    long_rows = pl.collect_statements(_payloads(spark, rows), _universe(spark)).collect()
    got = sorted((r["symbol"], r["statement"], str(r["fiscal_year"]), r["metric"], r["value"]) for r in long_rows)
    assert got == [
        ("AAA", "income", "2023-12-31", "EBITDA", None),
        ("AAA", "income", "2023-12-31", "Total Revenue", 2.0),
    ]
    rejects = sorted((r["fetch_id"], r["reason"]) for r in pl.rejects(pl.classify(_payloads(spark, rows), _universe(spark))).collect())
    assert rejects == [(3, "bad_json"), (6, "not_in_universe"), (7, "unknown_kind"), (8, "fetch_failed")]


def test_profile_defaults_only_for_absent_keys(spark):
    rows = [
        (1, "AAA", "info", "ok", "{}", 1, 1),
        (2, "BBB", "info", "ok", '{"sector": null, "marketCap": 12.5, "financialCurrency": "EUR"}', 1, 1),
        (3, "CCC", "info", "ok", '{"sector": "Tech', 1, 1),
    ]
    prof = {r["symbol"]: r for r in pl.collect_profiles(_payloads(spark, rows), _universe(spark)).collect()}
    assert (prof["AAA"]["sector"], prof["AAA"]["currency"], prof["AAA"]["market_cap"]) == ("Unknown", "USD", None)
    assert (prof["BBB"]["sector"], prof["BBB"]["industry"], prof["BBB"]["market_cap"], prof["BBB"]["currency"]) == (
        None, "Unknown", None, "EUR")
    assert (prof["CCC"]["name"], prof["CCC"]["sector"], prof["CCC"]["currency"]) == ("Gamma", None, None)


def test_upsert_keeps_dropped_items_and_is_idempotent(spark):
    rows = [
        (1, "AAA", "income", "ok", '{"2023-12-31": {"Total Revenue": 1.0, "EBITDA": 3.0}}', 1, 1),
        (2, "AAA", "income", "ok", '{"2023-12-31": {"Total Revenue": 2.0}}', 5, 2),
    ]
    items = pl.all_usable_items(_payloads(spark, rows), _universe(spark))
    once = pl.upsert_items(None, items)
    twice = pl.upsert_items(once, items)
    def rows_of(df):
        return sorted((r["metric"], r["value"], r["fetch_id"]) for r in df.collect())
    assert rows_of(once) == [("EBITDA", 3.0, 1), ("Total Revenue", 2.0, 2)]
    assert rows_of(twice) == rows_of(once)


def test_drifting_statements_are_put_together_by_metric_name(spark, tmp_path):
    """Two companies whose vendors send other metrics, in another order and spelling."""
    rows = [
        (1, "AAA", "income", "ok", '{"2023-12-31": {"Total Revenue": 1.0, "EBITDA": null, "Ad Spend": 7}}', 1, 1),
        (2, "BBB", "income", "ok", '{"2023-12-31": {"EBITDA": 4, "total revenue": null, "Total Revenue": 2}, "2022-12-31": {"total revenue": 3}}', 1, 1),
        (3, "AAA", "balance", "ok", '{"2023-12-31": {"Goodwill": 5, "Statement": 6}}', 1, 1),
        (4, "CCC", "cashflow", "ok", "{}", 1, 1),
    ]
    root = str(tmp_path)
    refresh.collect_stage(_payloads(spark, rows), _universe(spark), root)
    union = refresh.union_stage(spark, root)
    usual = [m for found in USUAL_METRICS.values() for m in found]
    assert union.columns == [*pl.WIDE_KEYS, *usual, "ad_spend", "statement_"]
    shown = union.select("symbol", "statement", union.fiscal_year.cast("string"), "total_revenue", "ebitda", "goodwill", "ad_spend", "statement_")
    assert sorted(map(tuple, shown.collect())) == [
        ("AAA", "balance", "2023-12-31", None, None, 5.0, None, 6.0),
        ("AAA", "income", "2023-12-31", 1.0, None, None, 7.0, None),
        ("BBB", "income", "2022-12-31", 3.0, None, None, None, None),
        ("BBB", "income", "2023-12-31", 2.0, 4.0, None, None, None),
    ]
