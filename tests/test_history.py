"""Profile versions, monthly risk flag changes, like-for-like revenue and raw CSV, worked by hand."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import functions as F
from finpanel.plans import extras
from finpanel.sources import csv

JAN, FEB, MAR = date(2026, 1, 31), date(2026, 2, 28), date(2026, 3, 31)


def test_like_for_like_revenue_counts_companies_present_in_both_years(spark):
    def fact(symbol, year, revenue, month=12):
        return symbol, "Tech", year, date(year, month, 28), revenue

    facts = spark.createDataFrame([
        fact("A", 2023, 100), fact("A", 2024, 7, month=1), fact("A", 2024, 150), fact("A", 2024, 150),
        fact("B", 2023, 50), fact("B", 2024, 45), fact("C", 2024, 999),
        fact("D", 2023, 10), fact("D", 2024, 20), fact("D", 2024, 21), fact("E", 2023, 10), fact("E", 2024, None),
    ], "symbol string, sector string, fiscal_year_int int, fiscal_year date, revenue long")
    assert [tuple(r) for r in extras.like_for_like_revenue(facts).collect()] == [("Tech", 2024, 2, 195, 150, 30.0)]


def test_raw_csv_keeps_text_and_names_columns_by_header(spark, tmp_path):
    rows = [("NA", "", None), (" x ", 'a "b", c\nd', "é")]
    csv.write_csv(spark.createDataFrame(rows, "symbol string, `Total Revenue` string, other string"), str(tmp_path / "t.csv"))
    back = csv.read_text_table(spark, str(tmp_path / "t.csv"))
    assert back.columns == ["symbol", "total_revenue", "other"]
    assert sorted(map(tuple, back.filter(F.col("symbol").isNotNull()).collect())) == sorted(rows)
