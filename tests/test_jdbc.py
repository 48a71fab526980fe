"""The JDBC append: dimension before facts, facts in batches, caller's connection only.

No database is started: the writer's ``jdbc`` call is replaced by a recorder.
"""

from __future__ import annotations

from unittest import mock

from pyspark.sql import DataFrameWriter

from finpanel.sources import jdbc


def test_star_append_order_and_batches(spark):
    calls = []

    def record(self, url, table, mode=None, properties=None):
        calls.append((url, table, mode, dict(properties)))

    companies = spark.createDataFrame([("AAA", "Alpha")], "symbol string, name string")
    financials = spark.createDataFrame([(1, "AAA")], "id long, symbol string")
    # made-up connection details for the test
    props = {"user": "u", "password": "p", "driver": "org.example.Driver"}
    with mock.patch.object(DataFrameWriter, "jdbc", record):
        jdbc.load_star_jdbc(companies, financials, "jdbc:example://db/finance", props)
    assert [c[1] for c in calls] == ["companies", "financials"]
    assert all(c[2] == "append" and c[3]["batchsize"] == "50" for c in calls)
    assert props == {"user": "u", "password": "p", "driver": "org.example.Driver"}
