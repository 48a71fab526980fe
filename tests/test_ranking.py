"""Distributed rank and quartile buckets equal Spark's single-partition window functions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window as W, functions as F

from finpanel.operators.ranking import ntile_buckets, position_bucket, rank_within

values = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C", None]), st.one_of(st.none(), st.integers(-3, 3))),
    min_size=1, max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values, nulls_last=st.booleans())
def test_ntile_matches_native(spark, rows, nulls_last):
    data = [(f"S{i:03d}", g, None if v is None else float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "symbol string, grp string, v double").withColumn("fy", F.lit(1))
    got = {r["symbol"]: r["b_v"] for r in ntile_buckets(df, ["v"], ["symbol", "fy"], 4, nulls_last, num_partitions=3).collect()}
    order = F.col("v").asc_nulls_last() if nulls_last else F.col("v").asc_nulls_first()
    native = df.withColumn("n", F.ntile(4).over(W.orderBy(order, "symbol")))
    want = {r["symbol"]: r["n"] for r in native.collect()}
    assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=values)
def test_rank_matches_native(spark, rows):
    data = [(f"S{i:03d}", g, None if v is None else float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "symbol string, grp string, v double")
    got = {r["symbol"]: r["rank"] for r in rank_within(df, "grp", "v").collect()}
    native = df.withColumn("r", F.rank().over(W.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())))
    assert got == {r["symbol"]: r["r"] for r in native.collect()}


def test_position_bucket_formula(spark):
    rows = []
    for n in range(1, 41):
        rows += [(n, p) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, p long").withColumn("b", position_bucket(F.col("p"), F.col("n"), 4))
    for n, p, b in df.collect():
        q, m = divmod(n, 4)
        sizes = [q + 1] * m + [q] * (4 - m)
        edges, acc = [], 0
        for s in sizes:
            acc += s
            edges.append(acc)
        assert b == next(i + 1 for i, e in enumerate(edges) if p <= e)


def test_quartiles_of_worked_case(spark):
    df = spark.createDataFrame([(f"S{i}", v) for i, v in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, None])],
                               "symbol string, v double").withColumn("fy", F.lit(1))
    got = [r["b_v"] for r in ntile_buckets(df, ["v"], ["symbol", "fy"]).orderBy("symbol").collect()]
    assert got == [1, 1, 2, 2, 3, 4]
