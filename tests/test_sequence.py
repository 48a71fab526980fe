"""The balanced ordered scan equals Spark's per-entity window functions."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import Window as W, functions as F

from finpanel.operators.sequence import ordered_scan

rows = st.lists(
    st.tuples(st.sampled_from(["HOT", "HOT", "HOT", "B", "C"]), st.integers(0, 30),
              st.one_of(st.none(), st.integers(-5, 5))),
    min_size=1, max_size=60,
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_scan_matches_window(spark, data):
    df = spark.createDataFrame(
        [(s, t, None if v is None else float(v), None if v is None else Decimal(v), i) for i, (s, t, v) in enumerate(data)],
        "sym string, t int, v double, dv decimal(20,0), i int",
    )
    order = [F.col("t").asc(), F.col("v").asc_nulls_first(), F.col("i").asc()]
    got = ordered_scan(df, "sym", order, fills={"f": "v"}, lags={"pf": "f", "pv": "v"}, sums={"s": "dv"},
                       num_partitions=4)
    w = W.partitionBy("sym").orderBy(*order)
    upto = w.rowsBetween(W.unboundedPreceding, W.currentRow)
    want = df.withColumn("f", F.last("v", ignorenulls=True).over(upto)).withColumn(
        "s", F.sum("dv").over(upto)).withColumn("pv", F.lag("v").over(w))
    want = want.withColumn("pf", F.lag("f").over(w))
    cols = ["i", "f", "s", "pv", "pf"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())
