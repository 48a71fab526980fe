"""Connected components of a link table, by alternating large-star and small-star steps.

Each step is a minimum per node and a join, so no component is gathered in one task and
nothing passes through the driver but a count and a checksum of the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from finpanel.llm.scratch import written


def _star(links: DataFrame, upward: bool) -> DataFrame:
    """Links (a > b) with every node's neighbours tied to its smallest one."""
    if upward:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        out = both.join(low, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = links.groupBy("a").agg(F.min("b").alias("low"))
        out = links.join(low, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
        )).alias("link")).select("link.*")
    return out.filter("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long); the root is the smallest node reached."""
    links = written(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    )
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
        links = written(_star(_star(links, True), False))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(roots)
