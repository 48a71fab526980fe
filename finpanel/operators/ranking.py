"""Distributed ranking and equal-count buckets.

Spark's native ``rank`` and ``ntile`` need every row of a window partition in one task, and
a window without a partition puts the whole table in a single task. These operators give the
same answers with work spread over the cluster:

- ``rank_within`` ranks from a histogram of (group, value) counts, which is far smaller than
  the table and built with partial aggregation, so a hot value or group does not skew it.
- ``ntile_buckets`` numbers rows in a global order by range-partitioning on the full sort
  key, numbering rows inside each range, and adding the row counts of the earlier ranges
  (a table with one row per range, broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window as W, functions as F

from finpanel.operators.joins import null_safe_join
from finpanel.sources.storage import checkpoint

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition id above bit 33


def rank_within(
    df: DataFrame,
    group: str,
    value: str,
    out: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rank with gaps of ``value`` inside ``group``: 1 + rows with a strictly better value.

    NULL values rank after all non-NULL values of their group (rank 1 + non-NULL count).
    A NULL group is a group of its own.
    """
    hist = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    w = W.partitionBy(group).orderBy(order).rowsBetween(W.unboundedPreceding, -1)
    ranks = hist.withColumn(out, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    return null_safe_join(df, ranks, [group, value])


def _sort_key(value: Column, nulls_last: bool) -> Column:
    return value.asc_nulls_last() if nulls_last else value.asc_nulls_first()


def ntile_buckets(
    df: DataFrame,
    metrics: list[str],
    tie_breakers: list[str],
    k: int = 4,
    nulls_last: bool = True,
    prefix: str = "b_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Bucket 1..k of each metric over all rows, as ``ntile(k)`` over a global order.

    Each metric is sorted ascending (NULLs last or first), ties broken by ``tie_breakers``;
    the order is cut into k buckets whose sizes differ by at most one, larger buckets first.
    All metrics share one range-partitioned sort: rows are unpivoted to (row, metric, value),
    which keeps the sort balanced even when one value (NULL, say) covers many rows.
    """
    spark: SparkSession = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Row ids are frozen with the rows, so the buckets join back to the very rows they came from.
    keyed = checkpoint(df.withColumn("_rid", F.monotonically_increasing_id()))
    entries = F.array(*[
        F.struct(F.lit(i).alias("_m"), F.col(m).cast("double").alias("_v"))
        for i, m in enumerate(metrics)
    ])
    longf = keyed.select("_rid", *tie_breakers, F.explode(entries).alias("_e")).select(
        "_rid", *tie_breakers, F.col("_e._m").alias("_m"), F.col("_e._v").alias("_v")
    )
    order = [F.col("_m").asc(), _sort_key(F.col("_v"), nulls_last)] + [
        F.col(t).asc_nulls_last() for t in tie_breakers
    ] + [F.col("_rid").asc()]
    ranged = (
        longf.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .select("_rid", "_m", "_mid")
    )
    # Freeze the numbering so that the per-range counts and the row numbers agree even if a
    # stage is recomputed after an executor loss.
    ranged = checkpoint(ranged)
    ranged = ranged.withColumns({
        "_pid": F.shiftright("_mid", _LOCAL_BITS),
        "_loc": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })
    counts = ranged.groupBy("_m", "_pid").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_loc").alias("_first")
    )
    wprev = W.partitionBy("_m").orderBy("_pid").rowsBetween(W.unboundedPreceding, -1)
    wall = W.partitionBy("_m")
    offsets = counts.select(
        "_m", "_pid", "_first",
        F.coalesce(F.sum("_cnt").over(wprev), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(wall).alias("_n"),
    )
    pos = (
        ranged.join(F.broadcast(offsets), ["_m", "_pid"])
        .withColumn("_pos", F.col("_off") + F.col("_loc") - F.col("_first") + 1)
    )
    bucketed = pos.withColumn("_b", position_bucket(F.col("_pos"), F.col("_n"), k))
    wide = bucketed.groupBy("_rid").pivot("_m", list(range(len(metrics)))).agg(F.first("_b"))
    wide = wide.select("_rid", *[
        F.col(str(i)).cast("int").alias(f"{prefix}{m}") for i, m in enumerate(metrics)
    ])
    return keyed.join(wide, "_rid").drop("_rid")


def position_bucket(pos: Column, n: Column, k: int) -> Column:
    """Bucket of 1-based position ``pos`` among ``n`` rows cut into ``k`` near-equal buckets.

    With q, m = divmod(n, k), the first m buckets hold q + 1 rows and the rest q rows.
    """
    q = F.floor(n / k).cast("long")
    m = (n % k).cast("long")
    big = m * (q + 1)
    first = F.floor((pos - 1) / (q + 1)) + 1
    rest = m + F.floor((pos - 1 - big) / F.greatest(q, F.lit(1))) + 1
    return F.when(pos <= big, first).otherwise(rest).cast("int")
