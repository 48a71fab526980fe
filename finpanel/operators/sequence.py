"""Ordered scans per entity that stay balanced when one entity holds many rows.

A window partitioned by entity puts all of an entity's rows in one task. ``ordered_scan``
computes the same running values without that limit:

1. Rows are range-partitioned on the full sort key (entity, order), so a large entity
   spans several ranges, and numbered inside each range. The numbered rows are
   checkpointed so every later step sees the same ranges. Only the columns that are scanned
   or kept are written; the numbers stand for those that only order the rows.
2. Each range scans its own rows (window over range and entity, balanced by construction).
3. A small summary with one row per (range, entity) gives what earlier ranges carry into
   later ones: the last non-NULL value, the running sum and count, and the last row's value.
   The carries are a window over the summary, where even a large entity has at most one
   row per range.
4. The carries join back on (range, entity), and the local values are completed with them.

Supported outputs: forward fill (last non-NULL value so far), lag (previous row's value,
of an input column or of a fill output), and running sums (NULLs skipped, NULL while all
are NULL).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window as W, functions as F

from finpanel.sources.storage import checkpoint

_LOCAL_BITS = 33


def ordered_scan(
    df: DataFrame,
    entity: str,
    order: list[Column],
    fills: dict[str, str] | None = None,
    lags: dict[str, str] | None = None,
    sums: dict[str, str] | None = None,
    num_partitions: int | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with running values per ``entity`` in ``order`` (see module docstring).

    ``keep`` names the columns of ``df`` to return beside the outputs, all by default.

    ``fills`` maps an output to the column to fill forward, ``lags`` an output to a column
    or fill output whose previous-row value it takes, ``sums`` an output to the column to
    add up. Rows equal on the whole sort key are interchangeable in the order.
    """
    fills, lags, sums = fills or {}, lags or {}, sums or {}
    keep = df.columns if keep is None else keep
    scanned = [*fills.values(), *sums.values(), *(c for c in lags.values() if c not in fills)]
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = [F.col(entity).asc_nulls_first(), *order]
    ranged = checkpoint(
        df.repartitionByRange(parts, *key).sortWithinPartitions(*key)
        .select(*dict.fromkeys([entity, *keep, *scanned]), F.monotonically_increasing_id().alias("_mid"))
    ).withColumns({
        "_pid": F.shiftright("_mid", _LOCAL_BITS),
        "_loc": F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)),
    })

    local = W.partitionBy("_pid", entity).orderBy("_loc")
    upto = local.rowsBetween(W.unboundedPreceding, W.currentRow)
    staged = ranged.select(
        "*",
        *[F.last(c, ignorenulls=True).over(upto).alias(f"_lf_{o}") for o, c in fills.items()],
        *[F.sum(c).over(upto).alias(f"_ls_{o}") for o, c in sums.items()],
        *[F.count(c).over(upto).alias(f"_lc_{o}") for o, c in sums.items()],
    )

    raw_lags = {o: c for o, c in lags.items() if c not in fills}
    summary = ranged.groupBy("_pid", entity).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_loc"))).alias(f"_sf_{o}") for o, c in fills.items()],
        *[F.sum(c).alias(f"_ss_{o}") for o, c in sums.items()],
        *[F.count(c).alias(f"_sc_{o}") for o, c in sums.items()],
        *[F.max_by(F.col(c), F.col("_loc")).alias(f"_sr_{o}") for o, c in raw_lags.items()],
        F.count(F.lit(1)).alias("_rows"),
    )
    by_range = W.partitionBy(entity).orderBy("_pid")
    before = by_range.rowsBetween(W.unboundedPreceding, -1)
    carries = summary.select(
        "_pid", entity,
        *[F.last(f"_sf_{o}", ignorenulls=True).over(before).alias(f"_cf_{o}") for o in fills],
        *[F.sum(f"_ss_{o}").over(before).alias(f"_cs_{o}") for o in sums],
        *[F.sum(f"_sc_{o}").over(before).alias(f"_cc_{o}") for o in sums],
        *[F.col(f"_sr_{o}") for o in raw_lags],
        *[F.col(f"_sf_{o}") for o in fills],
    )
    # value of each lag source on the last row of the range, with earlier ranges' carries
    last_vals = {}
    for o, c in lags.items():
        if c in fills:
            last_vals[o] = F.coalesce(F.col(f"_sf_{c}"), F.col(f"_cf_{c}"))
        else:
            last_vals[o] = F.col(f"_sr_{o}")
    carries = carries.select(
        "*", *[F.lag(v).over(by_range).alias(f"_cl_{o}") for o, v in last_vals.items()]
    )

    joined = staged.join(carries, ["_pid", entity], "inner")
    completed = joined.select(
        "*",
        *[F.coalesce(F.col(f"_lf_{o}"), F.col(f"_cf_{o}")).alias(o) for o in fills],
        *[
            F.when((F.coalesce(F.col(f"_lc_{o}"), F.lit(0)) + F.coalesce(F.col(f"_cc_{o}"), F.lit(0))) > 0,
                   F.coalesce(F.col(f"_ls_{o}"), F.lit(0)) + F.coalesce(F.col(f"_cs_{o}"), F.lit(0))).alias(o)
            for o in sums
        ],
    )
    first = F.row_number().over(local) == 1
    with_lags = completed.select(
        "*", *[F.when(first, F.col(f"_cl_{o}")).otherwise(F.lag(c).over(local)).alias(o) for o, c in lags.items()]
    )
    return with_lags.select(*keep, *fills, *sums, *lags)
