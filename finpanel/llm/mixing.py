"""Mix sources to target weights by packing words into fixed-length blocks.

The documents of a source form one stream of words in a fixed pseudorandom order, cut into
blocks of equal length. The mixture is a row of output shards. Each shard draws how many of
its slots every source fills from a multinomial distribution; the draws stop at a source's
quota, and a last shard makes up for what they leave open, so that totals meet the targets.
The slots of a source are numbered, and a pseudorandom permutation of its block indexes
says which block fills which slot: no block repeats before all have been used. Blocks and
slots then meet in a join on (source, block), which is even however large a source is.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window as W, functions as F
from pyspark.sql.types import LongType

from finpanel.llm.scratch import written

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 64
SHARD_SLOTS = 4096
#: Parts of a source's stream that are placed side by side, and shards whose draws are summed together.
STREAM_PARTS = 1024


def capped_targets(sizes: list[int], weights: list[float], total: float, most: float = 2.0) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``most`` times its size, the excess is reshared."""
    targets, open_ones, left = [0.0] * len(sizes), {i for i, s in enumerate(sizes) if s}, float(total)
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if weights[i] * unit > most * sizes[i]}
        for i in full or open_ones:
            targets[i] = most * sizes[i] if full else weights[i] * unit
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones -= full
    return targets


def source_plan(sizes: DataFrame, weights: list[float], share: float, block_words: int) -> DataFrame:
    """One row per source: number, size, target, blocks and slots.

    Weights repeat over the sources in code point order, null last. The list of sources
    passes through the driver, as their weights do.
    """
    rows = sizes.collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    own = [weights[i % len(weights)] for i in range(len(rows))]
    targets = capped_targets([r["size"] for r in rows], own, share * sum(r["size"] for r in rows))
    plan = []
    for i, (row, target) in enumerate(zip(rows, targets)):
        blocks = math.ceil(row["size"] / block_words)
        rounds = int(target // row["size"]) if blocks else 0
        slots = rounds * blocks + round((target - rounds * row["size"]) / block_words) if blocks else 0
        plan.append((i, row["source"], row["size"], float(target), blocks, slots))
    return sizes.sparkSession.createDataFrame(
        plan, "source_no int, source string, source_size long, target double, blocks long, slots long"
    )


@F.pandas_udf(LongType())
def _permuted(index: pd.Series, size: pd.Series, seed: pd.Series) -> pd.Series:
    """Pseudorandom permutation of 0..size-1 per seed: a Feistel cipher, repeated until in range."""
    x, n, key = (s.to_numpy(np.uint64) for s in (index, size, seed))
    half = np.ceil(np.log2(np.maximum(n, 2).astype(float)) / 2 + 0.01).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = x.copy(), np.ones(len(x), bool)
    while todo.any():
        left, right, h, m, k = out[todo] >> half[todo], out[todo] & mask[todo], half[todo], mask[todo], key[todo]
        for turn in range(4):
            mix = (right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn + 1)) * np.uint64(0xBF58476D1CE4E5B9)
            mix = (mix ^ (mix >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
            left, right = right, left ^ ((mix >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo = out >= n
    return pd.Series(out.astype(np.int64))


def _with_sum_ahead(rows: DataFrame, value: str, order: list[str], name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the earlier rows of their source, by part and ``order``.

    The parts of a source are summed side by side, so a large source spans many tasks.
    """
    before = (W.unboundedPreceding, -1)
    sums = rows.groupBy("source_no", "part").agg(F.sum(value).alias("offset"))
    earlier = W.partitionBy("source_no").orderBy("part").rowsBetween(*before)
    sums = sums.withColumn("offset", F.coalesce(F.sum("offset").over(earlier), F.lit(0)))
    within = W.partitionBy("source_no", "part").orderBy(*order).rowsBetween(*before)
    ahead = rows.withColumn("ahead", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return ahead.join(sums, ["source_no", "part"]).withColumn(name, F.col("offset") + F.col("ahead")).drop("part", "ahead", "offset")


def mixture_slots(plan: DataFrame, seed: int = 1) -> DataFrame:
    """(shard, source_no, slot, block): which block of which source fills each slot of the mixture."""
    rows = plan.filter("slots > 0").orderBy("source_no").collect()
    numbers, total = [r["source_no"] for r in rows], sum(r["slots"] for r in rows)
    odds = [r["slots"] / total for r in rows]
    shards = math.ceil(total / SHARD_SLOTS)

    @F.udf("array<struct<source_no: int, count: long>>", useArrow=False)
    def draw(shard: int) -> list[tuple[int, int]]:
        counts = np.random.default_rng([seed, shard]).multinomial(SHARD_SLOTS, odds)
        return [(numbers[i], int(counts[i])) for i in np.flatnonzero(counts)]

    drawn = plan.sparkSession.range(shards).select(F.col("id").alias("shard"), F.explode(draw("id")).alias("drawn"))
    drawn = written(drawn.select("shard", "drawn.*"))
    sums = drawn.groupBy("source_no").agg(F.sum("count").alias("first"))
    first = F.coalesce("first", F.lit(0))
    rest = plan.filter("slots > 0").join(sums, "source_no", "left").select(
        F.lit(shards).cast("long").alias("shard"), "source_no", F.greatest(F.col("slots") - first, F.lit(0)).alias("count"), first.alias("first")
    )
    placed = _with_sum_ahead(drawn.withColumn("part", F.floor(F.col("shard") / STREAM_PARTS)), "count", ["shard"], "first")
    filled = placed.unionByName(rest).join(plan.select("source_no", "blocks", "slots"), "source_no")
    last = F.least(F.col("first") + F.col("count"), F.col("slots")) - 1
    tasks = int(plan.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = filled.filter(last >= F.col("first")).repartition(tasks, "source_no", "shard")  # few rows, but many slots each
    return spread.select("shard", "source_no", "blocks", F.explode(F.sequence("first", last)).alias("slot")).select(
        "shard", "source_no", "slot",
        _permuted(F.col("slot") % F.col("blocks"), "blocks", F.col("source_no") + F.lit(seed)).alias("block"),
    )


def _placed(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Documents with ``source_no`` and ``start``, their first word's place in the source's stream."""
    numbered = docs.join(
        plan.select("source_no", F.col("source").alias("_source"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source").withColumn("part", F.pmod("order_key", F.lit(STREAM_PARTS)))
    return _with_sum_ahead(numbered, "size", ["order_key", "doc_id"], "start").drop("order_key")


def _pieces(placed: DataFrame, block_words: int) -> DataFrame:
    """The part of each document that lies in each block: ``from_word`` up to ``to_word`` of its words."""
    size = F.lit(block_words).cast("long")
    block = F.explode(F.sequence(
        F.floor(F.col("start") / size), F.floor((F.col("start") + F.col("size") - 1) / size)
    )).alias("block")
    return placed.filter("size > 0").select("*", block).withColumns({
        "from_word": F.greatest(F.col("block") * size - F.col("start"), F.lit(0)),
        "to_word": F.least((F.col("block") + 1) * size - F.col("start"), F.col("size")),
    })


def _sized(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("order_key"), *more,
    )


def mixture_spans(
    docs: DataFrame, weights: list[float], share: float = 1.0, block_words: int = BLOCK_WORDS, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """The mixture as spans of documents, without their texts.

    ``share`` is the mixture's size in words as a share of all words, at most 2. Returns
    the documents (doc_id, source_no, source, size, source_size, target, start) and the
    spans (shard, slot, source_no, block, doc_id, start, from_word, to_word). A document is
    identified by source_no and start; null and blank texts have size 0 and no spans.
    """
    sized = written(_sized(docs))
    plan = written(source_plan(sized.groupBy("source").agg(F.sum("size").alias("size")), weights, share, block_words))
    placed = written(_placed(sized, plan))
    spans = _pieces(placed, block_words).select("source_no", "block", "doc_id", "start", "from_word", "to_word")
    return placed, mixture_slots(plan, seed).join(spans, ["source_no", "block"])


def mixture(
    docs: DataFrame, weights: list[float], share: float = 1.0, block_words: int = BLOCK_WORDS, seed: int = 1
) -> DataFrame:
    """The mixture's blocks with their text: shard, slot, source, block, doc_ids, text.

    Words are joined by single spaces. An empty table, or one without words, gives no rows.
    """
    sizes = _sized(docs).groupBy("source").agg(F.sum("size").alias("size"))
    plan = written(source_plan(sizes, weights, share, block_words))

    @F.udf("array<struct<block: long, text: string>>", useArrow=False)
    def cut(text: str | None, start: int) -> list[tuple[int, str]]:
        words = re.findall(WORD, text or "")
        edges = [0, *range(block_words - start % block_words, len(words), block_words), len(words)]
        return [((start + i) // block_words, " ".join(words[i:j])) for i, j in zip(edges, edges[1:]) if i < j]

    pieces = _placed(_sized(docs, "text"), plan).select(
        "source_no", "source", "doc_id", "start", F.explode(cut("text", "start")).alias("piece")
    )
    blocks = pieces.groupBy("source_no", F.col("piece.block").alias("block")).agg(
        F.first("source").alias("source"),
        F.array_sort(F.collect_list(F.struct("start", "doc_id", "piece.text"))).alias("pieces"),
    )
    return mixture_slots(plan, seed).join(blocks, ["source_no", "block"]).select(
        "shard", "slot", "source", "block", F.col("pieces.doc_id").alias("doc_ids"),
        F.array_join("pieces.text", " ").alias("text"),
    )
