"""Exact Jaccard join of documents on word n-grams, by rare-first prefix filtering.

All shingles get one order, the rarest first. Two sets that are similar enough must then
share one of the first few shingles, their *prefix*, so only documents that meet there are
compared. Documents with equal sets count as one. Pairs are filtered before any text is read:

* *length and position*: the sizes of both sets, and what stands before and after the shared
  shingle in each, bound the overlap;
* *suffix*: shingles are counted by range of their hash. Where the counts of two sets
  differ, so do the sets, which bounds the overlap again.

The first pass confirms each document's most similar partner and its smallest likely one,
and so ties large groups of near copies together. The second pass confirms every remaining
pair between different groups. A pair inside a group can't change the result and is never
written, and every pair is confirmed once, on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from finpanel.llm.components import components
from finpanel.llm.runs import closest, pairs_in_runs
from finpanel.llm.scratch import written
from finpanel.llm.words import as_long, mixed, shingle_hashes, word_hashes

#: Shingles are counted in this many places to tell rare from common ones. Places are shared,
#: which can only make the order, and so the work, a little worse.
COUNTED = 1 << 20
_SEGMENT = 1 << 14
#: Hash ranges of the suffix filter.
RANGES = 256


def _shingles(text: str | None, width: int) -> np.ndarray:
    return np.unique(shingle_hashes(word_hashes(text), width))


def _places(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTED)).astype(np.int64)


def _commonness(docs: DataFrame, width: int) -> np.ndarray:
    """For each place of the count table, how common its shingles are over all documents, from 0 to 255."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(COUNTED, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _places(_shingles(text, width)), 1)
        parts = counts.reshape(-1, _SEGMENT)
        yield pd.DataFrame({"segment": np.arange(len(parts)), "counts": [x.tobytes() for x in parts]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch["segment"], batch["counts"]):
                sums[segment] = sums.get(segment, 0) + np.frombuffer(counts, np.int64)
        yield pd.DataFrame({"segment": list(sums), "counts": [np.asarray(x).tobytes() for x in sums.values()]})

    schema = "segment long, counts binary"
    rows = docs.select("text").mapInPandas(count, schema).repartition(COUNTED // _SEGMENT, "segment").mapInPandas(add, schema).collect()
    table = np.zeros(COUNTED, np.int64)
    for segment, counts in rows:
        table[segment * _SEGMENT:(segment + 1) * _SEGMENT] = np.frombuffer(counts, np.int64)
    return np.minimum(8 * np.log2(1 + table), 255).astype(np.uint8)


def _profile(text: str | None, width: int, percent: int, common: np.ndarray):
    """The set's key and size, its prefix in the common order, and its counts by hash range."""
    shingles = _shingles(text, width)
    n = len(shingles)
    if not n:
        return None, 0, None, None
    prefix = shingles[np.lexsort((shingles, common[_places(shingles)]))[:n - -(-percent * n // 100) + 1]]
    ranges = np.minimum(np.bincount((shingles >> np.uint64(56)).astype(np.int64), minlength=RANGES), 255).astype(np.uint8)
    key = mixed(shingles.sum(keepdims=True) + np.uint64(n))[0]
    return as_long(key), n, prefix.tobytes(), ranges.tobytes()


def _postings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each shingle of a prefix, with its place there."""
    for batch in batches:
        prefixes = [np.frombuffer(x, np.int64) for x in batch["prefix"]]
        if prefixes:
            size = [len(x) for x in prefixes]
            yield pd.DataFrame({
                "run": np.concatenate(prefixes), "set_key": np.repeat(batch["set_key"].to_numpy(), size),
                "place": np.concatenate([np.arange(n) for n in size]),
            })


def _overlap_allows(percent: int):
    """The highest similarity that two sets can have by all filters; NaN if it is too low."""

    def alike(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes, place = rows["n_shingles"], rows["place"]
        a, b, i, j = sizes[left], sizes[right], place[left], place[right]
        most = np.minimum(i, j) + np.minimum(a - i, b - j)
        out = np.full(len(left), np.nan)
        open_ = np.flatnonzero(most * (100 + percent) >= percent * (a + b))
        x, y = rows["ranges"][left[open_]], rows["ranges"][right[open_]]
        differ = (np.maximum(x, y) - np.minimum(x, y)).sum(axis=1, dtype=np.int64)
        total = (a + b)[open_]
        most = np.minimum(most[open_], (total - differ) // 2)
        good = most * (100 + percent) >= percent * total
        out[open_[good]] = (most / (total - most))[good]
        return out

    return alike


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Every document with its group: doc_id, n_shingles and component_id.

    Two documents are linked when the Jaccard similarity of their sets of ``width``-word
    shingles is ``percent`` or more; a text with fewer words is one shingle. ``component_id``
    is the smallest doc_id reached by links. Takes ``doc_id`` (long) and ``text``; other
    columns are ignored. A null or blank text has no shingles and stands alone. Repeated
    rows and copies share a group. A null doc_id takes part, but names a group only if all
    are null.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = _commonness(docs, width)
    profile = F.udf(
        lambda text: _profile(text, width, percent, common), "set_key long, n_shingles long, prefix binary, ranges binary", useArrow=False,
    )
    named = written(docs.withColumn("profile", profile("text")).select("doc_id", F.xxhash64("text").alias("text_key"), "profile.*"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("first")
    classes = written(named.filter("set_key is not null").groupBy("set_key").agg(
        first, *(F.any_value(c).alias(c) for c in ("n_shingles", "prefix", "ranges"))))

    postings = classes.select("set_key", "prefix").mapInPandas(_postings, "run long, set_key long, place long")
    shared = postings.groupBy("run").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    meetings = written(postings.join(shared, "run"))

    def candidates(rooted: DataFrame, pick) -> DataFrame:
        lists = rooted.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
        full = rooted.join(lists.select("run"), "run", "left_semi").join(classes.select("set_key", "n_shingles", "ranges"), "set_key")
        return pairs_in_runs(full, ["place", "n_shingles", "ranges"], _overlap_allows(percent), pick).select("a", "b").distinct()

    def confirmed(pairs: DataFrame) -> DataFrame:
        ends = pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = classes.join(ends, "set_key").select("set_key", "first.doc_id", "first.text_key")
        full = F.udf(lambda text: _shingles(text, width).tobytes(), "binary", useArrow=False)
        sets = written(
            docs.withColumn("text_key", F.xxhash64("text")).alias("d")
            .join(wanted.alias("w"), (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
            .select("w.set_key", full("d.text").alias("shingles")).dropDuplicates(["set_key"])
        )

        def test(left: bytes, right: bytes) -> bool:
            a, b = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            return 100 * both >= percent * (len(a) + len(b) - both)

        joined = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        return joined.filter(F.udf(test, "boolean", useArrow=False)("left", "right")).select("a", "b")

    near = written(candidates(meetings.withColumn("root", F.col("set_key")), closest(percent / 100 + 0.03)))
    near = written(near.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    groups = written(components(confirmed(near)))
    rooted = meetings.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    rest = written(candidates(rooted, lambda pairs: pairs).join(near, ["a", "b"], "left_anti"))
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(confirmed(rest)))

    grouped = classes.select("set_key", "first").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_key"))
    leaders = grouped.groupBy("root").agg(F.min("first").alias("leader"))
    leaders = grouped.join(leaders, "root").select("set_key", F.col("leader.doc_id").alias("leader"), F.lit(True).alias("found"))
    return named.select("doc_id", "n_shingles", "set_key").join(leaders, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("found"), F.col("leader")).otherwise(F.col("doc_id")).alias("component_id")
    )
