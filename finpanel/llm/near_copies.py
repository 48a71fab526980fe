"""Near-duplicate documents through an LSH forest, confirmed on full shingle sets.

Documents with the same set of shingles form one class. Every class has a MinHash
signature, and each tree of the forest sorts the classes by the signature's values in an
order of its own. Classes with a common prefix in a tree form a run and are compared with
each other. Where many classes are alike, a run is split by longer and longer prefixes until
it is short, so the depth adapts to each region. A run that stays long is compared block by
block, and no run is ever expanded into all its pairs.

Pairs are written only if they can be similar enough: where one set has an odd number of
shingles in a hash range and the other an even one, the sets differ, which bounds what they
share. Such pairs are confirmed on the full sets. The first pass over the forest
confirms each class's most similar partner and its smallest likely one, which joins most
groups. The second confirms every pair that still runs between two groups. A pair inside a
group cannot change the result.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, functions as F

from finpanel.llm.components import components
from finpanel.llm.runs import closest, pairs_in_runs
from finpanel.llm.scratch import written
from finpanel.llm.words import as_long, mixed, shingle_hashes, word_hashes

HASHES = 128
TREES = 20
#: Prefix lengths at which a tree's runs are split.
DEPTHS = (3, 5, 8, 11, 14)
#: Classes that a run may hold before it is split further.
RUN_ROWS = 1024
#: Hash ranges of which a class notes whether they hold an odd number of its shingles.
RANGES = 2048

_rng = np.random.default_rng(77)
_FACTORS = _rng.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_OFFSETS = _rng.integers(1, 2**63, HASHES, dtype=np.uint64)
_ORDERS = np.stack([_rng.permutation(HASHES)[:DEPTHS[-1]] for _ in range(TREES)])


def minhash(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over ``shingles``, in bounded memory."""
    low = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096, None] * _FACTORS + _OFFSETS
        np.minimum(low, part.min(axis=0), out=low)
    return mixed(low)


def _profile(text: str | None, width: int):
    shingles = np.unique(shingle_hashes(word_hashes(text), width))
    if not len(shingles):
        return None, 0, None, None
    values = minhash(shingles)
    low = (values & np.uint64(255)).astype(np.uint8)
    orders = [bytes([t]) + low[order].tobytes() for t, order in enumerate(_ORDERS)]
    parity = np.packbits(np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=RANGES) & 1)
    key = mixed(shingles.sum(keepdims=True) + np.uint64(len(shingles)))[0]
    return as_long(key), len(shingles), orders, parity.tobytes()


def _alike(percent: int):
    """The highest similarity that two classes can have by their sizes and parities; NaN if it is too low."""

    def test(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
        out = np.full(len(left), np.nan)
        a, b = rows["n_shingles"][left], rows["n_shingles"][right]
        near = np.flatnonzero(100 * np.minimum(a, b) >= percent * np.maximum(a, b))
        differ = rows["parity"][left[near]].view(np.uint64) ^ rows["parity"][right[near]].view(np.uint64)
        total = (a + b)[near]
        shared = (total - np.bitwise_count(differ).sum(axis=1, dtype=np.int64)) // 2
        fits = (100 + percent) * shared >= percent * total
        out[near[fits]] = (shared / (total - shared))[fits]
        return out

    return test


def _runs(classes: DataFrame) -> DataFrame:
    """(run, held, set_key): in each tree, the classes that share the shortest prefix that few enough share."""
    rest = classes.select("set_key", F.explode("positions").alias("position"))
    parts = []
    for depth in DEPTHS:
        rest = rest.withColumn("run", F.xxhash64(F.substring("position", 1, depth + 1)))
        sizes = rest.groupBy("run").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
        rest = rest.join(sizes, "run")
        short = F.lit(True) if depth == DEPTHS[-1] else F.col("held") <= RUN_ROWS
        if depth != DEPTHS[-1]:
            rest = written(rest)
        parts.append(rest.filter(short).select("run", "held", "set_key"))
        rest = rest.filter(~short).select("set_key", "position")
    return written(reduce(DataFrame.unionAll, parts))


def _similar(width: int, percent: int):
    def test(left: str, right: str) -> bool:
        a, b = (np.unique(shingle_hashes(word_hashes(x), width)) for x in (left, right))
        both = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * both >= percent * (len(a) + len(b) - both)

    return F.udf(test, "boolean", useArrow=False)


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Takes ``doc_id`` (long) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``text_key`` (hash of the text), ``n_shingles``, ``component_id``
    (smallest doc_id of the group) and ``leader_key`` (text hash of that document).

    A null or blank text has no shingles and stands alone. Repeated rows and copies share
    a group. A null doc_id takes part in a group but never names it, unless all are null.
    """
    profile = F.udf(
        lambda text: _profile(text, width),
        "set_key long, n_shingles long, positions array<binary>, parity binary", useArrow=False,
    )
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = written(
        docs.withColumn("profile", profile("text"))
        .select("doc_id", F.xxhash64("text").alias("text_key"), "profile.*")
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    full = named.filter("set_key is not null")
    classes = written(full.groupBy("set_key").agg(
        first.alias("first"), *(F.any_value(c).alias(c) for c in ("n_shingles", "positions", "parity")),
    ))

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    runs = _runs(classes)

    def forest_pairs(roots: DataFrame, pick) -> DataFrame:
        """Pairs of classes in different groups; ``roots`` has the group of every class that has one."""
        rows = runs.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
        open_ = rows.groupBy("run").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("run")
        carried = ["n_shingles", "parity"]
        rows = rows.join(open_, "run", "left_semi").join(classes.select("set_key", *carried), "set_key")
        return pairs_in_runs(rows, carried, _alike(percent), pick).select("a", "b").distinct()

    none = classes.select(F.col("set_key").alias("node"), F.col("set_key").alias("root")).limit(0)
    partners = forest_pairs(none, closest(percent / 100 + 0.02))
    partners = written(partners.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())

    def confirmed(some: DataFrame) -> DataFrame:
        ends = some.select(F.explode(F.array("a", "b")).alias("set_key")).distinct()
        wanted = classes.join(ends, "set_key").select("set_key", "first.doc_id", "first.text_key")
        texts = written(
            docs.withColumn("text_key", F.xxhash64("text")).alias("d")
            .join(wanted.alias("w"), (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
            .groupBy("w.set_key").agg(F.any_value("d.text").alias("text"))
        )
        left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("left"))
        right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("right"))
        spread = some.select("a", "b").repartition(parts, "a", "b")  # few bytes, but much work each
        joined = spread.join(left, "a").join(right, "b")
        return joined.filter(_similar(width, percent)("left", "right")).select("a", "b")

    groups = written(components(confirmed(partners)))

    rest = written(forest_pairs(groups, lambda pairs: pairs).join(partners, ["a", "b"], "left_anti"))
    more = confirmed(rest)
    groups = components(groups.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(more))

    grouped = classes.select("set_key", "first").join(groups.withColumnRenamed("node", "set_key"), "set_key", "left")
    grouped = grouped.withColumn("root", F.coalesce("root", "set_key"))
    leaders = grouped.groupBy("root").agg(F.min("first").alias("leader"))
    leaders = grouped.join(leaders, "root").select("set_key", "leader")
    return named.select("doc_id", "text_key", "n_shingles", "set_key").join(leaders, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("leader").isNull(), F.col("doc_id")).otherwise(F.col("leader.doc_id")).alias("component_id"),
        F.when(F.col("leader").isNull(), F.col("text_key")).otherwise(F.col("leader.text_key")).alias("leader_key"),
    )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row that stays has the group's smallest doc_id; of rows repeated under that id
    with the same text, one stays.
    """
    leaders = near_copies(docs, width, percent).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_key") == F.col("leader_key"))
    ).select(F.col("doc_id").alias("_leader_id"), F.col("text_key").alias("_leader_key")).distinct()
    key = F.xxhash64("text")
    rows = docs.withColumn("_text_key", key).join(
        leaders, F.col("doc_id").cast("long").eqNullSafe(F.col("_leader_id")) & (F.col("_text_key") == F.col("_leader_key")),
        "left_semi",
    )
    return rows.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key")
