"""Exact top-k search by inner product over an impact-ordered index, one score segment at a time.

The index holds the vectors in shards. A shard has posting lists: for each level of impact,
which is a component's magnitude as a power of two, and each dimension, the vectors with such
a component and its value. A search goes through the levels from the largest down and adds up
scores for the members of each list only. What the remaining levels can still add to a score
is at most the product of the query's length and the length of the vector's remaining part.
A shard's search stops once this proves that few vectors can still be among the best; those
are scored again in exact integers. Shards are searched in parallel and their best merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from finpanel.llm.scratch import written

SHARD_ROWS = 8192
#: Queries go to the tasks in packs of at most about this many bytes, so no vector is ever shuffled.
PACK_BYTES = 32_000_000
#: Queries of one shard that are scored together.
_AT_ONCE = 64

_INDEX = (
    "uids array<long>, vec_ids array<long>, width int, vectors binary, "
    "levels array<int>, dimensions array<int>, members array<binary>, impacts array<binary>"
)
_FOUND = "query_uid long, query_id long, vec_id long, uid long, score long"


def quantised(vector: Column, levels: int = 64) -> Column:
    """floor(levels * x) of every component; null if the vector or a component is null or not finite."""
    values = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(values, lambda x: F.floor(x * levels)))


def _shard(uids: list[int], vec_ids: list[int], vectors: list[np.ndarray]) -> pd.DataFrame:
    """One row of the index: exact vectors, and their postings by falling level of impact and dimension."""
    exact = np.stack(vectors).astype(np.int64)
    member, dimension = np.nonzero(exact)
    impact = exact[member, dimension]
    level = np.frexp(np.abs(impact).astype(np.float64))[1]
    order = np.lexsort((member, dimension, -level))
    level, dimension, member, impact = level[order], dimension[order], member[order], impact[order]
    start = np.flatnonzero((np.diff(level, prepend=-1) != 0) | (np.diff(dimension, prepend=-1) != 0))
    ends = np.append(start[1:], len(level)).astype(int)
    return pd.DataFrame([{
        "uids": uids, "vec_ids": vec_ids, "width": exact.shape[1], "vectors": exact.tobytes(),
        "levels": level[start], "dimensions": dimension[start],
        "members": [member[a:b].astype(np.uint16).tobytes() for a, b in zip(start, ends)],
        "impacts": [impact[a:b].tobytes() for a, b in zip(start, ends)],
    }])


def _build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    open_: dict[int, tuple[list, list, list]] = {}  # by width, as vectors of different lengths never meet
    for batch in batches:
        for uid, vec_id, vector in zip(batch["uid"], batch["vec_id"], batch["vector"]):
            shard = open_.setdefault(len(vector), ([], [], []))
            for column, value in zip(shard, (uid, vec_id, vector)):
                column.append(value)
            if len(shard[0]) == SHARD_ROWS:
                yield _shard(*open_.pop(len(vector)))
    for shard in open_.values():
        yield _shard(*shard)


def _search_shard(row, uids: np.ndarray, ids: np.ndarray, asked: np.ndarray, k: int) -> pd.DataFrame:
    """The shard's ``k`` best rows for each of the ``asked`` queries."""
    own_uids, own_ids = np.asarray(row.uids), np.asarray(row.vec_ids)
    exact = np.frombuffer(row.vectors, np.int64).reshape(len(own_uids), -1)
    rest = (exact.astype(np.float64) ** 2).sum(axis=1)  # squared length of what no level has added yet
    length, best = np.sqrt((asked.astype(np.float64) ** 2).sum(axis=1)), min(k, len(own_uids))
    # Whole numbers below 2**24 are exact in the shorter format, too.
    kind = np.float32 if np.sqrt(rest.max()) * length.max() < 2**23 else np.float64
    lists = [(np.frombuffer(m, np.uint16), np.frombuffer(i, np.int64).astype(kind)) for m, i in zip(row.members, row.impacts)]
    own = own_uids[:, None] == uids[None, :]
    query, scores, possible = asked.astype(kind), np.where(own, -np.inf, 0.0).astype(kind), ~own
    groups = np.unique(np.linspace(0, len(own_uids), 16 * k, endpoint=False).astype(int))
    ends = np.flatnonzero(np.diff(row.levels, append=-10_000))
    start = 0
    for end in ends:
        for i in range(start, end + 1):
            members, impacts = lists[i]
            scores[members] += impacts[:, None] * query[:, row.dimensions[i]]
            rest[members] -= impacts.astype(np.float64) ** 2
        start = end + 1
        margin = (np.sqrt(np.maximum(rest, 0))[:, None] * length * (1 + 1e-5) + 1e-3).astype(kind)
        # The best of each group are different rows, so the k-th best row is at least their k-th best.
        floor = np.partition(np.maximum.reduceat(scores - margin, groups, axis=0), len(groups) - best, axis=0)[len(groups) - best]
        possible = (scores + margin >= floor) & ~own
        if possible.sum() <= (4 * k + len(own_uids) // 16) * len(uids):
            break
    at, place = np.nonzero(possible.T)
    score = np.einsum("ij,ij->i", asked[at], exact[place])
    order = np.lexsort((own_uids[place], own_ids[place], -score, at))
    at, place, score = at[order], place[order], score[order]
    chosen = np.arange(len(at)) - np.searchsorted(at, at) < k
    at, place, score = at[chosen], place[chosen], score[chosen]
    return pd.DataFrame({"query_uid": uids[at], "query_id": ids[at], "vec_id": own_ids[place], "uid": own_uids[place], "score": score})


def _search(shards: DataFrame, queries: list[tuple[int, int, list[int]]], k: int) -> DataFrame:
    """The best rows of every shard for one pack of queries (uid, vec_id, vector)."""
    by_width = {}
    for width in {len(q[2]) for q in queries}:
        uids, ids, vectors = zip(*(q for q in queries if len(q[2]) == width))
        by_width[width] = np.array(uids), np.array(ids), np.array(vectors, np.int64).reshape(len(uids), width)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                uids, ids, asked = by_width.get(row.width, ((), (), ()))
                for at in range(0, len(uids), _AT_ONCE):
                    part = slice(at, at + _AT_ONCE)
                    yield _search_shard(row, uids[part], ids[part], asked[part], k)

    return shards.mapInPandas(run, _FOUND)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` best other rows of each query row by inner product: query_id, rank, vec_id, score.

    ``vectors`` has vec_id (long, not null) and ``vector``, an array of whole numbers or
    null; ``is_query`` marks the queries among its rows. Rows with a null vector take no
    part, and vectors of different lengths never meet. Ties go to the smaller vec_id. Every
    row stands for itself, so a repeated row is a candidate of its twin.
    """
    rows = written(
        vectors.filter("vector is not null and vec_id is not null").select(
            F.monotonically_increasing_id().alias("uid"), F.col("vec_id").cast("long").alias("vec_id"),
            "vector", F.coalesce(is_query, F.lit(False)).alias("asked"),
        )
    )
    shards = written(rows.select("uid", "vec_id", "vector").mapInPandas(_build, _INDEX))
    queries = rows.filter("asked").select("uid", "vec_id", "vector")
    packs = 1 + 8 * (queries.agg(F.sum(F.size("vector"))).first()[0] or 0) // PACK_BYTES
    found = [
        _search(shards, [tuple(r) for r in queries.filter(F.pmod(F.xxhash64("uid"), F.lit(packs)) == pack).collect()], k)
        for pack in range(packs)
    ]
    order = W.partitionBy("query_uid").orderBy(F.desc("score"), "vec_id", "uid")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
