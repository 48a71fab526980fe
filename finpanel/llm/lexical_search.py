"""Exact ranked search for the words of many queries, by Block-Max MaxScore.

Documents are indexed in shards. A shard holds, for every word that a query asks for, a
posting list cut into blocks of consecutive documents, each with its highest count and its
shortest document. Every task searches its own shards:

* No document can score more in a list than the list's upper bound. The lists with the
  smallest bounds, which together stay below the score of the k-th best document so far, are
  not essential: a document found in none of the others is never looked at.
* A document from an essential list is dropped as soon as its score so far and the block
  bounds of the remaining lists stay below that score. Blocks no document needs stay packed.

The best rows of all shards are merged at the end. Scores are whole numbers, so the result
equals a full scan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window as W, functions as F

from finpanel.llm.scratch import written

#: Documents of a shard and of a block; a place within a block fits two bytes.
SHARD_DOCS = 8192
BLOCK_DOCS = 512
#: Queries are searched in packs of about this many bytes of text, since every task gets a pack.
PACK_BYTES = 16_000_000

#: Stands for a null doc_id inside an index, and so comes last among equal scores.
_NO_ID = 2**63 - 1

#: Lower-cases A-Z and turns every ASCII byte but letters and digits into a space.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 or 48 <= c <= 57 else 32 for c in range(256)
)

_INDEX = (
    "doc_ids array<long>, lengths array<long>, words array<binary>, sizes array<binary>, "
    "peaks array<binary>, shortest array<binary>, packed array<binary>"
)
_FOUND = "query long, item_id long, doc_id long, score long"


def words(text: str | None) -> list[bytes]:
    """Runs of letters and digits in UTF-8, A-Z in lower case; characters beyond ASCII count as letters."""
    return (text or "").encode("utf-8", "replace").translate(_PLAIN).split()


class _Shard:
    """Posting lists of up to ``SHARD_DOCS`` documents while they are read."""

    def __init__(self):
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []
        self.lists: dict[bytes, list[tuple[int, int]]] = {}

    def add(self, doc_id: int, found: list[bytes], asked: set[bytes]) -> None:
        place = len(self.lengths)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(found))
        for word, count in Counter(filter(asked.__contains__, found)).items():
            self.lists.setdefault(word, []).append((place, count))

    def row(self) -> dict[str, list]:
        lengths, blocks = np.array(self.lengths), -(-len(self.lengths) // BLOCK_DOCS)
        out = {name: [] for name in ("words", "sizes", "peaks", "shortest", "packed")}
        for word, postings in self.lists.items():
            places, counts = np.array(postings).T
            block = places // BLOCK_DOCS
            peaks, shortest = np.zeros(blocks, np.int64), np.full(blocks, np.iinfo(np.int64).max)
            np.maximum.at(peaks, block, counts)
            np.minimum.at(shortest, block, lengths[places])
            sizes = np.bincount(block, minlength=blocks)
            ends, packed = np.cumsum(sizes), []
            for start, end, peak in zip(ends - sizes, ends, peaks):
                packed.append((places[start:end] % BLOCK_DOCS).astype(np.uint16).tobytes())
                packed.append(counts[start:end].astype(np.uint8 if peak < 256 else np.uint32).tobytes())
            out["words"].append(word)
            out["sizes"].append(sizes.astype(np.int64).tobytes())
            out["peaks"].append(peaks.tobytes())
            out["shortest"].append(shortest.tobytes())
            out["packed"].append(b"".join(packed))
        return {"doc_ids": self.doc_ids, "lengths": self.lengths, **out}


def index(docs: DataFrame, asked: set[bytes]) -> DataFrame:
    """The posting lists of the ``asked`` words over every row of ``docs``, one row per shard."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = _Shard()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shard.add(doc_id, words(text), asked)
                if len(shard.lengths) == SHARD_DOCS:
                    yield pd.DataFrame([shard.row()])
                    shard = _Shard()
        if shard.lengths:
            yield pd.DataFrame([shard.row()])

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id")
    return written(docs.select(doc_id, "text").mapInPandas(build, _INDEX))


class _Lists:
    """A shard's posting lists as scores, with their bounds; blocks are unpacked when first needed."""

    def __init__(self, row, documents: int, total: int):
        self.doc_ids = np.asarray(row.doc_ids, np.int64)
        self.norm = 75 + (25 * np.asarray(row.lengths, np.int64) * documents) // max(total, 1)
        self.at = {bytes(word): i for i, word in enumerate(row.words)}
        self.sizes, self.peaks, shortest = (
            [np.frombuffer(x, np.int64) for x in column] for column in (row.sizes, row.peaks, row.shortest)
        )
        self.packed, self.open = row.packed, {}
        self.bounds = []
        for peaks, least in zip(self.peaks, shortest):
            norm = 75 + (25 * np.where(peaks > 0, least, 0) * documents) // max(total, 1)
            self.bounds.append(self._impact(peaks, norm))
        self.starts = []
        for sizes, peaks in zip(self.sizes, self.peaks):
            width = sizes * np.where(peaks < 256, 3, 6)
            self.starts.append(np.cumsum(width) - width)

    @staticmethod
    def _impact(count: np.ndarray, norm: np.ndarray) -> np.ndarray:
        return (1_000_000_000 * count) // (1000 * count + 12 * norm)

    def block(self, i: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Places within block ``b`` that hold word ``i``, and what one occurrence in a query adds per weight."""
        if (i, b) not in self.open:
            n, at, packed = int(self.sizes[i][b]), int(self.starts[i][b]), self.packed[i]
            places = np.frombuffer(packed, np.uint16, n, at).astype(np.int64)
            counts = np.frombuffer(packed, np.uint8 if self.peaks[i][b] < 256 else np.uint32, n, at + 2 * n).astype(np.int64)
            self.open[i, b] = places, self._impact(counts, self.norm[b * BLOCK_DOCS + places])
        return self.open[i, b]


def best_of_shard(lists: _Lists, weights: dict[bytes, int], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the shard's ``k`` best documents for one query (weights include repeats)."""
    known = [(lists.at[word], weight) for word, weight in weights.items() if weight and word in lists.at]
    known.sort(key=lambda x: x[1] * int(lists.bounds[x[0]].max()))
    places, scores, floor = np.empty(0, np.int64), np.empty(0, np.int64), 1
    if not known:
        return places, scores
    bounds = np.stack([weight * lists.bounds[i] for i, weight in known])
    below = np.cumsum(bounds.max(axis=1))  # the most that the lists up to each one add together
    within = np.cumsum(bounds, axis=0)
    for b in range(bounds.shape[1]):
        if within[-1, b] < floor:
            continue
        essential = int(np.searchsorted(below, floor))  # lists before this one can't reach the floor
        score = np.zeros(BLOCK_DOCS, np.int64)
        for i, weight in known[essential:]:
            if lists.sizes[i][b]:
                at, impact = lists.block(i, b)
                score[at] += weight * impact
        alive = score > 0
        for j in range(essential - 1, -1, -1):
            alive &= score + within[j, b] >= floor
            if not alive.any():
                break
            i, weight = known[j]
            if lists.sizes[i][b]:
                at, impact = lists.block(i, b)
                score[at] += weight * impact
        found = np.flatnonzero(alive & (score >= floor))
        if len(found):
            places = np.concatenate([places, found + b * BLOCK_DOCS])
            scores = np.concatenate([scores, score[found]])
            order = np.lexsort((lists.doc_ids[places], -scores))[:k]
            places, scores = places[order], scores[order]
            floor = int(scores[-1]) if len(scores) == k else 1
    return places, scores


def _search(docs: DataFrame, items: list[tuple[int, int | None, str]], k: int) -> DataFrame:
    """The best rows of every shard for one pack of queries (query number, item_id, text)."""
    queries = [(number, item_id, Counter(words(text))) for number, item_id, text in items]
    shards = index(docs, {word for _, _, asked in queries for word in asked})
    size = F.expr("size(filter(lengths, n -> n > 0))")
    documents, total = shards.agg(F.sum(size), F.sum(F.expr("aggregate(lengths, 0L, (a, n) -> a + n)"))).first()
    documents, total = documents or 0, total or 0
    # Sizes are eight bytes a block; one row per word and shard is enough to count its documents.
    held = F.udf(lambda column: [int(np.frombuffer(x, np.int64).sum()) for x in column], "array<long>", useArrow=False)
    spread = shards.select(F.explode(F.arrays_zip("words", held("sizes").alias("held"))).alias("x")).groupBy("x.words").agg(F.sum("x.held"))
    weight = {bytes(word): math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for word, df in spread.collect()}

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                lists = _Lists(row, documents, total)
                for number, item_id, asked in queries:
                    places, scores = best_of_shard(lists, {w: n * weight.get(w, 0) for w, n in asked.items()}, k)
                    yield pd.DataFrame({
                        "query": number, "item_id": pd.array([item_id] * len(places), "Int64"),
                        "doc_id": lists.doc_ids[places], "score": scores,
                    })

    return shards.mapInPandas(search, _FOUND)


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored. A
    word that stands in few documents weighs more, and so does one that fills more of a
    document. Words repeated in an item count each time. Only scores above 0 are returned,
    and equal ones go to the smaller doc_id, null last. Null and blank texts match nothing.
    Every row of either table stands for itself, so repeated documents are ranked side by
    side, and a repeated item gets its ranking again.
    """
    items = written(items.select(
        F.monotonically_increasing_id().alias("query"), F.col("item_id").cast("long").alias("item_id"), "text"
    ).filter("text is not null"))
    packs = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PACK_BYTES
    found = [
        _search(docs, [tuple(r) for r in items.filter(F.pmod(F.xxhash64("query"), F.lit(packs)) == pack).collect()], k)
        for pack in range(packs)
    ]
    order = W.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"
    )
