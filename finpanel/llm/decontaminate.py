"""Benchmark decontamination: short test items found inside documents of any length.

Test items are partitioned by size. Every partition keeps, per item, the shingles that are
smallest under several hash functions. A document that contains most of an item contains
nearly surely one of these, however long it is, so only such items are candidates, and
partitions whose items are too large for a document are skipped. Candidates are confirmed
by the exact share of the item's shingles that the document has.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from finpanel.llm.words import as_long, mixed, shingle_hashes, word_hashes

HASHES = 16
#: Benchmarks up to this many bytes of text are sent to every task; larger ones are joined.
SHARED_BYTES = 32_000_000

_SEEDS = np.random.default_rng(5).integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)
_FOUND = "array<struct<item_id: long, shared: long, item_shingles: long>>"


def _smallest(shingles: np.ndarray) -> np.ndarray:
    """The shingles with the smallest value under each hash function."""
    return np.unique(shingles[mixed(shingles[:, None] * _SEEDS).argmin(axis=0)])


class ItemIndex:
    """Items by shingle width and size partition, with a sorted table of their sketches."""

    def __init__(self, items: list[tuple[int, str]], width: int):
        self.parts: dict[tuple[int, int], list] = {}
        for item_id, text in items:
            words = word_hashes(text)
            if len(words):
                own = np.unique(shingle_hashes(words, width))
                self.parts.setdefault((min(width, len(words)), int(len(own)).bit_length()), []).append((item_id, own))
        self.tables = {}
        for key, part in self.parts.items():
            sketches = [_smallest(own) for _, own in part]
            values, owners = np.concatenate(sketches), np.repeat(np.arange(len(part)), [len(s) for s in sketches])
            order = np.argsort(values, kind="stable")
            self.tables[key] = values[order], owners[order]

    def found(self, text: str | None, least: float) -> list[tuple[int, int, int]]:
        words, out, by_width = word_hashes(text), [], {}
        for (width, bits), part in self.parts.items():
            if len(words) < width:
                continue
            if width not in by_width:
                by_width[width] = np.unique(shingle_hashes(words, width))
            own, (values, owners) = by_width[width], self.tables[width, bits]
            if len(own) < least * 2 ** (bits - 1):
                continue
            at = np.minimum(np.searchsorted(own, values), len(own) - 1)
            for i in np.unique(owners[own[at] == values]):
                item_id, item = part[i]
                shared = len(np.intersect1d(item, own, assume_unique=True))
                if shared >= least * len(item):
                    out.append((item_id, shared, len(item)))
        return sorted(out)


def _fits(items: DataFrame) -> bool:
    return (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) <= SHARED_BYTES


def _found_column(items: DataFrame, width: int, least: float) -> Column:
    index = ItemIndex([(r.item_id, r.text) for r in items.collect()], width)
    return F.udf(lambda text: index.found(text, least), _FOUND, useArrow=False)(F.col("text"))


def _found_by_join(docs: DataFrame, items: DataFrame, width: int, least: float) -> DataFrame:
    """(text_key, found) for benchmarks too large to send to every task: sketches are joined by hash."""
    widths = sorted(r[0] for r in items.select(
        F.least(F.lit(width), F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))))
    ).distinct().collect() if r[0] > 0)

    def sketch(text: str | None) -> list[int]:
        words = word_hashes(text)
        return [as_long(x) for x in _smallest(np.unique(shingle_hashes(words, width)))] if len(words) else []

    def every(text: str | None) -> list[int]:
        words = word_hashes(text)
        return [as_long(x) for w in widths if len(words) >= w for x in np.unique(shingle_hashes(words, w))]

    def check(text: str, item_id: int, item: str) -> list[tuple[int, int, int]]:
        return ItemIndex([(item_id, item)], width).found(text, least)

    values = F.udf(sketch, "array<long>", useArrow=False)
    shingles = F.udf(every, "array<long>", useArrow=False)
    texts = docs.select("text", F.xxhash64("text").alias("text_key")).dropDuplicates(["text_key"])
    items = items.withColumn("item_key", F.xxhash64("item_id", "text"))
    candidates = (
        texts.select("text_key", F.explode(shingles("text")).alias("value"))
        .join(items.select("item_key", F.explode(values("text")).alias("value")), "value")
        .select("text_key", "item_key").distinct()
    )
    found = F.udf(check, _FOUND, useArrow=False)
    return (
        candidates.join(texts, "text_key")
        .join(items.select("item_key", "item_id", F.col("text").alias("item")), "item_key")
        .select("text_key", found("text", "item_id", "item").alias("found")).filter(F.size("found") > 0)
        .groupBy("text_key").agg(F.flatten(F.collect_list("found")).alias("found"))
    )


def _with_found(docs: DataFrame, items: DataFrame, width: int, least: float) -> DataFrame:
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null")
    if _fits(items):
        return docs.withColumn("_found", _found_column(items, width, least))
    found = _found_by_join(docs, items, width, least)
    return docs.join(found.select(F.col("text_key").alias("_key"), F.col("found").alias("_found")),
                     F.xxhash64("text") == F.col("_key"), "left").drop("_key")


def leaks(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """One row per document and test item it contains: doc_id, item_id, shared, item_shingles, containment.

    ``items`` has item_id and text. An item is contained when the document has at least
    ``least`` of its distinct ``width``-word shingles; items with fewer words count as one
    shingle. Null and blank texts contain nothing and are contained in nothing.
    """
    found = _with_found(docs.select("doc_id", "text"), items, width, least)
    return found.select("doc_id", F.explode("_found").alias("leak")).select(
        "doc_id", "leak.*", (F.col("leak.shared") / F.col("leak.item_shingles")).alias("containment")
    )


def without_leaks(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a test item; columns unchanged."""
    return _with_found(docs, items, width, least).filter("_found is null or size(_found) = 0").drop("_found")
