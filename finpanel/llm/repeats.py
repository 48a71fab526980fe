"""Exact removal of long repeated byte strings, within and across documents.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier. Positions
are ranked by the string that follows them, over growing lengths, and leave as soon as
their string is unique or known to repeat at full length:

1. *Anchors.* Of the 37-byte strings inside a 100-byte window, the one with the smallest
   hash is its anchor. Equal windows have equal anchors, and about one position in thirty
   is one, so only anchors are ranked instead of all positions. Windows whose anchor string
   is unique are done.
2. *Runs.* Neighbouring windows with one anchor form a run. A run whose whole string has
   an earlier equal repeats as a whole.
3. *Edges.* What is left are runs that repeat in part. Their windows are ranked by eights,
   on the 93 bytes all eight share, then one by one with the seven bytes on either side.

Strings are named by 64-bit fingerprints; a match always rests on two of them at least.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from finpanel.llm.scratch import written
from finpanel.llm.words import mixed, powers

LENGTH = 100
_WINDOWS = 64
_ANCHOR = LENGTH - _WINDOWS + 1
_EIGHT = 8
_CORE = LENGTH - _EIGHT + 1
#: Longer documents are ranked in stretches of this many windows.
_STRETCH = 1 << 20
_LAST = 2**63 - 1

_BYTES = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64)


class _Prints:
    """Fingerprints of the substrings of ``data``, comparable across documents."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * powers(len(data)), out=self.sums[1:])
        self.shift = powers(len(data) + 1, inverse=True)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.shift[start])


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """Place of the leftmost smallest hash in each run of ``_WINDOWS`` places."""
    best, width = np.arange(len(hashes)), 1
    while width < _WINDOWS:
        left, right = best[:-width], best[width:]
        best = np.where(hashes[left] <= hashes[right], left, right)
        width *= 2
    return best


def _runs(data: np.ndarray):
    """Runs of windows with one anchor: anchor print, string print, first window, windows."""
    for at in range(0, len(data) - LENGTH + 1, _STRETCH):
        part = data[at:at + _STRETCH + LENGTH - 1]
        prints = _Prints(part)
        grams = np.arange(len(part) - _ANCHOR + 1)
        hashes = prints.of(grams, grams + _ANCHOR)
        anchor = _anchors(hashes)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        count = np.diff(first, append=len(anchor))
        span = prints.of(first, first + count + LENGTH - 1)
        yield hashes[anchor[first]], mixed(span + (count * _WINDOWS + anchor[first] - first).astype(np.uint64)), first + at, count


def _rank_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Runs of a batch of documents; of equal runs only the first has to be ranked further."""
    for batch in batches:
        parts, batch = [], batch.sort_values(["doc", "tie"])
        for doc, tie, text in zip(batch["doc"], batch["tie"], batch["text"]):
            for gram, span, first, count in _runs(np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)):
                parts.append((gram, span, np.full(len(gram), doc), np.full(len(gram), tie), first * _WINDOWS + count - 1))
        if not parts:
            continue
        gram, span, doc, tie, place = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(span, kind="stable")  # equal runs stay in order of document and place
        gram, span, doc, tie, place = (x[order] for x in (gram, span, doc, tie, place))
        known = np.zeros(len(gram), bool)
        known[1:] = (gram[1:] == gram[:-1]) & (span[1:] == span[:-1])
        same = np.zeros(len(gram), bool)
        same[1:] = known[1:] & (doc[1:] == doc[:-1]) & (tie[1:] == tie[:-1]) & (place[1:] == place[:-1])
        gram = np.where(known, mixed(gram + doc.astype(np.uint64) + place.astype(np.uint64)), gram)
        yield pd.DataFrame({
            "gram": gram.astype(np.int64), "span": span.astype(np.int64), "doc": doc, "tie": tie, "place": place, "known": known,
        })[~same]


def _rank_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For runs that may repeat in part: each group of eight windows with its core and both margins."""
    eight = np.arange(_EIGHT - 1)
    for batch in batches:
        parts = []
        for doc, tie, packed, places in zip(batch["doc"], batch["tie"], batch["packed"], batch["places"]):
            data = np.frombuffer(zstandard.decompress(packed), np.uint8)
            places = np.asarray(places)
            first, count = places // _WINDOWS, places % _WINDOWS + 1
            base = np.concatenate([np.zeros(_EIGHT, np.uint8), data, np.zeros(LENGTH, np.uint8)])
            for at in range(0, len(data), _STRETCH):
                here = (first >= at) & (first < at + _STRETCH)
                if not here.any():
                    continue
                part = data[at:at + _STRETCH + 2 * LENGTH]
                prints, start, many = _Prints(part), first[here] - at, count[here]
                grams = start[:, None] + np.arange(_WINDOWS)
                anchor = start + prints.of(grams, grams + _ANCHOR).argmin(axis=1)
                low, high = (anchor - start - many + 1) // _EIGHT, (anchor - start) // _EIGHT
                owner = np.repeat(np.arange(len(start)), high - low + 1)
                group = np.arange(len(owner)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[owner]
                core = anchor[owner] - _EIGHT * group
                window = core[:, None] - (_EIGHT - 1) + np.arange(_EIGHT)
                inside = (window >= start[owner, None]) & (window < (start + many)[owner, None])
                end = np.minimum(core + _CORE, len(part))
                left = base[core[:, None] + at + 1 + eight].astype(np.int64)
                right = base[core[:, None] + at + _EIGHT + _CORE + eight].astype(np.int64)
                parts.append((
                    prints.of(core, end).astype(np.int64), (left << (8 * eight[::-1])).sum(axis=1),
                    (right << (8 * eight[::-1])).sum(axis=1), core + at, (inside << np.arange(_EIGHT)).sum(axis=1).astype(np.int32),
                    np.full(len(core), doc), np.full(len(core), tie),
                ))
        if parts:
            names = ["core", "before", "after", "place", "inside", "doc", "tie"]
            yield pd.DataFrame(dict(zip(names, (np.concatenate(x) for x in zip(*parts)))))


def _cut(packed: bytes, runs: list[int] | None, edges: list[int] | None):
    """Sizes and digest of a document without its repeated bytes."""
    data = np.frombuffer(zstandard.decompress(packed), np.uint8)
    change = np.zeros(len(data) + 1, np.int32)
    runs = np.asarray(runs or [], np.int64)
    np.add.at(change, runs // _WINDOWS, 1)
    np.add.at(change, runs // _WINDOWS + runs % _WINDOWS + LENGTH, -1)
    edges = np.asarray(edges or [], np.int64)
    for i in range(_EIGHT):
        start = (edges >> _EIGHT)[(edges >> i) & 1 == 1] - (_EIGHT - 1) + i
        np.add.at(change, start, 1)
        np.add.at(change, start + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(data), int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest(), data[~gone].tobytes()


def _earlier(*key: str) -> Column:
    """Whether an equal string starts earlier: smaller document, or same document and smaller place."""
    return F.rank().over(W.partitionBy(*key).orderBy("doc", "tie", "place")) > 1


def _one_text_per_id(docs: DataFrame) -> bool:
    seen = docs.groupBy("doc_id").agg(F.min(F.xxhash64("text")).alias("low"), F.max(F.xxhash64("text")).alias("high"))
    return seen.filter("low != high").isEmpty()


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes of strings that start earlier.

    Takes ``doc_id`` and ``text``. Returns doc_id, n_bytes, n_removed, n_spans (maximal
    removed runs), kept_sha256 and ``kept``, the remaining bytes, which may cut a UTF-8
    character. Documents are ordered by doc_id, null last; texts that share an id are
    ordered by their hash, and exactly repeated rows count as one document. A null text is
    empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    tie = F.lit(0) if _one_text_per_id(docs) else F.hash("text")
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(_LAST)).alias("doc"), tie.alias("tie"), "text")

    runs = docs.select("doc", "tie", "text").mapInPandas(
        _rank_runs, "gram long, span long, doc long, tie int, place long, known boolean"
    )
    gram = W.partitionBy("gram")
    runs = (
        runs.withColumn("varied", F.min("span").over(gram) != F.max("span").over(gram))
        .withColumn("repeated", F.col("known") | _earlier("gram", "span"))
        .filter("repeated or varied").select("doc", "tie", "place", "repeated")
    )
    runs = written(runs.groupBy("doc", "tie").agg(
        F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("runs"),
        F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("places"),
    ))

    pack = F.udf(lambda text: zstandard.compress((text or "").encode("utf-8", "replace")), "binary", useArrow=False)
    packed = docs.select("doc_id", "doc", "tie", pack("text").alias("packed"))
    edges = (
        packed.drop("doc_id").join(runs.filter(F.size("places") > 0).select("doc", "tie", "places"), ["doc", "tie"])
        .mapInPandas(_rank_edges, "core long, before long, after long, place long, inside int, doc long, tie int")
    )
    # Window i of a group has the last 7 - i bytes of the left margin and the first i of the right one.
    i = F.explode(F.filter(F.sequence(F.lit(0), F.lit(_EIGHT - 1)), lambda i: F.getbit("inside", i) == 1)).alias("i")
    edges = (
        edges.repartition("core").select("core", "before", "after", "doc", "tie", "place", i)
        .withColumn("before", F.expr("before & (shiftleft(1L, 8 * (7 - i)) - 1)"))
        .withColumn("after", F.expr("shiftright(after, 8 * (7 - i))"))
        .withColumn("repeated", _earlier("core", "i", "before", "after")).filter("repeated")
        .groupBy("core", "doc", "tie", "place").agg(F.bit_or(F.expr("shiftleft(1L, i)")).alias("windows"))
        .groupBy("doc", "tie").agg(F.collect_list(F.expr(f"shiftleft(place, {_EIGHT}) | windows")).alias("edges"))
    )
    cut = F.udf(_cut, "n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary", useArrow=False)
    removed = runs.select("doc", "tie", "runs").join(written(edges), ["doc", "tie"], "left")
    return (
        packed.join(removed, ["doc", "tie"], "left")
        .select("doc_id", cut("packed", "runs", "edges").alias("cut")).select("doc_id", "cut.*")
    )
