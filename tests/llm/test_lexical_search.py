"""Ranked search against a scan of all documents, on texts made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from finpanel.llm import lexical_search


def found(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(docs, items, k):
    counts = [(i, Counter(found(t))) for i, t in docs if found(t)]
    total = sum(c.total() for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    out = []
    for item_id, text in items:
        scores = []
        for i, c in counts:
            norm = 75 + (25 * c.total() * len(counts)) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * norm))
                for w in found(text) if w in c
            )
            scores.append((-score, i is None, i or 0))
        out += [(item_id, n + 1, None if gone else i, -s) for n, (s, gone, i) in enumerate(sorted(scores)[:k]) if s]
    return out


@pytest.mark.parametrize(("shard", "block"), [(8192, 512), (64, 8), (50, 16)])
def test_ranking_equals_a_scan(spark, monkeypatch, shard, block):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", shard)
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", block)
    rng = random.Random(shard)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(3000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, " -- "), (403, "W1,w2;É é2 " * 300), (None, "w1 w2 w7"), (5, docs[5][1]), (404, docs[5][1]), (9, docs[8][1])]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)]
    items += [(30, None), (31, ""), (32, "nowhere"), (33, "w1 W1 w2 É"), (None, "w7")]
    got = lexical_search.ranked(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3),
        spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, rank int"), k=10,
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(scan(docs, items, 10), key=str)


def test_many_items_are_searched_in_packs(spark, monkeypatch):
    docs = [(i, f"w{i % 7} w{i % 5} w{i % 3}") for i in range(60)]
    items = [(i, f"w{i % 6} w{i % 4}") for i in range(30)]
    monkeypatch.setattr(lexical_search, "PACK_BYTES", 60)
    got = lexical_search.ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=5)
    assert sorted(map(tuple, got.collect())) == sorted(scan(docs, items, 5))


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{name} long, text string") for name in ("doc_id", "item_id"))
    assert lexical_search.ranked(docs.limit(0), items).isEmpty() and lexical_search.ranked(docs, items.limit(0)).isEmpty()
