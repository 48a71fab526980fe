"""The n-gram join against a comparison of all pairs, on texts made up here."""

from __future__ import annotations

import random
import re

import pytest

from finpanel.llm import ngram_join, runs

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "pa", "ri") for b in ("ran", "sel", "tis", "vor", "dum")]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


def edited(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + "x"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent", "block"), [(4, 85, 1024), (2, 60, 8), (5, 100, 1024)])
def test_groups_equal_all_pairs(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(runs, "BLOCK_ROWS", block)
    rng = random.Random(width)
    base = [[rng.choice(WORDS) for _ in range(rng.randint(20, 200))] for _ in range(12)]
    texts = [edited(rng, base[i % 12], rng.randint(0, 8)) for i in range(120)]  # many just above or below the limit
    passage = " ".join(rng.choice(WORDS) for _ in range(30))
    texts += [f"{passage} {edited(rng, base[i], 90)}" for i in range(12)]  # a passage that many share
    texts += [None, "", " \n", "one", "ONE", "one two", texts[0], texts[0].upper(), "ä ö " * 400, " ".join(rng.choice(WORDS) for _ in range(20_000))]
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_shingles int, root string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, width, percent).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (7, "A b c d e"), (7, "a b c d e"), (None, None), (3, None)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in ngram_join.similar_documents(docs).collect())
    assert got == [(0, 0), (0, 7), (3, 3), (7, 7), (7, 7)]
    assert ngram_join.similar_documents(docs.limit(0)).isEmpty()
