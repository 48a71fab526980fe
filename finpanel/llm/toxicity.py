"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

A lexicon of words and word stems is learned first: those that stand in far more toxic
than clean documents. The trees then see how dense such words are in a text, how close to
a second-person pronoun, how many are written to evade filters, and the text's capitals
and punctuation. Lexicon, trees and calibration are fitted on separate labelled documents.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, functions as F

from finpanel.llm.labelled import sample
from finpanel.llm.scratch import written
from finpanel.llm.style import style

TOXIC_FROM = 0.7
FIT_ROWS = 20_000
LEXICON_WORDS = 20_000
#: A word must be this many times likelier in toxic documents, and stand in this many of them.
MIN_ODDS = 8.0
MIN_DOCUMENTS = 3

#: Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "tu", "toi",
    "te", "ton", "ta", "vous", "votre", "tú", "ti", "usted", "ustedes", "vosotros",
}
#: Digits and signs often written for a letter.
LOOKALIKES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"})
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_STEMS = (4, 5, 6, 7)


def _terms(word: str) -> list[str]:
    """A word and its stems, marked by a star."""
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


def _plain(word: str) -> tuple[str, bool]:
    """The word in lower-case letters, and whether signs or digits stood inside it."""
    word = word.lower()
    if word.isalpha():
        return word, False
    core = word.strip(".,;:!?\"'()[]{}|#$%&*-_/\\")
    return (core, False) if core.isalpha() else (_NOT_LETTERS.sub("", core.translate(LOOKALIKES)), True)


def _lexicon(docs: DataFrame) -> dict[str, float]:
    """Log-odds of the terms that mark toxic documents, at most ``LEXICON_WORDS``."""
    terms = F.udf(
        lambda text: list({t for w in set((text or "").split()) for t in _terms(_plain(w)[0]) if t}),
        "array<string>", useArrow=False,
    )
    toxic, clean = docs.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    rows = (
        docs.select("label", F.explode(terms("text")).alias("term")).groupBy("term")
        .agg(F.count_if(F.col("label") > 0).alias("toxic"), F.count_if(F.col("label") <= 0).alias("clean"))
        .filter(F.col("toxic") >= MIN_DOCUMENTS).withColumn("odds", odds).filter(F.col("odds") >= math.log(MIN_ODDS))
        .orderBy(F.desc("odds"), F.desc("toxic"), "term").limit(LEXICON_WORDS).collect()
    )
    return {r["term"]: r["odds"] for r in rows}


class _Weights(dict):
    """Weight, evasion and second-person mark of each word, remembered for the words seen last."""

    def __init__(self, lexicon: dict[str, float]):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: str) -> tuple[float, bool, bool]:
        if len(self) > 200_000:
            self.clear()
        plain, hidden = _plain(word)
        weight = max((self.lexicon.get(t, 0.0) for t in _terms(plain)), default=0.0)
        self[word] = weight, hidden, plain in SECOND_PERSON
        return self[word]


def _features(lexicon: dict[str, float]):
    weights_of = _Weights(lexicon)

    def features(text: str | None) -> list[float]:
        found = [weights_of[w] for w in (text or "").split()]
        hits = [i for i, (weight, _, _) in enumerate(found) if weight]
        weights = [found[i][0] for i in hits] or [0.0]
        near = sum(any(person for _, _, person in found[max(0, i - 3):i + 4]) for i in hits)
        n = max(1, len(found))
        return [
            max(weights), sum(weights) / n, math.log1p(sum(weights)), len(hits) / n, near / n,
            sum(found[i][1] for i in hits) / n, *style(text),
        ]

    return F.udf(features, "array<double>", useArrow=False)


@dataclass
class ToxicityModel:
    """The fitted lexicon, trees and calibration; without trees every text scores ``constant``."""

    lexicon: dict[str, float]
    trees: object = None
    calibration: object = None
    constant: float = 0.0

    def score(self, docs: DataFrame) -> DataFrame:
        """(doc_id, score): the calibrated chance, from 0 to 1, that the whole text is toxic."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.constant).alias("score"))
        seen = docs.select("doc_id", array_to_vector(_features(self.lexicon)("text")).alias("features"))
        raw = self.trees.transform(seen).select("doc_id", vector_to_array("probability")[1].alias("chance"))
        out = self.calibration.transform(raw)
        # A little of the trees' own chance keeps the order among texts of one calibrated step.
        return out.select("doc_id", (F.col("score") * 0.98 + F.col("chance") * 0.02).alias("score"))


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` labelled documents (``labels``: doc_id, toxic 0 or 1).

    Half of them give the lexicon, three in ten the trees and the rest the calibration.
    With a label missing from the trees' share, every text gets the share of toxic labels.
    """
    seen = written(sample(docs, labels, "toxic", rows).withColumn("part", F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(10))))
    lexicon = _lexicon(seen.filter("part < 5"))
    learn = written(
        seen.filter("part >= 5").select("part", "label", array_to_vector(_features(lexicon)("text")).alias("features"))
    ).coalesce(2)
    trees_on = learn.filter("part < 8")
    low, high, mean = trees_on.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low == high:
        return ToxicityModel(lexicon, constant=float(mean or 0.0))
    trees = GBTClassifier(labelCol="label", maxDepth=3, maxIter=12, stepSize=0.3, seed=1, maxMemoryInMB=64).fit(trees_on)
    rest = learn.filter("part >= 8")
    rest = (trees_on if rest.isEmpty() else rest).drop("part")
    chances = trees.transform(rest).select("label", vector_to_array("probability")[1].alias("chance"))
    calibration = IsotonicRegression(labelCol="label", featuresCol="chance", predictionCol="score").fit(chances)
    return ToxicityModel(lexicon, trees, calibration)
