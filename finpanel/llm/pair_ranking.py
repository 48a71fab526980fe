"""Document quality by Bradley-Terry pairwise ranking.

Each preference pair sets a document labelled good against one labelled bad. The chance
that the good one wins is the logistic function of the difference of their scores, and a
score is a weighted sum of style measures, so fitting is a logistic regression on feature
differences. Documents are accepted from a quantile of the scores upwards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from finpanel.llm.labelled import sample
from finpanel.llm.style import NAMES, style

#: Scores are shifted so that the accepting quantile lies at this value.
ACCEPT_FROM = 0.3
#: Labelled documents to fit on, and preference pairs drawn from them.
FIT_ROWS = 20_000
FIT_PAIRS = 200_000


def _features(text: str | None) -> np.ndarray:
    """Style measures, each also squashed so that a small excess already counts."""
    x = np.asarray(style(text))
    return np.concatenate([x, np.tanh(10 * x)])


@dataclass(frozen=True)
class PairRanking:
    """Fitted weights, and the raw score of the quantile from which documents are accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column) -> Column:
        """Quality from 0 to 1, at least ``ACCEPT_FROM`` for accepted documents."""
        weights, shift = np.asarray(self.weights), np.log(ACCEPT_FROM / (1 - ACCEPT_FROM)) - self.cut

        def score(value: str | None) -> float:
            return float(1 / (1 + np.exp(-np.clip(_features(value) @ weights + shift, -30, 30))))

        return F.udf(score, "double", useArrow=False)(text)


def fit(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS, pairs: int = FIT_PAIRS) -> PairRanking:
    """Fit on at most ``rows`` labelled documents (``labels``: doc_id, quality 0 or 1).

    The accepting quantile is the one with the lowest mean error over both labels. With
    only one label, or none, nothing can be ranked and every document scores above the cut.
    """
    features = F.udf(lambda text: _features(text).tolist(), "array<double>", useArrow=False)
    seen = sample(docs, labels, "quality", rows).select("doc_id", "label", features("text").alias("x"))
    seen = seen.orderBy(F.xxhash64("doc_id"), "doc_id", "x").toPandas()
    good = np.array(seen["x"][seen["label"] > 0].tolist()).reshape(-1, 2 * len(NAMES))
    bad = np.array(seen["x"][seen["label"] <= 0].tolist()).reshape(-1, 2 * len(NAMES))
    if not len(good) or not len(bad):
        return PairRanking((0.0,) * (2 * len(NAMES)), -5.0)

    rng = np.random.default_rng(1)
    spread = np.concatenate([good, bad]).std(axis=0) + 1e-6
    differences = (good[rng.integers(0, len(good), pairs)] - bad[rng.integers(0, len(bad), pairs)]) / spread
    weights = np.zeros(differences.shape[1])
    for _ in range(25):  # Newton steps with a ridge penalty
        lose = 1 / (1 + np.exp(differences @ weights))
        slope = differences.T @ lose / pairs - 1e-3 * weights
        curve = (differences * (lose * (1 - lose))[:, None]).T @ differences / pairs
        weights += np.linalg.solve(curve + 1e-3 * np.eye(len(weights)), slope)
    weights /= spread

    high, low = good @ weights, bad @ weights
    cuts = np.quantile(np.concatenate([high, low]), np.linspace(0, 1, 1001))
    errors = [(high < c).mean() + (low >= c).mean() for c in cuts]
    best = np.flatnonzero(np.array(errors) == min(errors))
    return PairRanking(tuple(weights), float((cuts[best[0]] + cuts[best[-1]]) / 2))


def accepted(docs: DataFrame, model: PairRanking) -> DataFrame:
    """``docs`` without those that score below the accepting quantile; columns unchanged."""
    return docs.filter(model.score(F.col("text")) >= ACCEPT_FROM)
