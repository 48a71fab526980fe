"""Comparing documents that meet in a run, such as all that share a rare word sequence.

Short runs are compared completely in one step. The rows of a long run are dealt into blocks
and every two blocks meet in some task, so no task holds a whole run and no pair is missed.
Only pairs that pass a caller's test, and that a caller picks, are ever written.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Rows of a block.
BLOCK_ROWS = 1024

#: Likeness of the rows at the places ``left`` and ``right``; NaN if they can't be similar.
Likeness = Callable[[dict[str, np.ndarray], np.ndarray, np.ndarray], np.ndarray]


def closest(likely: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Picks each end's most similar partner, and its smallest one among those at least ``likely``."""

    def pick(pairs: pd.DataFrame) -> pd.DataFrame:
        both = pd.concat([pairs, pairs.rename(columns={"a": "b", "b": "a"})])
        nearest = both.sort_values(["alike", "b"]).drop_duplicates("a", keep="last")
        return pd.concat([nearest, both[both["alike"] >= likely].sort_values("b").drop_duplicates("a")])

    return pick


def _columns(frame: pd.DataFrame) -> dict[str, np.ndarray]:
    """Columns as arrays; equally long binaries become the rows of a matrix."""
    return {
        name: np.frombuffer(b"".join(column), np.uint8).reshape(len(column), -1) if isinstance(column.iloc[0], bytes) else column.to_numpy()
        for name, column in frame.items()
    }


def _compare(alike: Likeness, pick: Callable[[pd.DataFrame], pd.DataFrame], carried: list[str]):
    def pairs(frame: pd.DataFrame, starts: np.ndarray) -> Iterator[pd.DataFrame]:
        rows = _columns(frame[["set_key", "root", "own", "low", "high", *carried]])
        place = np.arange(len(frame)) - np.repeat(starts, np.diff(starts, append=len(frame)))
        key, root, own, alone = rows["set_key"], rows["root"], rows["own"], rows["low"] == rows["high"]
        found, right = [], np.arange(len(frame))
        for gap in range(1, int(place.max()) + 1):
            right = right[place[right] >= gap]
            some = right[(root[right] != root[right - gap]) & (alone[right] | (own[right] != own[right - gap]))]
            value = alike(rows, some - gap, some)
            take = ~np.isnan(value)
            a, b = key[some[take]], key[some[take] - gap]
            found.append(pd.DataFrame({"a": np.maximum(a, b), "b": np.minimum(a, b), "alike": value[take]}))
        if found:
            yield pick(pd.concat(found).drop_duplicates())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if not len(frame):
                continue
            key = frame[["run", "low", "high"]]
            starts = np.flatnonzero((key != key.shift()).any(axis=1).to_numpy())
            rest = frame.iloc[starts[-1]:]  # the batch may end inside a run
            if starts[-1]:
                yield from pairs(frame.iloc[:starts[-1]], starts[:-1])
        if rest is not None and len(rest):
            yield from pairs(rest, np.zeros(1, np.int64))

    return run


def pairs_in_runs(rows: DataFrame, carried: list[str], alike: Likeness, pick: Callable[[pd.DataFrame], pd.DataFrame]) -> DataFrame:
    """Pairs (a, b, alike) of rows that share a run, pass ``alike`` and are picked; a > b.

    ``rows`` has run (long), held (rows in that run), set_key, root and the columns
    ``carried`` for the test. Rows with one root are not paired.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.ceil(F.col("held") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("set_key"), blocks).cast("int")
    dealt = rows.select("run", "set_key", "root", *carried, own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    dealt = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("other")
    return (
        dealt.repartition(parts, "run", "low", "high").sortWithinPartitions("run", "low", "high", "set_key")
        .mapInPandas(_compare(alike, pick, carried), "a long, b long, alike double")
    )
