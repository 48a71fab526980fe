"""Dense measures of a text's style, shared by the learned text scores."""

from __future__ import annotations

import numpy as np

from finpanel.llm.words import word_hashes

NAMES = [
    "log_words", "mean_word", "capitals", "digits", "exclamations", "pipes", "symbols", "stops",
    "repeats_previous", "distinct_words", "mixed_words",
]

_KINDS = np.zeros(256, np.int64)
_KINDS[65:91] = 1
_KINDS[97:123] = 2
_KINDS[48:58] = 3
_KINDS[ord("!")] = 4
_KINDS[ord("|")] = 5
_KINDS[[ord(c) for c in "#$%&*@^~_=<>{}[]\\"]] = 6
_KINDS[[ord(c) for c in ".,;:?"]] = 7
_KINDS[[9, 10, 11, 12, 13, 32]] = 8


def style(text: str | None) -> list[float]:
    """The values of ``NAMES`` for the whole text; all zero when it has no words.

    Shares of characters are per word, so that a few signs in a long text weigh little.
    ``mixed_words`` is the share of places where a digit or sign stands between letters.
    """
    words = word_hashes(text)
    n = len(words)
    if not n:
        return [0.0] * len(NAMES)
    kinds = _KINDS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)]
    count = np.bincount(kinds, minlength=9)
    letters = max(1, count[1] + count[2])
    is_letter = (kinds == 1) | (kinds == 2)
    inside = is_letter[:-2] & is_letter[2:] & np.isin(kinds[1:-1], (3, 4, 6)) if len(kinds) > 2 else np.zeros(1)
    return [float(x) for x in (
        np.log1p(n), (len(kinds) - count[8]) / n / 10, count[1] / letters,
        *(count[k] / n for k in (3, 4, 5, 6, 7)),
        (words[1:] == words[:-1]).mean() if n > 1 else 0.0,
        len(np.unique(words)) / n, inside.sum() / n,
    )]
