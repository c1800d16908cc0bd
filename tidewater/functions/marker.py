"""The marker-word text format: filler words ``g e..e k`` between real words.

Writing inserts, into each line of words, markers made of ``g``, r letters
``e`` (2 <= r <= 255) and ``k``. The first marker follows r + 1 words and each
later one follows r words after the previous marker, r being that marker's
own count; no marker follows the last word. Every token, marker or word, is
followed by one space. The r values come from a generator seeded by a hash of
(seed, document, line), so a retried task writes the same bytes.

Reading deletes every ``g`` + two or more ``e`` + ``k`` wherever it occurs,
even inside a word (``gek`` survives), which gives the words back.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKER_PATTERN = "ge{2,}k"
MIN_E, MAX_E = 2, 255


def marker_gaps(n_words: int, rng: np.random.Generator) -> list[tuple[int, int]]:
    """(position, r) pairs: insert a marker of r letters ``e`` after word number ``position``."""
    if n_words < 2:
        return []
    draws = rng.integers(MIN_E, MAX_E + 1, size=n_words // MIN_E + 1)
    positions = 1 + np.cumsum(draws)
    keep = positions < n_words
    return list(zip(positions[keep].tolist(), draws[keep].tolist()))


def mark_words(words, seed_hash: int) -> str:
    """One line of words rendered in the marker format."""
    words = list(words)
    if not words:
        return ""
    rng = np.random.default_rng(seed_hash)
    out, gaps, g = [], marker_gaps(len(words), rng), 0
    for i, word in enumerate(words, start=1):
        out.append(word)
        if g < len(gaps) and gaps[g][0] == i:
            out.append("g" + "e" * gaps[g][1] + "k")
            g += 1
    return " ".join(out) + " "


@F.pandas_udf(T.StringType())
def _mark_udf(words: pd.Series, seed_hash: pd.Series) -> pd.Series:
    return pd.Series([mark_words(w, int(h)) for w, h in zip(words, seed_hash)])


def marked_text(words: Column, seed: int, doc_id: Column, line_no: Column) -> Column:
    """Column: ``words`` (array of non-empty words) in the marker format."""
    seed_hash = F.xxhash64(F.lit(seed), doc_id, line_no).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    return _mark_udf(words, seed_hash)


def strip_markers(text: Column) -> Column:
    """Delete every marker run from ``text``."""
    return F.regexp_replace(text, MARKER_PATTERN, "")
