"""Language identification by rank-order profiles of character n-grams.

A language's profile is its most frequent n-grams in order. A text goes to the language
whose profile its own most frequent n-grams are least out of place in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import by_size

LONGEST = 3
PROFILE = 400
PIECE = 1 << 18
_BITS = np.uint64(21)


def ngram_counts(text: str, longest: int = LONGEST) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of 1 to ``longest`` letters in lower-case words with a space at both ends, and their counts.

    An n-gram is coded as 21 bits a character. A text is read a piece at a time.
    """
    grams, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
    for start in range(0, len(text), PIECE):
        words = text[start:start + PIECE].translate(_LETTERS).lower().split()
        codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
        found, last = [codes[codes != 32]], codes
        for n in range(2, longest + 1 if words else 0):
            last = (last[:-1] << _BITS) | codes[n - 1:]
            inside = np.ones(len(last), bool)
            for i in range(1, n - 1):
                inside &= codes[i:i + len(last)] != 32
            found.append(last[inside])
        new, times = np.unique(np.concatenate(found), return_counts=True)
        merged, which = np.unique(np.concatenate([grams, new]), return_inverse=True)
        grams, counts = merged, np.bincount(which, np.concatenate([counts, times]), len(merged)).astype(np.int64)
    return grams, counts


class _Letters(dict):
    """For str.translate: every character that is no letter becomes a space."""

    def __missing__(self, code: int) -> int:
        self[code] = code if chr(code).isalpha() else 32
        return self[code]


_LETTERS = _Letters()


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equal ones by code."""
    return grams[np.lexsort((grams, -counts))[:size]]


def learn_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """Each language's ``size`` most frequent n-grams over the whole texts of all ``docs (lang, text)``.

    Rows with a null language or text teach nothing. The result has ``size`` numbers a language.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in sorted(set(langs)):
                grams, counts = ngram_counts(" ".join(t for t, own in zip(batch["text"].to_pylist(), langs, strict=True)
                                                      if own == lang))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(counts)],
                    ["lang", "gram", "n"])

    counted = (docs.select("lang", "text").where("lang is not null and text is not null")
               .mapInArrow(count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    profiles: dict[str, list] = {}
    for lang, gram, _ in (counted.withColumn("rank", rank).where(F.col("rank") <= size)
                          .select("lang", "gram", "rank").orderBy("lang", "rank").collect()):
        profiles.setdefault(lang, []).append(gram)
    return {lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in profiles.items()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from its whole ``text`` alone.

    The score is 1 for a text whose n-grams are ordered like the profile, and 0 if it shares
    none. Equal distances go to the first language by name. A text that is null or has no
    letter, or any text without profiles, is ``und`` with score 0. Columns of the
    caller's named like the two are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.uint64)
    ranks = np.full((len(known) + 1, len(langs)), -1)
    for j, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), j] = np.arange(len(profiles[lang]))

    def judge(text: str | None) -> tuple[str, float]:
        top = most_frequent(*ngram_counts(text or ""), size)
        if not len(top) or not len(known):
            return "und", 0.0
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        places = ranks[np.where(known[at] == top, at, len(known))]
        away = np.where(places < 0, size, np.abs(places - np.arange(len(top))[:, None])).sum(0)
        best = int(np.argmin(away))
        return langs[best], float(1 - away[best] / (size * len(top)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            found = [judge(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found]), pa.array([f[1] for f in found])],
                [*batch.schema.names, "lang_pred", "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")
