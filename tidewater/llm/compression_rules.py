"""Quality rules: word statistics and zstandard compression bands.

Text that compresses far better than prose of its length repeats itself or wraps
words in boilerplate; text that hardly compresses is random or encoded data. The
ratio of prose falls with length, so the limits do too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tidewater.llm.words import by_size, byte_table, hash_words, shingles

# Size in bytes, lowest and highest accepted ratio; linear in the logarithm of the size between them.
# From 4096 bytes on, the lowest are what license texts and technical manuals reach.
BANDS = [(64, 0.50, 1.60), (128, 0.60, 1.20), (256, 0.60, 0.95), (512, 0.53, 0.85), (1024, 0.49, 0.80),
         (2048, 0.455, 0.75), (4096, 0.34, 0.70), (8192, 0.30, 0.68), (16384, 0.28, 0.66), (65536, 0.25, 0.65)]
CHUNK_BYTES = 4096
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
SCHEMA = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, ratio double, chunks_out double, kept boolean")


def _outside(sizes: np.ndarray, ratios: np.ndarray, bands: list[tuple[int, float, float]]) -> np.ndarray:
    at, low, high = np.log2(np.array(bands)[:, 0]), np.array(bands)[:, 1], np.array(bands)[:, 2]
    where = np.log2(np.maximum(sizes, 1))
    return (sizes >= bands[0][0]) & ((ratios < np.interp(where, at, low)) | (ratios > np.interp(where, at, high)))


def repeated_words(runs: np.ndarray, width: int) -> int:
    """How many words are in a run of ``width`` words that occurs at least twice; ``runs`` has every run's hash."""
    if len(runs) < 2:
        return 0
    _, which, counts = np.unique(runs, return_inverse=True, return_counts=True)
    at = np.flatnonzero(counts[which] > 1)
    return int(np.minimum(np.diff(at, append=at[-1] + width), width).sum()) if len(at) else 0


def _judge(texts: pa.Array, bands: list[tuple[int, float, float]], max_chunks_out: float) -> list[list]:
    words, ends = hash_words(texts, byte_table(lower=False))
    runs, run_ends = shingles(words, ends, 5)
    compressor = zstandard.ZstdCompressor(level=3)
    rows = []
    for i, text in enumerate(texts.to_pylist()):
        text = text or ""
        data = text.encode()
        n_words = int(ends[i + 1] - ends[i])
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        repeats = repeated_words(runs[run_ends[i]:run_ends[i + 1]], 5)
        failed = n_words < 10 or 100 * repeats > 20 * n_words
        ratio = len(compressor.compress(data)) / len(data) if data else 0.0
        chunks = [data[j:j + CHUNK_BYTES] for j in range(0, len(data), CHUNK_BYTES)]
        out = _outside(np.array([len(c) for c in chunks]),
                       np.array([len(compressor.compress(c)) / len(c) for c in chunks]), bands) if data else [0]
        fits = not _outside(np.array([len(data)]), np.array([ratio]), bands)[0]
        rows.append([n_words, len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
                     len(lines) - len(set(lines)), repeats, failed, ratio, float(np.mean(out)),
                     bool(not failed and fits and np.mean(out) <= max_chunks_out)])
    return rows


def compression_quality(docs: DataFrame, bands: list[tuple[int, float, float]] = BANDS,
                        max_chunks_out: float = 0.5) -> DataFrame:
    """Judge every row of ``docs`` by its whole ``text``; adds the columns of ``SCHEMA`` to the caller's.

    ``kept`` is false if the text has under 10 words, if over a fifth of its words are in
    repeated five-word runs, if its compressed size over its size is outside the band for
    its length, or if over ``max_chunks_out`` of its chunks of 4096 bytes are. A null text
    counts as empty and isn't kept. Texts under 64 bytes are too short for a band. A column
    of the caller's that is named like a result is replaced.
    """
    added = [part.split()[0] for part in SCHEMA.split(", ")]
    docs = docs.drop(*added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            columns = zip(*_judge(batch["text"], bands, max_chunks_out), strict=True)
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(c) for c in columns],
                                             batch.schema.names + added)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, {SCHEMA}")
