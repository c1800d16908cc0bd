"""Find benchmark passages in documents by latent semantic retrieval.

1. Count in how many passages each benchmark word occurs, over all documents.
2. Take the leading singular vectors of the TF-IDF matrix of benchmark passages by a
   distributed randomised SVD: each pass over the rows sums their products with the
   current basis. A search has no more passages than vectors, so they lose nothing.
3. Leave out the items of which no stretch of text has enough words. Project every other
   passage of every document; a cosine above a threshold with a benchmark
   passage makes a candidate. A document passage never counts as longer than the
   benchmark passage, so text around a short item doesn't hide it.
4. Confirm a candidate if the longest common subsequence of words covers most of the
   benchmark item, or covers less but holds the item's answer, its last words.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored
from tidewater.llm.words import by_size, byte_table, hash_words

STEP = 16  # a passage is two steps of this many words; passages overlap by one step
RANK = 512
TASKS = 4
STRETCH = 16  # steps that are searched together
COSINE = 0.4
COVERED, COVERED_WITH_ANSWER, ANSWER_WORDS = 0.7, 0.5, 4
_TABLE = byte_table(separators=string.punctuation.encode())


@dataclass
class Benchmark:
    """Benchmark items as word hashes, their distinct words, and each passage's words and item."""

    ids: list
    items: list[np.ndarray]
    words: np.ndarray
    passages: list[np.ndarray]
    owners: np.ndarray


def _read_benchmark(rows: list) -> Benchmark:
    hashes, ends = hash_words(pa.array([r[1] for r in rows], pa.string()), _TABLE)
    items = [hashes[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
    words = np.unique(hashes)
    cut = [(i, item[at:at + 2 * STEP]) for i, item in enumerate(items)
           for at in range(0, max(len(item) - STEP, 1), STEP) if len(item)]
    return Benchmark([r[0] for r in rows], items, words, [np.searchsorted(words, p) for _, p in cut],
                     np.array([i for i, _ in cut], np.int64))


def _known(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each hash's place in the sorted ``words``, or -1."""
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


def _steps(ends: np.ndarray) -> np.ndarray:
    """Where each step of STEP words begins, none across two texts."""
    counts = -(-np.diff(ends) // STEP)
    first = np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(ends[:-1], counts) + (np.arange(counts.sum()) - first) * STEP


def _count(words: np.ndarray):
    """Per task: in how many steps each benchmark word occurs, and the number of steps as word -1."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(len(words), np.int64), 0
        for batch in by_size(batches, "text", 1 << 20):
            hashes, ends = hash_words(batch["text"], _TABLE)
            at, begins = _known(hashes, words), _steps(ends)
            if not len(begins):
                continue
            which = np.repeat(np.arange(len(begins)), np.diff(begins, append=len(hashes)))
            seen += np.bincount(np.unique(which[at >= 0] * len(words) + at[at >= 0]) % len(words), minlength=len(words))
            total += len(begins)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"word": [-1, *found.tolist()], "steps": [total, *seen[found].tolist()]},
                                         pa.schema([("word", pa.int64()), ("steps", pa.int64())]))
    return run


def _latent_basis(passages: DataFrame, weights: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors (words x rank) of the weighted ``passages`` (arrays of word numbers).

    Each task returns one matrix of that size for its rows, and the driver adds one at a time.
    """
    size = (len(weights), min(rank + 16, len(weights)))
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=size))[0].astype(np.float32)
    weights = weights.astype(np.float32)
    for _ in range(3):
        def product(batches: Iterator[pa.RecordBatch], basis=basis) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(basis)
            for batch in batches:
                for row in batch["passage"].to_pylist():
                    row = np.array(row, np.int64)
                    norm = float((weights[row] ** 2).sum()) or 1.0
                    np.add.at(total, row, np.outer(weights[row], weights[row] @ basis[row]) / norm)
            yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

        summed = np.zeros_like(basis)
        for part, in passages.mapInArrow(product, "part binary").toLocalIterator():
            summed += np.frombuffer(part, np.float32).reshape(size)
        small = basis.T @ summed
        last, basis = basis, np.linalg.qr(summed)[0]
    order = np.linalg.eigh((small + small.T) / 2)
    return (last @ order[1][:, ::-1][:, :rank]).astype(np.float32)


class Item:
    """One benchmark item, ready to be compared with regions of documents."""

    def __init__(self, words: np.ndarray):
        self.length, self.answer = len(words), words[-ANSWER_WORDS:].tobytes()
        self.places: dict[int, int] = {}
        for i, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << i

    def covered(self, region: np.ndarray) -> float:
        """Share of the item's words in its longest common subsequence with ``region``; 0 if too few.

        Fewer words are enough if the region holds the answer, the item's last words, in a row.
        """
        words = region.tolist()
        present = 0
        for word in set(words) & self.places.keys():
            present |= self.places[word]
        least = COVERED_WITH_ANSWER * self.length
        if present.bit_count() < least:
            return 0.0
        full = row = (1 << self.length) - 1
        for word in words:
            match = row & self.places.get(word, 0)
            row = (row + match | row - match) & full
        shared = self.length - row.bit_count()
        if shared >= COVERED * self.length or shared >= least and region.tobytes().find(self.answer) >= 0:
            return shared / self.length
        return 0.0


class Searcher:
    """Finds benchmark items in texts; holds only benchmark-sized data."""

    def __init__(self, benchmark: Benchmark, weights: np.ndarray, basis: np.ndarray):
        self.benchmark = benchmark
        self.vectors = (weights[:, None] * basis).astype(np.float32)
        known = np.array([self.vectors[p].sum(0) for p in benchmark.passages], np.float32)
        self.items = [Item(words) for words in benchmark.items]
        self.reach = max(item.length for item in self.items)
        self.least = np.array([max(COVERED_WITH_ANSWER * item.length, 1) for item in self.items])
        # How many words of each item a benchmark word stands for.
        self.uses = np.zeros((len(weights), len(self.items)), np.float32)
        for i, words in enumerate(benchmark.items):
            np.add.at(self.uses[:, i], np.searchsorted(benchmark.words, words), 1)
        self.lengths = np.maximum(np.linalg.norm(known, axis=1), 1e-9)
        self.passages = known / self.lengths[:, None]

    def find(self, texts: pa.Array) -> list[tuple[int, int, float]]:
        """``(row, item, share of the item's words found)`` of every confirmed item of each text."""
        hashes, ends = hash_words(texts, _TABLE)
        at = _known(hashes, self.benchmark.words)
        best: dict[tuple[int, int], float] = {}
        for row, (first, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            for begin in range(first, end, STRETCH * STEP):
                for place, item in self._candidates(at[:end], first, begin):
                    reach = self.items[item].length
                    share = self.items[item].covered(hashes[max(first, place - reach):
                                                            min(end, place + 2 * STEP + reach)])
                    if share > best.get((row, item), 0):
                        best[row, item] = share
        return [(*key, share) for key, share in best.items()]

    def _candidates(self, at: np.ndarray, first: int, begin: int) -> set[tuple[int, int]]:
        """Places of passages from ``begin`` on, and the items near them; the text is ``at[first:]``."""
        stop = begin + (STRETCH + 1) * STEP
        around = np.unique(at[max(first, begin - self.reach):stop + self.reach])
        possible = self.uses[around[around >= 0]].sum(0) >= self.least
        if not possible.any():
            return set()
        passages = np.flatnonzero(possible[self.benchmark.owners])
        known = np.flatnonzero(at[begin:stop] >= 0)
        filled, starts = np.unique(known // STEP, return_index=True)
        steps = np.zeros((STRETCH + 1, self.vectors.shape[1]), np.float32)
        if len(known):
            steps[filled] = np.add.reduceat(self.vectors[at[begin + known]], starts)
        sums = steps[:-1] + steps[1:]
        lengths = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        cosines = sums @ self.passages[passages].T / np.minimum(lengths, self.lengths[passages])
        step, passage = np.nonzero(cosines >= COSINE)
        return set(zip((begin + step * STEP).tolist(), self.benchmark.owners[passages[passage]].tolist(), strict=True))


def _blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of at most RANK passages; an item with more is a block of its own."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        passages = len(_read_benchmark([row]).passages)
        if block and size + passages > RANK:
            yield _read_benchmark(block)
            block, size = [], 0
        block.append(row)
        size += passages
    yield _read_benchmark(block)


def _searchers(docs: DataFrame, benchmark: DataFrame) -> Iterator[Searcher]:
    """A searcher for each block of the benchmark."""
    for read in list(_blocks(benchmark)):
        if not len(read.words):
            continue
        counts = dict(docs.select("text").mapInArrow(_count(read.words), "word long, steps long")
                      .groupBy("word").agg(F.sum("steps")).collect())
        total = counts.pop(-1, 0) + len(read.passages)
        steps = np.ones(len(read.words))
        steps[list(counts)] += list(counts.values())
        weights = np.log(1 + total / steps)
        own = docs.sparkSession.createDataFrame([(p.tolist(),) for p in read.passages], "passage array<long>")
        basis = _latent_basis(stored(own.repartition(TASKS), "decontamination"), weights,
                              min(RANK, len(read.passages)))
        yield Searcher(read, weights, basis)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items found in documents, as ``doc_id, item_id, covered``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Case and ASCII punctuation don't count. ``covered`` is the share
    of the item's words found in order. Documents without a find have no row; null and
    empty texts on either side match nothing; repeated rows each give their rows.
    """
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item_id {dict(benchmark.dtypes)['item_id']}, covered double"
    out = docs.sparkSession.createDataFrame([], schema)
    for searcher in _searchers(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], searcher=searcher) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, "text", 1 << 20):
                found = searcher.find(batch["text"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([searcher.benchmark.ids[f[1]] for f in found], pa.int64()),
                     pa.array([f[2] for f in found], pa.float64())], ["doc_id", "item_id", "covered"])
        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows in which ``find_leaks`` finds a benchmark item; needs no join."""
    for searcher in _searchers(docs, benchmark):
        def run(batches: Iterator[pa.RecordBatch], searcher=searcher) -> Iterator[pa.RecordBatch]:
            for batch in by_size(batches, "text", 1 << 20):
                clean = np.ones(batch.num_rows, bool)
                clean[[f[0] for f in searcher.find(batch["text"])]] = False
                yield batch.filter(pa.array(clean))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
