"""Align the tokens of two tokenizers, and count in how many documents they meet.

Where tokens of both end at the same byte, a text is cut into groups; tokens of one group
are linked. Counting documents for every pair of ids would need a row for each document
and pair. Instead, documents are numbered within blocks, and a pair has one posting per
block: a compressed bitmap of the documents that hold it, and planes for how often they
do (plane ``p`` above zero: bit ``p - 1`` of the occurrences after the first). Popcounts
of the postings give a pair's documents and links; the postings then carry those counts
back to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storing import stored
from tidewater.llm.vocabularies import Encoder
from tidewater.llm.words import by_size

BLOCK_BYTES = 1 << 22
BLOCK_DOCS = 1 << 16
LINKS_AT_ONCE = 1 << 21
NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]
POSTING = {"a_id": pa.int32(), "b_id": pa.int32(), "plane": pa.int16(), "docs": pa.int32(), "bitmap": pa.binary()}


class Groups(NamedTuple):
    """Tokens of a run of texts, which token closes a group, and each group's first token and size on both sides."""
    a: np.ndarray
    b: np.ndarray
    closes_a: np.ndarray
    closes_b: np.ndarray

    @property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.diff(np.flatnonzero(closes), prepend=-1) for closes in (self.closes_a, self.closes_b))


def grouped(a: np.ndarray, b: np.ndarray, lengths_a: np.ndarray, lengths_b: np.ndarray) -> Groups:
    """Cut two tokenizations of the same bytes where tokens of both end."""
    ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
    marks = np.zeros((2, int(ends_a[-1]) + 1 if len(a) else 1), bool)
    marks[0, ends_a] = marks[1, ends_b] = True
    return Groups(a, b, marks[1, ends_a], marks[0, ends_b])


def link_counts(groups: Groups, doc_of: np.ndarray, width_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair (``a * width_b + b``), document and number of links, by pair, then document.

    ``doc_of`` is each group's document. Links are spelled out LINKS_AT_ONCE at a time.
    """
    size_a, size_b = groups.sizes
    group = np.repeat(np.arange(len(size_a)), size_a)
    first_b = np.cumsum(size_b) - size_b
    todo = np.cumsum(size_b[group])
    keys, counts, start = [], [], 0
    while start < len(group):
        done = todo[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(todo, done + LINKS_AT_ONCE, "right")))
        part = group[start:stop]
        each = size_b[part]
        inner = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
        pair = np.repeat(groups.a[start:stop].astype(np.int64) * width_b, each) + groups.b[
            np.repeat(first_b[part], each) + inner]
        key, count = np.unique(pair << 16 | np.repeat(doc_of[part], each), return_counts=True)
        keys.append(key)
        counts.append(count)
        start = stop
    if len(keys) > 1:
        key, place = np.unique(np.concatenate(keys), return_inverse=True)
        count = np.bincount(place, np.concatenate(counts)).astype(np.int64)
    elif not keys:
        key = count = np.empty(0, np.int64)
    return key >> 16, key & 0xFFFF, count


def pack(row: np.ndarray, position: np.ndarray, rows: int, width: int) -> pa.Array:
    """Bitmaps of ``width`` bits: as 16-bit positions where that is shorter, else as plain bits."""
    held = np.bincount(row, minlength=rows)
    plain = (width + 7) // 8
    dense = 2 * held >= plain
    offsets = np.concatenate([[0], np.cumsum(np.where(dense, plain, 2 * held))])
    data = np.zeros(offsets[-1], np.uint8)
    listed = ~dense[row]
    at = offsets[row] + 2 * (np.arange(len(row)) - (np.cumsum(held) - held)[row])
    data[at[listed]] = position[listed] & 255
    data[at[listed] + 1] = position[listed] >> 8
    bits = dense[row]
    np.add.at(data, offsets[row[bits]] + (position[bits] >> 3), (1 << (position[bits] & 7)).astype(np.uint8))
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(data)]).cast(pa.binary())


def unpack(bitmaps: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and position of every bit set in ``bitmaps``."""
    bitmaps = bitmaps.cast(pa.large_binary())
    plain = (width + 7) // 8
    offsets = np.frombuffer(bitmaps.buffers()[1], np.int64)[bitmaps.offset:bitmaps.offset + len(bitmaps) + 1]
    data = np.frombuffer(bitmaps.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    sizes = np.diff(offsets)
    dense = sizes == plain
    of_dense = np.repeat(dense, sizes)
    rows, positions = np.nonzero(np.unpackbits(data[of_dense].reshape(-1, plain), axis=1, bitorder="little"))
    listed = np.ascontiguousarray(data[~of_dense]).view("<u2").astype(np.int64)
    return (np.concatenate([np.flatnonzero(dense)[rows], np.repeat(np.flatnonzero(~dense), sizes[~dense] // 2)]),
            np.concatenate([positions, listed]))


def _postings(groups: Groups, doc_of: np.ndarray, width_b: int, docs: int) -> Iterator[dict[str, pa.Array]]:
    """One block's postings, plane by plane."""
    pair, doc, count = link_counts(groups, doc_of, width_b)
    plane, held = 0, np.ones(len(pair), bool)
    while plane == 0 or (count - 1 >> (plane - 1)).any():
        first = np.flatnonzero(np.diff(pair[held], prepend=-1))
        row = np.cumsum(np.diff(pair[held], prepend=-1) != 0) - 1
        distinct = pair[held][first]
        yield {"a_id": pa.array(distinct // width_b, pa.int32()), "b_id": pa.array(distinct % width_b, pa.int32()),
               "plane": pa.array(np.full(len(first), plane), pa.int16()),
               "docs": pa.array(np.bincount(row, minlength=len(first)), pa.int32()),
               "bitmap": pack(row, doc[held], len(first), docs)}
        plane += 1
        held = (count - 1 >> (plane - 1)) & 1 == 1


class _Aligner:
    """Both encoders with their tokens as byte lengths and as text for the digests."""

    def __init__(self, first: Encoder, second: Encoder):
        self.encoders = (first, second)
        self.lengths = [np.array([len(t) for t in e.tokens]) for e in self.encoders]
        inner = [np.array([f"{i}," for i in range(len(e.tokens))], object) for e in self.encoders]
        last = [np.array([f"{i}{mark}" for i in range(len(e.tokens))], object)
                for e, mark in zip(self.encoders, "|;", strict=True)]
        self.texts = list(zip(inner, last, strict=True))

    def tokens(self, text: str) -> list[np.ndarray]:
        """Both tokenizations of a text; none if one of them does not spell it."""
        spelled, both = b" " + text.encode(), []
        for encoder in self.encoders:
            ids = encoder.encode(text) if text else []
            if b"".join(map(encoder.tokens.__getitem__, ids)) != spelled:
                return [np.empty(0, np.int32)] * 2
            both.append(np.array(ids, np.int32))
        return both

    def spelled(self, groups: Groups) -> list[str]:
        """Every token id with the sign that follows it, a group's first side before its second."""
        size_a, size_b = groups.sizes
        parts = np.empty(len(groups.a) + len(groups.b), object)
        before_b = np.repeat(np.cumsum(size_b) - size_b, size_a)
        before_a = np.repeat(np.cumsum(size_a), size_b)
        parts[np.arange(len(groups.a)) + before_b] = np.where(groups.closes_a, self.texts[0][1][groups.a],
                                                              self.texts[0][0][groups.a])
        parts[np.arange(len(groups.b)) + before_a] = np.where(groups.closes_b, self.texts[1][1][groups.b],
                                                              self.texts[1][0][groups.b])
        return parts.tolist()

    def block(self, texts: list[str]) -> tuple[dict[str, pa.Array], Iterator[dict[str, pa.Array]]]:
        """The numbers of each document of a block, and the block's postings."""
        ids = list(zip(*map(self.tokens, texts), strict=True))
        counts = [np.array([len(t) for t in side], np.int64) for side in ids]
        groups = grouped(*map(np.concatenate, ids), *self.lengths)
        size_a, size_b = groups.sizes
        doc_of = np.repeat(np.arange(len(texts)), counts[0])[groups.closes_a]
        ends = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
        parts = self.spelled(groups)
        digests = [hashlib.sha256("".join(parts[i:j])[:-1].encode()).hexdigest() if j > i else ""
                   for i, j in zip(ends[:-1], ends[1:], strict=True)]
        links = np.zeros(len(texts), np.int64)
        np.add.at(links, doc_of, size_a * size_b)
        numbers = {"n_a": counts[0], "n_b": counts[1], "n_groups": np.bincount(doc_of, minlength=len(texts)), "n_links": links}
        return ({name: pa.array(n, pa.int64()) for name, n in numbers.items()} | {"groups_sha256": pa.array(digests, pa.string())},
                _postings(groups, doc_of, len(self.encoders[1].tokens), len(texts)))


def link_tokens(docs: DataFrame, first: Callable[[], Encoder], second: Callable[[], Encoder]) -> tuple[DataFrame, DataFrame]:
    """Tokenize every whole text of ``docs (doc_id, text)`` twice; returns documents and postings.

    ``first`` and ``second`` make the encoders inside a task. Documents have ``doc_id``, their
    ``block`` and place in it (``bit``), numbers of tokens, groups and links, and a digest of
    the groups. Postings have ``block, a_id, b_id, plane, docs`` (the popcount) and ``bitmap``.
    Both come from one written table.

    Null and empty texts, and texts that a tokenizer does not give back byte by byte, have no
    tokens. Repeated rows are documents of their own. A block holds a few megabytes of text;
    a longer text is a block by itself. Other columns are ignored; no rows give no rows.
    """
    id_type = dict(docs.dtypes)["doc_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = None, TaskContext.get().partitionId() << 32
        for batch in by_size(batches, "text", BLOCK_BYTES):
            aligner = aligner or _Aligner(first(), second())
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                documents, postings = aligner.block([t or "" for t in part["text"].to_pylist()])
                documents |= {"doc_id": part["doc_id"], "bit": pa.array(range(part.num_rows), pa.int32()),
                              "size": pa.array([part.num_rows] * part.num_rows, pa.int32())}
                for table in (documents, *postings):
                    rows = len(next(iter(table.values())))
                    table["block"] = pa.array(np.full(rows, block), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [table.get(name, pa.nulls(rows, kind or part["doc_id"].type)) for name, kind in kinds.items()],
                        list(kinds))
                block += 1

    kinds = {"block": pa.int64(), "doc_id": None, "bit": pa.int32(), "size": pa.int32(),
             **dict.fromkeys(NUMBERS, pa.int64()), "groups_sha256": pa.string(), **POSTING}
    both = stored(docs.select("doc_id", "text").mapInArrow(
        run, f"block long, doc_id {id_type}, bit int, size int, {', '.join(f'{n} long' for n in NUMBERS)}, "
             "groups_sha256 string, a_id int, b_id int, plane short, docs int, bitmap binary"), "token-links")
    return (both.where(F.col("bit").isNotNull()).select("block", "doc_id", "bit", "size", *NUMBERS, "groups_sha256"),
            both.where(F.col("a_id").isNotNull()).select("block", *POSTING))


def pair_counts(postings: DataFrame) -> DataFrame:
    """``a_id, b_id, documents, links, best``: how many documents link a pair, and how often.

    ``best`` marks the pairs in as many documents as any other of their ``a_id``, ties included.
    """
    links = F.when(F.col("plane") == 0, F.col("docs").cast("long")).otherwise(
        F.col("docs") * F.pow(F.lit(2), F.col("plane") - 1).cast("long"))
    pairs = postings.groupBy("a_id", "b_id").agg(
        F.sum(F.when(F.col("plane") == 0, F.col("docs")).otherwise(0)).alias("documents"), F.sum(links).alias("links"))
    most = pairs.groupBy("a_id").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a_id").select("a_id", "b_id", "documents", "links",
                                           (F.col("documents") == F.col("most")).alias("best"))


def _add_scores(documents: pa.Table, postings: pa.Table) -> pa.Table:
    """One block's documents with the counts that its postings return to them."""
    size = documents["size"][0].as_py() if documents.num_rows else 0
    best, total = np.zeros(size), np.zeros(size)
    for part in postings.to_batches(max_chunksize=1 << 16):
        row, bit = unpack(part["bitmap"], size)
        times = 2.0 ** np.maximum(part["plane"].to_numpy() - 1, 0)
        total += np.bincount(bit, (times * part["documents"].to_numpy())[row], size)
        best += np.bincount(bit, (times * part["best"].to_numpy(zero_copy_only=False))[row], size)
    bits = documents["bit"].to_numpy()
    return (documents.select(["doc_id", *NUMBERS, "groups_sha256"])
            .append_column("n_best", pa.array(best[bits].astype(np.int64)))
            .append_column("count_sum", pa.array(total[bits].astype(np.int64))))


def score_documents(documents: DataFrame, postings: DataFrame, counts: DataFrame) -> DataFrame:
    """``documents`` with ``n_best`` (links by a best pair) and ``count_sum`` (their pairs' documents, over all links).

    A block's postings are at most its links, so gathering a block needs memory for a few
    megabytes of text, however common a pair is.
    """
    # Both tables come from one file, so the postings' block needs a name of its own to be told apart.
    weighed = (postings.join(counts.select("a_id", "b_id", "documents", "best"), ["a_id", "b_id"])
               .select(F.col("block").alias("postings_of"), "plane", "bitmap", "documents", "best"))
    id_type = dict(documents.dtypes)["doc_id"]
    return documents.groupBy("block").cogroup(weighed.groupBy("postings_of")).applyInArrow(
        _add_scores, f"doc_id {id_type}, {', '.join(f'{n} long' for n in NUMBERS)}, groups_sha256 string, "
                     "n_best long, count_sum long")
