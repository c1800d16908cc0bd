"""Vectorised word hashing over Arrow string arrays.

Words are maximal runs of characters other than space and the ASCII controls
from tab to carriage return. Hashing works on the UTF-8 bytes of many texts at
once, a bounded number of bytes at a time, so neither a long text nor a large
batch needs more than a few megabytes of scratch memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 18
LONG_WORD = 64
_SPACES = bytes([0x20, *range(0x09, 0x0E)])
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * i) - 1 for i in range(9)], np.uint64)


def byte_table(lower: bool = True, separators: bytes = b"") -> bytes:
    """What each byte is read as: white space and ``separators`` as a space, A-Z as a-z if ``lower``."""
    table = bytearray(range(256))
    for byte in _SPACES + separators:
        table[byte] = 0x20
    if lower:
        table[65:91] = table[97:123]
    return bytes(table)


def by_size(batches: Iterator[pa.RecordBatch], column: str, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of ``column``; a longer text is a batch of its own."""
    for batch in batches:
        ends = text_bytes(batch[column])[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + most, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 offsets of the texts; null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _blocks(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Byte ranges of about BLOCK_BYTES that end at white space or at the end of a text."""
    start, end = 0, len(data)
    while start < end:
        stop = start + BLOCK_BYTES
        while stop < end:
            edge = offsets[np.searchsorted(offsets, stop)]
            gaps = np.flatnonzero(np.isin(data[stop:stop + 4096], np.frombuffer(_SPACES, np.uint8)))
            near = min(int(edge), stop + int(gaps[0]) if len(gaps) else end)
            if near <= stop + 4096:
                stop = near
                break
            stop += 4096
        stop = min(stop, end)
        yield start, stop
        start = stop


def _hash_block(part: bytes, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    eights = np.ndarray(len(part) + 1, "<u8", part + bytes(8), strides=(1,))
    hashes = length.astype(np.uint64) * _PRIME
    hashes = mix(hashes ^ (eights[begin] & _MASKS[np.minimum(length, 8)]))
    left, at = np.flatnonzero(length > 8), 8
    while at < LONG_WORD and len(left):
        more = eights[begin[left] + at] & _MASKS[np.minimum(length[left] - at, 8)]
        hashes[left] = mix(hashes[left] * _PRIME ^ more)
        at += 8
        left = left[length[left] > at]
    for i in left:
        hashes[i] = xxhash.xxh3_64_intdigest(part[begin[i]:begin[i] + length[i]])
    return hashes


def hash_words(texts: pa.Array, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every text, in order, and n + 1 offsets of the texts' words."""
    data, offsets = text_bytes(texts)
    table = table or byte_table()
    found, starts = [], []
    for low, high in _blocks(data, offsets):
        part = data[low:high].tobytes().translate(table)
        inside = np.zeros(len(part) + 2, bool)
        inside[1:-1] = np.frombuffer(part, np.uint8) != 0x20
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        first, last = np.searchsorted(offsets, [low + 1, high])
        edges = offsets[first:last] - low
        edges = edges[inside[edges] & inside[edges + 1]]
        begins[edges] = ends[edges] = True
        begin = np.flatnonzero(begins)
        found.append(_hash_block(part, begin, np.flatnonzero(ends) - begin))
        starts.append(begin + low)
    if not found:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(starts), offsets)


def shingles(words: np.ndarray, offsets: np.ndarray, width: int,
             whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words inside one text, and n + 1 offsets of the texts' runs.

    With ``whole_if_shorter``, a text of fewer words gives one run of all its words.
    """
    counts = np.diff(offsets)
    runs = np.maximum(counts - width + 1, 0)
    mixed = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        mixed = mixed * _PRIME + words[i:i + len(mixed)]
    mixed = mix(mixed)
    crossing = np.zeros(len(mixed) + 1, np.int64)
    valid_from, valid_to = offsets[:-1][runs > 0], (offsets[:-1] + runs)[runs > 0]
    np.add.at(crossing, valid_from, 1)
    np.add.at(crossing, valid_to, -1)
    out = mixed[np.cumsum(crossing[:-1]) > 0]
    ends = np.concatenate([[0], np.cumsum(runs)])
    short = np.flatnonzero((counts < width) & (counts > 0)) if whole_if_shorter else np.empty(0, np.int64)
    if len(short):
        whole = np.array([xxhash.xxh3_64_intdigest(words[offsets[i]:offsets[i + 1]].tobytes()) for i in short],
                         np.uint64)
        out = np.insert(out, ends[short], whole)
        ends = np.concatenate([[0], np.cumsum(runs + np.isin(np.arange(len(counts)), short))])
    return out, ends
