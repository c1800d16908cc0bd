"""Rearrange documents for fill-in-the-middle training with piece tables.

A document is never copied while it is rearranged. It starts as one piece: a range of an
immutable text buffer. Cutting splits a piece into two, sentinels are pieces of a second
buffer, and an arrangement is an order of pieces. The output is read off the pieces, and
its digest is fed from them piece by piece. The way back finds the sentinels in an output,
cuts it there and undoes the order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import by_size

SENTINELS = ("<P>", "<S>", "<M>")
# Which parts follow each other in an output: 0 the prefix, 1 the suffix, 2 the middle, each behind its sentinel.
ORDERS = {"psm": (0, 1, 2), "spm": (1, 0, 2)}
# Parts in the order of the document.
NATURAL = (0, 2, 1)
CHUNK = 1 << 20


class Piece(NamedTuple):
    """Code points ``start`` to ``stop`` (exclusive) of an immutable buffer."""
    buffer: str
    start: int
    stop: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        """The first ``at`` code points, and the rest."""
        return self._replace(stop=self.start + at), self._replace(start=self.start + at)


def whole(text: str) -> Piece:
    return Piece(text, 0, len(text))


def arranged(text: str, first: int, second: int, form: str) -> list[Piece]:
    """The pieces of ``text``, cut after ``first`` and ``second`` code points and put in the order of ``form``."""
    if form not in ORDERS:
        return [whole(text)]
    head, suffix = whole(text).cut(second)
    prefix, middle = head.cut(first)
    parts = (prefix, suffix, middle)
    return [piece for part in ORDERS[form] for piece in (whole(SENTINELS[part]), parts[part])]


def restored(output: str, form: str) -> list[Piece]:
    """The pieces of an output of ``form`` in the order of the document it was made from."""
    rest = whole(output)
    if form not in ORDERS:
        return [rest]
    parts = {}
    for part, following in zip(ORDERS[form], (*ORDERS[form][1:], None), strict=True):
        rest = rest.cut(len(SENTINELS[part]))[1]
        end = len(output) if following is None else output.index(SENTINELS[following], rest.start)
        parts[part], rest = rest.cut(end - rest.start)
    return [parts[part] for part in NATURAL]


def rendered(pieces: list[Piece]) -> str:
    return "".join(p.buffer[p.start:p.stop] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the UTF-8 text that the pieces spell, without putting it together."""
    state = hashlib.sha256()
    for buffer, start, stop in pieces:
        for at in range(start, stop, CHUNK):
            state.update(buffer[at:min(at + CHUNK, stop)].encode())
    return state.hexdigest()


def draws(doc_id: object, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the id and the seed only."""
    code = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(code[i:i + 8], 16) for i in range(0, 32, 8)]


def infill(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Every document of ``docs (doc_id, text)`` rearranged so that a model learns to fill in its middle.

    Two cuts, drawn from the id, divide the whole text by code points. ``form`` is ``psm``
    (prefix, suffix, middle), ``spm`` for ``suffix_first_percent`` of the documents, or
    ``plain``: the text as it is, for ``plain_percent`` of them, for empty texts and for
    texts that already hold a sentinel. Returns ``doc_id, n`` (code points), ``form,
    prefix_chars, middle_chars`` (null if plain), ``output`` and ``output_sha256``.

    A null text counts as empty, a null id draws like an empty one, and repeated rows are
    cut alike. A long text needs memory for itself and its output. Other columns are
    ignored; no rows give no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, "text"):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = text or ""
                cut_a, cut_b, keep, order = draws(doc_id, seed)
                first, second = sorted((cut_a % (len(text) + 1), cut_b % (len(text) + 1)))
                form = "spm" if order % 100 < suffix_first_percent else "psm"
                if not text or keep % 100 >= 100 - plain_percent or any(s in text for s in SENTINELS):
                    form = "plain"
                pieces = arranged(text, first, second, form)
                sizes = (None, None) if form == "plain" else (first, second - first)
                rows.append((len(text), form, *sizes, rendered(pieces), digest(pieces)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(column, kind) for column, kind in zip(
                    zip(*rows, strict=True), [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()],
                    strict=True))],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256"])

    id_type = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {id_type}, n long, form string, prefix_chars long, middle_chars long, output string, "
             "output_sha256 string")


def restore(infilled: DataFrame) -> DataFrame:
    """``infilled`` (with ``output`` and ``form``) with the original ``text`` in place of ``output``.

    A null output gives a null text; all other columns and rows stay.
    """
    @F.pandas_udf("string")
    def text(output, form):
        return output.combine(form, lambda o, f: None if o is None else rendered(restored(o, f)))

    return infilled.withColumn("text", text("output", "form")).drop("output")
