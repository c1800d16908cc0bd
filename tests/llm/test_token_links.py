"""Tokenizer alignment against plain loops over tokens, and the tokenizers against their own libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import CLASHING, SCHEMA, odd_documents, prose
from tidewater.llm import token_links as tl
from tidewater.llm.vocabularies import byte_level, pieces


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return (Path(folder) / "byte_bpe_50k.json").read_bytes(), (Path(folder) / "piece_bpe_32k.model").read_bytes()


# Made-up texts with special token strings, odd spaces, joined letters and bytes outside the vocabularies.
ODD = ["<|endoftext|> a</s><unk>", "a  b\t\tc\n\n d ", " x", "▁x", "ﬁne Ａ１", "\x00\x01", "  \x85x　", "日本語のテキスト",
       "x" * 3000, "ab" * 1000 + " " * 50, "I'll don't we'RE", "é\U0001f468‍\U0001f469", "\x1c \x1f", "१२३ ٣"]


def texts():
    rng = random.Random(5)
    signs = "ab 1'\n\t.é́日\U0001f600 ​<>|ﬁ▁\x85"
    return ODD + ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(400)]


def test_byte_level_ids_equal_the_file_s_own_library(files):
    import tokenizers
    own = tokenizers.Tokenizer.from_str(files[0].decode())
    own.encode_special_tokens = True
    expected = [e.ids for e in own.encode_batch([" " + t for t in texts()], add_special_tokens=False)]
    encoder = byte_level(files[0])
    assert [encoder.encode(t) for t in texts()] == expected
    assert all(b"".join(encoder.tokens[i] for i in ids) == (" " + t).encode()
               for ids, t in zip(expected, texts(), strict=True))


def ends(tokens):
    return np.cumsum([len(t) for t in tokens]).tolist()


def brute_force(rows, files):
    a, b = byte_level(files[0]), pieces(files[1])
    groups_of, held = [], defaultdict(set)
    for number, (_, text, *_) in enumerate(rows):
        groups = []
        ids = (a.encode(text), b.encode(text)) if text else ([], [])
        spelled = [b"".join(e.tokens[i] for i in side) for e, side in zip((a, b), ids, strict=True)]
        if text and spelled == [(" " + text).encode()] * 2:
            ends_a, ends_b = ends([a.tokens[i] for i in ids[0]]), ends([b.tokens[i] for i in ids[1]])
            low = 0
            for edge in sorted(set(ends_a) & set(ends_b)):
                groups.append(([i for i, e in zip(ids[0], ends_a) if low < e <= edge],
                               [i for i, e in zip(ids[1], ends_b) if low < e <= edge]))
                low = edge
        groups_of.append(groups)
        for left, right in groups:
            for pair in ((x, y) for x in left for y in right):
                held[pair].add(number)
    most = Counter()
    for (x, _), docs in held.items():
        most[x] = max(most[x], len(docs))
    out = []
    for (doc_id, *_), groups in zip(rows, groups_of, strict=True):
        links = [(x, y) for left, right in groups for x in left for y in right]
        code = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        out.append((doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                    hashlib.sha256(code.encode()).hexdigest() if code else "",
                    sum(len(held[p]) == most[p[0]] for p in links), sum(len(held[p]) for p in links)))
    return out


@pytest.mark.parametrize("block_bytes, links_at_once", [(1 << 23, 1 << 22), (2000, 50)])
def test_links_match_plain_loops(spark, files, monkeypatch, block_bytes, links_at_once):
    monkeypatch.setattr(tl, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(tl, "LINKS_AT_ONCE", links_at_once)
    rows = [(i, t if len(t or "") < 30_000 else t[:3000], x, y) for i, t, x, y in odd_documents()]
    rows += [(100 + i, t, None, None) for i, t in enumerate(texts()[:60])] + [(300 + i, prose(i % 20, 40), None, None) for i in range(60)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("mine") for c in [*CLASHING, "plane", "bit", "docs"]})
    documents, postings = tl.link_tokens(docs, partial(byte_level, files[0]), partial(pieces, files[1]))
    got = tl.score_documents(documents, postings, tl.pair_counts(postings)).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_force(rows, files)))


def test_no_documents(spark, files):
    documents, postings = tl.link_tokens(spark.createDataFrame([], SCHEMA), partial(byte_level, files[0]), partial(pieces, files[1]))
    assert tl.score_documents(documents, postings, tl.pair_counts(postings)).count() == 0


@pytest.mark.parametrize("width", [1, 7, 64, 1000, 40_000])
def test_bitmaps_round_trip(width):
    rng = np.random.default_rng(width)
    sets = [np.sort(rng.choice(width, rng.integers(1, width + 1), replace=False)) for _ in range(10)] + [np.array([width - 1])]
    packed = tl.pack(np.repeat(np.arange(11), [len(s) for s in sets]), np.concatenate(sets), 11, width)
    assert max(len(b.as_py()) for b in packed) <= (width + 7) // 8
    row, bit = tl.unpack(packed.slice(2), width)
    assert {(r, b) for r, b in zip(row.tolist(), bit.tolist())} == {(r, b) for r, s in enumerate(sets[2:]) for b in s.tolist()}
