import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import words as w

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@settings(max_examples=80, deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\x1c😀", max_size=40), max_size=8), st.integers(1, 5))
def test_hashes_agree_with_words(texts, width):
    hashes, ends = w.hash_words(pa.array(texts, pa.string()))
    runs, run_ends = w.shingles(hashes, ends, width, whole_if_shorter=True)
    seen = {}
    for i, text in enumerate(texts):
        own = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(text or "")]
        assert ends[i + 1] - ends[i] == len(own)
        whole = [tuple(own[j:j + width]) for j in range(max(len(own) - width + 1, 1))] if own else []
        assert run_ends[i + 1] - run_ends[i] == len(whole)
        for key, value in [*zip(own, hashes[ends[i]:], strict=False), *zip(whole, runs[run_ends[i]:], strict=False)]:
            assert seen.setdefault(key, value) == value
    assert len(set(map(int, seen.values()))) >= len(seen) - sum(isinstance(k, tuple) and len(k) == 1 for k in seen)


def test_blocks_cut_no_word(monkeypatch):
    texts = pa.array(["ab " * 50_000 + "x" * 9000, "x" * 9000 + " ab", None, "ab"])
    expected = w.hash_words(texts)
    monkeypatch.setattr(w, "BLOCK_BYTES", 1000)
    assert all(np.array_equal(a, b) for a, b in zip(w.hash_words(texts), expected, strict=True))
