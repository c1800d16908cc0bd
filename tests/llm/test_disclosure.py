"""Words that disclose personal data, against plain counting. Addresses and numbers are made up for the tests."""

import math
import re
import time
from collections import Counter

from tests.llm.rows import SCHEMA, prose
from tidewater.llm.disclosure import ASSUMED, GENERALISE, REMOVE, personal_data

ENTITY = re.compile(r"\S+@\S+\.example|\+[0-9]{10}")
LETTERS = re.compile(r"[^\W\d_]+")


def expected_terms(rows):
    known, held, both = Counter(), [], Counter()
    for _, text, *_ in rows:
        words = {w.lower() for w in LETTERS.findall(text or "")}
        held.append({m[0] for m in ENTITY.finditer(text or "")})
        known.update(words)
        both.update((e, w) for e in held[-1] for w in words - {
            w.lower() for w in LETTERS.findall(text) if all(
                any(m.start() <= p.start() < m.end() for m in ENTITY.finditer(text))
                for p in LETTERS.finditer(text) if p[0] == w)})
    out = []
    for (_, text, *_), entities in zip(rows, held, strict=True):
        terms, taken = [], [m.span() for m in ENTITY.finditer(text or "")]
        for m in LETTERS.finditer(text or ""):
            word = m[0].lower()
            if entities and not any(a <= m.start() < b for a, b in taken):
                bits = min(-math.log2(max(both[e, word], 1e-9) / (known[word] + ASSUMED)) for e in entities)
                if bits <= GENERALISE:
                    terms.append(f"{'remove' if bits <= REMOVE else 'general'}:{m.start()}:{m.end()}")
        out.append(terms)
    return out


def test_disclosing_words_match_plain_counts(spark):
    rows = [(i, prose(i, 30), None, None) for i in range(60)]
    rows += [(100 + i, f"Zebulonia {prose(i, 12)} {prose(i % 3, 9)} zeb@mail.example {prose(i + 50, 12)} Zur", None, None)
             for i in range(6)]
    rows += [(200 + i, f"{prose(80 + i, 20)} +4917{i // 2}123456 by only{'abcdef'[i]} one@mail.example far", None, None) for i in range(6)]
    rows += [rows[-1], (300, None, None, None), (301, "", None, None), (None, "solo me@mail.example", None, None)]
    got = personal_data(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "spans").collect()
    expected = [(i, terms) for (i, *_), terms in zip(rows, expected_terms(rows), strict=True)]
    assert sum(len(terms) for _, terms in expected) > 20
    assert sorted(repr((r.doc_id, [s for s in r.spans.split(",") if s[:1] in ("g", "r")])) for r in got) == sorted(map(repr, expected))


def test_many_addresses_in_one_text(spark):
    text = " ".join(f"user{i}@host{i % 7}.example" for i in range(100_000))
    docs = spark.createDataFrame([(1, text), (2, "a few words")], "doc_id long, text string")
    start = time.monotonic()
    assert {r.doc_id: r.n_email for r in personal_data(docs).select("doc_id", "n_email").collect()} == {1: 100_000, 2: 0}
    assert time.monotonic() - start < 60


def test_no_documents(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0
