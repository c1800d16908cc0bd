"""Tokenizing, word counts, inverted indexes and the marker text format."""

from __future__ import annotations

import re

from tidewater.functions.marker import mark_words, marker_gaps
from tidewater.functions.text import text_tokens
from tidewater.plans import text


def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def java_tokens(line: str) -> list[str]:
    """String.split(" ") of Java: trailing empty tokens dropped; an empty line gives ['']."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def brute_tokens(t):
    if t is None or t == "":
        return []
    lines = re.split(r"\r\n|\n|\r", t)
    if lines and lines[-1] == "":
        lines = lines[:-1]
    return [tok for ln in lines for tok in java_tokens(ln)]


ODD_TEXTS = [
    (0, "it is what it is"),
    (1, "what is it"),
    (2, "it is a banana"),
    (3, "a  b  \n\n   \r\nend\r"),
    (4, None),
    (5, ""),
    (6, " lead\ttab  Ünï  x\n"),
    (7, "\n"),
]


def test_tokens_match_java_split_rules(spark):
    rows = spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string")
    got = {r.doc_id: r.t for r in rows.select("doc_id", text_tokens("text").alias("t")).collect()}
    for doc_id, t in ODD_TEXTS:
        assert got[doc_id] == brute_tokens(t), (doc_id, t)


def test_edge_lines(spark):
    df = docs(spark, [(1, "a  b  \n\n   ")])
    counts = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert counts == {"a": 1, "": 2, "b": 1}


def test_index_example(spark):
    df = docs(spark, ODD_TEXTS[:3])
    wc = {r.word: r["count"] for r in text.word_count(df).collect()}
    assert wc == {"a": 1, "banana": 1, "is": 4, "it": 4, "what": 2}
    tf = {r.word: [(p.doc_id, p.tf) for p in r.postings] for r in text.inverted_index_tf(df).collect()}
    assert tf["is"] == [(0, 2), (1, 1), (2, 1)]
    assert tf["what"] == [(0, 1), (1, 1)]
    idx = {r.word: list(r.docs) for r in text.inverted_index(df).collect()}
    assert idx["it"] == [0, 1, 2] and idx["banana"] == [2]


def test_postings_sum_to_word_count(spark):
    df = docs(spark, ODD_TEXTS + [(8, "it it it\nis")])
    wc = {r.word: r["count"] for r in text.word_count(df).collect()}
    tf = {r.word: sum(p.tf for p in r.postings) for r in text.inverted_index_tf(df).collect()}
    assert wc == tf
    brute = {}
    for _, t in ODD_TEXTS + [(8, "it it it\nis")]:
        for tok in brute_tokens(t):
            brute[tok] = brute.get(tok, 0) + 1
    assert wc == brute


def test_ranked_is_gap_free(spark):
    df = docs(spark, ODD_TEXTS + [(9, "z y y x x x")])
    rows = text.word_count_ranked(df).collect()
    ordered = sorted(rows, key=lambda r: (-r["count"], r.word.encode("utf-32-be")))
    assert [r["rank"] for r in ordered] == list(range(1, len(rows) + 1))


def test_term_frequencies(spark):
    df = docs(spark, ODD_TEXTS[:2] + [(4, None)])
    got = {r.doc_id: dict(r.terms) for r in text.document_term_frequencies(df).collect()}
    assert got == {0: {"it": 2, "is": 2, "what": 1}, 1: {"what": 1, "is": 1, "it": 1}}


def test_term_frequencies_use_more_tasks_for_more_text(spark, monkeypatch):
    monkeypatch.setattr(text, "TEXT_BYTES", 100)
    counted = text.document_term_frequencies(docs(spark, [(n, "it is " * 10) for n in range(50)]))
    assert counted.rdd.getNumPartitions() == 30
    assert all(r.terms == {"it": 10, "is": 10} for r in counted.collect())


def test_the_index_uses_more_tasks_for_more_text(spark, monkeypatch):
    monkeypatch.setattr(text, "TEXT_BYTES", 100)
    texts = [(n, "it is " * 10) for n in range(49)] + [(7, "it"), (None, "is"), (50, None)]
    index = text.inverted_index_tf(docs(spark, texts))
    assert index.rdd.getNumPartitions() == 30
    found = {r.word: [(p.doc_id, p.tf) for p in r.postings] for r in index.collect()}
    every = {n: 10 for n in range(49)}
    assert found == {"it": sorted((every | {7: 11}).items()), "is": [(None, 1), *every.items()]}
    plan = index._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.findall(r"Exchange hashpartitioning\((\w+)#\w+, 30\)", plan) == ["word", "doc_id"], plan


def test_marker_positions():
    import numpy as np
    gaps = marker_gaps(600, np.random.default_rng(1))
    assert len(gaps) >= 2
    pos, r = gaps[0]
    assert pos == r + 1 and 2 <= r <= 255
    for (p0, _), (p1, r1) in zip(gaps, gaps[1:]):
        assert p1 - p0 == r1
    assert all(p < 600 for p, _ in gaps)


def test_marker_line_format():
    words = [f"w{i}" for i in range(40)]
    out = mark_words(words, 3)
    assert out.endswith(" ") and mark_words([], 3) == ""
    assert re.sub("ge{2,}k", "", out).split() == words
    assert mark_words(words, 3) == out


def test_marker_round_trip(spark, scratch):
    # made-up text for the test; "geeks" loses its marker-like run, "gek" survives
    rows = [(1, " ".join(f"word{i}" for i in range(600))), (2, "geeks gek a\n\nb  c"), (3, None)]
    df = docs(spark, rows)
    text.write_marker_text(df, scratch, seed=11)
    marked = {(r.doc_id, r.line_no): r.text for r in text.read_marker_text(spark, scratch, True).collect()}
    assert len(re.findall("ge{2,}k", marked[(1, 0)])) >= 2
    back = {(r.doc_id, r.line_no): r.text for r in text.read_marker_text(spark, scratch).collect()}
    assert back[(2, 0)].split() == ["s", "gek", "a"]
    assert back[(2, 1)] == ""
    assert back[(1, 0)].split() == rows[0][1].split()
    again = text.marker_lines(df, seed=11).collect()
    assert {(r.doc_id, r.line_no): r.text for r in again} == marked
