"""Infilling: exact round trips, and the cuts and orders recomputed by slicing."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import CLASHING, SCHEMA, odd_documents, prose
from tidewater.llm.infilling import arranged, digest, infill, rendered, restore, restored


@given(st.text("ab<>PSM é\U0001f600", max_size=40), st.integers(0, 40), st.integers(0, 40),
       st.sampled_from(["psm", "spm", "plain"]))
def test_every_arrangement_is_undone(text, a, b, form):
    if any(s in text for s in ("<P>", "<S>", "<M>")):
        form = "plain"
    pieces = arranged(text, *sorted((min(a, len(text)), min(b, len(text)))), form)
    output = rendered(pieces)
    assert digest(pieces) == hashlib.sha256(output.encode()).hexdigest()
    assert rendered(restored(output, form)) == text


def sliced(doc_id, text):
    """The same law by plain slices."""
    text = text or ""
    code = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(code[i:i + 8], 16) for i in range(0, 32, 8)]
    i, j = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", i, j - i, f"<S>{text[j:]}<P>{text[:i]}<M>{text[i:j]}"
    return len(text), "psm", i, j - i, f"<P>{text[:i]}<S>{text[j:]}<M>{text[i:j]}"


def test_infilled_documents(spark):
    # Made-up rows; one holds a sentinel.
    rows = odd_documents() + [(i, prose(i, 1 + i % 30), None, None) for i in range(100, 400)] + [(20, "a<M>b", "en", "a")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("mine") for c in [*CLASHING, "output", "form"]})
    done = infill(docs)
    got = [(r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in done.collect()]
    assert sorted(map(repr, got)) == sorted(repr((i, *sliced(i, text))) for i, text, *_ in rows)
    assert {r[2] for r in got} == {"psm", "spm", "plain"}
    back = restore(done)
    assert sorted(map(repr, back.select("doc_id", "text").collect())) == sorted(
        map(repr, docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).collect()))
    assert restore(infill(docs.limit(0))).count() == 0


@pytest.mark.parametrize("percent, form", [(100, "plain"), (0, "psm")])
def test_shares_of_the_forms(spark, percent, form):
    docs = spark.createDataFrame([(str(i), "some text") for i in range(50)], "doc_id string, text string")
    assert {r.form for r in infill(docs, plain_percent=percent, suffix_first_percent=0).collect()} == {form}
