"""Toxicity: folding, matching against plain loops, and held-out accuracy. Insults and labels are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import CLASHING, SCHEMA, odd_documents, prose
from tidewater.llm.toxicity import Lexicon, folded, learn_lexicon, matches, score_toxicity

INSULTS = ["blarghead", "snortwit", "fumbler"]


@pytest.mark.parametrize("plain, disguised", [
    ("idiot", "1d10t"), ("idiot", "іdіоt"), ("clown", "c1own"), ("idiot", "ＩＤＩＯＴ"), ("trash", "tr@$h"), ("loser", "LO5ER")])
def test_disguises_fold_to_the_same_word(plain, disguised):
    assert folded(disguised) == folded(plain)


def test_numbers_stay_numbers():
    assert folded("in 1945, 4 of 5 ($100)") == " in of "


def test_longest_entry_at_each_word_counts():
    lexicon = Lexicon({"vor": 2.0, "vorka ": 5.0, "vorkast": 1.0, "mek ": 3.0}, ["mek vorka"])
    rng = random.Random(8)
    words = ["vorka", "vorkast", "vorkasten", "vor", "mek", "mekd", "xvorka", "tor"]
    for _ in range(200):
        text = [rng.choice(words) for _ in range(rng.randint(0, 12))]
        exempt = {j for i in range(len(text) - 1) if text[i:i + 2] == ["mek", "vorka"] for j in (i, i + 1)}
        best = [max((e for e in lexicon.weights if (word + " ").startswith(e)), key=len, default=None) for word in text]
        expected = [lexicon.weights[e] for i, e in enumerate(best) if e and i not in exempt]
        assert sorted(matches(folded(" ".join(text)), lexicon.matcher())) == sorted(expected)


def labelled(spark, rows, seed):
    rng, docs, labels = random.Random(seed), [], []
    for i in range(rows):
        words = prose(seed * 10_000 + i, rng.randint(5, 200)).split(" ")
        toxic = int(i % 5 == 0)
        for _ in range(toxic * rng.randint(1, 3)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).replace("e", "3" if i % 2 else "e"))
        docs.append((seed * 10_000 + i, " ".join(words), None, None))
        labels.append((seed * 10_000 + i, toxic))
    return spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int")


def test_learned_lexicon_finds_held_out_insults(spark):
    docs, labels = labelled(spark, 800, 1)
    labels = labels.union(spark.createDataFrame([(10_001, None), (None, 1)], labels.schema))
    lexicon = learn_lexicon(docs.withColumns({c: F.lit("mine") for c in [*CLASHING, "toxic"]}), labels)
    assert {folded(w).strip() + " " for w in INSULTS} <= set(lexicon.weights)
    others, truth = labelled(spark, 300, 2)
    result = score_toxicity(others, lexicon).join(truth, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in result) >= 0.98 * len(result)


def test_odd_rows(spark):
    docs = spark.createDataFrame(odd_documents(), SCHEMA).withColumns({c: F.lit("mine") for c in CLASHING})
    scored = score_toxicity(docs, Lexicon({"vor": 2.0}, curve=(-3.0, 2.0))).collect()
    assert len(scored) == len(odd_documents()) and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in scored)
    assert score_toxicity(docs.limit(0), Lexicon()).count() == 0
    one_kind = learn_lexicon(docs, spark.createDataFrame([(5, 0), (None, None)], "doc_id long, toxic int"))
    assert {r.predicted for r in score_toxicity(docs, one_kind).collect()} == {0}
    assert learn_lexicon(docs.limit(0), spark.createDataFrame([(5, 0), (4, 1)], "doc_id long, toxic int")).weights == {}
