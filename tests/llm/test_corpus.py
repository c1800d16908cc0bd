"""Operators that compare or arrange documents, against brute force."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import CLASHING, SCHEMA, odd_documents, prose
from tidewater.llm import near_duplicates as nd
from tidewater.llm.components import connected_components
from tidewater.llm.decontamination import Searcher, _read_benchmark, drop_leaks, find_leaks
from tidewater.llm.ring_shards import shard_by_ring
from tidewater.llm.temperature_mix import count_words, mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + \
            [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    expected = roots({n for e in edges if e[0] != e[1] for n in e}, edges)
    table = spark.createDataFrame(edges + edges[:5], "src long, dst long")
    assert dict(connected_components(table).collect()) == expected
    assert connected_components(table.limit(0)).count() == 0


def edited(text, seed, changes):
    words, rng = text.split(" "), random.Random(seed)
    for i in range(changes):
        words[rng.randrange(len(words))] = f"w{seed}x{i}"
    return " ".join(words)


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120)
    # One group of near copies, edited so that only some pairs are links, and several small groups.
    rows = [(1000 + i, edited(base, i, i % 8), None, None) for i in range(70)]
    rows += [(2000 + 10 * g + i, edited(prose(50 + g, 60 + g), i, i), None, None) for g in range(12) for i in range(4)]
    rows += [(i, t, a, b) for i, t, a, b in odd_documents() if i and i != 5] + [(3000, "A b c", None, None), (3001, "a B c", None, None)]
    sets = {}
    for i, text, *_ in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[i] = {tuple(words[j:j + 4]) for j in range(max(len(words) - 3, 1))} if words else set()
    edges = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = roots(sets, edges)
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("mine") for c in CLASHING})
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, width=4).collect()}
    assert got == {i: (len(sets[i]), expected[i], expected[i] == i) for i in sets}


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame(odd_documents() + [(90, prose(2, 30), "en", "z")], SCHEMA)
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sum(r.text == prose(2, 30) for r in kept.collect()) == 1
    assert nd.keep_one_of_each(docs.limit(0)).count() == 0


def test_leaks(spark):
    items = [(i, prose(300 + i, 15 + 3 * i)) for i in range(12)] + [(90, None), (91, "")]
    rows = [(i, prose(i, 80) + " " + items[i][1] + " " + prose(i + 40, 70), None, None) for i in range(12)]
    changed = items[9][1].split(" ")
    changed[5], changed[11] = "altered", "words"
    rows += [(50, prose(60, 50) + " " + " ".join(changed) + " " + prose(61, 30), None, None)]
    rows += [(100 + i, prose(500 + i, 150), None, None) for i in range(40)] + [r for r in odd_documents() if r[0] != 7]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("mine") for c in CLASHING})
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(12)} | {(50, 9)}
    clean = drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 13
    assert find_leaks(docs, benchmark.limit(0)).count() == find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_of_many_short_items(spark):
    items = [(i, prose(1000 + i, 8 + i % 20)) for i in range(1000)]
    docs = [(i, f"{prose(5000 + i, 40 + i % 16)} {text} {prose(7000 + i, 40)}") for i, text in items]
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i, _ in items} <= {(r.doc_id, r.item_id) for r in found.collect()}


def test_short_leaks_inside_other_text_of_a_large_corpus():
    items = [(i, prose(1000 + i, 6 + i % 12)) for i in range(60)]
    read = _read_benchmark(items)
    # Benchmark words as common as in every fifth step, and words outside the benchmark all around.
    searcher = Searcher(read, np.full(len(read.words), np.log(1 + 5.0)), np.eye(len(read.words)))
    texts = pa.array([f"{' '.join(f'x{i}y{k}' for k in range(25))} {text} {' '.join(f'z{i}y{k}' for k in range(40))}"
                      for i, text in items])
    assert {(i, i) for i, _ in items} <= {f[:2] for f in searcher.find(texts)}


@pytest.mark.parametrize("rows", [[(i, "x") for i in range(997)], [(7, "same")] * 500 + [(None, None)] * 30, [(1, "a")], []])
def test_ring_shards_are_even_and_gapless(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("slot", F.lit("mine"))
    placed = shard_by_ring(docs, shards=8).collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    slots = defaultdict(list)
    for r in placed:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1 and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_documents_move_when_a_shard_is_added(spark):
    docs = spark.range(4000).withColumnRenamed("id", "doc_id")
    before, after = (dict(shard_by_ring(docs, n).select("doc_id", "shard").collect()) for n in (8, 9))
    assert sum(before[i] != after[i] for i in before) < 0.6 * len(before)


def test_source_mix(spark):
    rows = [(i, prose(i, 20 + i % 30), None, "big" if i % 10 else f"small{i % 40}") for i in range(3000)]
    docs = spark.createDataFrame(rows + odd_documents()[:3], SCHEMA).withColumns({c: F.lit("mine") for c in CLASHING})
    words = docs.withColumn("tokens", count_words(F.col("text")))
    assert all(r.tokens == len(WORD.findall(r.text or "")) for r in words.select("text", "tokens").collect())
    mixed = mix_sources(docs, evenness=1.0, max_passes=3.0).collect()
    uses = Counter((r.doc_id, r.text) for r in mixed)
    assert set(uses) == {(r.doc_id, r.text) for r in docs.collect()} and max(uses.values()) <= 4
    assert all(0 <= r.mix_order <= 1 for r in mixed)
    small = [r for r in mixed if r.source == "small0"]
    assert 2.7 < len(small) / sum(r[3] == "small0" for r in rows) < 3.3
    assert mix_sources(docs.limit(0)).count() == 0
