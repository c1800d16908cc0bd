"""The corpus pipeline: every stage against its operator, and the order of the mix in the shards."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import prose
from tidewater.llm.compression_rules import compression_quality
from tidewater.llm.decontamination import find_leaks
from tidewater.llm.near_duplicates import near_duplicates
from tidewater.llm.ring_shards import shard_by_ring, slots_in_order
from tidewater.llm.storing import stored
from tidewater.llm.temperature_mix import mix_sources


def test_stages_apply_their_operators(spark, scratch):
    items = [(i, prose(900 + i, 20)) for i in range(3)]
    rows = [(i, prose(i, 60 + i % 40), "en", f"s{i % 7 % 3}", 0) for i in range(200)]
    rows += [(300 + i, prose(i, 60 + i % 40), "en", "s1", 0) for i in range(0, 40, 2)]
    rows += [(400 + i, f"{prose(600 + i, 50)} {items[i][1]} {prose(700 + i, 50)}", "en", "s2", 0) for i in range(3)]
    rows += [(500, "too short", "en", "s0", 0), (501, None, None, None, None), (None, prose(999, 80), "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES:
        seen.append(docs)
        docs = stored(stage(spark, docs, scratch), "test")
    raw, good, single, clean, mixed = (s.select("doc_id", "text") for s in seen)

    def rows_of(df):
        return sorted(map(repr, df.select("doc_id", "text").collect()))

    assert rows_of(good) == rows_of(compression_quality(raw).where("kept"))
    assert 100 < single.count() == near_duplicates(good).select("component_id").distinct().count() < good.count()
    assert set(rows_of(clean)) == set(rows_of(single.join(find_leaks(single, spark.read.parquet(
        f"{scratch}/benchmark.parquet")), "doc_id", "left_anti")))
    assert rows_of(mixed) == rows_of(mix_sources(seen[3]))
    assert docs.columns == [*raw.columns, "lang", "source", "n_chars", "shard", "slot"]

    # Each shard holds its documents in the order in which the mix has them.
    place = {}
    for r in mix_sources(seen[3]).collect():
        place.setdefault(r.doc_id, []).append(r.mix_order)
    shards = {}
    for r in docs.orderBy("shard", "slot").collect():
        shards.setdefault(r.shard, []).append((r.slot, place[r.doc_id]))
    for held in shards.values():
        assert [slot for slot, _ in held] == list(range(len(held)))
        last = -1.0
        for _, orders in held:
            last = min(o for o in orders if o >= last)
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()


def test_slots_in_order(spark):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("turn"))
    before = shard_by_ring(docs, 7)
    after = slots_in_order(before, "turn").join(docs, "doc_id")
    assert dict(before.select("doc_id", "shard").collect()) == dict(after.select("doc_id", "shard").collect())
    for shard in range(7):
        rows = after.where(F.col("shard") == shard).orderBy("turn").collect()
        assert [r.slot for r in rows] == list(range(len(rows)))
    assert slots_in_order(shard_by_ring(docs.limit(0), 7), "turn").count() == 0
