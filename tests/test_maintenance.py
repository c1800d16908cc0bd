"""Inventory, compaction, rebalanced inserts and copies on folders the tests build."""

from __future__ import annotations

import os
import uuid

import pytest

from tidewater.operators import maintenance


def data_files(path):
    return [f for f in os.listdir(path) if f.endswith(".parquet")]


def many_files(spark, path, n=12, rows=500):
    spark.range(rows).selectExpr("id", "id % 7 AS k", "cast(id AS string) AS s").repartition(n).write.parquet(path)


def test_compact_into_files(spark, scratch):
    many_files(spark, scratch)
    before = sorted(tuple(r) for r in spark.read.parquet(scratch).collect())
    replaced = maintenance.compact_into_files(spark, scratch, 3)
    assert len(data_files(scratch)) == 3
    assert sorted(tuple(r) for r in spark.read.parquet(scratch).collect()) == before
    assert not [p for p in os.listdir(os.path.dirname(scratch)) if ".staging-" in p]
    assert len(data_files(replaced)) == 12


def test_files_are_shared_out_without_a_shuffle(spark, scratch):
    many_files(spark, f"{scratch}/many")
    many_files(spark, f"{scratch}/one", n=1)
    for name, shuffled in (("many", False), ("one", True)):
        shares, n_rows = maintenance.dealt(spark.read.parquet(f"{scratch}/{name}"), 3)
        assert (shares.rdd.getNumPartitions(), n_rows) == (3, 500)
        assert ("Exchange" in shares._jdf.queryExecution().executedPlan().toString()) == shuffled


def test_compact_to_size_at_least_one_file(spark, scratch):
    many_files(spark, scratch)
    assert maintenance.compact_to_size(spark, scratch, 128 * 1024 * 1024) == 1
    assert len(data_files(scratch)) == 1
    assert spark.read.parquet(scratch).count() == 500


def test_compaction_keeps_partitions(spark, scratch):
    scratch = f"{scratch}/id=5/t"
    (spark.range(600).selectExpr("id", "concat('0', id % 3) AS k", "if(id % 2 = 0, 'a b', null) AS part")
     .repartition(10).write.partitionBy("k", "part").parquet(scratch))
    before = sorted(map(str, spark.read.parquet(scratch).collect()))
    folders = {root[len(scratch):] for root, _, _ in os.walk(scratch)}
    maintenance.compact_into_files(spark, scratch, 2)
    assert {root[len(scratch):] for root, _, _ in os.walk(scratch)} == folders
    assert sum(len(data_files(root)) for root, _, _ in os.walk(scratch)) <= 6 + 2
    assert sorted(map(str, spark.read.parquet(scratch).collect())) == before


def test_paths_without_a_scheme_follow_the_default_file_system(spark):
    conf = spark._jsc.hadoopConfiguration()
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "hdfs://namenode:8020")
    try:
        assert maintenance.located(spark, "/data/t") == "hdfs://namenode:8020/data/t"
        assert maintenance.located(spark, "file:/data/t") == "file:/data/t"
    finally:
        conf.set("fs.defaultFS", before)
    assert maintenance.filesystem(maintenance.located(spark, "/data/a b"))[1] == "/data/a b"


def test_copy_single_file(spark, scratch):
    tree(f"{scratch}/src")
    report = maintenance.copy_dataset(spark, f"{scratch}/src/a/b/data.bin", f"{scratch}/dst").collect()
    assert [tuple(r) for r in report] == [("data.bin", 70_000, "copied")]
    with open(f"{scratch}/src/a/b/data.bin", "rb") as a, open(f"{scratch}/dst/data.bin", "rb") as b:
        assert a.read() == b.read()


def test_compact_partition_leaves_others(spark, scratch):
    (spark.range(600).selectExpr("id", "id % 3 AS k").repartition(10).write.partitionBy("k").parquet(scratch))
    other = {f: os.path.getmtime(f"{scratch}/k=1/{f}") for f in data_files(f"{scratch}/k=1")}
    replaced = maintenance.compact_partition(spark, scratch, {"k": 0}, 1)
    assert len(data_files(f"{scratch}/k=0")) == 1
    assert not replaced.startswith(scratch + "/") and len(data_files(replaced)) > 1
    assert {f: os.path.getmtime(f"{scratch}/k=1/{f}") for f in data_files(f"{scratch}/k=1")} == other
    assert spark.read.parquet(scratch).count() == 600


def tree(root):
    os.makedirs(f"{root}/a/b", exist_ok=True)
    os.makedirs(f"{root}/empty_dir", exist_ok=True)
    with open(f"{root}/a/b/data.bin", "wb") as f:
        f.write(os.urandom(70_000))
    for name in ("_SUCCESS", ".hidden", "a/empty.txt"):
        open(f"{root}/{name}", "wb").close()


def test_inventory_lists_everything(spark, scratch):
    tree(scratch)
    got = {(r.path, r.is_dir, r.size) for r in maintenance.file_inventory(spark, scratch).collect()}
    assert got == {("a", True, 0), ("a/b", True, 0), ("empty_dir", True, 0), ("a/b/data.bin", False, 70_000),
                   ("_SUCCESS", False, 0), (".hidden", False, 0), ("a/empty.txt", False, 0)}


def test_copy_round_trip_and_refusals(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    tree(src)
    report = {(r.path, r.size, r.status) for r in maintenance.copy_dataset(spark, src, dst).collect()}
    assert report == {("a/b/data.bin", 70_000, "copied"), ("_SUCCESS", 0, "copied"),
                      (".hidden", 0, "copied"), ("a/empty.txt", 0, "copied")}
    with open(f"{src}/a/b/data.bin", "rb") as a, open(f"{dst}/a/b/data.bin", "rb") as b:
        assert a.read() == b.read()
    assert os.path.isdir(f"{dst}/empty_dir")
    with pytest.raises(FileExistsError):
        maintenance.copy_dataset(spark, src, dst)
    assert maintenance.copy_dataset(spark, src, dst, overwrite=True).count() == 4


def test_large_trees_are_copied_in_shares(spark, scratch):
    os.makedirs(f"{scratch}/src/empty_dir")
    for n in range(12):
        with open(f"{scratch}/src/{n}", "wb") as f:
            f.write(os.urandom(1000 + n))
    report = maintenance.copy_dataset(spark, f"{scratch}/src", f"{scratch}/dst", max_tasks=2, share_bytes=2100)
    assert {(r.path, r.size, r.status) for r in report.collect()} == {(str(n), 1000 + n, "copied") for n in range(12)}
    assert report.count() == 12 and os.path.isdir(f"{scratch}/dst/empty_dir")
    # Each task writes its own file of the report.
    shares = report.groupBy("_metadata.file_name").sum("size").collect()
    assert len(shares) == 6 and max(r["sum(size)"] for r in shares) <= 2100
    for n in range(12):
        with open(f"{scratch}/src/{n}", "rb") as a, open(f"{scratch}/dst/{n}", "rb") as b:
            assert a.read() == b.read()


def test_insert_rebalanced_one_file_per_small_partition(spark, scratch):
    from pyspark.sql import types as T
    name = f"t_{uuid.uuid4().hex[:8]}"
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("d", T.StringType())])
    maintenance.create_partitioned_table(spark, name, schema, ["d"], scratch)
    df = spark.range(2000).selectExpr("id", "cast(id % 5 AS string) AS d").repartition(16)
    maintenance.insert_rebalanced(df, name, ["d"])
    for part in os.listdir(scratch):
        if part.startswith("d="):
            assert len(data_files(f"{scratch}/{part}")) == 1
    assert spark.table(name).count() == 2000


def test_copy_reports_failures_when_asked(spark, scratch):
    src, dst = f"{scratch}/src", f"{scratch}/dst"
    tree(src)
    os.makedirs(f"{dst}/a/b/data.bin/blocker")  # a folder where a file must go: that copy fails
    report = {r.path: r.status for r in
              maintenance.copy_dataset(spark, src, dst, overwrite=True, ignore_failures=True).collect()}
    assert report["a/b/data.bin"].startswith("failed") and report["_SUCCESS"] == "copied"
    with pytest.raises(Exception):
        maintenance.copy_dataset(spark, src, dst, overwrite=True).collect()


def test_topic_file_sink_round_trip(spark, scratch):
    from pyspark.sql import functions as F
    from tidewater.sources.tables import MESSAGE_SCHEMA
    from tidewater.sources.topics import keyed_messages, read_topic_files, start_topic_publish
    import datetime as dt
    rows = [("transactions", 0, i, str(i), f"{i},1,2024-03-01 00:00:00", dt.datetime(2024, 3, 1)) for i in range(5)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{scratch}/in")
    stream = keyed_messages(read_topic_files(spark, f"{scratch}/in"), "key", F.col("value"))
    for _ in range(2):
        start_topic_publish(stream, f"{scratch}/ck", path=f"{scratch}/out").awaitTermination()
    assert spark.read.parquet(f"{scratch}/out").count() == 5
