"""Readers, writers, set difference and SQL-defined functions."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tidewater.functions.udfs import register_predicate
from tidewater.operators.relational import except_distinct, most_active_key, top_k
from tidewater.sources import files
from tidewater.sources.topics import keyed_messages


def test_sql_predicate_runs_in_sql(spark):
    register_predicate(spark, "above_five", "x > 5")
    got = [r.id for r in spark.range(1, 10).where("above_five(id)").collect()]
    assert got == [6, 7, 8, 9]
    plan = spark.range(1, 10).where("above_five(id)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_except_distinct_treats_nulls_as_equal(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "k long, v string")
    right = spark.createDataFrame([(1, None), (3, "b")], "k long, v string")
    assert [tuple(r) for r in except_distinct(left, right).collect()] == [(2, "a")]


def test_top_k_and_most_active(spark):
    df = spark.createDataFrame([(u,) for u in [3, 1, 1, 2, 2, 5]], "u long")
    assert tuple(most_active_key(df, "u").first()) == (1, 2)
    assert [r.u for r in top_k(df, [F.col("u").desc()], 2).collect()] == [5, 3]


def test_delimited_trims_only_last(spark, scratch):
    os.makedirs(scratch)
    with open(f"{scratch}/a.txt", "w") as f:
        f.write("1, x ,y,z ,w  \n2,only\n")
    rows = files.scan_delimited(spark, scratch, ["id", "f1", "f2", "f3", "f4"]).collect()
    assert tuple(rows[0]) == ("1", " x ", "y", "z ", "w")
    assert tuple(rows[1]) == ("2", "only", None, None, None)


def test_whole_files_and_text_sink(spark, scratch):
    os.makedirs(f"{scratch}/docs")
    for name, body in [("one.txt", "it is\nwhat"), ("two.txt", "banana")]:
        with open(f"{scratch}/docs/{name}", "w") as f:
            f.write(body)
    got = {r.doc: r.text for r in files.scan_whole_files(spark, f"{scratch}/docs").collect()}
    assert got == {"one.txt": "it is\nwhat", "two.txt": "banana"}
    df = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    files.sink_text(df.select(files.tab_lines("k", F.col("v").cast("string"))), f"{scratch}/out", n_files=1)
    assert sorted(r.value for r in files.scan_text(spark, f"{scratch}/out").collect()) == ["a\t1", "b\t2"]


def test_csv_and_json_round_trips(spark, scratch):
    df = spark.createDataFrame([(1, 0.0005, None), (2, 1.0, "x;y")], "id long, r double, s string")
    files.sink_csv(df, f"{scratch}/csv")
    back = sorted(tuple(r) for r in files.scan_csv(spark, f"{scratch}/csv").collect())
    assert back == [("1", "0.0005", None), ("2", "1.0", "x;y")]
    files.sink_json(df, f"{scratch}/json")
    typed = sorted(tuple(r) for r in files.scan_json_typed(spark, f"{scratch}/json", df.schema).collect())
    assert typed == sorted(tuple(r) for r in df.collect())
    files.sink_orc_append(df, f"{scratch}/orc")
    files.sink_orc_append(df, f"{scratch}/orc")
    assert files.scan_orc(spark, f"{scratch}/orc").count() == 4


def test_integer_keys_round_trip(spark):
    df = spark.createDataFrame([(1, "Message_1"), (300, "Message_300")], "n long, text string")
    msgs = keyed_messages(df, "n", F.col("text"), int_keys=True)
    got = [r.k for r in msgs.select(F.conv(F.hex("key"), 16, 10).alias("k")).collect()]
    assert got == ["1", "300"]
    text = keyed_messages(df, "n", F.col("text"))
    assert [r.key for r in text.collect()] == ["1", "300"]
